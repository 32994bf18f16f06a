"""List price history (SCD Type 2). `valid_from` is inclusive and `valid_to` is exclusive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, max_by, when

from shoptally.functions.commerce import first_matching_result
from shoptally.functions.dates import timestamp_literal
from shoptally.functions.money import to_money
from shoptally.operators.as_of import as_of_join
from shoptally.operators.groups import lookup_join
from shoptally.operators.ordering import Ordering
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop

CURRENT_PRICES = "price_current"
PRICE_ARCHIVE = "price_archive"
PRICE_QUARANTINE = "price_change_quarantine"


def validate_price_changes(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Add a `verdict` column with each change's validation error code, or null if it is valid."""
    known_products = products.selectExpr("product_id", "true AS is_known")
    error_code = first_matching_result(
        ("price IS NULL", "MISSING"),
        ("price <= 0", "BAD_VALUE"),
        ("is_known IS NULL", "NO_PARENT"),
    )
    return lookup_join(changes, known_products, ["product_id"]).select(
        *changes.columns, error_code.alias("verdict")
    )


def deduplicate_price_changes(changes: DataFrame) -> DataFrame:
    """Keep one price per product and timestamp, breaking ties by the highest `change_id`."""
    return changes.groupBy("product_id", col("changed_at").alias("valid_from")).agg(
        max_by("price", "change_id").alias("price")
    )


def build_price_versions(prices: DataFrame) -> DataFrame:
    """Build contiguous validity periods from `deduplicate_price_changes`, skipping unchanged prices."""
    prices = materialize(prices)
    product_window = Ordering.of(prices, ["product_id"], ["valid_from"])
    version_starts = product_window.previous(prices, "before", col("price")).filter(
        "NOT (price <=> before)"
    )
    versions = product_window.following(
        product_window.rereadable(version_starts), "valid_to", col("valid_from")
    )
    return versions.select("product_id", "valid_from", "valid_to", "price")


def get_prices_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the price version of each product that was valid at `as_of`."""
    as_of_ts = timestamp_literal(as_of)
    is_unexpired = isnull("valid_to") | (col("valid_to") > as_of_ts)
    return versions.filter((col("valid_from") <= as_of_ts) & is_unexpired)


def price_as_of_order(
    orders: DataFrame, items: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compare each order line's charged price with the list price as of the order date."""
    lines = materialize(
        items.join(orders, "order_id").selectExpr(
            "order_item_id",
            "product_id",
            "quantity",
            "unit_price AS charged_price",
            "order_date",
        )
    )
    priced_lines = as_of_join(
        lines,
        ("order_date", "order_item_id"),
        changes.filter(col("price") > 0),
        ("changed_at", "change_id"),
        keys=["product_id"],
        value="price",
    )
    price_gap = col("quantity") * (col("charged_price") - col("price"))
    return priced_lines.select(
        "order_item_id",
        "product_id",
        "charged_price",
        col("price").alias("list_price"),
        to_money(price_gap).alias("price_gap"),
    )


def _build_valid_versions(validated_changes: DataFrame) -> DataFrame:
    return build_price_versions(
        deduplicate_price_changes(validated_changes.filter(isnull("verdict")))
    )


def publish_price_history(shop: Shop, changes: DataFrame) -> DataFrame:
    """Write current versions to `price_current` and expired versions to `price_archive`."""
    validated_changes = validate_price_changes(changes, shop["product"])
    invalid_changes = validated_changes.filter(isnotnull("verdict")).distinct()
    versions = _build_valid_versions(validated_changes)
    is_current = isnull("valid_to")
    with shop.one_edition():
        shop.publish({PRICE_QUARANTINE: Replace(invalid_changes)})
        versions = shop.publish_routed(
            versions,
            when(is_current, CURRENT_PRICES).otherwise(PRICE_ARCHIVE),
            dict.fromkeys([CURRENT_PRICES, PRICE_ARCHIVE], versions.columns),
        )
    return versions.withColumn("is_current", is_current)


def run_build_price_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Turn price changes into validity periods, stored as current prices and an archive."""
    shop = Shop(spark, data_dir).branch(target)
    return publish_price_history(shop, shop["price_change"])


def run_price_list_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the full price list at a point in time, with each price's validity period."""
    shop = Shop(spark, data_dir)
    validated_changes = validate_price_changes(shop["price_change"], shop["product"])
    return get_prices_as_of(_build_valid_versions(validated_changes), as_of)


def run_price_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price charged on each order line with the list price as of the order date."""
    shop = Shop(spark, data_dir)
    return price_as_of_order(
        shop["sales_order"], shop["order_item"], shop["price_change"]
    )
