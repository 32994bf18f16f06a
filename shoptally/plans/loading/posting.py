"""Post imported orders by deriving their payments, stock movements and stock level updates.

Posting is idempotent: an order counts as posted to a ledger once that ledger references it.
Movements derived separately are staged in `stock_due` until they are applied to stock levels.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from shoptally.functions.commerce import first_matching_result, is_finalised
from shoptally.functions.dates import add_duration
from shoptally.model.tables import TABLES
from shoptally.model.vocabulary import SALE_REASON, STOCK_OUT
from shoptally.operators.groups import (
    rebalance_for_write,
    lookup_join,
    filter_by_keys,
    union_all,
)
from shoptally.operators.ranking import add_row_numbers
from shoptally.plans.commands.stock import move_stock
from shoptally.plans.reports.sales import get_finalised_lines, order_totals
from shoptally.session import run_concurrently
from shoptally.sources.changes import Append, Replace
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop, conform_to_schema

PAYMENT_DELAY = timedelta(minutes=30)
SALE_QUARANTINE = "sale_quarantine"
LINE_QUARANTINE = "finalised_line_quarantine"
STOCK_DUE = "stock_due"

_MOVEMENTS = "stock_movement"
# The tables that make up an import. Ledger tables in the same directory are excluded.
_IMPORT_TABLES = TABLES.keys() - {"payment", _MOVEMENTS}


def with_settlement_payments(sales: DataFrame) -> DataFrame:
    """Add settlement payment columns to each sale, using CARD for even order ids, else PIX."""
    return sales.select(
        "*",
        add_duration("order_date", PAYMENT_DELAY).alias("paid_at"),
        col("net_amount").alias("amount"),
        when(col("order_id") % 2 == 0, "CARD").otherwise("PIX").alias("method"),
        concat(lit("PAY-"), col("order_id").cast("string")).alias("external_reference"),
    )


def derive_stock_movements(lines: DataFrame) -> DataFrame:
    """Map `get_finalised_lines` rows with a `movement_id` to OUT movements at the order's time."""
    return lines.select(
        "order_item_id",
        "movement_id",
        "product_id",
        "order_id",
        lit(STOCK_OUT).alias("movement_type"),
        "quantity",
        col("order_date").alias("occurred_at"),
        lit(SALE_REASON).alias("reason"),
    )


def compute_stock_after_sales(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each product's stock before and after outbound `movements`; it may go negative."""
    sales_by_product = movements.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), count("*").alias("movements")
    )
    return (
        products.select(
            "product_id", col("stock_quantity").cast("bigint").alias("stock_before")
        )
        .join(sales_by_product, "product_id", "left")
        .fillna(0)
        .withColumn("stock_after", col("stock_before") - col("units_sold"))
        .withColumn("overdrawn", col("stock_after") < 0)
    )


def post_finalised_orders(shop: Shop) -> DataFrame:
    """Atomically publish payments, movements and stock for unposted sales; return stock levels."""

    def post_payments() -> None:
        orders = _get_unposted_orders(shop, "payment")
        sales = _get_unpaid_sales(shop, orders).filter("net_amount > 0")
        payments = with_settlement_payments(
            shop.ids.assign(sales, "payment", ["order_id"])
        )
        shop.publish({"payment": Append(conform_to_schema(payments, "payment"))})
        unpaid_orders = _exclude_posted_orders(shop.last_written("payment"), orders)
        shop.publish({"order_without_payment": Replace(unpaid_orders)})

    def post_stock() -> DataFrame:
        products, orders, pending_dfs = (
            shop["product"],
            _get_unposted_orders(shop, _MOVEMENTS),
            [],
        )
        if STOCK_DUE in shop:
            pending_dfs = [shop[STOCK_DUE]]
            orders = orders.unionByName(
                filter_by_keys(shop["sales_order"], *pending_dfs, ["order_id"])
            )
        lines = get_finalised_lines(orders, shop["order_item"])
        lines = lines.join(products, "product_id", "left_semi")
        lines = shop.unseen(lines, ["order_item_id"], STOCK_DUE)
        movements = derive_stock_movements(
            shop.ids.assign(lines, _MOVEMENTS, ["order_item_id"])
        )
        shop.publish({_MOVEMENTS: Append(conform_to_schema(movements, _MOVEMENTS))})
        movements_to_apply = union_all([shop.last_written(_MOVEMENTS), *pending_dfs])
        stock = materialize(compute_stock_after_sales(products, movements_to_apply))
        reports = {"overdrawn_product": Replace(stock.filter("overdrawn"))}
        reports |= {STOCK_DUE: Replace(df.limit(0)) for df in pending_dfs}
        deltas = stock.selectExpr("product_id", "-units_sold AS units")
        run_concurrently(
            {
                "stock": lambda: move_stock(shop, deltas),
                "reports": lambda: shop.publish(reports),
            }
        )
        return stock

    with shop.one_edition():
        return run_concurrently({"payments": post_payments, "stock": post_stock})[
            "stock"
        ]


def _get_unposted_orders(shop: Shop, ledger_table: str) -> DataFrame:
    finalised_orders = shop["sales_order"].filter(is_finalised())
    if ledger_table not in shop:
        return finalised_orders
    # Materialize so Spark knows the result is small and can join without shuffling all order lines.
    return materialize(_exclude_posted_orders(shop[ledger_table], finalised_orders))


def _exclude_posted_orders(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    return lookup_join(
        orders, ledger.select("order_id").distinct(), ["order_id"], "left_anti"
    )


def _get_unpaid_sales(shop: Shop, unposted_orders: DataFrame) -> DataFrame:
    items = shop["order_item"]
    if "payment" in shop:
        items = lookup_join(
            items, unposted_orders.select("order_id"), ["order_id"], "left_semi"
        )
    return order_totals(unposted_orders, items)


def _get_unposted_lines(shop: Shop) -> DataFrame:
    return get_finalised_lines(
        _get_unposted_orders(shop, _MOVEMENTS), shop["order_item"]
    )


def run_derive_payments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one settlement payment per finalised order for an import that has no payments."""
    shop = Shop(spark, data_dir).branch(target, inherit=_IMPORT_TABLES)
    sales = _get_unpaid_sales(shop, _get_unposted_orders(shop, "payment"))
    sales = shop.unseen(sales, ["order_id"], SALE_QUARANTINE)
    payments = with_settlement_payments(shop.ids.assign(sales, "payment", ["order_id"]))
    is_payable = col("amount") > 0
    payment_cols = TABLES["payment"].columns
    table_columns = {
        "payment": payment_cols,
        SALE_QUARANTINE: ["order_id", "amount", "verdict"],
    }
    written = shop.publish_routed(
        payments.select(*payment_cols, when(~is_payable, "BAD_VALUE").alias("verdict")),
        when(is_payable, "payment").otherwise(SALE_QUARANTINE),
        table_columns,
        append_to=table_columns,
    )
    return written.filter(is_payable).drop("payment_id", "verdict")


def run_derive_stock_movements(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write outbound movements for an import's finalised orders, with gapless sequential ids."""
    source = Shop(spark, data_dir)
    shop = source.branch(target, inherit=_IMPORT_TABLES)
    known_products = shop["product"].selectExpr("product_id", "true AS is_known")
    verdict = first_matching_result(
        ("quantity <= 0", "BAD_VALUE"), ("is_known IS NULL", "NO_PARENT")
    )
    lines = materialize(
        _get_unposted_lines(shop)
        .join(known_products, "product_id", "left")
        .select(*shop["order_item"].columns, "order_date", verdict.alias("verdict"))
    )

    def build_movements_append() -> Append:
        shops_with_ledger = [s for s in (source, shop) if _MOVEMENTS in s]
        last_id = max(
            (s.ids.last(_MOVEMENTS)[_MOVEMENTS] for s in shops_with_ledger), default=0
        )
        valid_lines = lines.filter("verdict IS NULL")
        numbered = add_row_numbers(
            valid_lines, "movement_id", ["order_date", "order_item_id"], last_id
        )
        return Append(derive_stock_movements(numbered))

    rejected = shop.unseen(
        lines.filter("verdict IS NOT NULL"), ["order_item_id"], LINE_QUARANTINE
    )
    with shop.one_edition():
        shop.publish(
            {
                _MOVEMENTS: build_movements_append,
                LINE_QUARANTINE: Append(rebalance_for_write(rejected)),
            }
        )
        written = shop.last_written(_MOVEMENTS)
        pending_movements = written.select(
            "order_item_id", "order_id", "product_id", "quantity"
        )
        shop.publish({STOCK_DUE: Append(pending_movements)})
    return written


def run_post_finalised_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Atomically post payments, movements and stock updates for an import's finalised orders."""
    return post_finalised_orders(
        Shop(spark, data_dir).branch(target, inherit=_IMPORT_TABLES)
    )
