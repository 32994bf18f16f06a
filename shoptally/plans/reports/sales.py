"""Order totals and daily and monthly sales reports.

A sale is a PAID or SHIPPED order with at least one line. Its net amount is the sum of its line
totals minus its discount. Lines are aggregated per order before the join to orders, so reports
shuffle one row per order and count each discount once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shoptally.functions.commerce import is_finalised, line_total
from shoptally.functions.dates import month_start, utc_date
from shoptally.functions.money import to_money, money_sum, ratio
from shoptally.operators.groups import lookup_join
from shoptally.operators.narrowing import IdFilter
from shoptally.sources.shop import Shop, ShopWithArchive

MONTHLY_SALES_VIEW = "vw_monthly_sales"


def aggregate_order_lines(items: DataFrame) -> DataFrame:
    """Return `gross_amount`, `units` and `item_count` for each order that has lines."""
    return items.groupBy("order_id").agg(
        money_sum(line_total()).alias("gross_amount"),
        F.sum("quantity").alias("units"),
        count("*").alias("item_count"),
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per sale with its gross amount, discount, net amount and units."""
    return totals_from_sums(orders, aggregate_order_lines(items))


def totals_from_sums(orders: DataFrame, line_aggregates: DataFrame) -> DataFrame:
    """Compute `order_totals` from the output of `aggregate_order_lines`."""
    return (
        orders.filter(is_finalised())
        .join(line_aggregates, "order_id")
        .select(
            "order_id",
            "tenant_id",
            "customer_id",
            "order_date",
            "gross_amount",
            "discount_amount",
            to_money(col("gross_amount") - col("discount_amount")).alias("net_amount"),
            "units",
            "item_count",
        )
    )


def order_totals_of_few(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute `order_totals` for a stored subset of orders, filtering lines before the shuffle."""
    return order_totals(orders, IdFilter.of(orders, "order_id")(items))


def get_finalised_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return finalised order lines with `line_total` and the order's tenant, customer and date."""
    headers = orders.filter(is_finalised()).select(
        "order_id", "tenant_id", "customer_id", "order_date"
    )
    return lookup_join(items, headers, ["order_id"], "inner").withColumn(
        "line_total", line_total()
    )


def allocate_discount(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return finalised order lines, each with an equal share of its order's discount."""
    discount_shares = order_totals(orders, items).select(
        "order_id",
        "order_date",
        ratio("discount_amount", "item_count").alias("discount_share"),
    )
    return (
        lookup_join(items, discount_shares, ["order_id"], "inner")
        .withColumn("line_total", line_total())
        .withColumn("net_amount", col("line_total") - col("discount_share"))
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate `order_totals` by UTC month: orders, distinct buyers, net revenue and units."""
    return sales.groupBy(month_start("order_date").alias("month_start")).agg(
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        money_sum("net_amount").alias("net_revenue"),
        F.sum("units").alias("units_sold"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate `order_totals` by UTC date and tenant: revenue, orders, distinct buyers, units."""
    return sales.groupBy(
        utc_date("order_date").alias("snapshot_date"), "tenant_id"
    ).agg(
        money_sum("gross_amount").alias("gross_revenue"),
        money_sum("discount_amount").alias("discount_amount"),
        money_sum("net_amount").alias("net_revenue"),
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.sum("units").alias("units"),
    )


def read_sales(shop: Shop) -> DataFrame:
    return order_totals(shop["sales_order"], shop["order_item"])


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gross amount, discount, net amount and units of each finalised order."""
    return read_sales(ShopWithArchive(spark, data_dir))


def run_allocate_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue per line, allocating each finalised order's discount evenly."""
    shop = ShopWithArchive(spark, data_dir)
    return allocate_discount(shop["sales_order"], shop["order_item"]).select(
        "order_item_id",
        "order_id",
        "product_id",
        "line_total",
        "discount_share",
        "net_amount",
    )


def run_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales and register the result as the temp view `vw_monthly_sales`."""
    report = monthly_sales(read_sales(ShopWithArchive(spark, data_dir)))
    report.createOrReplaceTempView(MONTHLY_SALES_VIEW)
    return report


def run_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales per tenant directly from orders, bypassing the stored snapshot."""
    return daily_sales(read_sales(ShopWithArchive(spark, data_dir)))
