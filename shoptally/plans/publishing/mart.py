"""Nightly publication of the main reports to the analytics mart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shoptally.functions.money import money_sum
from shoptally.operators.groups import union_all
from shoptally.plans.reports.customers import (
    cohort_retention,
    customer_clv,
    customer_rfm,
)
from shoptally.plans.reports.inventory import stock_cover
from shoptally.plans.reports.products import (
    abc_classes,
    monthly_ranking_to_lines,
    product_month_ranking,
)
from shoptally.plans.reports.sales import (
    daily_sales,
    get_finalised_lines,
    monthly_sales,
    order_totals,
)
from shoptally.session import run_concurrently
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop, ShopWithArchive

MANIFEST = "mart_manifest"

# The column summed for each report's control total, which consumers use to check completeness.
CONTROL_COLUMNS = {
    "monthly_sales": "net_revenue",
    "daily_sales": "net_revenue",
    "customer_rfm": "monetary",
    "customer_clv": "revenue",
    "product_month_ranking": "revenue",
    "abc_classes": "revenue",
    "cohort_retention": "active_customers",
    "stock_cover": "stock_quantity",
}


def publish_mart(shop: Shop, as_of: datetime) -> DataFrame:
    """Publish all reports and a manifest computed from the written tables as one edition."""
    # List each table's files once so that all reports read the same input.
    orders, items, customers, products, movements = (
        shop[table]
        for table in (
            "sales_order",
            "order_item",
            "shop_customer",
            "product",
            "stock_movement",
        )
    )

    def publish_sales_reports() -> None:
        sales = materialize(order_totals(orders, items).drop("order_id", "item_count"))
        shop.publish(
            {
                "monthly_sales": lambda: Replace(monthly_sales(sales)),
                "daily_sales": lambda: Replace(daily_sales(sales)),
                "customer_rfm": lambda: Replace(customer_rfm(sales, customers, as_of)),
                "customer_clv": lambda: Replace(customer_clv(sales, customers)),
            }
        )

    def publish_product_reports() -> None:
        ranking = product_month_ranking(get_finalised_lines(orders, items), products)
        shop.publish({"product_month_ranking": Replace(ranking)})
        monthly_lines = monthly_ranking_to_lines(shop["product_month_ranking"])
        shop.publish({"abc_classes": Replace(abc_classes(monthly_lines, products))})

    other_reports = {
        "cohort_retention": lambda: Replace(cohort_retention(orders)),
        "stock_cover": lambda: Replace(stock_cover(products, movements, as_of)),
    }
    with shop.one_edition():
        run_concurrently(
            {
                "sales": publish_sales_reports,
                "products": publish_product_reports,
                "others": lambda: shop.publish(other_reports),
            }
        )
        shop.publish({MANIFEST: Replace(_build_manifest(shop))})
    return shop[MANIFEST]


def _build_manifest(shop: Shop) -> DataFrame:
    return union_all(
        shop[report].agg(
            lit(report).alias("report"),
            count("*").alias("row_count"),
            money_sum(column).alias("control_total"),
        )
        for report, column in CONTROL_COLUMNS.items()
    )


def run_publish_analytics_mart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the eight main reports from a consistent snapshot and return their manifest."""
    return publish_mart(ShopWithArchive(spark, data_dir).branch(target), as_of)
