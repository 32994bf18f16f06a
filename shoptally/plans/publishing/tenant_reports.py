"""Per-tenant reports, computed only from the rows visible to each tenant's session.

All tenants are processed in one pass, with the tenant included in every key. The cost therefore
doesn't grow with the tenant count, and ranking is spread across tasks even for a skewed tenant.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shoptally.functions.money import to_money
from shoptally.functions.text import concat_key
from shoptally.operators.groups import lookup_join, union_all
from shoptally.plans.reports.customers import (
    cohort_retention,
    customer_clv,
    pareto_customers,
)
from shoptally.plans.reports.inventory import stock_cover
from shoptally.plans.reports.products import (
    abc_classes,
    monthly_ranking_to_lines,
    product_month_ranking,
)
from shoptally.plans.reports.sales import get_finalised_lines, order_totals
from shoptally.plans.tenancy.scope import require_active_tenant
from shoptally.session import run_concurrently
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop, ShopWithArchive

_TENANT_KEY = ["tenant_id"]


@dataclass(frozen=True)
class OverviewColumns:
    """Mapping from a report's columns to the shared overview schema."""

    key: Sequence[str]
    amount: str
    ratio: str
    grade: str | None = None


REPORTS = {
    "product_month_ranking": OverviewColumns(
        ["month_start", "product_id"], "revenue", "revenue_share", "revenue_rank"
    ),
    "pareto_customers": OverviewColumns(["customer_id"], "revenue", "cumulative_share"),
    "cohort_retention": OverviewColumns(
        ["cohort_month", "month_number"], "active_customers", "retention_rate"
    ),
    "customer_clv": OverviewColumns(["customer_id"], "revenue", "revenue_percentile"),
    "abc_classes": OverviewColumns(
        ["product_id"], "revenue", "cumulative_share", "abc_class"
    ),
    "stock_cover": OverviewColumns(
        ["product_id"], "stock_quantity", "days_of_cover", "inventory_health"
    ),
}


def tenant_report_table_name(report: str) -> str:
    """Return a report's per-tenant table name. The platform-wide mart uses the unprefixed name."""
    return f"tenant_{report}"


def publish_tenant_reports(
    shop: Shop, as_of: datetime, tenant_id: int | None = None
) -> None:
    """Publish all reports for all active tenants as one edition, partitioned by tenant.

    If `tenant_id` is given, recompute only that tenant's rows and preserve the rest.
    """
    orders, customers, products = _read_tenant_tables(shop, tenant_id)
    items = shop["order_item"]

    def publish(report: str, df: DataFrame) -> None:
        table = tenant_report_table_name(report)
        if tenant_id is not None and table in shop:
            df = df.unionByName(shop[table].filter(col("tenant_id") != tenant_id))
        shop.publish({table: Replace(df, partition_by="tenant_id")})

    def publish_customer_reports() -> None:
        totals = order_totals(orders, items)
        sales = materialize(
            totals.select("tenant_id", "customer_id", "order_date", "net_amount")
        )
        publish(
            "pareto_customers", pareto_customers(sales, customers, within=_TENANT_KEY)
        )
        publish("customer_clv", customer_clv(sales, customers, _TENANT_KEY))

    def publish_product_reports() -> None:
        lines = get_finalised_lines(orders, items)
        publish(
            "product_month_ranking",
            product_month_ranking(lines, products, within=_TENANT_KEY),
        )
        monthly_lines = monthly_ranking_to_lines(
            shop[tenant_report_table_name("product_month_ranking")]
        )
        publish("abc_classes", abc_classes(monthly_lines, products, within=_TENANT_KEY))

    def publish_other_reports() -> None:
        publish("cohort_retention", cohort_retention(orders, _TENANT_KEY))
        publish(
            "stock_cover",
            stock_cover(products, shop["stock_movement"], as_of, _TENANT_KEY),
        )

    with shop.one_edition():
        run_concurrently(
            {
                "customers": publish_customer_reports,
                "products": publish_product_reports,
                "others": publish_other_reports,
            }
        )


def _read_tenant_tables(shop: Shop, tenant_id: int | None) -> list[DataFrame]:
    """Read the orders, customers and products for one tenant or for all active tenants."""
    tables = [shop["sales_order"], shop["shop_customer"], shop["product"]]
    if tenant_id is not None:
        tenant_filter = col("tenant_id") == require_active_tenant(shop, tenant_id)
        return [df.filter(tenant_filter) for df in tables]
    active_tenants = shop["tenant"].filter("is_active").select(_TENANT_KEY)
    return [lookup_join(df, active_tenants, _TENANT_KEY, "left_semi") for df in tables]


def build_report_overview(shop: Shop) -> DataFrame:
    """Union all published tenant reports, each projected to its `OverviewColumns`."""
    return union_all(
        shop[tenant_report_table_name(report)].select(
            "tenant_id",
            lit(report).alias("report"),
            concat_key(*columns.key).alias("row_key"),
            to_money(columns.amount).alias("amount"),
            col(columns.ratio).cast("double").alias("ratio"),
            expr(columns.grade or "NULL").cast("string").alias("grade"),
        )
        for report, columns in REPORTS.items()
    )


def run_publish_tenant_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: int | None = None,
) -> DataFrame:
    """Publish six tenant-scoped reports for each active tenant and return their key metrics."""
    shop = ShopWithArchive(spark, data_dir).branch(target)
    publish_tenant_reports(shop, as_of, tenant_id)
    overview = build_report_overview(shop)
    return (
        overview
        if tenant_id is None
        else overview.filter(col("tenant_id") == tenant_id)
    )
