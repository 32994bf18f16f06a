"""Cross-tenant summary report for the platform operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shoptally.functions.money import money_sum, ratio
from shoptally.operators.groups import union_all
from shoptally.plans.reports.sales import order_totals
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import ShopWithArchive


def tenant_summary(
    tenants: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Return one row per tenant, even with no activity. Rows of unknown tenants are ignored."""
    rows_by_metric = {
        "active_customers": customers.filter("is_active").select("tenant_id"),
        "products": products.select("tenant_id"),
        "orders": orders.select("tenant_id"),
        "finalised_orders": order_totals(orders, items).select(
            "tenant_id", "net_amount"
        ),
    }
    tenant_metrics = (
        union_all(df.withColumn(name, lit(True)) for name, df in rows_by_metric.items())
        .groupBy("tenant_id")
        .agg(
            *(count(name).alias(name) for name in rows_by_metric),
            money_sum("net_amount").alias("net_revenue"),
        )
    )
    summary = materialize(
        tenants.select("tenant_id", "plan_code", "is_active")
        .join(tenant_metrics, "tenant_id", "left")
        .fillna(0)
    )
    total_revenue = summary.agg(F.sum("net_revenue")).scalar()
    return summary.withColumn("revenue_share", ratio("net_revenue", total_revenue))


def run_tenant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each tenant's plan, customers, products, orders and revenue share."""
    shop = ShopWithArchive(spark, data_dir)
    tables = ("tenant", "shop_customer", "product", "sales_order", "order_item")
    return tenant_summary(*(shop[table] for table in tables))
