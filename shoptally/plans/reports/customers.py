"""Customer reports: RFM, Pareto analysis, lifetime value, cohort retention and profiles.

`within` lists grouping columns present in both orders and customers, such as the tenant. The
report is computed independently for each group.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    first,
    struct,
    when,
    zeroifnull,
)

from shoptally.functions.commerce import is_cancelled, is_finalised, line_total
from shoptally.functions.dates import (
    days_between,
    timestamp_literal,
    month_start,
    months_between,
)
from shoptally.functions.money import compare_ratio, money_sum, ratio
from shoptally.operators.ranking import (
    add_descending_cumulative_sum,
    rank_values,
    add_ntile_scores,
)
from shoptally.plans.reports.finance import compute_order_balances
from shoptally.plans.reports.sales import get_finalised_lines, read_sales
from shoptally.plans.tenancy.scope import open_scoped_shop
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import ShopWithArchive

CUSTOMER_RFM_VIEW = "vw_customer_rfm"
RFM_MEASURES = ("recency_days", "frequency", "monetary")
RFM_TILES = 5


def customer_revenue(sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate order count, net revenue and first and last sale times per `customer_id`."""
    return sales.groupBy(*within, "customer_id").agg(
        count("*").alias("orders"),
        money_sum("net_amount").alias("revenue"),
        F.min("order_date").alias("first_sale_at"),
        F.max("order_date").alias("last_sale_at"),
    )


def compute_rfm_measures(
    sales: DataFrame, as_of: datetime, within: Sequence[str] = ()
) -> DataFrame:
    """Compute days since the last sale, order count and net revenue per `customer_id`."""
    return sales.groupBy("customer_id", *within).agg(
        days_between(F.max("order_date"), timestamp_literal(as_of)).alias(
            "recency_days"
        ),
        count("*").alias("frequency"),
        money_sum("net_amount").alias("monetary"),
    )


def compute_known_customer_rfm(
    sales: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    return compute_rfm_measures(sales, as_of).join(
        customers, "customer_id", "left_semi"
    )


def _score_rfm(measures: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    scores = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary"),
    }
    return add_ntile_scores(
        materialize(measures), "customer_id", scores, RFM_TILES, within
    )


def customer_rfm(sales: DataFrame, customers: DataFrame, as_of: datetime) -> DataFrame:
    """Score known buyers by quintile on each measure (5 is best), breaking ties by customer id."""
    measures = compute_rfm_measures(sales, as_of).join(customers, "customer_id")
    return _score_rfm(measures.select("customer_id", "full_name", *RFM_MEASURES))


def tenant_customer_rfm(
    sales: DataFrame, customers: DataFrame, tenants: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute RFM scores for each active tenant's customers, excluding cross-tenant orders."""
    measures = (
        compute_rfm_measures(sales, as_of, ["tenant_id"])
        .join(customers, ["customer_id", "tenant_id"], "left_semi")
        .join(tenants.filter("is_active"), "tenant_id", "left_semi")
    )
    return _score_rfm(
        measures.select("customer_id", "tenant_id", *RFM_MEASURES), ["tenant_id"]
    )


def pareto_customers(
    sales: DataFrame,
    customers: DataFrame,
    share: float = 0.80,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top customers up to and including the one that reaches `share` of net revenue.

    Buyers missing from `customers` count towards the shares but are excluded from the result.
    """
    key = [*within, "customer_id"]
    revenues = materialize(customer_revenue(sales, within).select(*key, "revenue"))
    preceding_revenue = col("cumulative") - col("revenue")
    return (
        add_descending_cumulative_sum(revenues, "revenue", "customer_id", within)
        .filter(compare_ratio(preceding_revenue, "total", share) < 0)
        .join(customers, key)
        .withColumn("cumulative_share", ratio("cumulative", "total"))
        .select(*key, "full_name", "revenue", "cumulative_share")
    )


def customer_clv(
    sales: DataFrame, customers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Estimate CLV by annualising each known buyer's revenue over their active period."""
    key = [*within, "customer_id"]
    names = customers.select(*key, "full_name")
    revenues = materialize(customer_revenue(sales, within).join(names, key))
    active_days = days_between("first_sale_at", "last_sale_at") + 1
    return rank_values(revenues, "revenue", within).select(
        *key,
        "full_name",
        "orders",
        ratio("revenue", "orders").alias("avg_ticket"),
        "revenue",
        active_days.alias("active_days"),
        ratio(col("revenue") * 365, active_days).alias("estimated_annual_clv"),
        col("percent_rank").alias("revenue_percentile"),
    )


def cohort_retention(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute retention for each monthly cohort by months since the first purchase.

    Any finalised order counts as a purchase here, even one without lines. The size of each
    customer's `collect_set` is bounded by the number of months, regardless of order volume.
    """
    customer_months = (
        orders.filter(is_finalised())
        .groupBy(*within, "customer_id")
        .agg(collect_set(month_start("order_date")).alias("months"))
        .selectExpr(
            *within, "array_min(months) AS cohort_month", "explode(months) AS month"
        )
    )
    active_counts = customer_months.groupBy(
        *within,
        "cohort_month",
        months_between("cohort_month", "month").alias("month_number"),
    ).agg(count("*").alias("active_customers"))
    cohort_window = Window.partitionBy(*within, "cohort_month").orderBy("month_number")
    rate = col("active_customers").cast("decimal(19,0)") / col("cohort_size")
    return active_counts.withColumn(
        "cohort_size", first("active_customers").over(cohort_window)
    ).withColumn("retention_rate", rate.cast("decimal(9,4)"))


def customer_profile(
    customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarise orders, payments, cohort and top product per customer, including non-buyers."""
    # Derive these before the joins to avoid shuffling status, quantity and unit price.
    flagged_orders = orders.withColumns(
        {"finalised": is_finalised(), "cancelled": is_cancelled()}
    )
    priced_items = items.withColumn("line_amount", line_total())
    is_sale = col("finalised") & col("due").isNotNull()
    sale_date = when(is_sale, col("order_date"))
    activity = (
        compute_order_balances(flagged_orders, items, payments)
        .groupBy("customer_id")
        .agg(
            count_if("cancelled").alias("cancelled_orders"),
            money_sum("paid").alias("paid_total"),
            count_if(is_sale).alias("finalised_orders"),
            money_sum(when(is_sale, col("due"))).alias("net_revenue"),
            month_start(F.min(sale_date)).alias("cohort_month"),
            F.max(sale_date).alias("last_sale_at"),
        )
    )
    top_products = (
        get_finalised_lines(orders, priced_items)
        .groupBy("customer_id", "product_id")
        .agg(F.sum("line_amount").alias("spent"))
        .groupBy("customer_id")
        .agg(
            F.min(struct(-col("spent"), "product_id"))["product_id"].alias(
                "top_product_id"
            )
        )
    )
    metrics = ("cancelled_orders", "paid_total", "finalised_orders", "net_revenue")
    return (
        customers.join(activity, "customer_id", "left")
        .join(top_products, "customer_id", "left")
        .select(
            "customer_id",
            "tenant_id",
            col("finalised_orders").isNotNull().alias("has_ordered"),
            *(zeroifnull(metric).alias(metric) for metric in metrics),
            "cohort_month",
            "last_sale_at",
            "top_product_id",
        )
    )


def run_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each buyer's order count, net revenue and first and last sale times."""
    return customer_revenue(read_sales(ShopWithArchive(spark, data_dir)))


def run_customer_rfm(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute RFM scores from 1 to 5 and register them as the temp view `vw_customer_rfm`."""
    shop = ShopWithArchive(spark, data_dir)
    report = customer_rfm(read_sales(shop), shop["shop_customer"], as_of)
    report.createOrReplaceTempView(CUSTOMER_RFM_VIEW)
    return report


def run_tenant_customer_rfm(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute RFM scores independently within each tenant."""
    shop = ShopWithArchive(spark, data_dir)
    return tenant_customer_rfm(
        read_sales(shop), shop["shop_customer"], shop["tenant"], as_of
    )


def run_pareto_customers(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.80,
    tenant_id: int | None = None,
) -> DataFrame:
    """List the top customers who together account for `share` of net revenue."""
    shop = open_scoped_shop(spark, data_dir, tenant_id)
    return pareto_customers(read_sales(shop), shop["shop_customer"], share)


def run_customer_clv(
    spark: SparkSession, data_dir: str, tenant_id: int | None = None
) -> DataFrame:
    """Report each customer's estimated annual value and revenue percentile."""
    shop = open_scoped_shop(spark, data_dir, tenant_id)
    return customer_clv(read_sales(shop), shop["shop_customer"])


def run_cohort_retention(
    spark: SparkSession, data_dir: str, tenant_id: int | None = None
) -> DataFrame:
    """Report the monthly retention rate of each first-purchase cohort."""
    return cohort_retention(open_scoped_shop(spark, data_dir, tenant_id)["sales_order"])


def run_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each customer's purchases, cancellations, payments and top product by spend."""
    shop = ShopWithArchive(spark, data_dir)
    return customer_profile(
        shop["shop_customer"], shop["sales_order"], shop["order_item"], shop["payment"]
    )
