"""Approximate reports that use mergeable sketches to avoid the shuffle cost of exact results."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from shoptally.functions.dates import month_start, utc_date
from shoptally.functions.money import ratio
from shoptally.plans.reports.customers import RFM_TILES, compute_known_customer_rfm
from shoptally.plans.reports.sales import get_finalised_lines, read_sales
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import ShopWithArchive

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

GRAINS = ("MONTH", "QUARTER", "YEAR")
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Count sales and build a HyperLogLog sketch of buyers per date and tenant."""
    return sales.groupBy(utc_date("order_date").alias("sales_date"), "tenant_id").agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"),
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per tenant and calendar period from `build_daily_buyer_sketches`."""
    periods = (
        struct(
            lit(grain).alias("grain"), trunc("sales_date", grain).alias("period_start")
        )
        for grain in GRAINS
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("tenant_id", "grain", "period_start")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
        )
    )


def approx_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate net order value quantiles per tenant and month, without interpolation."""
    quantiles = percentile_approx(
        "net_amount", [*TICKET_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return sales.groupBy(
        "tenant_id", month_start("order_date").alias("month_start")
    ).agg(
        count("*").alias("orders"),
        ratio(F.sum("net_amount"), count("*")).alias("avg_ticket"),
        *(quantiles[index].alias(name) for index, name in enumerate(TICKET_QUANTILES)),
    )


def approx_rfm_scores(
    sales: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Score each RFM metric against approximate quintile cutoffs, avoiding a global sort."""
    rfm = materialize(compute_known_customer_rfm(sales, customers, as_of))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary").cast("double"),
    }
    fractions = [tile / RFM_TILES for tile in range(1, RFM_TILES)]
    quintiles = rfm.agg(
        *(
            percentile_approx(metric, fractions, QUANTILE_ACCURACY)
            for metric in metrics.values()
        )
    ).first()
    return rfm.withColumns(
        {
            name: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs or ()), lit(1)
            )
            for (name, metric), cutoffs in zip(metrics.items(), quintiles)
        }
    )


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products on at least `min_share` of a tenant's lines, with a top-k sketch per tenant.

    The sketch is sized to keep the error in a product's share below `0.25 * min_share`. Filtering
    at `0.75 * min_share` therefore includes every qualifying product and excludes any with a true
    share below `0.5 * min_share`.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    return (
        lines.groupBy("tenant_id")
        .agg(
            count("*").alias("tenant_lines"),
            expr(f"approx_top_k(product_id, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
        .select("*", inline("top").alias("product_id", "estimated_lines"))
        .filter(col("estimated_lines") >= 0.75 * min_share * col("tenant_lines"))
        .select("tenant_id", "product_id", "tenant_lines", "estimated_lines")
    )


def run_approx_active_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily buyer sketches and estimate distinct buyers per month, quarter and year."""
    shop = ShopWithArchive(spark, data_dir).branch(target)
    shop.publish(
        {"daily_buyer_sketch": Replace(build_daily_buyer_sketches(read_sales(shop)))}
    )
    return approx_active_customers(shop["daily_buyer_sketch"])


def run_approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per tenant and month."""
    return approx_order_value_quantiles(read_sales(ShopWithArchive(spark, data_dir)))


def run_approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute RFM scores from approximate quintiles, so that equal values get equal scores."""
    shop = ShopWithArchive(spark, data_dir)
    return approx_rfm_scores(read_sales(shop), shop["shop_customer"], as_of)


def run_approx_top_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find each tenant's most frequently sold products, with approximate line counts."""
    shop = ShopWithArchive(spark, data_dir)
    return approx_top_products(
        get_finalised_lines(shop["sales_order"], shop["order_item"]), min_share
    )
