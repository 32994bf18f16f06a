"""Product sales reports: rankings, ABC classification and category revenue.

`within` lists grouping columns present in both lines and products, such as the tenant ID. The
report is computed independently for each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_distinct, lag, when

from shoptally.functions.commerce import first_matching_result
from shoptally.functions.dates import month_start
from shoptally.functions.money import compare_ratio, money_sum, ratio
from shoptally.operators.ranking import add_descending_cumulative_sum, rank_values
from shoptally.plans.reports.sales import allocate_discount, get_finalised_lines
from shoptally.plans.tenancy.scope import TenantScope, open_scoped_shop
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop, ShopWithArchive

# Upper bounds on the cumulative revenue share for classes A and B.
CLASS_A_SHARE = 0.80
CLASS_B_SHARE = 0.95

_LABEL_COLUMNS = ("sku", "name")


def product_sales(
    lines: DataFrame, products: DataFrame, *periods: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Sum pre-discount revenue and units per known product, from `get_finalised_lines`."""
    totals = lines.groupBy(*within, "product_id", *periods).agg(
        money_sum("line_total").alias("revenue"), F.sum("quantity").alias("units")
    )
    return _with_product_labels(totals, products, within)


def _with_product_labels(
    metrics: DataFrame, products: DataFrame, within: Sequence[str]
) -> DataFrame:
    join_keys = [*within, "product_id"]
    return products.select(*join_keys, *_LABEL_COLUMNS).join(metrics, join_keys)


def abc_class(a_share: float = CLASS_A_SHARE, b_share: float = CLASS_B_SHARE) -> Column:
    """Return the ABC class for rows from `add_descending_cumulative_sum`.

    A row that crosses a threshold falls into the lower class.
    """
    return first_matching_result(
        (compare_ratio("cumulative", "total", a_share) <= 0, "A"),
        (compare_ratio("cumulative", "total", b_share) <= 0, "B"),
        otherwise="C",
    )


def abc_classes(
    lines: DataFrame,
    products: DataFrame,
    a_share: float = CLASS_A_SHARE,
    b_share: float = CLASS_B_SHARE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Classify sold products by cumulative revenue share, in descending order of revenue."""
    totals = materialize(product_sales(lines, products, within=within))
    return add_descending_cumulative_sum(
        totals, "revenue", "product_id", within
    ).select(
        *totals.columns,
        ratio("cumulative", "total").alias("cumulative_share"),
        abc_class(a_share, b_share).alias("abc_class"),
    )


def product_month_ranking(
    lines: DataFrame,
    products: DataFrame,
    calendar: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute each product's monthly revenue rank, share and growth.

    Growth is measured against the product's previous month with sales, regardless of gaps. With
    `calendar`, it is measured only against the immediately preceding calendar month.
    """
    window = Window.partitionBy(*within, "product_id").orderBy("month_start")
    prev_revenue = lag("revenue").over(window)
    if calendar:
        is_adjacent = lag("month_start").over(window) == add_months("month_start", -1)
        prev_revenue = when(is_adjacent, prev_revenue)
    month = month_start("order_date").alias("month_start")
    monthly = product_sales(lines, products, month, within=within)
    monthly = materialize(
        monthly.drop(*_LABEL_COLUMNS).withColumn("previous_revenue", prev_revenue)
    )
    ranked = rank_values(monthly, "revenue", [*within, "month_start"], descending=True)
    return _with_product_labels(ranked, products, within).select(
        *within,
        "month_start",
        "product_id",
        "sku",
        "name",
        "units",
        "revenue",
        col("dense_rank").cast("int").alias("revenue_rank"),
        ratio("revenue", "total").alias("revenue_share"),
        "previous_revenue",
        ratio(col("revenue") - col("previous_revenue"), "previous_revenue").alias(
            "mom_growth"
        ),
    )


def monthly_ranking_to_lines(ranking: DataFrame) -> DataFrame:
    """Convert a monthly ranking to pre-aggregated lines with the same totals in far fewer rows."""
    return ranking.withColumnsRenamed({"revenue": "line_total", "units": "quantity"})


def category_net_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue per category.

    Lines with unknown products are dropped, and their discount share is not reallocated.
    """
    return (
        allocate_discount(orders, items)
        .join(products.select("product_id", "category_id"), "product_id")
        .groupBy(month_start("order_date").alias("month_start"), "category_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            money_sum("line_total").alias("gross_revenue"),
            (F.sum("line_total") - F.sum("discount_share")).alias("net_revenue"),
        )
    )


def _read_lines(shop: Shop | TenantScope) -> DataFrame:
    return get_finalised_lines(shop["sales_order"], shop["order_item"])


def run_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each product's revenue and units over all finalised orders."""
    shop = ShopWithArchive(spark, data_dir)
    return product_sales(_read_lines(shop), shop["product"])


def run_abc_classes(
    spark: SparkSession,
    data_dir: str,
    a_share: float = CLASS_A_SHARE,
    b_share: float = CLASS_B_SHARE,
    tenant_id: int | None = None,
) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    shop = open_scoped_shop(spark, data_dir, tenant_id)
    return abc_classes(_read_lines(shop), shop["product"], a_share, b_share)


def run_product_month_ranking(
    spark: SparkSession,
    data_dir: str,
    calendar: bool = False,
    tenant_id: int | None = None,
) -> DataFrame:
    """Rank products by revenue within each month, with revenue share and growth."""
    shop = open_scoped_shop(spark, data_dir, tenant_id)
    return product_month_ranking(_read_lines(shop), shop["product"], calendar)


def run_category_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly gross and net revenue per product category."""
    shop = ShopWithArchive(spark, data_dir)
    return category_net_sales(shop["sales_order"], shop["order_item"], shop["product"])
