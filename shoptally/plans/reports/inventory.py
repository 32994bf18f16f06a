"""Inventory reports: stock levels, days of cover and stock valuation."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    last,
    lead,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from shoptally.functions.commerce import (
    first_matching_result,
    quantity_moved,
    signed_quantity,
)
from shoptally.functions.dates import timestamp_literal, month_start, utc_date
from shoptally.functions.money import compare_ratio, money_sum, ratio
from shoptally.model.vocabulary import MOVEMENT_TYPES, STOCK_OUT
from shoptally.operators.ordering import Ordering
from shoptally.operators.ranking import add_descending_cumulative_sum
from shoptally.plans.reports.products import abc_class
from shoptally.plans.reports.sales import get_finalised_lines
from shoptally.plans.tenancy.scope import open_scoped_shop
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import ShopWithArchive

# Demand is averaged over DEMAND_DAYS. Stock is flagged CRITICAL below CRITICAL_DAYS of cover,
# and otherwise REORDER below REORDER_DAYS.
DEMAND_DAYS = 30
CRITICAL_DAYS = 7
REORDER_DAYS = 21


def _stock_days(stock_col: str) -> Column:
    return col(stock_col).cast("bigint") * DEMAND_DAYS


def _days_of_cover(stock_col: str, demand_col: str) -> Column:
    return ratio(_stock_days(stock_col), demand_col).alias("days_of_cover")


def _inventory_health(stock_col: str, demand_col: str) -> Column:
    return first_matching_result(
        (col(demand_col) == 0, "NO_DEMAND"),
        (
            compare_ratio(_stock_days(stock_col), demand_col, CRITICAL_DAYS) < 0,
            "CRITICAL",
        ),
        (
            compare_ratio(_stock_days(stock_col), demand_col, REORDER_DAYS) < 0,
            "REORDER",
        ),
        otherwise="HEALTHY",
    ).alias("inventory_health")


def _with_demand(
    products: DataFrame, movements: DataFrame, as_of: datetime
) -> DataFrame:
    """Add `demand`: OUT units since DEMAND_DAYS before `as_of`. Returns don't reduce demand."""
    cutoff = timestamp_literal(as_of - timedelta(days=DEMAND_DAYS))
    demand = (
        movements.filter(
            (col("movement_type") == STOCK_OUT) & (col("occurred_at") >= cutoff)
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("demand"))
    )
    return products.join(demand, "product_id", "left").fillna({"demand": 0})


def low_stock_products(products: DataFrame) -> DataFrame:
    return products.filter(col("stock_quantity") <= col("reorder_level")).select(
        "product_id", "tenant_id", "sku", "name", "stock_quantity", "reorder_level"
    )


def stock_cover(
    products: DataFrame,
    movements: DataFrame,
    as_of: datetime,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each product's days of cover at recent demand, passing through `extra_cols`."""
    return _with_demand(products, movements, as_of).select(
        *extra_cols,
        "product_id",
        "sku",
        "name",
        "stock_quantity",
        (col("demand") / DEMAND_DAYS).alias("avg_daily_demand"),
        _days_of_cover("stock_quantity", "demand"),
        _inventory_health("stock_quantity", "demand"),
    )


def compute_replenishment_priorities(
    products: DataFrame, movements: DataFrame, lines: DataFrame, as_of: datetime
) -> DataFrame:
    """Return products with less than REORDER_DAYS of cover and their per-tenant ABC class."""
    revenues = materialize(
        lines.groupBy("product_id")
        .agg(money_sum("line_total").alias("revenue"))
        .join(products.select("product_id", "tenant_id"), "product_id")
    )
    classes = add_descending_cumulative_sum(
        revenues, "revenue", "product_id", ["tenant_id"]
    ).select("product_id", abc_class().alias("abc_class"))
    target_stock = expr(
        f"(demand * {REORDER_DAYS} + {DEMAND_DAYS - 1}) DIV {DEMAND_DAYS}"
    )
    return (
        _with_demand(products, movements, as_of)
        .withColumn("units_needed", target_stock - col("stock_quantity"))
        .filter((col("demand") > 0) & (col("units_needed") > 0))
        .join(classes, "product_id", "left")
        .select(
            "product_id",
            "tenant_id",
            "stock_quantity",
            "demand",
            _inventory_health("stock_quantity", "demand"),
            coalesce("abc_class", lit("C")).alias("abc_class"),
            "units_needed",
        )
    )


def stock_ledger_balance(movements: DataFrame) -> DataFrame:
    """Compute the product's running balance after each movement, starting from 0."""
    deltas = movements.select(
        "movement_id",
        "product_id",
        "occurred_at",
        signed_quantity().alias("signed_quantity"),
    )
    ordering = Ordering.of(deltas, ["product_id"], ["occurred_at", "movement_id"])
    return ordering.running_sums(deltas, {"balance_after": col("signed_quantity")})


def _compute_daily_balances(movements: DataFrame) -> DataFrame:
    """Compute outbound units (`out`) and `closing_balance` per product and movement date.

    Daily aggregation bounds each window partition by the number of days, regardless of how many
    movements a product has.
    """
    return (
        movements.filter(col("movement_type").isin(*MOVEMENT_TYPES))
        .groupBy("product_id", utc_date("occurred_at").alias("movement_date"))
        .agg(
            F.sum(signed_quantity()).alias("net"),
            F.sum(quantity_moved(STOCK_OUT)).alias("out"),
        )
        .withColumn("day", unix_date("movement_date"))
        .withColumn("closing_balance", F.sum("net").over(_cumulative_daily_window()))
    )


def _cumulative_daily_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("day")


def rolling_stock_cover(movements: DataFrame) -> DataFrame:
    """Compute closing balance, rolling demand and days of cover per product and movement date."""
    demand = F.sum("out").over(
        _cumulative_daily_window().rangeBetween(1 - DEMAND_DAYS, 0)
    )
    daily_balances = _compute_daily_balances(movements).select(
        "product_id", "movement_date", "closing_balance", demand.alias("demand_30d")
    )
    return daily_balances.select(
        "*",
        _days_of_cover("closing_balance", "demand_30d"),
        _inventory_health("closing_balance", "demand_30d"),
    )


def stockout_periods(movements: DataFrame) -> DataFrame:
    """Find stockout periods from daily closing balances. `restocked_on` is null if ongoing."""
    has_stock = col("closing_balance") > 0
    date = col("movement_date")
    # Gaps and islands: consecutive stockout days and the restock day that follows them have the
    # same number of preceding in-stock days.
    island_id = count_if(has_stock).over(
        _cumulative_daily_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _compute_daily_balances(movements)
        .withColumn("run", island_id)
        .groupBy("product_id", "run")
        .agg(
            F.min(date).alias("out_since"),
            F.max(when(has_stock, date)).alias("restocked_on"),
            F.min("closing_balance").alias("lowest_balance"),
        )
        .filter("lowest_balance <= 0")
        .withColumn("days_out", datediff("restocked_on", "out_since"))
        .drop("run")
    )


def month_end_stock_value(
    products: DataFrame,
    movements: DataFrame,
    price_changes: DataFrame,
    as_of: datetime,
    months: int,
) -> DataFrame:
    """Value positive month-end balances for `months` months, ending with the `as_of` month."""
    last_month = month_start(timestamp_literal(as_of))
    first_month = add_months(last_month, 1 - months)

    def to_report_month(timestamp_col: str) -> Column:
        # Clamp earlier rows to the first month, since they only determine its opening state.
        return greatest(month_start(timestamp_col), first_month).alias("month")

    monthly_movements = movements.groupBy(
        "product_id", to_report_month("occurred_at")
    ).agg(F.sum(signed_quantity()).alias("net"))
    monthly_prices = (
        price_changes.filter(col("price") > 0)
        .groupBy("product_id", to_report_month("changed_at"))
        .agg(max_by("price", struct("changed_at", "change_id")).alias("price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("month")
    valid_until = coalesce(
        add_months(lead("month").over(product_window), -1), last_month
    )
    validity_intervals = (
        monthly_movements.join(monthly_prices, ["product_id", "month"], "full")
        .filter(col("month") <= last_month)
        .select(
            "product_id",
            "month",
            valid_until.alias("until"),
            F.sum("net").over(product_window).alias("balance"),
            last("price", ignorenulls=True).over(product_window).alias("price"),
        )
    )
    return (
        validity_intervals.filter(col("balance") > 0)
        .join(products.select("product_id", "tenant_id"), "product_id")
        .withColumn(
            "month_start", explode(expr("sequence(month, until, INTERVAL 1 MONTH)"))
        )
        .groupBy("tenant_id", "month_start")
        .agg(
            count("*").alias("products"),
            F.sum("balance").alias("units"),
            money_sum(col("balance") * col("price")).alias("stock_value"),
            count_if(col("price").isNull()).alias("unpriced_products"),
        )
    )


def run_low_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products with stock at or below their reorder level."""
    return low_stock_products(ShopWithArchive(spark, data_dir)["product"])


def run_stock_cover(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: int | None = None,
) -> DataFrame:
    """Report each product's days of cover based on demand over the last 30 days."""
    shop = open_scoped_shop(spark, data_dir, tenant_id)
    return stock_cover(shop["product"], shop["stock_movement"], as_of)


def run_replenishment_priorities(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List each tenant's products to reorder, with the units needed and their ABC class."""
    shop = ShopWithArchive(spark, data_dir)
    lines = get_finalised_lines(shop["sales_order"], shop["order_item"])
    return compute_replenishment_priorities(
        shop["product"], shop["stock_movement"], lines, as_of
    )


def run_stock_ledger_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product's running balance after each stock movement."""
    return stock_ledger_balance(ShopWithArchive(spark, data_dir)["stock_movement"])


def run_rolling_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's days of cover over time, based on rolling 30-day demand."""
    return rolling_stock_cover(ShopWithArchive(spark, data_dir)["stock_movement"])


def run_stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a product was out of stock or oversold, with their durations."""
    return stockout_periods(ShopWithArchive(spark, data_dir)["stock_movement"])


def run_month_end_stock_value(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 24,
) -> DataFrame:
    """Report each tenant's month-end stock value at the list prices in effect at the time."""
    shop = ShopWithArchive(spark, data_dir)
    return month_end_stock_value(
        shop["product"], shop["stock_movement"], shop["price_change"], as_of, months
    )
