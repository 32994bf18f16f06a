"""Finance reports: order balances, receivables aging and cash-to-revenue reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from shoptally.functions.commerce import (
    first_matching_result,
    is_cancelled,
    is_finalised,
)
from shoptally.functions.dates import days_between, timestamp_literal, month_start
from shoptally.functions.money import to_money, money_sum
from shoptally.model.vocabulary import PAYMENT_METHODS
from shoptally.operators.groups import union_all
from shoptally.plans.reports.sales import aggregate_order_lines, order_totals
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.shop import Shop, ShopWithArchive


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return the amount `paid` and the number of `payments` for each order with payments."""
    return payments.groupBy("order_id").agg(
        money_sum("amount").alias("paid"), count("*").alias("payments")
    )


def compute_order_balances(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add `due`, `paid` and `outstanding` to each order. `due` is null if it has no lines."""
    return (
        orders.join(aggregate_order_lines(items), "order_id", "left")
        .join(aggregate_payments(payments), "order_id", "left")
        .select(
            *orders.columns,
            to_money(col("gross_amount") - col("discount_amount")).alias("due"),
            zeroifnull("paid").alias("paid"),
            zeroifnull("payments").alias("payments"),
        )
        .withColumn("outstanding", to_money(col("due") - col("paid")))
    )


def order_balance(balances: DataFrame) -> DataFrame:
    return balances.filter(~is_cancelled()).select(
        "order_id", "tenant_id", "status", "due", "paid", "payments", "outstanding"
    )


def payment_exceptions(balances: DataFrame) -> DataFrame:
    """Return orders with payment discrepancies, each with the first matching `finding`.

    Cancellation doesn't trigger a refund, and nothing prevents a discount from exceeding the
    order value.
    """
    finding = first_matching_result(
        ("due < 0", "NEGATIVE_DUE"),
        ("paid > due", "OVERPAID"),
        (is_finalised() & (col("payments") == 0), "UNPAID"),
        (is_finalised() & (col("outstanding") > 0), "UNDERPAID"),
    )
    refund_owed = when(col("paid") > 0, "REFUND_OWED")
    return (
        balances.withColumn(
            "finding", when(is_cancelled(), refund_owed).otherwise(finding)
        )
        .dropna(subset="finding")
        .select("order_id", "tenant_id", "status", "due", "paid", "finding")
    )


def receivables_aging(balances: DataFrame, as_of: datetime) -> DataFrame:
    """Sum outstanding amounts by tenant and order age band. Overpayments are not netted off."""
    age = days_between("order_date", timestamp_literal(as_of))
    age_band = first_matching_result(
        (age <= 30, "0-30"), (age <= 60, "31-60"), (age <= 90, "61-90"), otherwise="91+"
    )
    return (
        balances.filter(~is_cancelled() & (col("outstanding") > 0))
        .groupBy("tenant_id", age_band.alias("age_band"))
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            money_sum("outstanding").alias("open_amount"),
            F.min("order_date").alias("oldest_order_at"),
        )
    )


def monthly_cash_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compare net revenue by order month with cash received by payment month."""
    revenue = order_totals(orders, items).select(
        "tenant_id", month_start("order_date").alias("month_start"), "net_amount"
    )
    cash_received = payments.join(orders, "order_id").select(
        "tenant_id",
        month_start("paid_at").alias("month_start"),
        "amount",
        "method",
        "status",
    )

    def sum_cash_if(condition):
        return money_sum(when(condition, col("amount")))

    method = col("method")
    return (
        union_all([revenue, cash_received])
        .groupBy("tenant_id", "month_start")
        .agg(
            money_sum("net_amount").alias("net_revenue"),
            money_sum("amount").alias("cash"),
            *(
                sum_cash_if(method == name).alias(name.lower())
                for name in PAYMENT_METHODS
            ),
            sum_cash_if(~method.isin(*PAYMENT_METHODS)).alias("other_methods"),
            sum_cash_if(is_cancelled()).alias("cash_on_cancelled"),
        )
        .withColumn("difference", to_money(col("net_revenue") - col("cash")))
    )


def read_order_balances(shop: Shop) -> DataFrame:
    return compute_order_balances(
        shop["sales_order"], shop["order_item"], shop["payment"]
    )


def run_order_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the due, paid and outstanding amounts for each non-cancelled order."""
    return order_balance(read_order_balances(ShopWithArchive(spark, data_dir)))


def run_payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that are overpaid, finalised without full payment, or owed a refund."""
    return payment_exceptions(read_order_balances(ShopWithArchive(spark, data_dir)))


def run_receivables_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sum each tenant's outstanding amounts by order age band."""
    return receivables_aging(
        read_order_balances(ShopWithArchive(spark, data_dir)), as_of
    )


def run_monthly_cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tenant's monthly net revenue with cash received, by payment method."""
    shop = ShopWithArchive(spark, data_dir)
    return monthly_cash_reconciliation(
        shop["sales_order"], shop["order_item"], shop["payment"]
    )
