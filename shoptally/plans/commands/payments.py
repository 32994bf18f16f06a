"""Process payment commands.

A rejected payment leaves the balance unchanged, so a later, smaller one may still be accepted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from shoptally.errors import ErrorCode
from shoptally.functions.commerce import first_matching_result, is_cancelled
from shoptally.functions.money import to_money
from shoptally.model.vocabulary import PAYMENT_METHODS
from shoptally.operators.groups import lookup_join
from shoptally.operators.narrowing import IdFilter
from shoptally.operators.ordering import Ordering
from shoptally.plans.commands.calls import (
    ARRIVAL_ORDER,
    REQUEST_ALIASES,
    select_admitted_commands,
    arrival_order,
    pack_stored_orders,
    with_accepted_flag,
)
from shoptally.plans.reports.finance import aggregate_payments
from shoptally.plans.reports.sales import aggregate_order_lines
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop

SETTLED = "SETTLED"


def decide_payments(
    commands: DataFrame, payable_orders: DataFrame, same_tenant_only: bool = False
) -> DataFrame:
    """Add `outcome`, `accepted`, and the order's `due` and `paid_after` to deduplicated commands.

    `payable_orders` comes from `get_payable_orders`. With `same_tenant_only`, a command matches
    only its own tenant's orders.
    """
    join_keys = ["order_id"]
    if same_tenant_only:
        payable_orders = payable_orders.select("*", "stored.tenant_id")
        join_keys = ["order_id", "tenant_id"]
    enriched = materialize(lookup_join(commands, payable_orders, join_keys))
    eligible = enriched.filter("due IS NOT NULL AND amount > 0").filter(
        col("method").isin(*PAYMENT_METHODS)
    )
    claims = eligible.selectExpr(
        *REQUEST_ALIASES,
        "order_id AS scope",
        "0 AS resource",
        "amount",
        "due - paid AS capacity"
    )
    ordering = Ordering.of(enriched, ["order_id"], ARRIVAL_ORDER)
    running_totals = ordering.running_sums(
        ordering.rereadable(
            with_accepted_flag(enriched, select_admitted_commands(eligible, claims))
        ),
        {"booked": when(col("accepted"), col("amount")).otherwise(0)},
    )
    outcome = first_matching_result(
        ("due IS NULL", ErrorCode.ORDER_NOT_PAYABLE),
        ("accepted AND paid_after = due", SETTLED),
        ("accepted", "PARTIAL"),
        ("amount <= 0 OR paid_after + amount > due", ErrorCode.BAD_PAYMENT_AMOUNT),
        otherwise="INVALID",
    )
    paid_after = to_money(col("paid") + col("booked"))
    return materialize(
        running_totals.withColumn("paid_after", paid_after).withColumn(
            "outcome", outcome
        )
    )


def reject_payments_after_cancellation(
    payments: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Reject payments that arrive after their order was cancelled. Earlier ones are unchanged."""
    cancelled = cancellations.filter("accepted").select(
        "order_id", arrival_order().alias("cancelled")
    )
    is_late = (col("cancelled") < arrival_order()).eqNullSafe(True)
    overrides = {
        "outcome": when(is_late, str(ErrorCode.ORDER_NOT_PAYABLE)).otherwise(
            col("outcome")
        ),
        "accepted": col("accepted") & ~is_late,
        "due": when(~is_late, col("due")),
        "paid_after": when(~is_late, col("paid_after")),
    }
    return (
        payments.join(cancelled, "order_id", "left")
        .withColumns(overrides)
        .drop("cancelled")
    )


def get_payable_orders(shop: Shop, order_filter: IdFilter) -> DataFrame:
    """Return `due` and `paid` amounts for the filtered orders that have lines and aren't cancelled."""
    return (
        pack_stored_orders(order_filter(shop["sales_order"]).filter(~is_cancelled()))
        .join(aggregate_order_lines(order_filter(shop["order_item"])), "order_id")
        .join(aggregate_payments(order_filter(shop["payment"])), "order_id", "left")
        .select(
            "order_id",
            "stored",
            to_money(col("gross_amount") - col("stored.discount_amount")).alias("due"),
            zeroifnull("paid").alias("paid"),
        )
    )
