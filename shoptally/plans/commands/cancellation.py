"""Process cancel commands. Only the first to arrive while an order is cancellable is accepted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, min_by, when, zeroifnull

from shoptally.errors import ErrorCode
from shoptally.functions.commerce import first_matching_result
from shoptally.model.vocabulary import (
    CANCEL_ORDER,
    CANCELLED,
    PAID,
    UNCANCELLABLE_STATUSES,
)
from shoptally.operators.groups import lookup_join
from shoptally.plans.commands.calls import (
    ARRIVAL_ORDER,
    arrival_order,
    pack_stored_orders,
    with_accepted_flag,
)
from shoptally.plans.commands.payments import SETTLED
from shoptally.sources.scratch import materialize

_TENANT_ORDER_KEY = ["order_id", "tenant_id"]


def decide_cancellations(
    commands: DataFrame, orders: DataFrame, payments: DataFrame | None = None
) -> DataFrame:
    """Add `outcome`, `accepted` and the cancelled order's `from_status` to deduplicated commands.

    `payments` are payment decisions from the same period. Settling an order makes it PAID, so
    even a shipped order can be cancelled from then on.
    """
    tenant_orders = pack_stored_orders(orders).select("*", "stored.tenant_id")
    status = col("stored.status")
    if payments is not None:
        settling_payments = payments.filter(col("outcome") == SETTLED)
        settlements = settling_payments.select(
            "order_id", arrival_order().alias("settled")
        )
        tenant_orders = tenant_orders.join(settlements, "order_id", "left")
        status = when(col("settled") < arrival_order(), PAID).otherwise(status)
    enriched = materialize(
        lookup_join(commands, tenant_orders, _TENANT_ORDER_KEY)
        .withColumn("status", status)
        .drop("settled")
    )
    accepted_ids = (
        enriched.filter(~col("status").isin(*UNCANCELLABLE_STATUSES))
        .groupBy("order_id")
        .agg(min_by("command_id", arrival_order()).alias("command_id"))
        .select("command_id")
    )
    outcome = first_matching_result(
        ("accepted", CANCELLED),
        ("stored IS NULL", ErrorCode.ORDER_NOT_FOUND),
        otherwise=ErrorCode.ORDER_NOT_CANCELLABLE,
    )
    from_status = when(col("accepted"), col("status"))
    return materialize(
        with_accepted_flag(enriched, accepted_ids)
        .withColumns({"outcome": outcome, "from_status": from_status})
        .drop("status")
    )


def returned_lines(cancellations: DataFrame, items: DataFrame) -> DataFrame:
    """Return the current lines of each cancelled order, joined to its accepted cancel command."""
    cancelled = cancellations.filter("accepted").select(
        "order_id", *ARRIVAL_ORDER, "reason"
    )
    lines = items.select("order_item_id", "order_id", "product_id", "quantity")
    return lines.join(cancelled, "order_id")


def with_units_returned(
    cancellations: DataFrame, returned_items: DataFrame
) -> DataFrame:
    units = returned_items.groupBy("command_id").agg(
        F.sum("quantity").alias("units_returned")
    )
    return cancellations.join(units, "command_id", "left").withColumn(
        "units_returned", when(col("accepted"), zeroifnull("units_returned"))
    )


def find_orders_to_cancel(commands: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ids of orders that would be cancelled, ignoring other command types."""
    requested_keys = (
        commands.filter(col("operation") == CANCEL_ORDER)
        .select(_TENANT_ORDER_KEY)
        .distinct()
    )
    cancellable = orders.filter(~col("status").isin(*UNCANCELLABLE_STATUSES))
    return cancellable.join(requested_keys, _TENANT_ORDER_KEY, "left_semi").select(
        "order_id"
    )


def cancellation_restock(
    cancelled: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute returned units and resulting stock for each known product in `cancelled` orders."""
    stock = products.selectExpr("product_id", "bigint(stock_quantity) AS stock_before")
    return (
        lookup_join(items, cancelled, ["order_id"], "left_semi")
        .groupBy("product_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units_returned"),
        )
        .join(stock, "product_id")
        .withColumn("stock_after", col("stock_before") + col("units_returned"))
    )
