"""Helpers shared by all command types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from shoptally.functions.text import stable_uuid
from shoptally.operators.admission import find_rejected_requests

ARRIVAL_ORDER = ["requested_at", "command_id"]
REQUEST_ALIASES = ["requested_at AS arrived_at", "command_id AS request_id"]


def arrival_order() -> Column:
    """Return a struct that sorts commands by arrival order."""
    return struct(*ARRIVAL_ORDER)


def correlation_id() -> Column:
    """Return the id shared by a command's history row, audit record and event."""
    return stable_uuid("call", col("command_id"))


def pack_stored_orders(orders: DataFrame) -> DataFrame:
    """Return each `order_id` with the remaining columns packed into the `stored` struct."""
    return orders.select(
        "order_id", struct(orders.drop("order_id").columns).alias("stored")
    )


def select_admitted_commands(
    eligible: DataFrame, claims: DataFrame, **options
) -> DataFrame:
    """Return the ids of eligible commands whose claims all fit the capacity left on arrival."""
    rejected = find_rejected_requests(claims, **options).toDF("command_id")
    return eligible.select("command_id").join(rejected, "command_id", "left_anti")


def with_accepted_flag(commands: DataFrame, accepted: DataFrame) -> DataFrame:
    """Left join `accepted`, adding its columns and a flag for whether each command matched."""
    flagged = accepted.selectExpr("*", "true AS accepted")
    return commands.join(flagged, "command_id", "left").fillna({"accepted": False})
