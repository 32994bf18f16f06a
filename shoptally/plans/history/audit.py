"""Append-only logs of order changes: the audit trail and the status history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from shoptally.errors import InputError
from shoptally.functions.commerce import first_matching_result, write_action
from shoptally.functions.dates import timestamp_literal
from shoptally.functions.json_text import to_json
from shoptally.model.constraints import AUDIT_ENTITY_LIMIT, AUDIT_IMAGE_CHECKS
from shoptally.model.vocabulary import AUDITED_ORDER_ENTITY
from shoptally.operators.ordering import Ordering
from shoptally.plans.history.orders import WRITE_ORDER, order_image, order_writes
from shoptally.settings import actor
from shoptally.sources.changes import Append, StoredTable
from shoptally.sources.shop import Shop, conform_to_schema

AUDIT = "audit_event"
STATUS_HISTORY = "order_status_history"

# The fields that follow `order_id` in a before or after image.
AUDITED_FIELDS = ("customer_id", "status", "discount_amount", "order_date")


def audit_record_error() -> Column:
    """Return an audit record's validation error code, or null if the record is valid."""
    return first_matching_result(
        (AUDIT_ENTITY_LIMIT.is_exceeded(), "TOO_LONG"),
        *((check.is_broken(), "BAD_JSON") for check in AUDIT_IMAGE_CHECKS),
    )


class AppendToAuditTrail(Append):
    """Append records to the audit trail, raising on the first with an `audit_record_error`.

    Quarantining an invalid record would leave its write unaudited, so the whole edition fails.
    """

    def write(self, table: StoredTable | None, folder: str) -> StoredTable:
        audit_table = super().write(table, folder)
        appended = audit_table.read_last_change(self.rows.sparkSession).withColumn(
            "fault", audit_record_error()
        )
        if (
            invalid := appended.filter("fault IS NOT NULL")
            .select("entity_id", "fault")
            .first()
        ):
            raise InputError(
                f"the audit record of {invalid.entity_id} is refused: {invalid.fault}"
            )
        return audit_table


def build_audit_records(writes: DataFrame) -> DataFrame:
    """Add the audit trail columns to `writes`, which must have `order_id`, `before` and `after`."""

    def serialize_image(image_col: str) -> Column:
        fields = struct(
            "order_id", *(f"{image_col}.{field}" for field in AUDITED_FIELDS)
        )
        return when(isnotnull(image_col), to_json(fields))

    return writes.withColumns(
        {
            "tenant_id": coalesce("after.tenant_id", "before.tenant_id"),
            "entity_name": lit(AUDITED_ORDER_ENTITY),
            "entity_id": col("order_id").cast("string"),
            "action_type": write_action(isnotnull("before"), isnotnull("after")),
            "before_json": serialize_image("before"),
            "after_json": serialize_image("after"),
        }
    )


def filter_status_transitions(writes: DataFrame) -> DataFrame:
    """Return the `order_writes` rows that insert an order or change its status."""
    return writes.filter(
        "after IS NOT NULL AND NOT (before.status <=> after.status)"
    ).select(
        "change_id",
        "order_id",
        col("before.status").alias("from_status"),
        col("after.status").alias("to_status"),
        "changed_at",
        "changed_by",
    )


def build_audit_append(
    shop: Shop,
    writes: DataFrame,
    key_cols: Sequence[str] = ("change_id",),
    order_by: Sequence[str] = (),
) -> Append:
    """Build the audit trail append for `writes`. Passes `key_cols` and `order_by` to `Ids.assign`."""
    return AppendToAuditTrail(
        conform_to_schema(
            build_audit_records(shop.ids.assign(writes, AUDIT, key_cols, order_by)),
            AUDIT,
        )
    )


def build_insert_audit_append(
    shop: Shop, orders: DataFrame, inserted_at: datetime
) -> Append:
    """Build the audit trail append for newly inserted `orders`, attributed to the job's actor."""
    writes = orders.select(
        "order_id",
        when(lit(False), order_image()).alias("before"),
        order_image().alias("after"),
        timestamp_literal(inserted_at).alias("changed_at"),
        lit(actor(shop.spark)).alias("changed_by"),
    )
    return build_audit_append(shop, writes, ["order_id"])


def run_audit_order_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Record every order write in the audit trail, with its actor and before/after JSON images."""
    source = Shop(spark, data_dir)
    shop = source.branch(target)
    writes = order_writes(source["sales_order"], source["order_change"])
    shop.publish(
        {AUDIT: build_audit_append(shop, shop.unseen(writes, ["change_id"], AUDIT))}
    )
    audit_trail = shop[AUDIT].filter(isnotnull("change_id"))
    return audit_trail.select(
        "change_id",
        *audit_trail.drop("audit_id", "change_id", "correlation_id").columns,
    )


def run_order_status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Record every status transition, and return each with the previous transition's timestamp."""
    source = Shop(spark, data_dir)
    shop = source.branch(target)
    writes = order_writes(source["sales_order"], source["order_change"])
    transitions = shop.unseen(
        filter_status_transitions(writes), ["change_id"], STATUS_HISTORY
    )
    entries = shop.ids.assign(transitions, STATUS_HISTORY, ["change_id"])
    shop.publish({STATUS_HISTORY: Append(conform_to_schema(entries, STATUS_HISTORY))})
    history = (
        shop[STATUS_HISTORY].filter(isnotnull("change_id")).select(transitions.columns)
    )
    order_window = Ordering.of(history, ["order_id"], WRITE_ORDER)
    return order_window.previous(history, "previous_changed_at", col("changed_at"))
