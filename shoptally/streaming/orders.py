"""Order CDC streams: an up-to-date replica of the order table, and its audit trail."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from shoptally.functions.json_text import parse_json
from shoptally.model.tables import ORDER_FIELDS
from shoptally.operators.groups import filter_by_keys, replace_by_key
from shoptally.plans.history.audit import AUDIT, build_audit_append
from shoptally.plans.history.orders import WRITE_ORDER, get_latest_changes, order_writes
from shoptally.sources.changes import Append, Upsert
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop
from shoptally.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    QueueSpec,
    StreamJob,
)

APPLIED_CHANGES = "applied_order_change"

_ORDER_KEY = ["order_id"]


def _build_order_upsert(last: DataFrame, *extra_columns: str) -> Upsert:
    upserts = last.filter(~col("is_deleted")).select(
        "order_id", *ORDER_FIELDS, *extra_columns
    )
    return Upsert(upserts, ["order_id"], deleted=last.filter("is_deleted"))


def upsert_orders(shop: Shop, last: DataFrame) -> None:
    shop.publish({"sales_order": _build_order_upsert(materialize(last), "changed_at")})


def audit_writes(exported: DataFrame, shop: Shop, changes: DataFrame) -> None:
    """Audit a batch of changes against the shop's orders, and update them for the next batch.

    Applied changes are tracked separately from the audit trail: deleting a missing order leaves no
    audit record, yet a duplicate of that delete must not remove the order once it exists. A change
    that arrives after a newer one for the same order overwrites nothing. Its before image is
    derived by replaying the order's changes from its `exported` row.
    """
    new_changes = materialize(
        shop.unseen(
            changes.distinct(), ["change_id"], APPLIED_CHANGES, dated_by="changed_at"
        )
    )
    orders, replayed, latest_changes = (
        shop["sales_order"],
        new_changes,
        get_latest_changes(new_changes),
    )
    if APPLIED_CHANGES in shop:
        late_order_ids = materialize(
            _find_orders_with_late_changes(shop[APPLIED_CHANGES], new_changes)
        )
        if not late_order_ids.isEmpty():
            orders = replace_by_key(
                orders,
                late_order_ids,
                filter_by_keys(exported, late_order_ids, _ORDER_KEY),
                _ORDER_KEY,
            )
            replayed = new_changes.unionByName(
                filter_by_keys(shop[APPLIED_CHANGES], late_order_ids, _ORDER_KEY)
            )
            latest_changes = filter_by_keys(
                get_latest_changes(replayed), new_changes, ["change_id"]
            )

    def build_audit_records() -> Append:
        return build_audit_append(
            shop,
            filter_by_keys(order_writes(orders, replayed), new_changes, ["change_id"]),
        )

    shop.publish(
        {
            AUDIT: build_audit_records,
            APPLIED_CHANGES: Append(new_changes),
            "sales_order": _build_order_upsert(latest_changes),
        }
    )


def _find_orders_with_late_changes(
    applied_changes: DataFrame, new_changes: DataFrame
) -> DataFrame:
    """Return the IDs of orders with a new change that is older than one already applied."""
    sort_key = struct(*WRITE_ORDER)
    recent = applied_changes.filter(
        col("changed_at") >= new_changes.agg(F.min("changed_at")).scalar()
    )
    latest_applied = recent.groupBy(_ORDER_KEY).agg(F.max(sort_key).alias("newest"))
    earliest_new = new_changes.groupBy(_ORDER_KEY).agg(F.min(sort_key).alias("oldest"))
    return (
        earliest_new.join(latest_applied, _ORDER_KEY)
        .filter("oldest < newest")
        .select(_ORDER_KEY)
    )


def run_stream_order_upserts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the order table from changes that may be late, duplicated or out of order.

    The streaming state holds each order's latest change, including deletes, so an older change
    that arrives afterwards has no effect.
    """
    job = StreamJob(spark, data_dir, target, pace)
    latest_changes = get_latest_changes(job.feed("order_change"))
    return job.start("order_upserts", latest_changes, upsert_orders, "update").finish()[
        "sales_order"
    ]


def run_stream_order_audit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Write the audit trail continuously, deriving each change's before image across batches."""
    job = StreamJob(spark, data_dir, target, pace)
    queue = QueueSpec(*WRITE_ORDER, decided_in=[APPLIED_CHANGES])
    handler = partial(audit_writes, job.source["sales_order"])
    job.start_in_order("order_audit", job.feed("order_change"), queue, handler)
    audit_trail = job.finish()[AUDIT]
    before, after = (
        parse_json(image_column, "status string, discount_amount decimal(19,4)")
        for image_column in ("before_json", "after_json")
    )
    return audit_trail.filter(isnotnull("change_id")).select(
        "change_id",
        col("entity_id").cast("bigint").alias("order_id"),
        "tenant_id",
        "action_type",
        "changed_by",
        before["status"].alias("before_status"),
        after["status"].alias("after_status"),
        before["discount_amount"].alias("before_discount"),
        after["discount_amount"].alias("after_discount"),
    )
