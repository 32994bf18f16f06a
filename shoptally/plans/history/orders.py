"""Apply the order change data capture (CDC) feed.

Each change holds either the order's full after image or a delete marker. An order's changes apply
in `(changed_at, change_id)` order, regardless of out-of-order or duplicate delivery.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    isnotnull,
    struct,
    when,
)

from shoptally.functions.commerce import write_action
from shoptally.model.tables import ORDER_FIELDS
from shoptally.operators.groups import (
    last_per_key,
    lookup_join,
    filter_by_keys,
    replace_by_key,
    union_all,
)
from shoptally.operators.ordering import Ordering
from shoptally.sources.changes import Replace
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop

WRITE_ORDER = ["changed_at", "change_id"]


def order_image() -> Column:
    return struct(*ORDER_FIELDS)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    writes = changes.select("order_id", *WRITE_ORDER, "is_deleted", *ORDER_FIELDS)
    return last_per_key(writes, ["order_id"], WRITE_ORDER)


def merge_changes(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge `get_latest_changes` output into `orders`, setting `last_change_id` on upserted rows."""
    upserts = latest_changes.filter(~col("is_deleted")).select(
        "order_id", *ORDER_FIELDS, col("change_id").alias("last_change_id")
    )
    return replace_by_key(orders, latest_changes, upserts, ["order_id"])


def count_merge_actions(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Count the orders that `merge_changes` inserts, updates and deletes."""
    matched_orders = lookup_join(orders, latest_changes, ["order_id"], "left_semi")
    existing_keys = matched_orders.selectExpr("order_id", "true AS stored")
    existed = isnotnull("stored")
    is_deleted = col("is_deleted")
    return latest_changes.join(existing_keys, "order_id", "left").agg(
        count_if(~existed & ~is_deleted).alias("inserted"),
        count_if(existed & ~is_deleted).alias("updated"),
        count_if(existed & is_deleted).alias("deleted"),
    )


def order_writes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct write with `before` and `after` images, null where no row exists.

    Deleting a nonexistent order is a no-op and produces no row.
    """
    writes = changes.distinct().select(
        "order_id",
        *WRITE_ORDER,
        coalesce("actor", "login_name").alias("changed_by"),
        when(~col("is_deleted"), order_image()).alias("after"),
    )
    # The snapshot row has a null timestamp, so it sorts first. Wrapping `after` in a struct
    # distinguishes a preceding delete from no preceding row.
    snapshot = orders.select("order_id", order_image().alias("after"))
    with_previous = Ordering.of(changes, ["order_id"], WRITE_ORDER).previous(
        union_all([writes, filter_by_keys(snapshot, changes, ["order_id"])]),
        "previous",
        struct("after"),
    )
    return with_previous.select(
        *writes.columns, col("previous.after").alias("before")
    ).filter("change_id IS NOT NULL AND (before IS NOT NULL OR after IS NOT NULL)")


def snapshot_diff(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the net inserts, updates and deletes between two snapshots of the order table."""
    joined = old_snapshot.select("order_id", order_image().alias("old")).join(
        new_snapshot.select("order_id", order_image().alias("new")), "order_id", "full"
    )
    existed = isnotnull("old")
    exists = isnotnull("new")
    changed_columns = (
        when(~expr(f"old.{field} <=> new.{field}"), field) for field in ORDER_FIELDS
    )
    return joined.filter("NOT (old <=> new)").select(
        "order_id",
        write_action(existed, exists).alias("action_type"),
        coalesce("new.tenant_id", "old.tenant_id").alias("tenant_id"),
        when(existed & exists, concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        col("old.status").alias("old_status"),
        col("new.status").alias("new_status"),
    )


def run_merge_order_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the order table, and publish it with a `merge_report`."""
    shop = Shop(spark, data_dir).branch(target)
    orders = shop["sales_order"]
    latest_changes = materialize(get_latest_changes(shop["order_change"]))
    shop.publish(
        {
            "sales_order": Replace(merge_changes(orders, latest_changes)),
            "merge_report": Replace(count_merge_actions(orders, latest_changes)),
        }
    )
    return shop["sales_order"]


def run_audit_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders with a net change from the change feed, and the columns that changed."""
    shop = Shop(spark, data_dir)
    latest_changes = materialize(get_latest_changes(shop["order_change"]))
    matched_orders = lookup_join(
        shop["sales_order"], latest_changes, ["order_id"], "left_semi"
    )
    return snapshot_diff(matched_orders, latest_changes.filter(~col("is_deleted")))
