"""Point-in-time restore of orders, rolling back changes using only the audit trail's JSON images."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from shoptally.functions.dates import timestamp_literal
from shoptally.functions.json_text import is_json_object, parse_json
from shoptally.model.tables import TABLES
from shoptally.model.vocabulary import AUDITED_ORDER_ENTITY
from shoptally.operators.ordering import Ordering
from shoptally.plans.history.audit import AUDIT, AUDITED_FIELDS, audit_record_error
from shoptally.plans.history.orders import WRITE_ORDER
from shoptally.sources.changes import Replace
from shoptally.sources.shop import Shop

RESTORED_ORDERS = "restored_order"
AUDIT_ERRORS = "audit_fault"

# Records produced by commands have no `change_id`, so `audit_id` is the tiebreaker.
_RECORD_ORDER = [*WRITE_ORDER, "audit_id"]
_IMAGE_SCHEMA = ", ".join(
    f"{field} {TABLES['sales_order'].schema[field].dataType.simpleString()}"
    for field in AUDITED_FIELDS
)


def _get_order_audit_records(audit_trail: DataFrame) -> DataFrame:
    records = audit_trail.filter(col("entity_name") == AUDITED_ORDER_ENTITY)
    return records.withColumn("order_id", col("entity_id").try_cast("bigint"))


def get_orders_as_of(
    orders: DataFrame, audit_trail: DataFrame, restore_time: datetime
) -> DataFrame:
    """Return the orders as of `restore_time`, including writes at exactly that timestamp.

    An order changed since then is restored from the before image of its first later audit record,
    so older records aren't read. If that image is malformed, the order is returned with null fields.
    """
    first_image = min_by("before_json", struct(*_RECORD_ORDER))
    rollbacks = (
        _get_order_audit_records(audit_trail)
        .filter(
            (col("changed_at") > timestamp_literal(restore_time))
            & isnotnull("order_id")
        )
        .groupBy("order_id")
        .agg(count("*").alias("writes"), first_image.alias("image"))
    )
    truncated_order_date = timestamp_seconds(unix_seconds("order_date"))
    current_orders = orders.withColumn("order_date", truncated_order_date).select(
        "order_id", struct(*AUDITED_FIELDS).alias("now")
    )
    parsed_image = parse_json(
        when(is_json_object("image"), col("image")), _IMAGE_SCHEMA
    )
    return (
        current_orders.join(rollbacks, "order_id", "full")
        .filter("writes IS NULL OR image IS NOT NULL")
        .withColumn(
            "earlier", when(isnull("writes"), col("now")).otherwise(parsed_image)
        )
        .select(
            "order_id",
            "earlier.*",
            zeroifnull("writes").alias("writes_undone"),
            isnotnull("now").alias("exists_now"),
        )
    )


def find_audit_errors(audit_trail: DataFrame) -> DataFrame:
    """Return the order audit records that are unsafe to restore from, with the first error in `fault`.

    The error is an `audit_record_error`, BAD_ID if the entity id isn't a valid order id, or
    BROKEN_CHAIN if the before image doesn't match the after image of the order's previous record.
    Images are hashed first, so the JSON itself isn't shuffled.
    """
    id_error = when(isnull("order_id"), "BAD_ID")
    records = _get_order_audit_records(audit_trail).select(
        "entity_id",
        *_RECORD_ORDER,
        coalesce(audit_record_error(), id_error).alias("fault"),
        xxhash64("before_json").alias("before"),
        xxhash64("after_json").alias("after"),
    )
    order_window = Ordering.of(records, ["entity_id"], _RECORD_ORDER)
    chain_error = when(col("before") != col("previous"), "BROKEN_CHAIN")
    return (
        order_window.previous(records, "previous", col("after"))
        .select(
            "audit_id",
            "entity_id",
            "changed_at",
            coalesce("fault", chain_error).alias("fault"),
        )
        .filter("fault IS NOT NULL")
    )


def restore_orders(
    orders: DataFrame, audit_trail: DataFrame, restore_time: datetime, target: Shop
) -> DataFrame:
    """Publish `get_orders_as_of` and `find_audit_errors` as separate tables; return the orders."""
    target.publish(
        {
            RESTORED_ORDERS: Replace(
                get_orders_as_of(orders, audit_trail, restore_time)
            ),
            AUDIT_ERRORS: lambda: Replace(find_audit_errors(audit_trail)),
        }
    )
    return target[RESTORED_ORDERS]


def run_restore_orders_from_audit(
    spark: SparkSession,
    data_dir: str,
    restore_time: datetime,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the orders as of `restore_time` from the current orders and their audit trail."""
    shop = Shop(spark, data_dir).branch(target)
    return restore_orders(shop["sales_order"], shop[AUDIT], restore_time, shop)
