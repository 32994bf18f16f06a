"""Build and parse the outbox events for order creation and cancellation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, greatest, lit, struct, when

from shoptally.functions.commerce import is_cancelled
from shoptally.functions.dates import timestamp_literal
from shoptally.functions.json_text import (
    is_json_object,
    parse_json,
    string_or_null,
    to_json,
)
from shoptally.functions.text import stable_uuid
from shoptally.model.vocabulary import ORDER_AGGREGATE, ORDER_CANCELLED, ORDER_CREATED
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Append
from shoptally.sources.shop import Shop, conform_to_schema

PAYLOAD_SCHEMA = "orderId bigint, tenantId bigint, customerId bigint, reason string, correlationId string"


def get_order_events(outbox: DataFrame) -> DataFrame:
    """Return the distinct order events, with `order_id` parsed from `aggregate_id`."""
    order_id = col("aggregate_id").try_cast("bigint")
    return (
        outbox.filter(col("aggregate_type") == ORDER_AGGREGATE)
        .filter(order_id.cast("string") == col("aggregate_id"))
        .select("event_id", "event_type", "tenant_id", order_id.alias("order_id"))
        .distinct()
    )


def event_id_of(correlation_id: Column) -> Column:
    return stable_uuid("event", correlation_id)


def build_events(event_data: DataFrame) -> DataFrame:
    """Add the outbox columns to rows of order event data.

    Each row requires `event_type`, `occurred_at`, `order_id`, `tenant_id`, `customer_id`, `reason`
    and a unique `correlation_id`.
    """
    is_creation = col("event_type") == ORDER_CREATED
    payload = struct(
        col("order_id").alias("orderId"),
        col("tenant_id").alias("tenantId"),
        when(is_creation, col("customer_id")).alias("customerId"),
        when(~is_creation, col("reason")).alias("reason"),
        col("correlation_id").alias("correlationId"),
    )
    return event_data.withColumns(
        {
            "event_id": event_id_of(col("correlation_id")),
            "aggregate_type": lit(ORDER_AGGREGATE),
            "aggregate_id": col("order_id").cast("string"),
            "payload": to_json(payload),
            "retry_count": lit(0),
        }
    )


def _backfill_correlation_id(order_id_col: str) -> Column:
    return stable_uuid("backfill", col("event_type"), col(order_id_col))


def find_missing_order_events(
    orders: DataFrame, outbox: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the events that are expected for existing orders but missing from the outbox.

    Creation events use the order date as their timestamp. The cancellation time isn't stored, so
    cancellation events use the later of `as_of` and the order date.
    """
    expected_types = array(lit(ORDER_CREATED), when(is_cancelled(), ORDER_CANCELLED))
    expected = orders.withColumn("event_type", explode(expected_types)).dropna(
        subset="event_type"
    )
    emitted = get_order_events(outbox).select("order_id", "event_type").distinct()
    cancelled_at = when(col("event_type") == ORDER_CANCELLED, timestamp_literal(as_of))
    return build_events(
        expected.join(emitted, emitted.columns, "left_anti").withColumns(
            {
                "occurred_at": greatest("order_date", cancelled_at),
                "reason": col("notes"),
                "correlation_id": _backfill_correlation_id("order_id"),
            }
        )
    )


def parse_event_payloads(outbox: DataFrame) -> DataFrame:
    """Parse each distinct event's payload into typed columns; keep malformed ones in `unreadable`."""

    def get_string_field(field_name: str) -> Column:
        return string_or_null("payload", field_name, col(f"fields.{field_name}"))

    events = outbox.select("event_id", "event_type", "payload").distinct()
    valid_payload = when(col("is_object"), col("payload"))
    return (
        events.withColumn("is_object", is_json_object("payload"))
        .withColumn("fields", parse_json(valid_payload, PAYLOAD_SCHEMA))
        .select(
            "event_id",
            "event_type",
            "is_object",
            col("fields.orderId").alias("order_id"),
            col("fields.tenantId").alias("payload_tenant_id"),
            col("fields.customerId").alias("customer_id"),
            get_string_field("reason").alias("reason"),
            get_string_field("correlationId").alias("correlation_id"),
            when(~col("is_object"), col("payload")).alias("unreadable"),
        )
    )


def run_order_events_json(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill the outbox with missing creation and cancellation events for existing orders."""
    shop = Shop(spark, data_dir).branch(target)
    missing_events = find_missing_order_events(
        shop["sales_order"], shop["outbox_event"], as_of
    )
    shop.publish(
        {"outbox_event": Append(conform_to_schema(missing_events, "outbox_event"))}
    )
    return shop.last_written("outbox_event").select(
        "aggregate_id",
        "event_type",
        "tenant_id",
        "aggregate_type",
        "retry_count",
        "event_id",
        _backfill_correlation_id("aggregate_id").alias("correlation_id"),
        "payload",
    )


def run_unpack_outbox_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the outbox's JSON payloads into typed columns, and quarantine the malformed ones."""
    shop = Shop(spark, data_dir).branch(target)
    events = parse_event_payloads(shop["outbox_event"])
    columns_by_table = {
        "unpacked_event": events.drop("unreadable").columns,
        "payload_quarantine": ["event_id", "event_type", "unreadable"],
    }
    destination = when(col("is_object"), "unpacked_event").otherwise(
        "payload_quarantine"
    )
    return shop.publish_routed(events, destination, columns_by_table).drop("unreadable")
