"""Process the outbox: claim events, record delivery results, and monitor the backlog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
)

from shoptally.model.vocabulary import MAX_CLAIMS
from shoptally.operators.ordering import Ordering
from shoptally.sources.changes import Append, Replace, Upsert
from shoptally.sources.shop import Shop, conform_to_schema

BATCHES = "outbox_batch"
DEAD_LETTERS = "outbox_dead_letter"
EVENT_KEY = ["event_id"]
DEFAULT_BATCH_SIZE = 100
RECEIPT_SCHEMA = "event_id string, reported_at timestamp, error string"

_OLDEST_FIRST = ["occurred_at", "event_id"]


def is_pending() -> Column:
    return col("processed_at").isNull() & (col("retry_count") < MAX_CLAIMS)


def is_dead_letter() -> Column:
    return col("processed_at").isNull() & (col("retry_count") >= MAX_CLAIMS)


def _check_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")


def _claim_all(outbox: DataFrame) -> DataFrame:
    pending = outbox.filter(is_pending()).distinct()
    return pending.withColumn("retry_count", col("retry_count") + 1)


def claim_batch(outbox: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Return the oldest `batch_size` pending events, with `retry_count` incremented.

    Events are selected using only their sort keys, so only the selected payloads are shuffled.
    """
    _check_batch_size(batch_size)
    pending_keys = outbox.filter(is_pending()).select(_OLDEST_FIRST).distinct()
    oldest_keys = pending_keys.orderBy(_OLDEST_FIRST).limit(batch_size)
    return _claim_all(outbox.join(oldest_keys, EVENT_KEY, "left_semi"))


def batch_pending_events(
    outbox: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Claim all pending events once and split them into consecutive batches, oldest first."""
    _check_batch_size(batch_size)
    claimed = _claim_all(outbox)
    event_window = Ordering.of(outbox.filter(is_pending()), [], _OLDEST_FIRST)
    return event_window.running_sums(claimed, {"place": lit(1)}).selectExpr(
        *claimed.columns,
        f"(place - 1) DIV {batch_size:d} + 1 AS batch_number",
        f"CAST((place - 1) % {batch_size:d} + 1 AS INT) AS batch_position",
    )


def acknowledge(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Apply consumer receipts to undelivered events and return the matched events.

    A receipt has `event_id`, `reported_at` and an `error`, which is null on success. The earliest
    successful delivery sets `processed_at` and the latest failure sets `last_error`.
    """
    is_failure = col("error").isNotNull()
    delivery_results = receipts.groupBy(EVENT_KEY).agg(
        F.min(when(~is_failure, col("reported_at"))).alias("delivered_at"),
        F.max(when(is_failure, struct("reported_at", "error")))["error"].alias("error"),
    )
    updates = {
        "processed_at": col("delivered_at"),
        "last_error": coalesce("error", "last_error"),
    }
    undelivered = outbox.filter(col("processed_at").isNull()).distinct()
    return (
        undelivered.join(delivery_results, EVENT_KEY)
        .withColumns(updates)
        .select(outbox.columns)
    )


def get_dead_letters(outbox: DataFrame) -> DataFrame:
    return outbox.filter(is_dead_letter()).distinct()


def outbox_backlog(outbox: DataFrame) -> DataFrame:
    """Return delivered, pending and dead-letter counts and mean latency per tenant and event type."""
    delay_seconds = (
        unix_micros("processed_at") - unix_micros("occurred_at")
    ) / 1_000_000
    event_states = outbox.drop(
        "aggregate_type", "aggregate_id", "payload", "last_error"
    ).distinct()
    return event_states.groupBy("tenant_id", "event_type").agg(
        count("processed_at").alias("processed"),
        count_if(is_pending()).alias("pending"),
        count_if(is_dead_letter()).alias("dead"),
        F.min(when(is_pending(), col("occurred_at"))).alias("oldest_pending_at"),
        avg(delay_seconds).alias("mean_delay_seconds"),
    )


def update_events(shop: Shop, events: DataFrame) -> DataFrame:
    """Upsert events into the outbox and return the written rows."""
    shop.publish(
        {"outbox_event": Upsert(conform_to_schema(events, "outbox_event"), EVENT_KEY)}
    )
    return shop.last_written("outbox_event")


def run_claim_outbox_batch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Claim the oldest pending events for a consumer, and increment their outbox retry count."""
    shop = Shop(spark, data_dir).branch(target)
    return update_events(shop, claim_batch(shop["outbox_event"], batch_size)).select(
        "event_id",
        "tenant_id",
        "event_type",
        "aggregate_type",
        "aggregate_id",
        "payload",
        "retry_count",
    )


def run_batch_pending_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Claim the whole backlog in disjoint batches, so that consumers can process it in parallel."""
    shop = Shop(spark, data_dir).branch(target)
    with shop.one_edition():
        shop.publish(
            {BATCHES: Replace(batch_pending_events(shop["outbox_event"], batch_size))}
        )
        update_events(shop, shop[BATCHES])
    return shop[BATCHES].select(
        "event_id", "tenant_id", "batch_number", "batch_position", "retry_count"
    )


def run_acknowledge_events(
    spark: SparkSession, data_dir: str, receipts: str, target: str | None = None
) -> DataFrame:
    """Read consumer delivery receipts from a Parquet path and apply them to the outbox."""
    shop = Shop(spark, data_dir).branch(target)
    delivery_receipts = spark.read.schema(RECEIPT_SCHEMA).parquet(receipts)
    return update_events(shop, acknowledge(shop["outbox_event"], delivery_receipts))


def run_outbox_dead_letters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append undelivered events that have exhausted their retries to the dead-letter table."""
    shop = Shop(spark, data_dir).branch(target)
    new_dead_letters = shop.unseen(
        get_dead_letters(shop["outbox_event"]), EVENT_KEY, DEAD_LETTERS
    )
    shop.publish({DEAD_LETTERS: Append(new_dead_letters)})
    return shop[DEAD_LETTERS].select(
        "event_id",
        "tenant_id",
        "aggregate_id",
        "event_type",
        "occurred_at",
        "retry_count",
        "last_error",
        "payload",
    )


def run_outbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outbox's delivered, pending and dead-letter counts and its delivery latency."""
    return outbox_backlog(Shop(spark, data_dir)["outbox_event"])
