"""Outbox streams: event delivery, and matching order creations to quick cancellations."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, greatest, isnull, lit, when

from shoptally.functions.dates import timestamp_literal, add_duration, utc_date
from shoptally.functions.json_text import is_json_document
from shoptally.model.vocabulary import MAX_CLAIMS, ORDER_CANCELLED, ORDER_CREATED
from shoptally.operators.groups import last_per_key, filter_by_keys, union_all
from shoptally.operators.narrowing import near_in_time
from shoptally.plans.integration.outbox import (
    DEAD_LETTERS,
    EVENT_KEY,
    is_pending,
    update_events,
)
from shoptally.sources.changes import Append
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop
from shoptally.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, StreamJob

DELIVERED_EVENTS = "delivered_event"
LIFECYCLE_EVENTS = "lifecycle_event"
QUICK_CANCELLATIONS = "quick_cancellation"

QUICK_CANCELLATION_WINDOW = timedelta(days=1)
INVALID_PAYLOAD_ERROR = "payload is not a JSON object or array"

_AGGREGATE_KEY = ["tenant_id", "aggregate_type", "aggregate_id"]
_TERMINAL_TABLES = (DELIVERED_EVENTS, DEAD_LETTERS)


def attempt_delivery(events: DataFrame, now: datetime) -> DataFrame:
    """Return undelivered events in their terminal state: delivered, or with retries exhausted.

    Delivery fails only on an invalid payload, and that failure is permanent, so the outcome of
    all retries is known at the first attempt.
    """
    succeeds = col("succeeds")
    fails = is_pending() & ~col("succeeds")
    exhausted_retry_count = greatest("retry_count", lit(MAX_CLAIMS))
    return (
        events.withColumn("succeeds", is_pending() & is_json_document("payload"))
        .withColumns(
            {
                "processed_at": when(succeeds, timestamp_literal(now)),
                "retry_count": when(succeeds, col("retry_count") + 1).otherwise(
                    exhausted_retry_count
                ),
                "last_error": when(fails, INVALID_PAYLOAD_ERROR).otherwise(
                    col("last_error")
                ),
            }
        )
        .drop("succeeds")
    )


def get_pending_events(shop: Shop, batch: DataFrame) -> DataFrame:
    """Return the latest state of each event in a batch that is not yet delivered or dead-lettered.

    Batch rows are either events from the feed or references to a `folder` of events written by a
    job. They may be stale, so each event takes its most advanced state across the batch and the
    shop's outbox.
    """
    known_events = outbox = shop["outbox_event"]

    def filter_undelivered(events: DataFrame) -> DataFrame:
        return events.filter("event_id IS NOT NULL AND processed_at IS NULL").select(
            outbox.columns
        )

    def exclude_terminal(events: DataFrame) -> DataFrame:
        return shop.unseen(events, EVENT_KEY, *_TERMINAL_TABLES, dated_by="occurred_at")

    if shop.is_untouched("outbox_event"):
        # No job has written events yet, so skip scanning the batch for folder references.
        return exclude_terminal(filter_undelivered(batch).distinct())
    if folders := [folder for (folder,) in batch.select("folder").dropna().collect()]:
        job_events = shop.spark.read.schema(outbox.schema).parquet(*folders)
        processed = job_events.filter("processed_at IS NOT NULL")
        batch, known_events = union_all([batch, job_events]), union_all(
            [outbox, processed]
        )
    # Dead letters reappear in the input. Exclude them first, or their old timestamps would widen
    # the scan to the entire outbox history.
    candidates = materialize(exclude_terminal(materialize(filter_undelivered(batch))))
    stored_events = filter_by_keys(
        near_in_time(known_events, candidates, "occurred_at", timedelta()),
        candidates,
        EVENT_KEY,
    )
    latest_states = last_per_key(
        union_all([candidates, stored_events]),
        EVENT_KEY,
        ["processed_at", "retry_count"],
    )
    return latest_states.filter("processed_at IS NULL")


def process_outbox_batch(shop: Shop, batch: DataFrame) -> None:
    """Deliver or dead-letter the pending events, and acknowledge them in the same commit."""
    pending = get_pending_events(shop, batch)
    columns_by_table = dict.fromkeys(_TERMINAL_TABLES, pending.columns)
    # The stream also reads its own commits, so skip publishing when idle to avoid a feedback loop.
    if DELIVERED_EVENTS in shop and (pending := materialize(pending)).isEmpty():
        return
    delivery_results = attempt_delivery(pending, datetime.now(UTC))
    destination = when(isnull("processed_at"), DEAD_LETTERS).otherwise(DELIVERED_EVENTS)
    with shop.one_edition():
        update_events(
            shop,
            shop.publish_routed(
                delivery_results,
                destination,
                columns_by_table,
                append_to=columns_by_table,
            ),
        )


def drain_outbox(
    spark: SparkSession, data_dir: str, target: str | None, pace: TriggerConfig
) -> Shop:
    """Run `process_outbox_batch` as a stream from its checkpoint, and return the updated shop."""
    job = StreamJob(spark, data_dir, target, pace)

    def load_latest_shop() -> Shop:
        return Shop(spark, data_dir).branch(job.shop.folder)

    feed = job.source.stream_origin("outbox_event", pace.files_per_batch)
    folder_streams = [
        shop.stream_new_folders("outbox_event") for shop in (job.source, job.shop)
    ]
    input_stream = union_all([feed, *folder_streams])
    job.start(
        "outbox_drain",
        input_stream,
        lambda _, batch: process_outbox_batch(load_latest_shop(), batch),
    ).finish()
    return load_latest_shop()


def match_cancellations_within_day(
    creations: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Join each creation event to cancellations of the same order within the next 24 hours.

    The day is part of the join key, so events more than one calendar day apart are never compared.
    """
    created = creations.filter(col("event_type") == ORDER_CREATED).selectExpr(
        *_AGGREGATE_KEY, "event_id AS created_event_id", "occurred_at AS created_at"
    )
    cancelled = cancellations.filter(col("event_type") == ORDER_CANCELLED).selectExpr(
        *_AGGREGATE_KEY, "event_id AS cancelled_event_id", "occurred_at AS cancelled_at"
    )
    deadline = add_duration("created_at", QUICK_CANCELLATION_WINDOW)
    return (
        created.withColumn(
            "day", explode(array(utc_date("created_at"), utc_date(deadline)))
        )
        .join(
            cancelled.withColumn("day", utc_date("cancelled_at")),
            [*_AGGREGATE_KEY, "day"],
        )
        .filter(col("cancelled_at").between(col("created_at"), deadline))
        .select(
            "created_event_id",
            "cancelled_event_id",
            "tenant_id",
            "aggregate_id",
            "created_at",
            "cancelled_at",
        )
    )


def match_cancellations(shop: Shop, events: DataFrame) -> None:
    """Append the creation/cancellation pairs that have at least one event in this batch.

    Events are stored in a table rather than in streaming state, because they must never expire.
    """
    events = events.filter(col("event_type").isin(ORDER_CREATED, ORDER_CANCELLED))
    events = events.select(
        "event_id", "event_type", *_AGGREGATE_KEY, "occurred_at"
    ).distinct()
    new_events = materialize(
        shop.unseen(events, EVENT_KEY, LIFECYCLE_EVENTS, dated_by="occurred_at")
    )
    join_inputs = [(new_events, new_events)]
    if LIFECYCLE_EVENTS in shop:
        stored_events = near_in_time(
            shop[LIFECYCLE_EVENTS], new_events, "occurred_at", QUICK_CANCELLATION_WINDOW
        )
        join_inputs += [(new_events, stored_events), (stored_events, new_events)]
    pairs = union_all(
        match_cancellations_within_day(*input_pair) for input_pair in join_inputs
    )
    shop.publish(
        {LIFECYCLE_EVENTS: Append(new_events), QUICK_CANCELLATIONS: Append(pairs)}
    )


def run_stream_outbox_drain(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Deliver each pending event once or dead-letter it after ten attempts; return final states.

    Covers both events from the feed and events that jobs write to `data_dir` or `target`.
    """
    shop = drain_outbox(spark, data_dir, target, pace)
    return union_all(
        shop[table].select(
            "event_id",
            "tenant_id",
            "event_type",
            lit(state).alias("state"),
            "retry_count",
        )
        for table, state in ((DELIVERED_EVENTS, "DELIVERED"), (DEAD_LETTERS, "DEAD"))
    )


def run_stream_cancellation_match(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Detect orders cancelled within a day of creation, regardless of event arrival order."""
    job = StreamJob(spark, data_dir, target, pace)
    job.start("cancellation_match", job.feed("outbox_event"), match_cancellations)
    return job.finish()[QUICK_CANCELLATIONS]
