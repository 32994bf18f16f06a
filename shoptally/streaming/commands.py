"""Order command streams. Stock, idempotency keys and payments persist in the published tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, isnotnull

from shoptally.model.vocabulary import CREATE_ORDER, REGISTER_PAYMENT
from shoptally.operators.narrowing import IdFilter
from shoptally.plans.commands.calls import ARRIVAL_ORDER
from shoptally.plans.commands.processing import (
    COMMAND_LOG,
    ProcessingRules,
    apply_commands,
)
from shoptally.plans.publishing.snapshot import (
    SNAPSHOT,
    find_changed_days,
    ensure_snapshot,
    build_snapshot_upsert,
)
from shoptally.plans.reports.sales import aggregate_order_lines, totals_from_sums
from shoptally.sources.changes import Append
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop
from shoptally.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    QueueSpec,
    StreamJob,
)

LINE_SUMS = "order_line_sum"

_COMMAND_QUEUE = QueueSpec(*ARRIVAL_ORDER, decided_in=[COMMAND_LOG])


def kept_totals(shop: Shop, orders: DataFrame) -> DataFrame:
    """Return `order_totals` for the given stored orders, reading lines only for uncached orders.

    Commands never modify an order's lines, so the line sums are cached across batches.
    """
    uncached_ids = orders.select("order_id")
    requested_filter = uncached_filter = IdFilter.of(orders, "order_id")
    if LINE_SUMS in shop:
        uncached_ids = materialize(
            uncached_ids.join(
                requested_filter(shop[LINE_SUMS]), "order_id", "left_anti"
            )
        )
        uncached_filter = IdFilter.of(uncached_ids, "order_id")
    line_sums = aggregate_order_lines(uncached_filter(shop.with_archive("order_item")))
    shop.publish(
        {LINE_SUMS: Append(line_sums.join(uncached_ids, "order_id", "left_semi"))}
    )
    return totals_from_sums(orders, requested_filter(shop[LINE_SUMS]))


def apply_lifecycle(shop: Shop, commands: DataFrame) -> None:
    """Apply mixed commands with guards, and publish them with audit records and snapshot rows."""
    now = datetime.now(UTC)
    with shop.one_edition():
        writes = apply_commands(
            shop, commands, ProcessingRules(guarded=True, audited=True)
        )
        if SNAPSHOT not in shop:
            ensure_snapshot(shop, now)
            return
        versions = writes.select(inline(array("before", "after")))
        orders = shop.with_archive("sales_order")
        changed_days = find_changed_days(
            shop[SNAPSHOT], versions, orders, partial(kept_totals, shop)
        )
        shop.publish({SNAPSHOT: build_snapshot_upsert(changed_days, now)})


def _stream_commands(job: StreamJob, operation: str, audited: bool) -> DataFrame:
    """Stream and apply the commands for one operation, and return their command log rows."""
    matches_operation = col("operation") == operation
    commands = job.feed("order_command").filter(matches_operation)
    handler = partial(apply_commands, rules=ProcessingRules(operation, audited=audited))
    job.start_in_order(operation.lower(), commands, _COMMAND_QUEUE, handler)
    return job.finish()[COMMAND_LOG].filter(matches_operation)


def run_stream_create_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    audited: bool = False,
) -> DataFrame:
    """Create orders from a command stream, and return the accepted commands with order totals."""
    log = _stream_commands(
        StreamJob(spark, data_dir, target, pace), CREATE_ORDER, audited
    )
    return log.filter("accepted").select(
        "command_id", "tenant_id", "customer_id", "order_total"
    )


def run_stream_register_payments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    audited: bool = False,
) -> DataFrame:
    """Register payments from a command stream, and summarise each payable order they reference."""
    job = StreamJob(spark, data_dir, target, pace)
    return (
        _stream_commands(job, REGISTER_PAYMENT, audited)
        .filter(isnotnull("due"))
        .groupBy("order_id")
        .agg(
            F.max("due").alias("due"),
            F.max("paid_after").alias("paid"),
            count_if("accepted").alias("accepted"),
            count_if(~col("accepted")).alias("refused"),
        )
        .join(job.shop["sales_order"].select("order_id", "status"), "order_id")
    )


def run_stream_order_lifecycle(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Process all commands in one guarded stream that also updates the audit trail and snapshot."""
    job = StreamJob(spark, data_dir, target, pace)
    commands = job.feed("order_command")
    job.start_in_order("order_lifecycle", commands, _COMMAND_QUEUE, apply_lifecycle)
    return job.finish()[COMMAND_LOG].select(
        "command_id",
        "requested_at",
        "operation",
        "tenant_id",
        "order_id",
        "outcome",
        "accepted",
    )
