"""Run Structured Streaming queries that write to a shop's target directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptally.functions.dates import add_duration
from shoptally.sources.changes import Append, Change, Replace
from shoptally.sources.scratch import materialize, short_lived_scratch
from shoptally.sources.shop import Shop

BatchHandler = Callable[[Shop, DataFrame], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and allowed lateness for a stream.

    By default, all available files form one batch and the stream then stops. `files_per_batch`
    splits them into batches by file age. With `poll_seconds`, the stream runs indefinitely and
    polls for new files at that interval.

    Jobs that process in event-time order ingest all available files before processing any row.
    When polling they cannot undo an earlier batch, so `wait_seconds` buffers each row until event
    time has advanced by that much, letting rows within that delay be reordered. Later rows are
    processed on arrival and recorded as late. A run without `wait_seconds` flushes all rows.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    wait_seconds: int = 0


DEFAULT_TRIGGER = TriggerConfig()


@dataclass(frozen=True)
class QueueSpec:
    """Sort columns (`time`, `id_column`) and output tables (`decided_in`) of an ordered stream."""

    time: str
    id_column: str
    decided_in: Sequence[str]

    def progress(self, name: str, shop: Shop, ready: DataFrame) -> dict[str, Change]:
        """Build the changes that advance the high-water mark over `ready` and log new late rows."""
        position_table = f"{name}_position"
        sort_columns = [self.time, self.id_column]
        positions = ready.select(sort_columns)
        changes = {}
        if position_table in shop:
            late_rows = ready.filter(
                struct(sort_columns)
                < shop[position_table].agg(F.max(struct(sort_columns))).scalar()
            )
            new_late_rows = shop.unseen(
                late_rows.distinct(),
                sort_columns[1:],
                *self.decided_in,
                dated_by=self.time,
            )
            positions = positions.union(shop[position_table])
            changes = {f"{name}_late": Append(new_late_rows)}
        return changes | {
            position_table: Replace(
                positions.orderBy(sort_columns, ascending=False).limit(1)
            )
        }


class StreamJob:
    """Reads streams from `data_dir` and applies their micro-batches to the shop in `target`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target: str | None,
        pace: TriggerConfig,
    ):
        self.source = Shop(spark, data_dir)
        self._pace = pace
        self._started: dict[str, tuple[StreamingQuery, StructType, BatchHandler]] = {}
        self._releases: dict[str, BatchHandler] = {}
        self.shop = self.source.branch(target)

    def feed(self, table: str) -> DataFrame:
        return self.source.stream(table, self._pace.files_per_batch)

    def start(
        self, name: str, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> Self:
        """Pass each micro-batch of `stream` to `handler`, checkpointing under `name`.

        Spark may replay the last batch after a restart, so `handler` must be idempotent.
        """
        poll_seconds = self._pace.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.shop.folder}/_streams/{name}")
            .foreachBatch(lambda batch, _: self._apply(handler, batch))
            .trigger(**trigger)
            .start()
        )
        self._started[name] = (query, stream.schema, handler)
        return self

    def start_in_order(
        self, name: str, stream: DataFrame, queue: QueueSpec, handler: BatchHandler
    ) -> Self:
        """Like `start`, but buffer rows in `<name>_held_back` to process them in event-time order.

        Rows that arrive after a later row was processed are also recorded in `<name>_late`.
        """
        buffer_table = f"{name}_held_back"
        allowed_lateness = timedelta(seconds=self._pace.wait_seconds)

        def buffer_batch(shop: Shop, batch: DataFrame) -> None:
            shop.publish({buffer_table: Append(batch)})

        def flush_ready_rows(shop: Shop, batch: DataFrame) -> None:
            pending = (
                batch.unionByName(shop[buffer_table]) if buffer_table in shop else batch
            )
            is_ready = lit(True)
            if allowed_lateness:
                pending = materialize(pending)
                is_ready = (
                    add_duration(queue.time, allowed_lateness)
                    <= pending.agg(F.max(queue.time)).scalar()
                )
            ready = pending.filter(is_ready)
            remaining = pending.filter(~is_ready)
            with shop.one_edition():
                shop.publish(
                    queue.progress(name, shop, ready)
                    | {buffer_table: Replace(remaining)}
                )
                handler(shop, ready)

        self._releases[name] = flush_ready_rows
        return self.start(
            name, stream, flush_ready_rows if self._pace.poll_seconds else buffer_batch
        )

    def finish(self) -> Shop:
        """Wait for all started streams and return the shop. If one fails, the rest are stopped."""
        running = [query for query, _, _ in self._started.values()]
        try:
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in running:
                query.stop()
        for name, (query, schema, handler) in self._started.items():
            if name in self._releases or not _has_received_input(query):
                # An empty batch creates the output tables and flushes buffered rows that are ready.
                empty_batch = self.shop.spark.createDataFrame([], schema).limit(0)
                self._apply(self._releases.get(name, handler), empty_batch)
        return self.shop

    def _apply(self, handler: BatchHandler, batch: DataFrame) -> None:
        with short_lived_scratch(self.shop.spark):
            handler(self.shop, batch)


def _has_received_input(query: StreamingQuery) -> bool:
    progress = query.lastProgress
    return progress is not None and (
        progress.batchId > 0 or "addBatch" in progress.durationMs
    )
