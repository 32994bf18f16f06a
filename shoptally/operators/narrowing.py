"""Data-skipping filters that limit a large table scan to the rows a batch of keys can reference."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
)

MAX_RANGES = 64

# Maximum number of rows that a filter broadcasts, each holding one bucket number.
MAX_BUCKETS = 1 << 22


def covering_ranges(df: DataFrame, column: Column) -> list[tuple[int, int]]:
    """Return up to MAX_RANGES inclusive ranges covering an integer column, skipping large gaps."""
    values = df.select(column.alias("value")).filter("value IS NOT NULL")
    bin_width = values.selectExpr(
        f"greatest((double(max(value)) - min(value)) / {MAX_RANGES}, 1)"
    )
    binned = values.select(
        "value", floor(col("value") / bin_width.scalar()).alias("stretch")
    )
    bin_bounds = binned.groupBy("stretch").agg(F.min("value"), F.max("value")).collect()
    ranges, next_bin = [], None
    for bin_index, low, high in sorted(bin_bounds):
        ranges.append((ranges.pop()[0] if bin_index == next_bin else low, high))
        next_bin = bin_index + 1
    return ranges


def near_in_time(
    table: DataFrame, batch: DataFrame, time_column: str, margin: timedelta
) -> DataFrame:
    """Apply a file-skipping filter that keeps at least the rows within `margin` of a batch row."""
    in_range = lit(False)
    margin_micros = margin // timedelta(microseconds=1)
    for low, high in covering_ranges(batch, unix_micros(time_column)):
        start, end = (
            timestamp_micros(lit(bound))
            for bound in (low - margin_micros, high + margin_micros)
        )
        in_range |= col(time_column).between(start, end)
    return table.filter(in_range)


@dataclass(frozen=True)
class IdFilter:
    """A shuffle-free filter that keeps all rows matching a batch's ids, with few false positives.

    Range predicates on the ids let the scan skip files. Scanned rows are then checked against the
    ids' hash buckets, which can be broadcast regardless of batch size.
    """

    column: str
    ranges: list[tuple[int, int]]
    buckets: DataFrame

    @classmethod
    def of(cls, batch: DataFrame, column: str) -> "IdFilter":
        """Build a filter from `batch`, which is read several times and should be materialized."""
        buckets = batch.select(_bucket(column).alias("_bucket")).distinct()
        return cls(column, covering_ranges(batch, col(column)), broadcast(buckets))

    def __call__(self, table: DataFrame) -> DataFrame:
        range_predicate = " OR ".join(
            f"{self.column} BETWEEN {low} AND {high}" for low, high in self.ranges
        )
        join_condition = _bucket(self.column) == col("_bucket")
        return table.filter(range_predicate or "false").join(
            self.buckets, join_condition, "left_semi"
        )


def _bucket(column: str) -> Column:
    return expr(f"pmod(xxhash64({column}), {MAX_BUCKETS})")
