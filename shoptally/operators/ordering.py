"""Skew-tolerant running sums and lag/lead lookups over ordered groups of any size.

A plain window sends all rows of a group to one task, or the whole table if it has no partition key.
This module samples the data to detect hot groups and range-partitions each one into slices of
consecutive rows. Windows run per slice. Values needed from the rest of the group are aggregated to
one row per slice and joined back. Sampling affects only load balancing: the result is exact for
any choice of slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    shiftleft,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from shoptally.settings import max_task_rows
from shoptally.sources.scratch import materialize

# Slices are hash-partitioned, so each partition needs several to balance the load.
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 8
MIN_SLICE_ROWS = 4_000
MAX_SLICES = 16_384
SMALL_GROUP_ROWS = 25_000

_SLICE_COLUMN = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing
_BOUNDARY_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by `keys` and sorted ascending by `order`, which must be unique per group.

    Build one with `Ordering.of`, then apply it to any DataFrame with the same columns and a similar
    distribution. Each window operation scans the hot groups twice, so pass a stored table, a cheap
    transformation of one, or the result of `rereadable`.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    hot_groups: Sequence[int] = ()
    cuts: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "Ordering":
        """Choose slice boundaries from a bounded-size sample of `df`."""
        spark, unsplit = df.sparkSession, cls(keys, order)
        row_count = df.count()
        split_threshold = (
            _max_unsplit_group_rows(spark, row_count) if keys else SAMPLES_PER_SLICE
        )
        if row_count <= split_threshold:
            return unsplit
        sample_size = min(row_count, _slice_count(spark, row_count) * SAMPLES_PER_SLICE)
        sample = (
            df.select(
                expr(unsplit._group()).alias("group"),
                unsplit._position().alias("position"),
            )
            .sample(sample_size / row_count, seed=0)
            .orderBy("position")
            .limit(2 * sample_size)
            .select("group", to_json("position", _BOUNDARY_JSON_OPTIONS))
            .collect()
        )
        hot_groups, boundaries = [], []
        for group, group_rows in groupby(sample, key=itemgetter(0)):
            sort_keys = [sort_key for _, sort_key in group_rows]
            if len(sort_keys) > max(
                SAMPLES_PER_SLICE, split_threshold * sample_size / row_count
            ):
                hot_groups.append(group)
                boundaries += sort_keys[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        return cls(keys, order, hot_groups, boundaries)

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if this ordering will scan it twice."""
        return materialize(df) if self.cuts else df

    def running_sums(
        self,
        df: DataFrame,
        sums: Mapping[str, Column],
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add cumulative `sums` through the current row, and `totals` over its whole group.

        The summed values must not be null.
        """
        totals = totals or {}
        window = self._window()
        slice_window = self._slices()
        local_exprs = {
            n: F.sum(v).over(window.rowsBetween(_FIRST, 0)) for n, v in sums.items()
        }
        local_exprs |= {
            n: F.sum(v).over(window.rowsBetween(_FIRST, _LAST))
            for n, v in totals.items()
        }
        if not self.cuts:
            return df.withColumns(local_exprs)
        prior_slices = slice_window.rowsBetween(_FIRST, -1)
        all_slices = slice_window.rowsBetween(_FIRST, _LAST)
        carry_exprs = {n: F.sum(F.sum(v)).over(prior_slices) for n, v in sums.items()}
        carry_exprs |= {
            n: F.sum(F.sum(v)).over(all_slices) - F.sum(v) for n, v in totals.items()
        }
        return self._stitch(
            df, local_exprs, carry_exprs, lambda local, carry: local + zeroifnull(carry)
        )

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the lag of `value`, which must be non-null. Each group's first row gets null."""
        return self._neighbour(
            df, name, value, lag(value).over(self._window()), behind=True
        )

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the lead of `value`, which must be non-null. Each group's last row gets null."""
        return self._neighbour(
            df, name, value, lead(value).over(self._window()), behind=False
        )

    def latest(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null `value` up to and including each row (forward fill)."""
        local_expr = last(value, ignorenulls=True).over(
            self._window().rowsBetween(_FIRST, 0)
        )
        return self._neighbour(df, name, value, local_expr, behind=True)

    def _neighbour(
        self, df: DataFrame, name: str, value: Column, local_expr: Column, behind: bool
    ) -> DataFrame:
        if not self.cuts:
            return df.withColumn(name, local_expr)
        boundary_agg = max_by if behind else min_by
        boundary_value = boundary_agg(value, when(value.isNotNull(), self._position()))
        carry_window = self._slices(ascending=behind).rowsBetween(_FIRST, -1)
        carry_expr = last(boundary_value, ignorenulls=True).over(carry_window)
        return self._stitch(df, {name: local_expr}, {name: carry_expr}, coalesce)

    def _stitch(
        self,
        df: DataFrame,
        local_exprs: Mapping[str, Column],
        carry_exprs: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine each slice's window results with aggregates over the group's other slices."""
        sliced = self._with_slice(df)
        slice_key = struct(*self.keys, _SLICE_COLUMN)
        carry_columns = {name: f"_carried_{name}" for name in carry_exprs}
        # One row per slice of a hot group, so the number of boundaries limits the broadcast size.
        slice_aggregates = (
            sliced.filter(self._is_hot())
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(
                    value.alias(carry_columns[name])
                    for name, value in carry_exprs.items()
                )
            )
            .select(slice_key.alias("_place"), *carry_columns.values())
        )
        return (
            sliced.withColumns(dict(local_exprs))
            .join(broadcast(slice_aggregates), slice_key == col("_place"), "left")
            .withColumns(
                {
                    name: combine(col(name), col(carry_columns[name]))
                    for name in local_exprs
                }
            )
            .drop(_SLICE_COLUMN, "_place", *carry_columns.values())
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign a slice index to each row of a hot group, using binary search in generated code.

        The index is the number of boundaries at or before the row. Each step computes one bit of
        it and embeds only the boundaries that step may probe.
        """
        columns = df.columns
        sort_key = when(self._is_hot(), self._position())
        df = df.withColumns({"_position": sort_key, _SLICE_COLUMN: lit(0)})
        schema = ArrayType(df.schema["_position"].dataType)
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidates = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            boundary = get(
                from_json(lit(f"[{candidates}]"), schema, _BOUNDARY_JSON_OPTIONS),
                _SLICE_COLUMN,
            )
            bit_value = when(boundary <= col("_position"), 1).otherwise(0)
            df = df.withColumn(_SLICE_COLUMN, shiftleft(_SLICE_COLUMN, 1) + bit_value)
        return df.select(*columns, _SLICE_COLUMN)

    def _group(self) -> str:
        return f"xxhash64({', '.join(self.keys)})" if self.keys else "0"

    def _is_hot(self) -> Column:
        return expr(f"{self._group()} IN ({', '.join(map(str, self.hot_groups))})")

    def _position(self) -> Column:
        fields = (
            col(f) if isinstance(f, str) else f for f in (*self.keys, *self.order)
        )
        return struct(*(field.alias(f"f{index}") for index, field in enumerate(fields)))

    def _window(self) -> WindowSpec:
        partition_by = [*self.keys, _SLICE_COLUMN] if self.cuts else self.keys
        return Window.partitionBy(*partition_by).orderBy(*self.order)

    def _slices(self, ascending: bool = True) -> WindowSpec:
        direction = asc if ascending else desc
        return Window.partitionBy(*self.keys).orderBy(direction(_SLICE_COLUMN))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _max_unsplit_group_rows(spark: SparkSession, row_count: int) -> int:
    """Return the split threshold: the larger of the small-group limit and half an average task."""
    small_group_limit = min(SMALL_GROUP_ROWS, max_task_rows(spark))
    return max(small_group_limit, row_count // (2 * _shuffle_partitions(spark)))


def _slice_count(spark: SparkSession, row_count: int) -> int:
    """Return the target slice count: one per core, or more if large enough, up to `MAX_SLICES`."""
    target_count = min(
        SLICES_PER_PARTITION * _shuffle_partitions(spark), row_count // MIN_SLICE_ROWS
    )
    return min(max(target_count, spark.sparkContext.defaultParallelism), MAX_SLICES)
