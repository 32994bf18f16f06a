"""Skew-tolerant per-key operations that avoid processing a hot key in a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to `order_by`.

    Unlike a window, the aggregation reduces a hot key to one row per task before the shuffle.
    """
    values = struct(*(column for column in df.columns if column not in keys))
    last_values = max_by(values, struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(last_values).select(*keys, "_last.*")


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance into evenly sized partitions to avoid writing many small files."""
    return df.hint("rebalance")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large `df` to the rows whose key appears in `keys_df`.

    If `keys_df` is small, Spark broadcasts its keys, so `df` is scanned but not shuffled.
    """
    return _reset_partitioning(
        df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi"), keys
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup with one row per key, letting AQE split hot keys."""
    return _reset_partitioning(
        df.join(_reset_partitioning(lookup_df, keys), list(keys), how), keys
    )


def replace_by_key(
    df: DataFrame, changed_keys: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose key is in `changed_keys`, and append `new_df`.

    Filters on the result, including those on the key, are pushed down to the scan of `df`.
    """
    unchanged_df = df.join(changed_keys, list(keys), "left_anti").select(df.columns)
    return union_all([unchanged_df, _reset_partitioning(new_df, keys)])


def _reset_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows, but stop the planner from treating them as partitioned by `keys`.

    Adaptive query execution splits a hot key only if both sides of a join come directly from a
    shuffle and no downstream operator relies on the join's partitioning. Also, Spark 4.1 may join a
    union of co-partitioned DataFrames without a shuffle, then fail on mismatched partition counts.
    """
    return df.withColumn(keys[0], expr(f"greatest({keys[0]}, {keys[0]})"))
