"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from shoptally.operators.groups import lookup_join, union_all
from shoptally.sources.scratch import new_scratch_folder, short_lived_scratch

# Maximum number of rows that `split_by_join_candidacy` broadcasts, each a single bucket id.
FILTER_BUCKETS = 1 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table, and cap the session's Arrow batch size if not already set.

    Sending a batch of texts to Python keeps several off-heap copies of it on the executor.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a string column to valid UTF-8 bytes, treating null as empty."""
    text = make_valid_utf8(col(column).cast("string"))
    return coalesce(text, lit("")).cast("binary").alias(column)


def row_key() -> Column:
    """Return a 128-bit hash key that distinguishes documents even with null or duplicate ids.

    Identical texts with different ids get different keys, which avoids a hot key.
    """
    return unhex(md5(concat_ws("", doc_id(), lit(":"), "text"))).alias("key")


def assign_fold(n_folds: int) -> Column:
    """Assign each id a deterministic fold in `[0, n_folds)`, or null for a null id."""
    return crc32(doc_id().cast("string").cast("binary")) % n_folds


def partition_count(total: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total`, with a minimum of one."""
    return max(1, -(-(total or 0) // partition_size))


def materialise(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to shared storage, delete its upstream shuffle files and read it back.

    Spark would otherwise keep those files until the next garbage collection, so shuffle data from
    successive steps would accumulate on executor disks. `compression` overrides the session's
    Parquet codec.
    """
    return _materialise_at(df, new_scratch_folder(df.sparkSession), compression)


def self_cleaning(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialise its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_folder(df.sparkSession)
        with short_lived_scratch(df.sparkSession):
            return _materialise_at(operator(df, *args, **kwargs), path)

    return wrapper


def _materialise_at(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def split_by_join_candidacy(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidates, left-joined to `lookup_df` on `key`, and rows that cannot match.

    Non-candidates are identified by their key's hash bucket, which avoids shuffling their text.
    If `lookup_df` has far more keys than `FILTER_BUCKETS`, every row goes through the join.
    """
    lookup_df = materialise(lookup_df)
    bucket = pmod(xxhash64("key"), lit(FILTER_BUCKETS))
    lookup_buckets_df = broadcast(lookup_df.select(bucket.alias("_bucket")).distinct())
    candidates_df = df.join(lookup_buckets_df, bucket == col("_bucket"), "left_semi")
    unmatched_df = df.join(lookup_buckets_df, bucket == col("_bucket"), "left_anti")
    return lookup_join(candidates_df, lookup_df, ["key"]), unmatched_df


def sparse_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join a wide `df` to a lookup with one row per `key`, optimised for a low match rate."""
    return union_all(split_by_join_candidacy(df, lookup_df))


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid name collisions."""
    return documents.select(row_key(), struct("*").alias("row"))
