"""Migrate files from older schemas to the current model by backfilling column defaults."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from shoptally.functions.dates import timestamp_literal
from shoptally.model.constraints import DEFAULTS, LOAD_TIME_DEFAULTS
from shoptally.model.tables import TABLES
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace
from shoptally.sources.shop import Shop


def apply_defaults(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Fill nulls in every column that has a default. This operation is idempotent."""
    defaults = {column: lit(value) for column, value in DEFAULTS.get(table, {}).items()}
    if table in LOAD_TIME_DEFAULTS:
        defaults[LOAD_TIME_DEFAULTS[table]] = timestamp_literal(as_of)
    schema = TABLES[table].schema
    return df.withColumns(
        {
            column: coalesce(column, value.cast(schema[column].dataType))
            for column, value in defaults.items()
        }
    )


def read_with_defaults(source: Shop, table: str, as_of: datetime) -> DataFrame:
    """Read a table of any schema version. Only columns that have a default may be missing."""
    optional_cols = [*DEFAULTS.get(table, ()), LOAD_TIME_DEFAULTS.get(table)]
    return apply_defaults(source.checked(table, optional_cols), table, as_of)


def merge_layouts(
    legacy: DataFrame, current: DataFrame, table: str, as_of: datetime
) -> DataFrame:
    """Union legacy and current rows and fill defaults, with `is_legacy` marking their source."""
    if "is_legacy" not in current.columns:
        current = current.withColumn("is_legacy", lit(False))
    else:
        legacy = legacy.join(current, list(TABLES[table].key), "left_anti")
    merged = legacy.withColumn("is_legacy", lit(True)).unionByName(current)
    return apply_defaults(merged, table, as_of)


def run_backfill_tenant_column(
    spark: SparkSession,
    data_dir: str,
    legacy_dir: str,
    target: str | None = None,
    table: str = "sales_order",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish files from before and after multi-tenancy as one table, with defaults filled.

    Both directories are read with the current schema, so columns missing from `legacy_dir` are
    read as null. If `data_dir` is the output of a previous run, its existing rows are preserved.
    """
    source = Shop(spark, data_dir)
    shop = source.branch(target)
    merged = merge_layouts(Shop(spark, legacy_dir)[table], source[table], table, as_of)
    shop.publish({table: Replace(merged)})
    return shop[table]
