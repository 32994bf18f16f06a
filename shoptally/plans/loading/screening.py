"""Validate a table's rows against the model's constraints."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull, lit

from shoptally.functions.commerce import first_matching_result
from shoptally.model.constraints import (
    CHECKS,
    FOREIGN_KEYS,
    JSON_CHECKS,
    LEDGER_TEXT_LIMITS,
    TEXT_LIMITS,
    UNIQUE_KEYS,
    get_applicable_rules,
    required_columns,
)
from shoptally.model.tables import TABLES
from shoptally.operators.groups import lookup_join
from shoptally.session import run_concurrently
from shoptally.sources.scratch import materialize


def validate_rows(
    table: str, rows: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `verdict` column with each row's first violation, or null if the row is valid.

    MISSING: a required column is null. TOO_LONG: a string exceeds its length limit. BAD_JSON: a
    JSON column is not an object or array. BAD_VALUE: a check constraint fails. NO_PARENT: a foreign
    key has no match in its table in `parents`. DUPLICATE: a row with a lower id passes all of the
    above and has the same unique key.
    """
    checks = [check for check in CHECKS if check.table == table]
    json_checks = [check for check in JSON_CHECKS if check.table == table]
    length_limits = [
        limit for limit in (*TEXT_LIMITS, *LEDGER_TEXT_LIMITS) if limit.table == table
    ]
    foreign_keys = [
        fk for fk in get_applicable_rules(FOREIGN_KEYS, parents) if fk.table == table
    ]
    orphan_checks = {
        fk.column: partial(_find_orphan_keys, rows, parents[fk.parent], fk.column)
        for fk in foreign_keys
    }
    joined = rows
    for column, orphans in run_concurrently(orphan_checks).items():
        joined = lookup_join(
            joined, orphans.withColumn(f"unknown_{column}", lit(True)), [column]
        )
    verdict = first_matching_result(
        (_any(map(isnull, required_columns(table))), "MISSING"),
        (_any(limit.is_exceeded() for limit in length_limits), "TOO_LONG"),
        (_any(check.is_broken() for check in json_checks), "BAD_JSON"),
        (_any(check.is_broken() for check in checks), "BAD_VALUE"),
        (_any(isnotnull(f"unknown_{column}") for column in orphan_checks), "NO_PARENT"),
    )
    validated = joined.select(*rows.columns, verdict.alias("verdict"))
    for unique_key in UNIQUE_KEYS:
        if unique_key.table == table:
            validated = _reject_duplicates(
                validated, unique_key.columns, TABLES[table].id_column
            )
    return validated


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _find_orphan_keys(rows: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    # Materialize so Spark knows the result is small and can avoid shuffling and sorting full rows.
    referenced_keys = rows.select(column).dropna().distinct()
    return materialize(referenced_keys.join(parent.select(column), column, "left_anti"))


def _reject_duplicates(
    df: DataFrame, key_cols: Sequence[str], id_column: str
) -> DataFrame:
    # Materialize so Spark knows there are few duplicate keys and can avoid shuffling full rows.
    duplicate_keys = materialize(
        df.filter("verdict IS NULL")
        .groupBy(*key_cols)
        .agg(F.min(id_column).alias("first_id"), F.max(id_column).alias("last_id"))
        .filter("first_id < last_id")
    )
    verdict = expr(f"coalesce(verdict, IF({id_column} > first_id, 'DUPLICATE', NULL))")
    return (
        lookup_join(df, duplicate_keys, key_cols)
        .withColumn("verdict", verdict)
        .select(df.columns)
    )
