"""Validate tables against the model's constraints. Duplicate rows are counted individually."""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from shoptally.functions.text import concat_key, normalise_text
from shoptally.model.constraints import (
    AUDIT_IMAGE_CHECKS,
    CHECKS,
    FOREIGN_KEYS,
    STORED_TABLES,
    TEXT_LIMITS,
    UNIQUE_KEYS,
    AnyRule,
    Check,
    JsonCheck,
    TextLimit,
    UniqueKey,
    get_applicable_rules,
    should_validate,
    required_columns,
)
from shoptally.model.tables import TABLES
from shoptally.operators.groups import rebalance_for_write, union_all
from shoptally.sources.changes import Replace
from shoptally.sources.shop import Shop, ShopWithArchive

# Feeds have at-least-once delivery, so their ids are also checked for duplicates.
_DELIVERY_KEYS = (
    UniqueKey("idempotency_ledger", "request_key", ("tenant_id", "idempotency_key")),
    UniqueKey("outbox_event", "event_id", ("event_id",)),
    UniqueKey("order_command", "command_id", ("command_id",)),
    UniqueKey("order_change", "change_id", ("change_id",)),
    UniqueKey("price_change", "change_id", ("change_id",)),
)
_NORMALISED_EMAIL = UniqueKey("shop_customer", "email_normalised", ("email",))
_ROW_CHECKS = (*CHECKS, *AUDIT_IMAGE_CHECKS)


def _group_rules(
    shop: Shop, rules: Iterable[AnyRule], by: str
) -> dict[str, list[AnyRule]]:
    """Group the rules that apply to `shop` by the attribute named in `by`."""
    groups = defaultdict(list)
    for rule in get_applicable_rules(rules, shop):
        groups[getattr(rule, by)].append(rule)
    return groups


def _list_stored_tables(shop: Shop) -> list[str]:
    return [table for table in STORED_TABLES if should_validate(table, shop)]


def find_duplicate_key_values(df: DataFrame, key_columns: Iterable[str]) -> DataFrame:
    """Return duplicate key values with their `row_count`, ignoring keys that contain nulls."""
    return (
        df.select(*key_columns)
        .dropna()
        .groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_unique_key_violations(shop: Shop) -> DataFrame:
    key_checks = [
        (key, shop[key.table])
        for key in get_applicable_rules(UNIQUE_KEYS + _DELIVERY_KEYS, shop)
    ]
    emails = shop["shop_customer"].select(normalise_text("email").alias("email"))
    return union_all(
        find_duplicate_key_values(df, key.columns).select(
            lit(key.name).alias("rule"),
            concat_key(*key.columns).alias("key_value"),
            "row_count",
        )
        for key, df in [*key_checks, (_NORMALISED_EMAIL, emails)]
    )


def find_foreign_key_violations(shop: Shop) -> DataFrame:
    """Find orphaned foreign keys. Ids are pre-aggregated to keep duplicates out of the join."""
    orphans = []
    for parent, foreign_keys in _group_rules(shop, FOREIGN_KEYS, "parent").items():
        references = union_all(
            shop[fk.table].selectExpr(
                f"'{fk.table}' AS table_name",
                f"'{fk.column}' AS column_name",
                f"{fk.column} AS missing_id",
            )
            for fk in foreign_keys
        )
        counts = (
            references.dropna()
            .groupBy(references.columns)
            .agg(count("*").alias("row_count"))
        )
        parent_ids = shop[parent].select(
            col(TABLES[parent].id_column).alias("missing_id")
        )
        orphans.append(
            counts.join(parent_ids, "missing_id", "left_anti").select(counts.columns)
        )
    return union_all(orphans)


def find_check_violations(shop: Shop) -> DataFrame:
    """Return each check violation with its row key and invalid value, in one scan per table."""

    def build_violation_struct(check: Check | JsonCheck):
        return struct(
            when(check.is_broken(), check.name).alias("rule"),
            col(check.column).cast("string").alias("value"),
        )

    return union_all(
        shop[table]
        .filter(reduce(or_, (check.is_broken() for check in checks)))
        .select(
            inline(array(*map(build_violation_struct, checks))),
            concat_key(*TABLES[table].key).alias("row_key"),
        )
        for table, checks in _group_rules(shop, _ROW_CHECKS, "table").items()
    ).dropna(subset="rule")


def summarise_checks(shop: Shop, violations: DataFrame) -> DataFrame:
    """Return one summary row per check, including checks that passed."""
    row_counts = union_all(
        shop[table]
        .agg(count("*").alias("checked"))
        .select(explode(lit([check.name for check in checks])).alias("rule"), "checked")
        for table, checks in _group_rules(shop, _ROW_CHECKS, "table").items()
    )
    violation_counts = violations.groupBy("rule").agg(count("*").alias("violations"))
    summary = row_counts.join(violation_counts, "rule", "left").fillna(0)
    return summary.withColumn("passed", col("violations") == 0)


def profile_text_columns(shop: Shop) -> DataFrame:
    """Profile nulls and lengths for every length-limited text column, in one scan per table."""

    def build_profile_struct(limit: TextLimit):
        null_count = count_if(isnull(limit.column))
        too_long_count = count_if(limit.is_exceeded())
        violation_count = (
            too_long_count + null_count
            if limit.column in required_columns(limit.table)
            else too_long_count
        )
        return struct(
            lit(limit.name).alias("column_name"),
            lit(limit.max_length).alias("max_allowed"),
            null_count.alias("nulls"),
            too_long_count.alias("too_long"),
            F.max(length(limit.column)).alias("max_length"),
            (violation_count == 0).alias("passed"),
        )

    return union_all(
        shop[table].agg(array(*map(build_profile_struct, limits)).alias("profiles"))
        for table, limits in _group_rules(shop, TEXT_LIMITS, "table").items()
    ).select(inline("profiles"))


def count_missing_values(shop: Shop) -> DataFrame:
    """Count the nulls in every required column, in one scan per table."""

    def count_nulls(table: str) -> DataFrame:
        structs_sql = ", ".join(
            f"struct('{table}.{column}' AS column_name, count(*) AS checked,"
            f" count(*) - count({column}) AS nulls)"
            for column in required_columns(table)
        )
        return shop[table].selectExpr(f"array({structs_sql}) AS columns")

    null_counts = union_all(map(count_nulls, _list_stored_tables(shop))).select(
        inline("columns")
    )
    return null_counts.withColumn("passed", col("nulls") == 0)


def profile_primary_keys(shop: Shop) -> DataFrame:
    """Compare each stored table's row count with its distinct primary key count."""
    counts = union_all(
        shop[table].selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS checked",
            f"count(DISTINCT {', '.join(TABLES[table].key)}) AS distinct_keys",
        )
        for table in _list_stored_tables(shop)
    )
    return counts.withColumn("passed", col("checked") == col("distinct_keys"))


def run_dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column that the model requires."""
    return count_missing_values(ShopWithArchive(spark, data_dir))


def run_dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every row in the stored tables has a unique primary key."""
    return profile_primary_keys(ShopWithArchive(spark, data_dir))


def run_dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate values in unique keys and feed ids."""
    return find_unique_key_violations(ShopWithArchive(spark, data_dir))


def run_dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all foreign keys and list the referenced ids missing from their parent tables."""
    return find_foreign_key_violations(ShopWithArchive(spark, data_dir))


def run_dq_check_constraints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store and count the violations of each range, allowed-values or cross-column rule."""
    shop = ShopWithArchive(spark, data_dir).branch(target)
    shop.publish(
        {"check_violation": Replace(rebalance_for_write(find_check_violations(shop)))}
    )
    return summarise_checks(shop, shop["check_violation"])


def run_dq_required_and_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check text columns for missing required values and values over the length limit."""
    return profile_text_columns(ShopWithArchive(spark, data_dir))
