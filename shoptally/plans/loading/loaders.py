"""Load an export into the model. Rows that violate a constraint go to `<table>_quarantine`."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit, when

from shoptally.functions.commerce import line_total
from shoptally.functions.money import money_sum
from shoptally.model.constraints import FOREIGN_KEYS, get_applicable_rules
from shoptally.model.tables import TABLES
from shoptally.operators.groups import lookup_join, filter_by_keys, union_all
from shoptally.plans.loading.screening import validate_rows
from shoptally.session import run_concurrently
from shoptally.sources.changes import Replace
from shoptally.sources.shop import Shop

# Returns the input rows of a table, given its name.
Reader = Callable[[str], DataFrame]

MASTER_TABLES = ("tenant", "shop_customer", "product")
ORDER_TABLES = ("sales_order", "order_item")
FEED_TABLES = ("outbox_event", "idempotency_ledger")

# Number of times a feed row occurs in the input. Only quarantine tables retain this column.
COPY_COUNT_COLUMN = "copies"

# Maps each ledger table to the column summed for its control total.
CONTROL_COLUMNS = {"payment": "amount", "stock_movement": "quantity"}


def quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


def load_table(
    model: Shop, table: str, rows: DataFrame, append: bool = False
) -> DataFrame:
    """Validate rows against the model's parent tables, publish them, and return them with verdicts.

    With `append`, the table and its quarantine each skip ids they already store or have archived.
    A quarantined row is still loaded once it becomes valid, e.g. after its parent order arrives.
    """
    parents = [
        fk.parent
        for fk in get_applicable_rules(FOREIGN_KEYS, model)
        if fk.table == table
    ]
    validated = validate_rows(
        table, rows, {parent: model.checked(parent) for parent in parents}
    )
    quarantine_table = quarantine_table_name(table)
    key_cols = TABLES[table].key
    table_columns = {
        table: rows.drop(COPY_COUNT_COLUMN).columns,
        quarantine_table: validated.columns,
    }
    exists_in = dict.fromkeys(table_columns, lit(False))
    for name in table_columns:
        if append and name in model:
            existing = filter_by_keys(model.with_archive(name), rows, key_cols)
            existing = existing.selectExpr(*key_cols, f"true AS in_{name}")
            validated, exists_in[name] = lookup_join(
                validated, existing, key_cols
            ), isnotnull(f"in_{name}")
    destination = (
        when(exists_in[table], None)
        .when(isnull("verdict"), table)
        .when(~exists_in[quarantine_table], quarantine_table)
    )
    return model.publish_routed(
        validated, destination, table_columns, append_to=table_columns if append else ()
    )


def load_master_data(reader: Reader, model: Shop, with_categories: bool) -> list[str]:
    """Atomically replace the model's master tables and return their names.

    Rejecting a tenant or category cascades to the rows that reference it.
    """
    parent_tables = ["tenant", "category"] if with_categories else ["tenant"]
    child_tables = ["shop_customer", "product"]
    with model.one_edition():
        _load_all(reader, model, parent_tables)
        _load_all(reader, model, child_tables)
        _publish_row_counts(
            model, parent_tables + child_tables, "master_data_load_report"
        )
    return parent_tables + child_tables


def load_orders(reader: Reader, model: Shop) -> None:
    """Atomically replace the model's orders and lines. Rejecting an order cascades to its lines."""
    with model.one_edition():
        load_table(model, "sales_order", reader("sales_order"))
        load_table(
            model,
            "order_item",
            reader("order_item").withColumn("line_total", line_total()),
        )
        _publish_row_counts(model, ORDER_TABLES, "order_load_report")


def load_ledgers(reader: Reader, model: Shop) -> dict[str, DataFrame]:
    """Atomically append new payments and stock movements; return all input rows with verdicts."""
    with model.one_edition():
        return _load_all(reader, model, [*CONTROL_COLUMNS], append=True)


def load_feeds(reader: Reader, model: Shop) -> dict[str, DataFrame]:
    """Replace the model's outbox and idempotency ledger with the deduplicated valid rows.

    Returns each table's distinct input rows, with their `copies` and `verdict` columns.
    """

    def read_deduplicated(table: str) -> DataFrame:
        df = reader(table)
        return df.groupBy(df.columns).agg(count("*").alias(COPY_COUNT_COLUMN))

    with model.one_edition():
        return _load_all(read_deduplicated, model, FEED_TABLES)


def _load_all(
    reader: Reader, model: Shop, tables: Sequence[str], append: bool = False
) -> dict[str, DataFrame]:
    return run_concurrently(
        {
            table: partial(load_table, model, table, reader(table), append)
            for table in tables
        }
    )


def _publish_row_counts(model: Shop, tables: Sequence[str], report_table: str) -> None:
    def count_rows(table: str) -> DataFrame:
        verdicts = union_all(
            [
                model[table].select(),
                model[quarantine_table_name(table)].select("verdict"),
            ]
        )
        return verdicts.selectExpr(
            f"'{table}' AS table_name",
            "count(*) - count(verdict) AS loaded",
            "count(verdict) AS rejected",
        )

    model.publish({report_table: Replace(union_all(map(count_rows, tables)))})


def _get_rejected_rows(model: Shop, tables: Sequence[str]) -> DataFrame:
    return union_all(
        model[quarantine_table_name(table)].selectExpr(
            f"'{table}' AS table_name",
            f"{TABLES[table].id_column} AS row_id",
            "verdict AS reason",
        )
        for table in tables
    )


def run_load_master_data(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate and load tenants, customers and products; return the rejected rows."""
    source = Shop(spark, data_dir)
    model = source.branch(target, inherit=())
    return _get_rejected_rows(
        model, load_master_data(source.checked, model, "category" in source)
    )


def run_load_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate and load orders and their lines; return the rejected rows."""
    source = Shop(spark, data_dir)
    model = source.branch(target, inherit=MASTER_TABLES)
    load_orders(source.checked, model)
    return _get_rejected_rows(model, ORDER_TABLES)


def run_load_ledgers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append payments and stock movements; return input counts and control totals by verdict."""
    source = Shop(spark, data_dir)
    model = source.branch(target, inherit=("sales_order", "product"))
    entries = union_all(
        validated.selectExpr(
            f"'{table}' AS table_name",
            "coalesce(verdict, 'LOADED') AS verdict",
            f"{TABLES[table].id_column} AS id",
            f"{CONTROL_COLUMNS[table]} AS value",
        )
        for table, validated in load_ledgers(source.checked, model).items()
    )
    return entries.groupBy("table_name", "verdict").agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        money_sum("value").alias("control_total"),
    )


def run_load_integration_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate and load the outbox and idempotency ledger; return each distinct row's verdict."""
    source = Shop(spark, data_dir)
    model = source.branch(target, inherit=("tenant",))
    return union_all(
        validated.selectExpr(
            f"'{table}' AS table_name",
            "tenant_id",
            f"{TABLES[table].key[-1]} AS row_key",
            COPY_COUNT_COLUMN,
            "coalesce(verdict, 'LOADED') AS verdict",
        )
        for table, validated in load_feeds(source.checked, model).items()
    )
