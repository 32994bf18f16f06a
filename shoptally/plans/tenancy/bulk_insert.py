"""Bulk insert of a tenant's customers, products and orders from its source system.

Input rows carry source IDs, which are meaningful only within one batch. Accepted rows get new IDs
in source ID order, and orders are remapped to the new customer IDs. Unlike in `TenantScope.insert`,
an invalid row doesn't fail the batch: it is written to `<table>_insert_quarantine` with its
original values.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from shoptally.errors import InputError
from shoptally.model.constraints import UNIQUE_KEYS
from shoptally.model.tables import TABLES
from shoptally.operators.groups import lookup_join, filter_by_keys, union_all
from shoptally.operators.ranking import add_row_numbers
from shoptally.plans.history.audit import AUDIT, build_insert_audit_append
from shoptally.plans.loading.migration import apply_defaults
from shoptally.plans.loading.screening import validate_rows
from shoptally.plans.quality.constraints import find_duplicate_key_values
from shoptally.plans.tenancy.scope import TENANT_TABLES, require_active_tenant
from shoptally.session import run_concurrently
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Append
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop, conform_to_schema

# Receipts show the stored value of one column per table, chosen because it is usually defaulted.
_RECEIPT_DEFAULT_COLUMNS = {
    "shop_customer": "is_active",
    "product": "reorder_level",
    "sales_order": "status",
}


def bulk_insert(
    shop: Shop,
    tenant_id: int,
    inputs: Mapping[str, DataFrame],
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert each table's rows from `inputs` in one commit and return a receipt per row.

    Missing values get their defaults, with `as_of` used for timestamps. A row's verdict is BLOCKED
    if it doesn't belong to the tenant, else the first failure from `validate_rows`, else INSERTED.
    An order's customer must be inserted in the same batch, and an email or SKU that already exists
    for any tenant is a DUPLICATE, so resubmitting a batch inserts nothing. Every inserted order is
    audited.
    """
    if unsupported_tables := inputs.keys() - set(TENANT_TABLES):
        raise InputError(
            f"a tenant can't insert into {', '.join(sorted(unsupported_tables))}"
        )
    inserter = _BulkInserter(
        shop, require_active_tenant(shop, tenant_id), inputs, as_of
    )

    def insert_customers_and_orders() -> DataFrame:
        customer_receipts = inserter.into("shop_customer")
        id_map = shop.last_written(_id_map_table_name("shop_customer"))
        order_receipts = inserter.into(
            "sales_order", id_map.toDF("customer_id", "new_customer_id")
        )
        shop.publish(
            {
                AUDIT: build_insert_audit_append(
                    shop, shop.last_written("sales_order"), as_of
                )
            }
        )
        return customer_receipts.union(order_receipts)

    tasks = {
        "orders": insert_customers_and_orders,
        "products": lambda: inserter.into("product"),
    }
    with shop.one_edition():
        return union_all(run_concurrently(tasks).values())


def _id_map_table_name(table: str) -> str:
    return f"{table}_source_id"


def _quarantine_table_name(table: str) -> str:
    return f"{table}_insert_quarantine"


@dataclass(frozen=True)
class _BulkInserter:
    shop: Shop
    tenant_id: int
    offered: Mapping[str, DataFrame]
    as_of: datetime

    def into(self, table: str, customer_id_map: DataFrame | None = None) -> DataFrame:
        """Insert one table's rows and return their receipts.

        `customer_id_map` maps source customer IDs to the newly assigned IDs.
        """
        id_column = TABLES[table].id_column
        df = conform_to_schema(self.offered.get(table, self.shop.spark.range(0)), table)
        matches_tenant = col("tenant_id").eqNullSafe(self.tenant_id)
        validated = materialize(
            self._judge(table, df.filter(matches_tenant), customer_id_map)
        )
        blocked = df.filter(~matches_tenant).withColumn("verdict", lit("BLOCKED"))
        rejected = blocked.union(
            validated.filter("verdict IS NOT NULL").select("offer.*", "verdict")
        )

        accepted = validated.filter("verdict IS NULL").select(df.columns)
        with_ids = inserts = self._number(
            table, accepted.withColumnRenamed(id_column, "source_id")
        )
        if customer_id_map is not None:
            inserts = lookup_join(with_ids, customer_id_map, ["customer_id"])
            inserts = inserts.withColumn("customer_id", col("new_customer_id"))
        self.shop.publish(
            {
                table: Append(conform_to_schema(inserts, table)),
                _id_map_table_name(table): Append(
                    with_ids.select("source_id", id_column)
                ),
                _quarantine_table_name(table): Append(
                    rejected.withColumnRenamed(id_column, "source_id")
                ),
            }
        )
        return self._receipts(table)

    def _judge(
        self, table: str, df: DataFrame, customer_id_map: DataFrame | None
    ) -> DataFrame:
        """Apply defaults and add a `verdict`. Rejected rows keep their input values in `offer`."""
        parents = {
            name: self.shop[name]
            for name in ("tenant", "category")
            if name in self.shop
        }
        if customer_id_map is not None:
            parents["shop_customer"] = customer_id_map
        with_defaults = apply_defaults(
            df.withColumn("offer", struct("*")), table, self.as_of
        )
        validated = validate_rows(table, with_defaults, parents)
        for unique_key in UNIQUE_KEYS:
            if unique_key.table == table and table in self.shop:
                existing_keys = self.shop[table].select(*unique_key.columns)
                duplicate_keys = filter_by_keys(
                    existing_keys, df, unique_key.columns
                ).distinct()
                conflicts = duplicate_keys.withColumn("clash", lit("DUPLICATE"))
                validated = lookup_join(validated, conflicts, unique_key.columns)
                validated = validated.withColumn(
                    "verdict", coalesce("verdict", "clash")
                ).drop("clash")
        return validated.withColumn("offer", when(isnotnull("verdict"), col("offer")))

    def _number(self, table: str, accepted: DataFrame) -> DataFrame:
        if duplicate := find_duplicate_key_values(accepted, ["source_id"]).first():
            raise InputError(
                f"several offered rows of {table} have the id {duplicate.source_id}"
            )
        last_id = self.shop.ids.last(table)[table]
        return materialize(
            add_row_numbers(accepted, TABLES[table].id_column, ["source_id"], last_id)
        )

    def _receipts(self, table: str) -> DataFrame:
        last_written = self.shop.last_written
        id_column = TABLES[table].id_column
        customer_id_expr = "customer_id" if table == "sales_order" else "bigint(NULL)"
        written_rows = last_written(_id_map_table_name(table)).join(
            last_written(table), id_column
        )
        inserted = written_rows.selectExpr(
            "source_id",
            "'INSERTED' AS verdict",
            f"{id_column} AS new_id",
            f"{customer_id_expr} AS new_customer_id",
            f"string({_RECEIPT_DEFAULT_COLUMNS[table]}) AS default_value",
        )
        rejected = last_written(_quarantine_table_name(table)).select(
            "source_id", "verdict"
        )
        return union_all([inserted, rejected]).select(
            lit(table).alias("table_name"), "*"
        )


def run_tenant_bulk_insert(
    spark: SparkSession,
    data_dir: str,
    offered_dir: str,
    tenant_id: int,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert a tenant's customers, products and orders from `offered_dir`, assigning new IDs."""
    source = Shop(spark, offered_dir)
    if not (
        inputs := {table: source[table] for table in TENANT_TABLES if table in source}
    ):
        raise InputError(f"there are no customers, products or orders in {offered_dir}")
    return bulk_insert(Shop(spark, data_dir).branch(target), tenant_id, inputs, as_of)
