"""Tenant-scoped read and write access to a shop's tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shoptally.errors import ErrorCode, InputError, ShopError
from shoptally.model.constraints import FOREIGN_KEYS, UNIQUE_KEYS, get_applicable_rules
from shoptally.model.tables import TABLES
from shoptally.operators.groups import lookup_join, filter_by_keys
from shoptally.plans.history.audit import AUDIT, build_insert_audit_append
from shoptally.plans.loading.migration import apply_defaults
from shoptally.plans.loading.screening import validate_rows
from shoptally.plans.quality.constraints import find_duplicate_key_values
from shoptally.sources.changes import Append
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop, ShopWithArchive, conform_to_schema

# Tables filtered directly by tenant_id, and child tables filtered through their parent.
TENANT_TABLES = ("shop_customer", "product", "sales_order")
PARENTS = {
    "order_item": "sales_order",
    "payment": "sales_order",
    "stock_movement": "product",
}


def require_active_tenant(shop: Shop, tenant_id: int) -> int:
    """Return the tenant id, or raise ShopError if the tenant is unknown or inactive."""
    if (
        shop["tenant"]
        .filter("is_active")
        .filter(col("tenant_id") == tenant_id)
        .isEmpty()
    ):
        raise ShopError(
            ErrorCode.TENANT_NOT_ACTIVE, f"tenant {tenant_id} is unknown or inactive"
        )
    return int(tenant_id)


class TenantScope:
    """A view of a shop filtered to one tenant's rows. The tenant can be set only once."""

    def __init__(self, shop: Shop, tenant_id: int | None = None):
        self._shop = shop
        self._tenant_id = (
            None if tenant_id is None else require_active_tenant(shop, tenant_id)
        )

    @property
    def tenant_id(self) -> int | None:
        return self._tenant_id

    def set_tenant(self, tenant_id: int) -> None:
        if self._tenant_id is not None:
            raise PermissionError(
                f"this session already belongs to tenant {self._tenant_id}"
            )
        self._tenant_id = require_active_tenant(self._shop, tenant_id)

    def __getitem__(self, name: str) -> DataFrame:
        """Return the tenant's rows from a table in PARENTS or any table with a `tenant_id`."""
        df = self._shop[name]
        if parent := PARENTS.get(name):
            return lookup_join(
                df, self[parent], TABLES[parent].key, "left_semi"
            ).select(df.columns)
        return df.filter(self._is_own())

    def insert(self, name: str, df: DataFrame, audited: bool = False) -> DataFrame:
        """Append rows to a table with a `tenant_id` and return the stored rows.

        Applies defaults and generates missing customer, product and order ids. The whole insert is
        rejected if any row belongs to another tenant or violates a constraint. With `audited`, new
        orders are written to the audit trail in the same edition.
        """
        now = datetime.now(UTC)
        df = materialize(conform_to_schema(df, name))
        if not df.filter(~self._is_own().eqNullSafe(True)).isEmpty():
            raise PermissionError(
                f"only rows of tenant {self._tenant_id} may be added to {name}"
            )
        df = materialize(self._with_ids(name, apply_defaults(df, name, now)))
        self._check(name, df)
        changes = {name: Append(df)}
        if audited and name == "sales_order":
            changes[AUDIT] = build_insert_audit_append(self._shop, df, now)
        self._shop.publish(changes)
        return self._shop.last_written(name)

    def _with_ids(self, name: str, df: DataFrame) -> DataFrame:
        if name not in TENANT_TABLES:
            return df
        has_id = isnotnull(TABLES[name].id_column)
        assigned_df = self._shop.ids.assign(df.filter(~has_id), name, df.columns)
        return df.filter(has_id).unionByName(assigned_df)

    def _check(self, name: str, df: DataFrame) -> None:
        """Validate constraints on new rows. Foreign keys must reference tenant-visible rows."""
        foreign_keys = [
            fk
            for fk in get_applicable_rules(FOREIGN_KEYS, self._shop)
            if fk.table == name
        ]
        parent_dfs = {
            fk.parent: (self if fk.parent in TENANT_TABLES else self._shop)[fk.parent]
            for fk in foreign_keys
        }
        if (
            invalid_row := validate_rows(name, df, parent_dfs)
            .filter("verdict IS NOT NULL")
            .first()
        ):
            raise InputError(f"a new row of {name} is refused as {invalid_row.verdict}")
        for key in (
            TABLES[name].key,
            *(key.columns for key in UNIQUE_KEYS if key.table == name),
        ):
            existing_keys_df = filter_by_keys(self._shop[name], df, key).select(*key)
            if not find_duplicate_key_values(
                df.select(*key).union(existing_keys_df), key
            ).isEmpty():
                raise InputError(f"a new row of {name} is refused as DUPLICATE")

    def _is_own(self) -> Column:
        return col("tenant_id") == self._tenant_id


def open_scoped_shop(
    spark: SparkSession, data_dir: str, tenant_id: int | None
) -> Shop | TenantScope:
    """Open the shop, scoped to `tenant_id` if one is given."""
    shop = ShopWithArchive(spark, data_dir)
    return shop if tenant_id is None else TenantScope(shop, tenant_id)
