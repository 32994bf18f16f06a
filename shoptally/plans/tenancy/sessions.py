"""Sessions that expose only one tenant's rows, and no rows until a tenant is set.

This prevents accidental cross-tenant leaks. It is not a security boundary against users with direct
file access; that requires storage-level permissions.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptally.errors import ShopError
from shoptally.model.tables import TABLES
from shoptally.operators.groups import union_all
from shoptally.plans.reports import customers, inventory, products
from shoptally.plans.reports.sales import (
    MONTHLY_SALES_VIEW,
    get_finalised_lines,
    monthly_sales,
    order_totals,
    read_sales,
)
from shoptally.plans.tenancy.scope import PARENTS, TENANT_TABLES, TenantScope
from shoptally.session import run_concurrently
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace
from shoptally.sources.scratch import new_output_folder
from shoptally.sources.shop import Shop, ShopWithArchive


class TenantSession(TenantScope):
    """A `TenantScope` with an isolated Spark session for SQL queries.

    Registers the tenant's tables as temp views under their usual names, the `vw_monthly_sales`
    view, and the table function `tenant_access(id)`, which returns a row only for the session's
    tenant. Use `offer` to register additional report views.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, tenant_id: int | None = None
    ):
        self.spark = spark.newSession()
        super().__init__(ShopWithArchive(self.spark, data_dir), tenant_id)
        self._offered: dict[str, datetime] = {}
        self._register_names()

    def set_tenant(self, tenant_id: int) -> None:
        super().set_tenant(tenant_id)
        self._register_names()
        for report, as_of in list(self._offered.items()):
            self.offer(report, as_of=as_of)

    def sql(self, query: str) -> DataFrame:
        return self.spark.sql(query)

    def offer(self, *reports: str, as_of: datetime = DEFAULT_AS_OF) -> None:
        """Register reports (all by default) as `vw_<report>` views of the tenant's current rows.

        The views are empty until a tenant is set, at which point they are refreshed.
        """
        sales_df = self._sales()
        customers_df = self["shop_customer"]
        products_df = self["product"]
        lines_df = get_finalised_lines(self["sales_order"], self._shop["order_item"])
        builders = {
            "customer_rfm": lambda: customers.customer_rfm(
                sales_df, customers_df, as_of
            ),
            "pareto_customers": lambda: customers.pareto_customers(
                sales_df, customers_df
            ),
            "customer_clv": lambda: customers.customer_clv(sales_df, customers_df),
            "cohort_retention": lambda: customers.cohort_retention(self["sales_order"]),
            "abc_classes": lambda: products.abc_classes(lines_df, products_df),
            "product_month_ranking": lambda: products.product_month_ranking(
                lines_df, products_df
            ),
            "stock_cover": lambda: inventory.stock_cover(
                products_df, self["stock_movement"], as_of
            ),
        }
        for report in reports or builders:
            builders[report]().createOrReplaceTempView(f"vw_{report}")
            self._offered[report] = as_of

    def _sales(self) -> DataFrame:
        return order_totals(self["sales_order"], self._shop["order_item"])

    def _register_names(self) -> None:
        for name in (*TENANT_TABLES, *PARENTS):
            self[name].createOrReplaceTempView(name)
        monthly_sales(self._sales()).createOrReplaceTempView(MONTHLY_SALES_VIEW)
        tenant_literal = "NULL" if self.tenant_id is None else self.tenant_id
        self.spark.sql(
            "CREATE OR REPLACE TEMPORARY FUNCTION tenant_access(id BIGINT)"
            f" RETURNS TABLE (granted BOOLEAN) RETURN SELECT true WHERE id = {tenant_literal}"
        )


def run_tenant_scoped_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tenant_id: int | None = None,
) -> DataFrame:
    """Export a tenant's rows to `<target>/tenant-<id>`. Defaults to the lowest active tenant id."""
    shop = ShopWithArchive(spark, data_dir)
    if tenant_id is None:
        tenant_id = (
            shop["tenant"].filter("is_active").agg(F.min("tenant_id")).first()[0]
        )
    scoped_shop = TenantScope(shop, tenant_id)
    tables = (*TENANT_TABLES, *PARENTS)
    if tenant_id is not None:
        export = Shop(spark, f"{target or new_output_folder(spark)}/tenant-{tenant_id}")
        export.publish({name: Replace(scoped_shop[name]) for name in tables})
        scoped_shop = export
    return union_all(
        scoped_shop[name].select(
            lit(name).alias("table_name"),
            col(TABLES[name].id_column).alias("row_id"),
            lit(tenant_id).cast("bigint").alias("tenant_id"),
        )
        for name in tables
    )


def run_tenant_session_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the monthly sales view from four sessions to demonstrate tenant isolation.

    FIRST uses the lowest active tenant id and LAST the highest active one with orders. INACTIVE
    requests the lowest inactive one and is rejected. UNSET never sets a tenant.
    """
    shop = ShopWithArchive(spark, data_dir)
    order_tenants_df = (
        shop["sales_order"]
        .select("tenant_id", lit(True).alias("has_orders"))
        .distinct()
    )
    tenant_by_session = (
        shop["tenant"]
        .join(order_tenants_df, "tenant_id", "left")
        .selectExpr(
            "min(tenant_id) FILTER (WHERE is_active) AS FIRST",
            "max(tenant_id) FILTER (WHERE is_active AND has_orders) AS LAST",
            "min(tenant_id) FILTER (WHERE NOT is_active) AS INACTIVE",
            "NULL AS UNSET",
        )
        .first()
        .asDict()
    )

    def add_session_columns(
        name: str, tenant_id: int | None, monthly_df: DataFrame
    ) -> DataFrame:
        return monthly_df.select(
            lit(name).alias("session_name"),
            "month_start",
            lit(tenant_id).cast("bigint").alias("tenant_id"),
            *monthly_df.columns[1:],
        )

    def query_session(name: str) -> DataFrame:
        try:
            session = TenantSession(spark, data_dir, tenant_by_session[name])
        except ShopError:
            session = TenantSession(spark, data_dir)
        return add_session_columns(
            name, session.tenant_id, session.sql(f"SELECT * FROM {MONTHLY_SALES_VIEW}")
        )

    results = run_concurrently(
        {name: partial(query_session, name) for name in tenant_by_session}
    )
    # A union uses the session of its first DataFrame, which should be the caller's session.
    empty_df = add_session_columns("", None, monthly_sales(read_sales(shop))).limit(0)
    return union_all([empty_df, *results.values()])
