"""Tenant isolation: a session reads and writes only its own tenant's rows."""

from pathlib import Path

import pytest

from shoptally import Shop, ShopError
from shoptally.catalog import all_jobs, read_reference_sql
from shoptally.errors import InputError
from shoptally.plans.tenancy.guard import run_tenant_write_guard
from shoptally.plans.tenancy.scope import TENANT_TABLES, TenantScope
from shoptally.plans.tenancy.sessions import TenantSession, run_tenant_scoped_export
from tests.support.exports import copy_export, make_order_request, read_rows
from tests.support.results import assert_matches_sql, collect_rows


@pytest.fixture
def folder(export) -> str:
    return export(
        tenant=[{}, {}, {"is_active": False}],
        shop_customer=[{}, {"tenant_id": 2}],
        sales_order=[{}, {"tenant_id": 2, "customer_id": 2}, {"tenant_id": 3}],
        order_item=[{"order_id": order_id} for order_id in (1, 2, 3, 4)],
        order_command=[
            make_order_request("a"),
            make_order_request("b", tenant_id=2, session_tenant_id=2),
            make_order_request("c", tenant_id=2),
        ],
    )


def test_session_is_empty_until_tenant_is_set_and_rejects_tenant_change(spark, folder):
    session = TenantSession(spark, folder)
    other_session = TenantSession(spark, folder, 2)
    query = "SELECT order_id FROM order_item"
    assert session.sql(query).isEmpty()
    session.set_tenant(1)
    with pytest.raises(PermissionError):
        session.set_tenant(2)
    assert (
        collect_rows(session.sql(query)),
        collect_rows(other_session.sql(query)),
    ) == ([(1,)], [(2,)])


def test_session_registers_tenant_access_function_and_rfm_view(spark, folder):
    session = TenantSession(spark, folder, 2)
    session.offer("customer_rfm")
    assert collect_rows(
        session.sql("SELECT id FROM range(5), LATERAL tenant_access(id)")
    ) == [(2,)]
    assert collect_rows(session.sql("SELECT customer_id FROM vw_customer_rfm")) == [
        (2,)
    ]


@pytest.mark.parametrize("tenant", [3, 4])
def test_inactive_or_unknown_tenant_is_rejected(spark, folder, target, tenant):
    with pytest.raises(ShopError) as exc_info:
        run_tenant_scoped_export(spark, folder, target, tenant)
    assert exc_info.value.code == 54001
    assert not Path(target).exists()


def test_export_contains_complete_rows_for_single_tenant(spark, folder, target):
    run_tenant_scoped_export(spark, folder, target, tenant_id=2)
    exported = Shop(spark, f"{target}/tenant-2")
    source = Shop(spark, folder)
    for table in ("sales_order", "order_item"):
        assert collect_rows(exported[table]) == collect_rows(
            source[table].filter("order_id = 2")
        )
    assert "order_command" not in exported


@pytest.mark.parametrize(
    "report",
    [
        "abc_classes",
        "cohort_retention",
        "customer_clv",
        "pareto_customers",
        "product_month_ranking",
        "stock_cover",
    ],
)
def test_report_is_unaffected_by_other_tenants(spark, messy, folder, tmp_path, report):
    job = all_jobs()[report]
    tenant_rows = {
        table: [row for row in read_rows(messy, table) if row["tenant_id"] == 1]
        for table in TENANT_TABLES
    }
    single_tenant_dir = copy_export(messy, tmp_path / "alone", **tenant_rows)
    session = TenantSession(spark, messy, 1)
    session.offer(report)
    for result_df in (
        job(spark, messy, tenant_id=1),
        session.sql(f"SELECT * FROM vw_{report}"),
    ):
        assert_matches_sql(result_df, read_reference_sql(job), single_tenant_dir)
    with pytest.raises(ShopError, match="54001"):
        job(spark, folder, tenant_id=3)


def create_products_df(spark, *overrides: dict):
    defaults = {
        "tenant_id": "2",
        "category_id": "1",
        "sku": "A",
        "name": "Product",
        "unit_price": "5",
    }
    rows = [tuple((defaults | override).values()) for override in overrides]
    return spark.createDataFrame(
        rows, ", ".join(f"{column} string" for column in defaults)
    )


def test_insert_fails_atomically_on_cross_tenant_or_invalid_row(spark, folder, target):
    scope = TenantScope(Shop(spark, folder).branch(target), 2)
    with pytest.raises(PermissionError):
        scope.insert(
            "product", create_products_df(spark, {}, {"tenant_id": None, "sku": "B"})
        )
    with pytest.raises(InputError, match="MISSING"):
        scope.insert(
            "product", create_products_df(spark, {}, {"unit_price": None, "sku": "B"})
        )
    scope.insert("product", create_products_df(spark, {}))
    with pytest.raises(InputError, match="DUPLICATE"):
        scope.insert("product", create_products_df(spark, {"sku": "B"}, {}))
    stored_df = Shop(spark, target)["product"].filter("product_id > 0")
    assert collect_rows(stored_df, "sku", "stock_quantity", "reorder_level") == [
        ("A", 0, 5)
    ]


def test_order_insert_requires_visible_customer_and_is_audited(spark, folder, target):
    scope = TenantScope(Shop(spark, folder).branch(target), 2)
    orders_df = spark.range(1, 3).selectExpr("2 AS tenant_id", "id AS customer_id")
    with pytest.raises(InputError, match="NO_PARENT"):
        scope.insert("sales_order", orders_df, audited=True)
    inserted_order = scope.insert(
        "sales_order", orders_df.filter("customer_id = 2"), audited=True
    ).first()
    shop = Shop(spark, target)
    assert (shop.edition, inserted_order.status) == (
        1,
        "PENDING",
    ) and inserted_order.order_id > 4
    audit_rows = collect_rows(
        shop["audit_event"], "tenant_id", "entity_id", "action_type"
    )
    assert audit_rows == [(2, str(inserted_order.order_id), "INSERT")]


def test_write_guard_partitions_allowed_requests_by_tenant(spark, folder, target):
    run_tenant_write_guard(spark, folder, target)
    shop = Shop(spark, target)
    allowed_df = shop["allowed_command"]
    assert collect_rows(allowed_df, "tenant_id", "idempotency_key") == [
        (1, "a"),
        (2, "b"),
    ]
    partition_dirs = {Path(file).parent.name for file in allowed_df.inputFiles()}
    assert partition_dirs == {"tenant_id=1", "tenant_id=2"}
    assert collect_rows(shop["command_quarantine"], "idempotency_key", "verdict") == [
        ("c", "BLOCKED")
    ]
