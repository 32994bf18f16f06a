"""Test that a tenant bulk insert validates each row and remaps foreign keys to the new IDs."""

import pytest

from shoptally import Shop, ShopError
from shoptally.errors import InputError
from shoptally.plans.tenancy.bulk_insert import run_tenant_bulk_insert
from tests.support.exports import after_export, write_export
from tests.support.results import collect_rows


@pytest.fixture
def folder(export) -> str:
    return export(
        tenant=[{}, {}, {"is_active": False}],
        shop_customer=[{"customer_id": 50, "tenant_id": 2, "email": "taken"}],
        product=[{"product_id": 60, "tenant_id": 2, "sku": "taken"}],
        sales_order=[{"order_id": 70, "tenant_id": 2, "customer_id": 50}],
    )


def test_reports_first_validation_failure_per_row_and_applies_defaults(
    spark, folder, target, tmp_path, no_broadcasts
):
    null_fields = {"order_date": None, "status": None, "discount_amount": None}
    incoming_dir = write_export(
        tmp_path / "offer",
        shop_customer=[
            {"tenant_id": None, "email": "a"},
            {"full_name": "n" * 151},
            {"full_name": "n" * 151, "email": "a"},
            {"email": "a", "is_active": None, "created_at": None},
            {"email": "a"},
            {"email": "taken"},
            {"email": "A", "is_active": False},
        ],
        product=[
            {"unit_price": None, "stock_quantity": None},
            {"unit_price": 0},
            {"stock_quantity": None, "reorder_level": None},
            {"sku": "taken"},
        ],
        sales_order=[
            {"customer_id": 7} | null_fields,
            {"customer_id": 5},
            {"customer_id": 50},
            {"customer_id": 5, "discount_amount": -1},
            {"customer_id": 4},
        ],
    )
    assert collect_rows(
        run_tenant_bulk_insert(
            spark, folder, incoming_dir, 1, target, after_export(days=1)
        )
    ) == [
        ("product", 1, "MISSING", None, None, None),
        ("product", 2, "BAD_VALUE", None, None, None),
        ("product", 3, "INSERTED", 61, None, "5"),
        ("product", 4, "DUPLICATE", None, None, None),
        ("sales_order", 1, "INSERTED", 71, 52, "PENDING"),
        ("sales_order", 2, "NO_PARENT", None, None, None),
        ("sales_order", 3, "NO_PARENT", None, None, None),
        ("sales_order", 4, "BAD_VALUE", None, None, None),
        ("sales_order", 5, "INSERTED", 72, 51, "PAID"),
        ("shop_customer", 1, "BLOCKED", None, None, None),
        ("shop_customer", 2, "MISSING", None, None, None),
        ("shop_customer", 3, "TOO_LONG", None, None, None),
        ("shop_customer", 4, "INSERTED", 51, None, "true"),
        ("shop_customer", 5, "DUPLICATE", None, None, None),
        ("shop_customer", 6, "DUPLICATE", None, None, None),
        ("shop_customer", 7, "INSERTED", 52, None, "false"),
    ]
    shop = Shop(spark, target)
    assert shop.edition == 1
    defaulted_df = shop["sales_order"].filter("order_id = 71")
    assert collect_rows(defaulted_df, "order_date", "discount_amount") == [
        (after_export(days=1), 0)
    ]
    quarantined_rows = collect_rows(
        shop["product_insert_quarantine"], "source_id", "stock_quantity"
    )
    assert quarantined_rows == [(1, None), (2, 10), (4, 10)]
    audit_rows = collect_rows(shop["audit_event"], "entity_id", "action_type")
    assert audit_rows == [("71", "INSERT"), ("72", "INSERT")]
    rerun_df = run_tenant_bulk_insert(spark, folder, incoming_dir, 1, target)
    assert rerun_df.filter("verdict = 'INSERTED'").isEmpty()


def test_rejected_insert_commits_nothing(spark, folder, target, tmp_path):
    duplicate_products = [{"product_id": 1, "sku": sku} for sku in "ab"]
    incoming_dir = write_export(
        tmp_path / "offer", shop_customer=[{"email": "a"}], product=duplicate_products
    )
    for tenant_id in (3, 4):
        with pytest.raises(ShopError, match="54001"):
            run_tenant_bulk_insert(spark, folder, incoming_dir, tenant_id, target)
    with pytest.raises(
        InputError, match="several offered rows of product have the id 1"
    ):
        run_tenant_bulk_insert(spark, folder, incoming_dir, 1, target)
    assert Shop(spark, target).edition == 0
