"""Tests for the output and idempotency of load, migration and posting jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptally import Shop
from shoptally.errors import InputError
from shoptally.plans.loading import loaders, migration, posting
from tests.support.exports import add_file, read_rows, write_export
from tests.support.results import collect_rows, collect_values


def drop_column(folder: str, table: str, column: str) -> None:
    (file,) = Path(folder, f"{table}.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns(column), file)


@pytest.mark.parametrize(
    "load, tables",
    [
        (loaders.run_load_master_data, loaders.MASTER_TABLES),
        (loaders.run_load_orders, loaders.ORDER_TABLES),
        (loaders.run_load_ledgers, loaders.CONTROL_COLUMNS),
    ],
)
def test_every_row_is_loaded_or_quarantined_once(spark, messy, target, load, tables):
    assert collect_rows(load(spark, messy, target)) == collect_rows(
        load(spark, messy, target)
    )
    source_shop = Shop(spark, messy)
    target_shop = Shop(spark, target)
    for table in tables:
        columns = source_shop[table].columns
        quarantine_df = target_shop[loaders.quarantine_table_name(table)]
        combined_df = (
            target_shop[table].select(columns).union(quarantine_df.select(columns))
        )
        assert collect_rows(combined_df) == collect_rows(source_shop[table])
        assert None not in collect_values(quarantine_df, "verdict")


def test_load_orders_writes_line_totals_and_load_report(spark, export, target):
    folder = export(
        tenant=[{}],
        shop_customer=[{}],
        product=[{}],
        sales_order=[{}, {"status": "paid"}],
        order_item=[{"quantity": 3, "unit_price": 2.5}, {}, {"order_id": 2}],
    )
    loaders.run_load_orders(spark, folder, target)
    shop = Shop(spark, target)
    assert collect_rows(shop["order_item"], "order_item_id", "line_total") == [(1, 7.5)]
    assert collect_rows(shop["order_load_report"]) == [
        ("order_item", 1, 2),
        ("sales_order", 1, 1),
    ]


def test_category_constraints_are_enforced_when_export_has_categories(spark, export):
    folder = export(
        tenant=[{}],
        category=[{"name": "Books"}, {"name": "Books"}],
        product=[{"sku": "A"}, {"sku": "B", "category_id": 2}],
    )
    assert collect_rows(loaders.run_load_master_data(spark, folder)) == [
        ("category", 2, "DUPLICATE"),
        ("product", 2, "NO_PARENT"),
    ]


def test_missing_column_fails_entire_load(spark, export, target):
    folder = export(sales_order=[{}], order_item=[{}])
    drop_column(folder, "order_item", "quantity")
    with pytest.raises(InputError, match="order_item lacks the columns quantity"):
        loaders.run_load_orders(spark, folder, target)
    assert Shop(spark, target).written_tables == []


def test_quarantined_payment_is_loaded_after_its_order_arrives(spark, export, target):
    folder = export(payment=[{}])
    loaders.run_load_ledgers(spark, folder, target)
    add_file(folder, "sales_order", [{}])
    loaders.run_load_ledgers(spark, folder, target)
    assert collect_values(Shop(spark, target)["payment"], "payment_id") == [1]


def test_backfill_applies_defaults_to_legacy_files_and_is_idempotent(
    spark, tmp_path, target
):
    legacy_order = {"status": None, "discount_amount": None, "notes": ""}
    legacy_path = write_export(tmp_path / "legacy", sales_order=[legacy_order])
    drop_column(legacy_path, "sales_order", "tenant_id")
    current_path = write_export(
        tmp_path / "current", sales_order=[{"order_id": 2, "tenant_id": 7}]
    )

    migrated_df = migration.run_backfill_tenant_column(
        spark, current_path, legacy_path, target
    )

    assert collect_rows(migrated_df.drop("customer_id", "order_date")) == [
        (1, 1, "PENDING", 0, "", True),
        (2, 7, "PAID", 0, None, False),
    ]
    assert collect_rows(
        migration.run_backfill_tenant_column(spark, target, legacy_path)
    ) == collect_rows(migrated_df)


@pytest.mark.parametrize(
    "job, expected",
    [
        (posting.run_derive_payments, {"payment": 1, "sale_quarantine": 1}),
        (
            posting.run_derive_stock_movements,
            {"stock_movement": 1, "finalised_line_quarantine": 1},
        ),
        (
            posting.run_post_finalised_orders,
            {
                "payment": 1,
                "stock_movement": 1,
                "overdrawn_product": 1,
                "order_without_payment": 2,
            },
        ),
    ],
)
def test_posting_is_idempotent(spark, export, target, job, expected):
    folder = export(
        product=[{"stock_quantity": 1}],
        sales_order=[{}, {"discount_amount": 100}, {}, {"status": "PENDING"}],
        order_item=[{"quantity": 3}, {"order_id": 2, "product_id": 9}, {"order_id": 4}],
    )
    job(spark, folder, target)
    first_run_stock = collect_values(Shop(spark, target)["product"], "stock_quantity")
    job(spark, folder, target)
    shop = Shop(spark, target)
    assert {table: shop[table].count() for table in expected} == expected
    assert collect_values(shop["product"], "stock_quantity") == first_run_stock
    assert read_rows(folder, "payment") == []
