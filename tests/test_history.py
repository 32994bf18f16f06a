"""Tests for the tables written by jobs that consume the order and price change feeds."""

import pytest

from shoptally import Shop
from shoptally.plans.history import audit, orders, prices
from tests.support.exports import add_file, after_export
from tests.support.results import collect_rows


@pytest.mark.parametrize(
    "job, table",
    [
        (audit.run_audit_order_changes, audit.AUDIT),
        (audit.run_order_status_history, audit.STATUS_HISTORY),
    ],
)
def test_history_tables_are_append_only(spark, export, target, job, table):
    input_dir = export(sales_order=[{"status": "PENDING"}], order_change=[{}])
    job(spark, input_dir, target)
    (original_row,) = collect_rows(Shop(spark, target)[table])
    add_file(input_dir, "order_change", [{}, {"status": "SHIPPED"}])
    job(spark, input_dir, target)
    existing_row, new_row = collect_rows(Shop(spark, target)[table])
    assert existing_row == original_row and new_row[0] > existing_row[0]


def test_merge_reports_row_counts_and_is_idempotent(spark, export, target):
    changes = [
        {"order_id": order_id, "is_deleted": order_id % 2 == 0}
        for order_id in (1, 2, 5, 6, 7)
    ]
    input_dir = export(sales_order=[{}, {}, {}], order_change=changes)
    merged_rows = collect_rows(orders.run_merge_order_changes(spark, input_dir, target))
    report_df = Shop(spark, target)["merge_report"]
    assert collect_rows(report_df, "inserted", "updated", "deleted") == [(2, 1, 1)]
    assert (
        collect_rows(orders.run_merge_order_changes(spark, input_dir, target))
        == merged_rows
    )


def test_prices_are_routed_to_current_archive_or_quarantine_table(
    spark, export, target
):
    changes = [
        {"price": price, "changed_at": after_export(days=day)}
        for day, price in enumerate([5, 5, None, 0, 6])
    ]
    input_dir = export(
        product=[{}], price_change=[*changes, {"product_id": 2, "price": 1}]
    )
    prices.run_build_price_history(spark, input_dir, target)
    shop = Shop(spark, target)
    assert collect_rows(shop[prices.PRICE_ARCHIVE]) == [
        (1, after_export(), after_export(days=4), 5)
    ]
    assert collect_rows(shop[prices.CURRENT_PRICES]) == [
        (1, after_export(days=4), None, 6)
    ]
    assert collect_rows(shop[prices.PRICE_QUARANTINE], "change_id", "verdict") == [
        (3, "MISSING"),
        (4, "BAD_VALUE"),
        (6, "NO_PARENT"),
    ]
    as_of_df = prices.run_price_list_as_of(spark, input_dir, as_of=after_export(days=4))
    assert collect_rows(as_of_df, "product_id", "price") == [(1, 6)]
