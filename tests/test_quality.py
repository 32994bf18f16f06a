"""Tests for how data quality checks persist their results and fail a run."""

import pytest

from shoptally import Shop, ShopError
from shoptally.plans.commands import effects
from shoptally.plans.history.audit import run_order_status_history
from shoptally.plans.quality import constraints, round_trip, suites
from tests.support.results import collect_rows


def test_strict_suite_records_all_results_and_raises_lowest_error_code(
    spark, export, target
):
    folder = export(product=[{"unit_price": 0}], sales_order=[{}, {}])
    with pytest.raises(ShopError) as exc_info:
        suites.run_data_quality_suite(spark, folder, target, strict=True)
    assert exc_info.value.code == 51002
    summary_df = Shop(spark, target)[suites.DATA_QUALITY.summary_table]
    assert collect_rows(summary_df, "code", "failures", "passed") == [
        (51001, 0, True),
        (51002, 1, False),
        (51003, 0, True),
        (51004, 0, True),
        (51005, 2, False),
    ]


def test_check_violations_are_stored_with_row_key_and_value(spark, export, target):
    folder = export(
        payment=[{}, {"amount": 0, "method": "pix"}], price_change=[{"price": None}]
    )
    constraints.run_dq_check_constraints(spark, folder, target)
    assert collect_rows(
        Shop(spark, target)["check_violation"], "rule", "row_key", "value"
    ) == [
        ("payment.amount", "2", "0.0000"),
        ("payment.method", "2", "pix"),
    ]


def test_constraints_apply_to_optional_tables_when_present(spark, export, target):
    folder = export(
        category=[], product=[{}], tenant=[{}], order_change=[{"status": "lost"}]
    )
    run_order_status_history(spark, folder, target)
    assert collect_rows(
        constraints.run_dq_orphans(spark, target), "table_name", "column_name"
    ) == [
        ("order_status_history", "order_id"),
        ("product", "category_id"),
    ]
    failed_checks_df = constraints.run_dq_check_constraints(spark, target).filter(
        "NOT passed"
    )
    assert collect_rows(failed_checks_df) == [
        ("order_status_history.to_status", 1, 1, False)
    ]


def test_round_trip_detects_missing_stock_updates(spark, export, monkeypatch):
    folder = export(tenant=[{}], shop_customer=[{}], product=[{}])
    monkeypatch.setattr(effects, "move_stock", lambda shop, movements: None)
    with pytest.raises(ShopError) as exc_info:
        round_trip.run_order_round_trip_test(spark, folder, strict=True)
    assert exc_info.value.code == 51006
