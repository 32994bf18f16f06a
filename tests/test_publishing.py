"""Tests for the daily sales snapshot, analytics mart, file layout and model installation."""

from datetime import date
from pathlib import Path

import pytest

from shoptally import Shop, ShopError
from shoptally.catalog import read_reference_sql
from shoptally.plans.history.orders import run_merge_order_changes
from shoptally.plans.integration.outbox import run_claim_outbox_batch
from shoptally.plans.publishing import install, layout, mart, snapshot
from shoptally.plans.reports.customers import run_customer_rfm
from shoptally.plans.reports.sales import run_daily_sales
from tests.support.exports import after_export, read_rows
from tests.support.results import assert_matches_sql, collect_rows


def test_inverted_date_range_is_rejected_before_writing(spark, messy, target):
    with pytest.raises(ShopError) as exc_info:
        snapshot.run_refresh_daily_sales(
            spark, messy, target, date(2026, 8, 2), date(2026, 8, 1)
        )
    assert exc_info.value.code == 53001
    assert not Path(target).exists()


def test_refresh_deletes_days_without_sales_for_given_tenant_only(
    spark, export, target, stopped_before_publishing
):
    folder = export(
        sales_order=[{}, {"tenant_id": 2}],
        order_item=[{}, {"order_id": 2}],
        order_change=[
            {"order_id": order_id, "is_deleted": True} for order_id in (1, 2)
        ],
    )
    refreshed_df = snapshot.run_refresh_daily_sales(spark, folder, target, tenant_id=1)
    assert collect_rows(refreshed_df, "tenant_id", "loaded_at") == [(2, after_export())]
    with stopped_before_publishing():
        snapshot.run_refresh_daily_sales(spark, folder, target)
    assert collect_rows(Shop(spark, target)[snapshot.SNAPSHOT]) == collect_rows(
        refreshed_df
    )
    assert snapshot.run_refresh_daily_sales(spark, folder, target).isEmpty()


def test_upserting_changed_days_matches_full_rebuild(spark, messy, target):
    assert not snapshot.run_refresh_changed_days(spark, messy, target).isEmpty()
    assert snapshot.run_refresh_changed_days(spark, messy, target).isEmpty()
    run_merge_order_changes(spark, messy, target)
    snapshot_df = Shop(spark, target)[snapshot.SNAPSHOT].drop("loaded_at")
    assert collect_rows(snapshot_df) == collect_rows(run_daily_sales(spark, target))


def test_mart_is_published_atomically(spark, messy, target, stopped_before_publishing):
    with stopped_before_publishing():
        mart.run_publish_analytics_mart(spark, messy, target)
    assert Shop(spark, target).written_tables == []
    mart.run_publish_analytics_mart(spark, messy, target)
    shop = Shop(spark, target)
    assert shop.edition == 1
    assert shop.written_tables == sorted([*mart.CONTROL_COLUMNS, mart.MANIFEST])
    assert_matches_sql(
        shop["customer_rfm"], read_reference_sql(run_customer_rfm), messy
    )


def test_clustering_compacts_files_and_preserves_rows(spark, export, target):
    folder = export(outbox_event=[{}, {}, {}])
    for _ in range(2):
        run_claim_outbox_batch(spark, folder, target, batch_size=1)
    before_df = Shop(spark, target)["outbox_event"]
    layout.run_cluster_tables(spark, folder, target)
    after_df = Shop(spark, target)["outbox_event"]
    assert collect_rows(after_df) == collect_rows(before_df)
    assert len(after_df.inputFiles()) < len(before_df.inputFiles())


def test_installed_model_satisfies_constraints(spark, messy, target):
    report_df = install.run_install_shop_model(spark, messy, target)

    row_counts = dict(collect_rows(report_df, "name", "row_count"))
    for table in ("tenant", "shop_customer", "product", "sales_order", "order_item"):
        assert row_counts[table] > 0
        assert row_counts[table] + row_counts[f"{table}_quarantine"] == len(
            read_rows(messy, table)
        )
    assert all(
        row_counts[table] > 0 for table in (*mart.CONTROL_COLUMNS, snapshot.SNAPSHOT)
    )
    failures = {
        int(name[:5]): count for name, count in row_counts.items() if name[0].isdigit()
    }
    assert len(failures) == 13
    # These four checks may still fail because single-table constraints cannot enforce them.
    assert {code for code, count in failures.items() if count} <= {
        51002,
        51003,
        51005,
        55001,
    }
