"""Each tenant's published reports match those computed from that tenant's data alone."""

from pathlib import Path

import pytest

from shoptally import Shop, ShopError
from shoptally.catalog import all_jobs, read_reference_sql
from shoptally.plans.publishing.tenant_reports import (
    REPORTS,
    run_publish_tenant_reports,
    tenant_report_table_name,
)
from shoptally.plans.tenancy.scope import TENANT_TABLES
from shoptally.plans.tenancy.sessions import TenantSession
from tests.support.exports import add_file, copy_export, read_rows
from tests.support.results import assert_matches_sql, collect_rows, collect_values


@pytest.fixture
def folder(export) -> str:
    """Create an export where tenant 2's only order references tenant 1's product and customer."""
    return export(
        tenant=[{}, {}, {"is_active": False}],
        shop_customer=[{}],
        product=[{}, {"tenant_id": 3}],
        sales_order=[{"discount_amount": 10}, {"tenant_id": 2}, {"tenant_id": 3}],
        order_item=[{"order_id": order_id} for order_id in (1, 2, 3)],
        stock_movement=[{"order_id": 2, "movement_type": "OUT", "quantity": 30}],
    )


def test_published_reports_match_single_tenant_results(
    spark, messy, target, tmp_path, no_broadcasts, tiny_tasks
):
    overview_df = run_publish_tenant_reports(spark, messy, target)
    active_tenant_ids = {
        row["tenant_id"] for row in read_rows(messy, "tenant") if row["is_active"]
    }
    assert set() < set(collect_values(overview_df, "tenant_id")) <= active_tenant_ids
    shop = Shop(spark, target)
    for tenant_id in active_tenant_ids:
        tenant_rows = {
            table: [
                row for row in read_rows(messy, table) if row["tenant_id"] == tenant_id
            ]
            for table in TENANT_TABLES
        }
        single_tenant_dir = copy_export(
            messy, tmp_path / f"alone-{tenant_id}", **tenant_rows
        )
        for report in REPORTS:
            published_df = (
                shop[tenant_report_table_name(report)]
                .filter(f"tenant_id = {tenant_id}")
                .drop("tenant_id")
            )
            assert_matches_sql(
                published_df, read_reference_sql(all_jobs()[report]), single_tenant_dir
            )


def test_reports_exclude_cross_tenant_rows_and_support_single_tenant_refresh(
    spark, folder, target
):
    published_rows = collect_rows(run_publish_tenant_reports(spark, folder, target))
    assert published_rows == [
        (1, "abc_classes", "1", 100, 1.0, "C"),
        (1, "cohort_retention", "2026-08-01|0", 1, 1.0, None),
        (1, "customer_clv", "1", 90, 0.0, None),
        (1, "pareto_customers", "1", 90, 1.0, None),
        (1, "product_month_ranking", "2026-08-01|1", 100, 1.0, "1"),
        (1, "stock_cover", "1", 10, 10.0, "REORDER"),
        (2, "cohort_retention", "2026-08-01|0", 1, 1.0, None),
    ]
    with pytest.raises(ShopError, match="54001"):
        run_publish_tenant_reports(spark, folder, target, tenant_id=3)
    add_file(folder, "product", [{"product_id": 8}, {"product_id": 9, "tenant_id": 2}])
    refreshed_df = run_publish_tenant_reports(spark, folder, target, tenant_id=2)
    assert collect_rows(refreshed_df) == [
        published_rows[-1],
        (2, "stock_cover", "9", 10, None, "NO_DEMAND"),
    ]
    shop = Shop(spark, target)
    stock_cover_df = shop[tenant_report_table_name("stock_cover")]
    assert (shop.edition, collect_values(stock_cover_df, "product_id")) == (2, [1, 9])
    assert {Path(file).parent.name for file in stock_cover_df.inputFiles()} == {
        "tenant_id=1",
        "tenant_id=2",
    }


def test_registered_views_are_empty_until_tenant_is_set(spark, folder):
    session = TenantSession(spark, folder)
    session.offer(*REPORTS)
    assert all(
        session.sql(f"SELECT * FROM vw_{report}").isEmpty() for report in REPORTS
    )
    session.set_tenant(1)
    assert all(
        session.sql(f"SELECT * FROM vw_{report}").count() == 1 for report in REPORTS
    )
