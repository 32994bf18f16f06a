"""Jobs that inspect their input before building a query plan handle empty tables."""

from pathlib import Path

import pytest

from shoptally.catalog import all_jobs, read_reference_sql
from shoptally.errors import InputError
from tests.support.results import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "approx_rfm_scores",
        "derive_stock_movements",
        "duplicate_customer_groups",
        "learn_customer_segments",
        "publish_analytics_mart",
        "publish_tenant_reports",
        "refresh_changed_days",
        "relay_order_events",
        "replay_order_commands",
        "stream_stock_levels",
        "tenant_scoped_export",
        "tenant_session_views",
    ],
)
def test_job_runs_on_empty_input(spark, export, name):
    job, input_dir = all_jobs()[name], export()
    result_df = job(spark, input_dir)
    if sql := read_reference_sql(job):
        assert_matches_sql(result_df, sql, input_dir)
    else:
        assert result_df.isEmpty()


@pytest.mark.parametrize("name", ["customer_value", "product_demand", "repurchase"])
def test_forecast_without_training_data_fails_and_publishes_nothing(
    spark, export, target, name
):
    with pytest.raises(InputError, match="no history to learn from"):
        all_jobs()[f"learn_{name}"](spark, export(product=[{}]), target)
    assert not Path(target).exists()
