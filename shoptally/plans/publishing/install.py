"""Bootstrap a shop from a raw export: load data, post orders, publish reports and run tests."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from shoptally.operators.groups import union_all
from shoptally.plans.history.prices import publish_price_history
from shoptally.plans.loading.loaders import (
    load_feeds,
    load_ledgers,
    load_master_data,
    load_orders,
)
from shoptally.plans.loading.migration import read_with_defaults
from shoptally.plans.loading.posting import post_finalised_orders
from shoptally.plans.publishing.mart import publish_mart
from shoptally.plans.publishing.snapshot import ensure_snapshot
from shoptally.plans.quality.round_trip import (
    ROUND_TRIP,
    execute_order_round_trip,
    find_round_trip_failures,
)
from shoptally.plans.quality.suites import (
    DATA_QUALITY,
    INTEGRATION,
    find_data_quality_failures,
    find_integration_failures,
    raise_lowest_failure,
)
from shoptally.session import SESSION_SETTINGS, default_settings, run_concurrently
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.shop import Shop

_SUITES = (DATA_QUALITY, INTEGRATION, ROUND_TRIP)

# Installation joins and rewrites every table, so caller-provided sessions need these settings too.
_BULK_SETTINGS = {
    name: SESSION_SETTINGS[name]
    for name in (
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
        "spark.sql.parquet.outputTimestampType",
    )
}


def build_model(source: Shop, model: Shop, as_of: datetime) -> None:
    """Load and post all tables atomically, so that a partially loaded model is never visible.

    Rows without a tenant default to the first tenant. Each table is validated against its
    previously loaded parent tables to preserve referential integrity.
    """
    reader = partial(read_with_defaults, source, as_of=as_of)

    def load_and_post_orders() -> None:
        load_orders(reader, model)
        load_ledgers(reader, model)
        post_finalised_orders(model)

    with model.one_edition():
        load_master_data(reader, model, "category" in source)
        run_concurrently(
            {
                "orders": load_and_post_orders,
                "feeds": lambda: load_feeds(reader, model),
                "prices": lambda: publish_price_history(model, source["price_change"]),
            }
        )


def publish_reports_and_run_tests(model: Shop, as_of: datetime) -> None:
    """Publish the snapshot and the mart, and record the results of all test suites."""

    def publish_reports() -> None:
        publish_mart(model, as_of)
        ensure_snapshot(model, as_of, model["daily_sales"])

    tasks = {
        "reports": publish_reports,
        "data quality": lambda: DATA_QUALITY.record(
            model, find_data_quality_failures(model)
        ),
        "integration": lambda: INTEGRATION.record(
            model, find_integration_failures(model)
        ),
        "round trip": lambda: ROUND_TRIP.record(
            model, find_round_trip_failures(execute_order_round_trip(model, as_of))
        ),
    }
    with model.one_edition():
        run_concurrently(tasks)


def run_install_shop_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Load and post an export, publish reports and run all tests; return a table and test summary.

    `row_count` is the number of rows for a table and the number of failures for a test. If the
    target already contains a model, only its reports and test results are refreshed.
    """
    source = Shop(spark, data_dir)
    model = source.branch(target, inherit=())
    with default_settings(spark, _BULK_SETTINGS):
        if "sales_order" not in model:
            build_model(source, model, as_of)
        publish_reports_and_run_tests(model, as_of)
    test_summaries = union_all(model[suite.summary_table] for suite in _SUITES)
    if strict:
        raise_lowest_failure(test_summaries)
    row_counts = union_all(
        model[table].selectExpr(
            "'TABLE' AS kind", f"'{table}' AS name", "count(*) AS row_count"
        )
        for table in model.written_tables
    )
    test_results = test_summaries.select(
        lit("TEST").alias("kind"),
        concat_ws(" ", "code", "test").alias("name"),
        col("failures").alias("row_count"),
        "passed",
    )
    return union_all([row_counts, test_results])
