"""Tests for physical plan properties that the jobs depend on at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from shoptally import Shop
from shoptally.operators.groups import lookup_join, filter_by_keys, replace_by_key
from shoptally.operators.narrowing import (
    MAX_RANGES,
    IdFilter,
    covering_ranges,
    near_in_time,
)
from shoptally.operators.ordering import Ordering
from shoptally.plans.commands.payments import get_payable_orders
from shoptally.plans.integration.outbox import claim_batch
from shoptally.plans.reports.inventory import run_stock_cover
from shoptally.plans.reports.sales import aggregate_order_lines, run_monthly_sales
from shoptally.sources.changes import Replace, Upsert
from tests.support.results import collect_values


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot(spark) -> DataFrame:
    """Return a skewed DataFrame in which every second row has key 0."""
    return spark.range(200_000, numPartitions=8).selectExpr(
        "id", "id % 2 * (id % 997) AS key"
    )


def test_stock_cover_pushes_down_filters_and_prunes_columns(spark, messy, plan_of):
    plan = plan_of(run_stock_cover(spark, messy))
    assert "EqualTo(movement_type,OUT)" in plan
    assert "GreaterThanOrEqual(occurred_at," in plan
    assert not re.search(r"ReadSchema.*(reason|order_id|unit_price)", plan)


def test_monthly_sales_avoids_expand_and_scans_order_items_once(spark, messy, plan_of):
    plan = plan_of(run_monthly_sales(spark, messy))
    assert "Expand" not in plan
    assert plan.count("order_item.parquet") == 1


def test_lookup_join_allows_aqe_skew_handling(hot, no_broadcasts, setting, plan_of):
    with (
        setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False),
        setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"),
        setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        joined_df = lookup_join(hot, hot.groupBy("key").count(), ["key"])
        result_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        result_df.collect()
        assert "skew=true" in plan_of(result_df, "simple")


def test_join_does_not_rely_on_union_output_partitioning(spark, no_broadcasts, plan_of):
    df = spark.range(9).selectExpr("id % 5 AS key").distinct()
    updated_df = replace_by_key(df, df.filter("key < 2"), df.filter("key < 1"), ["key"])
    for left_df in (updated_df, filter_by_keys(updated_df, df, ["key"])):
        plan = plan_of(left_df.join(df, "key", "full"), "simple")
        assert "Exchange" in plan[: plan.index("Union")]


def test_small_key_filter_is_pushed_below_aggregation(spark, messy, plan_of):
    totals_df = aggregate_order_lines(Shop(spark, messy)["order_item"])
    plan = plan_of(
        filter_by_keys(totals_df, spark.range(3).toDF("order_id"), ["order_id"]),
        "simple",
    )
    assert plan.index("partial_sum") < plan.index("BroadcastHashJoin")


def test_running_sums_spread_hot_key_across_partitions(hot, setting):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", False):
        sums_df = Ordering.of(hot, ["key"], ["id"]).running_sums(hot, {"place": lit(1)})
        hot_key_df = sums_df.withColumn("task", spark_partition_id()).filter(
            "key = 0 AND place > 0"
        )
        assert (
            max(collect_values(hot_key_df.groupBy("task").count(), "count"))
            < 100_000 / 3
        )


@pytest.mark.parametrize(
    "key, value", [("order_id", "5"), ("snapshot_date", "DATE '2026-01-05'")]
)
def test_key_filter_is_pushed_down_to_upserted_table(
    spark, target, plan_of, key, value
):
    shop = Shop(spark, target)
    df = spark.range(9).selectExpr(f"{value} + int(id) AS {key}", "id")
    shop.publish({"table": Replace(df)})
    shop.publish({"table": Upsert(df.limit(2), [key])})
    plan = plan_of(shop["table"].filter(f"{key} = {value}"))
    assert re.search(rf"table/0+1-\w+\]\nPushedFilters: .*EqualTo\({key},", plan)


def test_ranges_cover_all_ids_and_skip_large_gaps(spark):
    ids_df = spark.range(10**6, 10**6 + 500).union(spark.range(7, 8))
    assert covering_ranges(ids_df, col("id")) == [(7, 7), (10**6, 10**6 + 499)]
    sparse_df = spark.range(999).select(xxhash64("id").alias("id"))
    assert len(covering_ranges(sparse_df, col("id"))) <= MAX_RANGES
    assert IdFilter.of(sparse_df, "id")(
        sparse_df.union(ids_df)
    ).count() == pytest.approx(999, abs=3)
    assert IdFilter.of(ids_df.filter("id < 0"), "id")(ids_df).isEmpty()


def test_payable_orders_filter_and_shuffle_each_table_once(
    spark, messy, no_broadcasts, plan_of
):
    order_filter = IdFilter.of(spark.range(3, 6).toDF("order_id"), "order_id")
    plan = plan_of(get_payable_orders(Shop(spark, messy), order_filter))
    assert plan.count("hashpartitioning(order_id") == 3
    assert (
        plan.count("GreaterThanOrEqual(order_id,3), LessThanOrEqual(order_id,5)") == 3
    )


def test_claim_batch_does_not_shuffle_backlog_payloads(spark, messy, plan_of):
    plan = plan_of(claim_batch(Shop(spark, messy)["outbox_event"]), "simple")
    top_n_subplan = plan[plan.index("TakeOrderedAndProject") :]
    assert "BroadcastHashJoin" in plan and "payload" not in top_n_subplan


def test_batch_time_range_is_pushed_down_to_history_scan(spark, messy, plan_of):
    events_df = Shop(spark, messy)["outbox_event"]
    plan = plan_of(
        near_in_time(events_df, events_df.limit(1), "occurred_at", timedelta(days=1))
    )
    assert re.search(
        r"GreaterThanOrEqual\(occurred_at,.*LessThanOrEqual\(occurred_at,", plan
    )
