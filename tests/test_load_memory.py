"""Tests that loads stream rows from input to output files without buffering them in a task."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr

from shoptally import Shop
from shoptally.plans.loading.screening import validate_rows
from shoptally.session import default_settings
from tests.support.results import collect_rows

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_foreign_key_check_against_large_parent_avoids_shuffle(
    spark, export, setting, capsys
):
    folder = export(
        stock_movement=[{"order_id": order_id} for order_id in (1, None, -7, -7)]
    )
    ids_df = spark.range(100_000)
    parents = {
        "sales_order": ids_df.toDF("order_id"),
        "product": ids_df.toDF("product_id"),
    }
    with setting("spark.sql.autoBroadcastJoinThreshold", "64k"):
        validated_df = validate_rows(
            "stock_movement", Shop(spark, folder)["stock_movement"], parents
        )
        validated_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    verdicts = [
        verdict for _, verdict in collect_rows(validated_df, "movement_id", "verdict")
    ]
    assert verdicts == [None, None, "NO_PARENT", "NO_PARENT"]


def test_publish_routed_allows_concurrent_writer_per_destination(spark, target):
    shop = Shop(spark, target)
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_CONF)))
        original_write(*args, **kwargs)

    df = spark.range(90, numPartitions=1)
    tables = {"even": ["id"], "odd": ["id"]}
    destination = expr("IF(id % 2 = 0, 'even', 'odd')")
    with patch.object(DataFrameWriter, "parquet", spy_write):
        shop.publish_routed(df, destination, tables, subfolder=col("id") % 15)
    assert min(writer_limits) > len(tables) + 1
    assert collect_rows(shop["odd"]) == [(number,) for number in range(1, 90, 2)]
    assert spark.conf.get(MAX_WRITERS_CONF, None) is None


def test_default_settings_persist_until_last_context_exits(spark):
    first_context = default_settings(spark, {MAX_WRITERS_CONF: "8"})
    first_context.__enter__()
    with default_settings(spark, {MAX_WRITERS_CONF: "8"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_WRITERS_CONF) == "8"
    assert spark.conf.get(MAX_WRITERS_CONF, None) is None


def test_default_settings_do_not_override_session_config(spark, setting):
    with setting(MAX_WRITERS_CONF, "3"):
        with default_settings(spark, {MAX_WRITERS_CONF: "8"}):
            assert spark.conf.get(MAX_WRITERS_CONF) == "3"
        assert spark.conf.get(MAX_WRITERS_CONF) == "3"
