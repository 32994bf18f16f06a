"""Tests for schema-enforced reads and atomic publishing."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, lit, raise_error, when

from shoptally import Shop
from shoptally.errors import ConcurrentPublishError, InputError
from shoptally.session import run_concurrently
from shoptally.sources import changes
from shoptally.sources.changes import Append, Replace, Upsert
from shoptally.sources.scratch import materialize, short_lived_scratch, get_work_folder
from tests.support.exports import add_file
from tests.support.exports import add_file
from tests.support.results import collect_rows, collect_values


@pytest.fixture
def shop(spark, target) -> Shop:
    return Shop(spark, target)


def test_failed_write_publishes_no_tables(spark, shop, target):
    shop.publish({"a": Replace(spark.range(1)), "b": Replace(spark.range(1))})
    failing_df = spark.range(1).select(
        raise_error("broken row").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="broken row"):
        shop.publish({"a": Append(spark.range(5)), "b": Replace(failing_df)})
    for reader in (shop, Shop(spark, target)):
        assert (reader["a"].count(), reader["b"].count()) == (1, 1)


def test_one_edition_commits_writes_atomically(spark, shop, target):
    with shop.one_edition():
        shop.publish({"a": Replace(spark.range(3))})
        shop.publish({"b": Replace(shop["a"].filter("id > 0"))})
        pre_commit_reader = Shop(spark, target)
    assert pre_commit_reader.written_tables == []
    assert Shop(spark, target).written_tables == ["a", "b"]


def test_concurrent_publish_rejects_stale_writer(spark, shop, target):
    stale_writer = Shop(spark, target)
    shop.publish({"a": Replace(spark.range(1))})
    with pytest.raises(ConcurrentPublishError):
        stale_writer.publish({"a": Replace(spark.range(2))})
    assert Shop(spark, target)["a"].count() == 1


def test_upserts_deletes_and_appends_apply_in_order(spark, shop, target, monkeypatch):
    monkeypatch.setattr(changes, "MAX_PATCHES", 2)

    def make_df(version: int, *ids: int):
        return (
            spark.range(9)
            .filter(col("id").isin(*ids))
            .withColumn("version", lit(version))
        )

    shop.publish({"t": Upsert(make_df(0, 1, 2, 3, 4), ["id"])})
    shop.publish({"t": Upsert(make_df(1, 2, 5), ["id"], deleted=make_df(1, 3, 4))})
    shop.publish({"t": Append(make_df(2, 3))})
    shop.publish({"t": Upsert(make_df(3, 5), ["id"])})
    assert collect_rows(Shop(spark, target)["t"]) == [(1, 0), (2, 1), (3, 2), (5, 3)]
    assert collect_rows(shop.last_written("t")) == [(5, 3)]
    assert collect_rows(Shop(spark, target, edition=2)["t"]) == [(1, 0), (2, 1), (5, 1)]


def test_publish_routed_writes_rows_to_destination_tables(spark, shop):
    df = spark.range(4).withColumn("note", lit("x"))
    destination = when(col("id") == 0, "zero").when(col("id") < 3, "small")
    tables = {"zero": ["id"], "small": ["id", "note"], "unused": ["id"]}
    shop.publish({"zero": Replace(spark.range(1))})
    written_df = shop.publish_routed(df, destination, tables, append_to=tables)
    assert collect_rows(written_df) == collect_rows(df)
    assert [collect_rows(shop[name]) for name in tables] == [
        [(0,), (0,)],
        [(1, "x"), (2, "x")],
        [],
    ]


def test_branch_does_not_modify_source_export(spark, export, target):
    folder = export(product=[{}, {}])
    files = sorted(Path(folder).rglob("*"))
    branch = Shop(spark, folder).branch(target)
    branch.publish({"product": Replace(branch["product"].limit(1))})
    assert sorted(Path(folder).rglob("*")) == files
    assert (Shop(spark, folder)["product"].count(), branch["product"].count()) == (2, 1)


def test_target_retains_tables_missing_from_later_input(
    spark, export, target, tmp_path
):
    Shop(spark, export(product=[{}])).branch(target).publish({})
    add_file(tmp_path / "next", "payment", [{}, {}])
    next_input = Shop(spark, tmp_path / "next")
    branch = next_input.branch(target)
    assert (branch["product"].count(), branch["payment"].count()) == (1, 2)
    with pytest.raises(InputError, match="no table product"):
        next_input["product"]


def test_new_ids_are_unique_deterministic_and_never_reused(spark, export, target):
    shop = Shop(spark, export(payment=[{"payment_id": 2**40}])).branch(target)
    df = spark.range(30_000).toDF("order_id")
    first_batch_df = shop.ids.assign(df, "payment", ["order_id"])
    assert collect_rows(
        shop.ids.assign(df.repartition(3), "payment", ["order_id"])
    ) == collect_rows(first_batch_df)
    shop.publish({"payment": Append(first_batch_df)})
    shop.publish({"payment": Append(shop.ids.assign(df, "payment", ["order_id"]))})
    ids = collect_values(shop["payment"], "payment_id")
    assert (ids[0], len(set(ids))) == (2**40, 60_001)


def test_short_lived_scratch_cleans_up_only_its_own_files(spark):
    long_lived_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        temp_dfs = run_concurrently(
            dict.fromkeys("ab", lambda: materialize(spark.range(3)))
        )
        files = [Path(urlparse(df.inputFiles()[0]).path) for df in temp_dfs.values()]
        assert all(
            file.is_relative_to(urlparse(get_work_folder(spark)).path) for file in files
        )
    assert not any(file.exists() for file in files)
    assert long_lived_df.count() == 3


def test_max_id_lookup_scans_only_new_folders(spark, export, target):
    folder = export(payment=[{"payment_id": 50}])
    shop = Shop(spark, folder).branch(target)
    for _ in range(2):
        new_payments_df = shop.ids.assign(
            spark.range(1).toDF("order_id"), "payment", ["order_id"]
        )
        shop.publish({"payment": Append(new_payments_df)})
    max_id = max(collect_values(shop["payment"], "payment_id"))

    original_read = DataFrameReader.parquet
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=original_read
    ) as mock_read:
        assert Shop(spark, folder).branch(target).ids.last("payment") == {
            "payment": max_id
        }
    (scanned_path,) = [
        path for call in mock_read.call_args_list for path in call.args[1:]
    ]
    assert "/payment/0000000002-" in scanned_path

    add_file(folder, "payment", [{"payment_id": 2**50}])
    assert Shop(spark, folder).branch(target).ids.last("payment") == {"payment": 2**50}
