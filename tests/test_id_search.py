"""The max ID lookup scans each directory once and still finds the maximum for every table."""

from collections import Counter
from pathlib import PurePosixPath

import pytest
from pyspark.sql import DataFrame

from shoptally import Shop
from shoptally.operators.groups import union_all
from shoptally.plans.commands.jobs import run_audit_order_commands
from shoptally.sources import identity
from shoptally.sources.changes import Append
from tests.support.exports import (
    make_cancel_request,
    make_order_request,
    make_payment_request,
)
from tests.support.results import collect_values


@pytest.fixture
def scans(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame scanned by a max ID lookup."""
    scanned_dfs = []

    def spy_union_all(dfs):
        dfs = list(dfs)
        scanned_dfs.extend(dfs)
        return union_all(dfs)

    monkeypatch.setattr(identity, "union_all", spy_union_all)
    return scanned_dfs


def test_sequential_jobs_scan_each_exported_table_for_ids_once(spark, export, scans):
    tables = {"sales_order": [{}], "order_item": [{}], "stock_movement": [{}]}
    tables |= {"payment": [{"amount": 40}]}
    commands = [
        make_order_request("key", (1, 1)),
        make_payment_request(1, 60),
        make_cancel_request(1),
    ]
    input_dir = export(
        **tables, shop_customer=[{}], product=[{}], order_command=commands
    )
    assert collect_values(run_audit_order_commands(spark, input_dir), "command_id") == [
        1,
        2,
        3,
    ]
    scan_counts = Counter(
        PurePosixPath(file).parent.stem for scan in scans for file in scan.inputFiles()
    )
    assert {table: scan_counts[table] for table in tables} == dict.fromkeys(tables, 1)


def test_known_max_id_filter_is_pushed_down(spark, export, scans, capsys):
    shop = Shop(spark, export(sales_order=[{"order_id": 3}], payment=[{"order_id": 8}]))
    shop.ids.keep_clear_of(spark.range(8).toDF("order_id"), "sales_order")
    assert shop.ids.last("sales_order") == {"sales_order": 8}
    scans[0].explain("formatted")
    assert "GreaterThan(order_id,7)" in capsys.readouterr().out


def test_handles_null_duplicate_negative_and_missing_ids(spark, export):
    input_dir = export(
        sales_order=[{"order_id": 4}, {"order_id": 4}, {"order_id": None}],
        order_item=[
            {"order_item_id": 7, "order_id": None},
            {"order_item_id": None, "order_id": 9},
        ],
        stock_movement=[{"movement_id": -5}, {"movement_id": -2}],
        payment=[{"payment_id": None}],
        idempotency_ledger=[{"resource_id": "no number"}, {"resource_id": "6"}, {}],
    )
    expected_max_ids = {
        "sales_order": 9,
        "order_item": 7,
        "stock_movement": -2,
        "payment": 0,
        "order_status_history": 0,
    }
    assert Shop(spark, input_dir).ids.last(*expected_max_ids) == expected_max_ids


def test_appended_row_updates_max_if_any_id_is_higher(spark, export, target):
    shop = Shop(spark, export(payment=[{"payment_id": 5, "order_id": 5}])).branch(
        target
    )
    assert shop.ids.last("payment") == {"payment": 5}
    assert shop.ids.last("payment", "sales_order") == {"payment": 5, "sales_order": 5}
    new_payments_df = spark.sql(
        "SELECT * FROM VALUES (6L, NULL), (1L, 9L) AS added(payment_id, order_id)"
    )
    shop.publish({"payment": Append(new_payments_df)})
    assert shop.ids.last("payment", "sales_order") == {"payment": 6, "sales_order": 9}
