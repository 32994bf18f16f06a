"""Tests for schema validation of each input file and format validation of stored records."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptally import Shop
from shoptally.catalog import all_jobs
from shoptally.errors import InputError
from shoptally.plans.loading.loaders import load_feeds
from shoptally.sources.changes import Replace
from shoptally.sources.shop import conform_to_schema
from tests.support.results import collect_rows


@pytest.mark.parametrize(
    "job, table, column",
    [
        ("load_master_data", "product", "sku"),
        ("load_orders", "sales_order", "notes"),
        ("load_ledgers", "stock_movement", "order_id"),
        ("load_integration_tables", "outbox_event", "last_error"),
    ],
)
def test_load_fails_if_second_file_is_missing_a_column(
    spark, export, target, job, table, column
):
    input_dir = export(**{table: [{}]})
    table_dir = Path(input_dir, f"{table}.parquet")
    pq.write_table(
        pq.read_table(table_dir).drop_columns(column), table_dir / "part-1.parquet"
    )
    with pytest.raises(InputError, match=f"{table} lacks the columns {column}"):
        all_jobs()[job](spark, input_dir, target)
    assert Shop(spark, target).edition == 0


def test_malformed_audit_records_are_reported(spark, export, target):
    # Synthetic records, deliberately corrupted.
    audit_df = spark.createDataFrame(
        [(1, "7", None, "{}"), (2, "7" * 101, '{"status":', "12"), (3, "7", "[]", "")],
        "audit_id long, entity_id string, before_json string, after_json string",
    )
    replacement = Replace(conform_to_schema(audit_df, "audit_event"))
    Shop(spark, export()).branch(target).publish({"audit_event": replacement})
    failed_checks_df = all_jobs()["dq_check_constraints"](spark, target).filter(
        "NOT passed"
    )
    assert collect_rows(failed_checks_df, "rule", "violations") == [
        ("audit_event.after_json", 2),
        ("audit_event.before_json", 1),
    ]
    length_violations_df = all_jobs()["dq_required_and_lengths"](spark, target).filter(
        "too_long > 0"
    )
    assert collect_rows(length_violations_df, "column_name", "max_length") == [
        ("audit_event.entity_id", 101)
    ]


def test_ledger_entries_exceeding_max_length_are_quarantined(spark, export, target):
    lengths = {"a": (80, 100), "b": (81, 100), "c": (80, 101)}
    entries = [
        {
            "idempotency_key": key,
            "operation": "o" * operation_length,
            "resource_id": "r" * resource_length,
        }
        for key, (operation_length, resource_length) in lengths.items()
    ]
    source = Shop(spark, export(tenant=[{}], idempotency_ledger=entries))
    load_feeds(source.checked, source.branch(target))
    quarantine_df = Shop(spark, target)["idempotency_ledger_quarantine"]
    assert collect_rows(quarantine_df, "idempotency_key", "verdict") == [
        ("b", "TOO_LONG"),
        ("c", "TOO_LONG"),
    ]


def test_events_report_first_validation_failure_and_load_once(spark, export, target):
    invalid_event = {"payload": "{'a': 1}", "retry_count": -1, "tenant_id": 9}
    valid_event = {"event_id": "5", "payload": ' {"a":-0.50} ', "retry_count": 10}
    events = [
        invalid_event | {"event_type": "e" * 121},
        invalid_event,
        invalid_event | {"payload": "[]"},
    ]
    events += [{"tenant_id": 9}, valid_event, valid_event, {"payload": '{"a":1.}'}]
    input_dir = export(tenant=[{"is_active": False}], outbox_event=events)
    for _ in range(2):
        report_df = all_jobs()["load_integration_tables"](spark, input_dir, target)
        assert collect_rows(report_df, "row_key", "copies", "verdict") == [
            ("1", 1, "TOO_LONG"),
            ("2", 1, "BAD_JSON"),
            ("3", 1, "BAD_VALUE"),
            ("4", 1, "NO_PARENT"),
            ("5", 2, "LOADED"),
            ("7", 1, "BAD_JSON"),
        ]
        shop = Shop(spark, target)
        source_df = Shop(spark, input_dir)["outbox_event"]
        assert (
            collect_rows(shop["outbox_event"])
            == collect_rows(source_df.filter("event_id = '5'"))[:1]
        )
        assert shop["outbox_event_quarantine"].count() == 5
