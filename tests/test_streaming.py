"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
from collections import Counter
from operator import itemgetter
from random import Random

import pytest

from shoptally import Shop
from shoptally.catalog import all_jobs, read_reference_sql
from shoptally.plans.integration.outbox import (
    RECEIPT_SCHEMA,
    acknowledge,
    claim_batch,
    update_events,
)
from shoptally.plans.reports.sales import run_daily_sales
from shoptally.sources.changes import Append
from shoptally.streaming.runner import TriggerConfig, QueueSpec, StreamJob
from tests.support.exports import (
    add_file,
    make_cancel_request,
    copy_export,
    make_order_request,
    after_export,
    read_rows,
)
from tests.support.one_by_one import ReferenceProcessor, read_sorted_requests
from tests.support.results import (
    assert_matches_sql,
    records,
    collect_rows,
    collect_values,
)

REQUEST_SORT_KEY = itemgetter("requested_at", "command_id")
CHANGE_SORT_KEY = itemgetter("changed_at", "change_id")

# Each stream's source table and, if rows must first arrive in order, their sort key.
FEEDS = {
    "stream_cancellation_match": ("outbox_event", None),
    "stream_create_orders": ("order_command", REQUEST_SORT_KEY),
    "stream_daily_sales": ("sales_order", None),
    "stream_idempotent_requests": ("order_command", REQUEST_SORT_KEY),
    "stream_order_audit": ("order_change", CHANGE_SORT_KEY),
    "stream_order_lifecycle": ("order_command", REQUEST_SORT_KEY),
    "stream_order_upserts": ("order_change", None),
    "stream_outbox_drain": ("outbox_event", None),
    "stream_price_history": ("price_change", None),
    "stream_register_payments": ("order_command", REQUEST_SORT_KEY),
    "stream_stock_levels": ("stock_movement", None),
}
FEEDS_WITHOUT_DUPLICATES = ("sales_order", "stock_movement")


@pytest.fixture
def run_with_restart(spark, messy, no_broadcasts, tmp_path, target):
    """Stream half of the messy input, then restart with the rest and any allowed duplicates.

    Simulates a worst-case failure: the first batch is published but not committed to the
    checkpoint, so Spark replays it.
    """

    def run(name: str):
        table, sort_key = FEEDS[name]
        rows = read_rows(messy, table)
        rows = (
            sorted(rows, key=sort_key)
            if sort_key
            else Random(0).sample(rows, len(rows))
        )
        first_half = rows[: len(rows) // 2]
        second_half = rows[len(rows) // 2 :]
        source_dir = copy_export(messy, tmp_path / "export", **{table: first_half})
        all_jobs()[name](spark, source_dir, target)
        for commit_file in tmp_path.glob("target/_streams/*/commits/*"):
            commit_file.unlink()
        add_file(
            source_dir,
            table,
            second_half
            + ([] if table in FEEDS_WITHOUT_DUPLICATES else first_half[::3]),
        )
        return all_jobs()[name](
            spark, source_dir, target, TriggerConfig(files_per_batch=1)
        )

    return run


@pytest.mark.parametrize(
    "name", [name for name in FEEDS if read_reference_sql(all_jobs()[name])]
)
def test_stream_matches_reference_sql(run_with_restart, messy, name):
    assert_matches_sql(
        run_with_restart(name), read_reference_sql(all_jobs()[name]), messy
    )


def test_stock_and_idempotency_keys_persist_across_batches(
    spark, run_with_restart, messy, target
):
    reference = ReferenceProcessor(messy)
    expected = [
        (
            request["command_id"],
            request["tenant_id"],
            request["customer_id"],
            reference.total(request),
        )
        for request in read_sorted_requests(messy, "CREATE_ORDER")
        if reference.create(request) == "CREATED"
    ]
    assert collect_rows(run_with_restart("stream_create_orders")) == sorted(expected)
    products_df = Shop(spark, target)["product"]
    assert (
        dict(collect_rows(products_df, "product_id", "stock_quantity"))
        == reference.stock
    )


def test_lifecycle_keeps_audit_trail_and_snapshot_consistent(
    spark, run_with_restart, messy, target
):
    reference = ReferenceProcessor(messy)
    expected = reference.work_off(reference.guarded_call)

    log_df = run_with_restart("stream_order_lifecycle")

    assert collect_rows(log_df, "command_id", "outcome") == sorted(expected.items())
    shop = Shop(spark, target)
    outcome_counts = Counter(expected.values())
    assert (
        dict(collect_rows(shop["product"], "product_id", "stock_quantity"))
        == reference.stock
    )
    assert Counter(collect_values(shop["audit_event"], "action_type")) == {
        "INSERT": outcome_counts["CREATED"],
        "UPDATE": outcome_counts["SETTLED"] + outcome_counts["CANCELLED"],
    }
    snapshot_df = shop["daily_sales_snapshot"].drop("loaded_at")
    assert collect_rows(snapshot_df) == collect_rows(run_daily_sales(spark, target))
    assert collect_rows(snapshot_df) != collect_rows(run_daily_sales(spark, messy))


@pytest.mark.parametrize(
    "name", [name for name, (_, sort_key) in FEEDS.items() if sort_key]
)
def test_unsorted_backlog_produces_same_rows(spark, messy, tmp_path, name):
    job, table = all_jobs()[name], FEEDS[name][0]
    rows = read_rows(messy, table)
    Random(1).shuffle(rows)
    source_dir = copy_export(messy, tmp_path / "export", **{table: rows[::3]})
    for chunk in (rows[1::3], rows[2::3]):
        add_file(source_dir, table, chunk)
    assert collect_rows(
        job(spark, source_dir, pace=TriggerConfig(files_per_batch=1))
    ) == collect_rows(job(spark, messy))


def test_late_change_is_audited_by_event_time_without_overwriting(
    spark, export, target
):
    job = all_jobs()["stream_order_audit"]
    first_change, late_change, newest_change = (
        {"change_id": hour, "changed_at": after_export(hours=hour), "status": status}
        for hour, status in enumerate(["PAID", "PENDING", "SHIPPED"])
    )
    source_dir = export(order_change=[first_change, newest_change])
    job(spark, source_dir, target)
    add_file(source_dir, "order_change", [late_change, first_change])
    audit_rows = collect_rows(
        job(spark, source_dir, target), "change_id", "before_status", "after_status"
    )
    assert audit_rows == [
        (0, None, "PAID"),
        (1, "PAID", "PENDING"),
        (2, "PAID", "SHIPPED"),
    ]
    shop = Shop(spark, target)
    assert collect_values(shop["sales_order"], "status") == ["SHIPPED"]
    assert collect_values(shop["order_audit_late"], "change_id") == [1]


def test_late_request_is_deduplicated_only_against_preceding_24_hours(
    spark, export, target
):
    def make_requests(*hours: int) -> list[dict]:
        return [
            make_order_request(
                "key", command_id=hour, requested_at=after_export(hours=hour)
            )
            for hour in hours
        ]

    job = all_jobs()["stream_idempotent_requests"]
    source_dir = export(order_command=make_requests(30, 71))
    job(spark, source_dir, target)
    add_file(source_dir, "order_command", make_requests(0, 53, 54, 80))
    accepted_rows = collect_rows(
        job(spark, source_dir, target), "command_id", "replays"
    )
    assert accepted_rows == [(0, 0), (30, 1), (54, 0), (71, 1)]


def test_out_of_order_change_is_processed_before_newer_buffered_changes(
    spark, export, target
):
    job = all_jobs()["stream_order_audit"]
    changes = [
        {
            "change_id": minute,
            "changed_at": after_export(minutes=minute),
            "status": f"step {minute}",
        }
        for minute in (0, 10, 8)
    ]
    source_dir = export(order_change=changes[:2])
    add_file(source_dir, "order_change", changes[2:])
    trigger_with_delay = TriggerConfig(files_per_batch=1, wait_seconds=300)
    assert collect_values(
        job(spark, source_dir, target, trigger_with_delay), "change_id"
    ) == [0]
    assert_matches_sql(
        job(spark, source_dir, target), read_reference_sql(job), source_dir
    )


def test_polling_stream_processes_incrementally_and_records_late_rows(
    spark, export, target
):
    def make_changes(*minutes: int) -> list[dict]:
        return [
            {"change_id": minute, "changed_at": after_export(minutes=minute)}
            for minute in minutes
        ]

    def process_batch(shop: Shop, batch_df) -> None:
        shop.publish(
            {"decided": Append(shop.unseen(batch_df, ["change_id"], "decided"))}
        )

    source_dir = export(order_change=make_changes(3, 10))
    job = StreamJob(
        spark, source_dir, target, TriggerConfig(poll_seconds=1, wait_seconds=300)
    )
    queue_spec = QueueSpec("changed_at", "change_id", decided_in=["decided"])
    job.start_in_order("writes", job.feed("order_change"), queue_spec, process_batch)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        add_file(source_dir, "order_change", make_changes(1, 3, 8, 14))
        query.processAllAvailable()
    finally:
        query.stop()
    shop = Shop(spark, target)
    tables = ("decided", "writes_late", "writes_held_back")
    assert [collect_values(shop[name], "change_id") for name in tables] == [
        [1, 3, 8],
        [1],
        [10, 14],
    ]


def test_outbox_drain_delivers_exactly_once_after_restart(
    spark, export, target, stopped_before_publishing
):
    drain_job = all_jobs()["stream_outbox_drain"]
    events = [
        {},
        {"payload": "{cut off"},
        {"retry_count": 11},
        {"processed_at": after_export()},
    ]
    source_dir = export(outbox_event=events)
    with stopped_before_publishing():
        drain_job(spark, source_dir, target)
    drain_job(spark, source_dir, target)
    drain_job(spark, source_dir, target)

    shop = Shop(spark, target)
    assert collect_rows(shop["delivered_event"], "event_id", "payload") == [("1", "{}")]
    assert collect_values(shop["outbox_dead_letter"], "event_id") == ["2", "3"]
    outbox = sorted(records(shop["outbox_event"]), key=itemgetter("event_id"))
    assert [event["retry_count"] for event in outbox] == [1, 10, 11, 0]
    assert [bool(event["processed_at"]) for event in outbox] == [
        True,
        False,
        False,
        True,
    ]
    assert [bool(event["last_error"]) for event in outbox] == [
        False,
        True,
        False,
        False,
    ]


def test_outbox_drain_delivers_events_from_order_jobs(spark, export, target, tmp_path):
    jobs = all_jobs()
    source_dir = export(
        shop_customer=[{}],
        product=[{}],
        sales_order=[{}],
        order_command=[make_order_request("key", (1, 1)), make_cancel_request(1)],
    )
    created, cancelled = (
        ("Order" + suffix, "DELIVERED", 1) for suffix in ("Created", "Cancelled")
    )
    downstream_dir = str(tmp_path / "downstream")

    def drain_outbox(input_dir: str, output_dir: str) -> list[tuple]:
        report_df = jobs["stream_outbox_drain"](spark, input_dir, output_dir)
        return collect_rows(report_df, "event_type", "state", "retry_count")

    jobs["create_orders"](spark, source_dir, target)
    assert (
        drain_outbox(target, downstream_dir)
        == drain_outbox(source_dir, target)
        == [created]
    )
    jobs["cancel_orders"](spark, source_dir, target)
    assert (
        drain_outbox(target, downstream_dir)
        == drain_outbox(source_dir, target)
        == [cancelled, created]
    )
    version_before = Shop(spark, target).edition
    assert drain_outbox(source_dir, target) == [cancelled, created]
    assert Shop(spark, target).edition == version_before


def test_outbox_drain_respects_claims_and_acknowledgements(spark, export, target):
    source_dir = export(outbox_event=[{}, {}])
    shop = Shop(spark, source_dir).branch(target)
    for _ in range(3):
        update_events(shop, claim_batch(shop["outbox_event"]))
    receipts_df = spark.createDataFrame([("1", after_export(), None)], RECEIPT_SCHEMA)
    update_events(shop, acknowledge(shop["outbox_event"], receipts_df))
    report_df = all_jobs()["stream_outbox_drain"](spark, source_dir, target)
    assert collect_rows(report_df, "event_id", "state", "retry_count") == [
        ("2", "DELIVERED", 4)
    ]
    assert collect_values(Shop(spark, target)["outbox_event"], "retry_count") == [3, 4]


def test_reads_new_file_with_old_modification_time(spark, export, target):
    drain_job = all_jobs()["stream_outbox_drain"]
    source_dir = export(outbox_event=[{}])
    drain_job(spark, source_dir, target)
    add_file(source_dir, "outbox_event", [{"event_id": "2"}])
    os.utime(f"{source_dir}/outbox_event.parquet/part-1.parquet", (1, 1))
    assert collect_values(drain_job(spark, source_dir, target), "event_id") == [
        "1",
        "2",
    ]


def test_invalid_stock_movements_are_quarantined(spark, export, target):
    source_dir = export(
        product=[{}], stock_movement=[{}, {"movement_type": "in"}, {"product_id": 2}]
    )
    all_jobs()["stream_stock_levels"](spark, source_dir, target)
    quarantine_df = Shop(spark, target)["stock_level_quarantine"]
    assert collect_rows(quarantine_df, "movement_id", "verdict") == [
        (2, "BAD_VALUE"),
        (3, "NO_PARENT"),
    ]


def test_handles_skewed_idempotency_key(spark, export, tiny_tasks):
    job = all_jobs()["stream_idempotent_requests"]
    requests = [
        make_order_request(
            key, requested_at=after_export(hours=hour), request_hash=str(hour % 5)
        )
        for key, step in (("hot", 1), ("calm", 10))
        for hour in range(0, 75, step)
    ]
    source_dir = export(order_command=requests)
    assert_matches_sql(job(spark, source_dir), read_reference_sql(job), source_dir)
