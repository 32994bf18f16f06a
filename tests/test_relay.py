"""Tests that stored events and events from new commands are relayed exactly once across restarts."""

import json
from unittest.mock import patch
from uuid import UUID

import pytest

from shoptally import Shop
from shoptally.streaming.relay import run_relay_order_events
from tests.support.exports import (
    add_file,
    make_cancel_request,
    make_order_request,
    after_export,
)
from tests.support.results import records, collect_rows


def test_events_are_delivered_exactly_once_across_restart(spark, export, target):
    folder = export(
        shop_customer=[{}],
        product=[{}],
        sales_order=[{}],
        order_command=[
            make_order_request("key", (1, 1)),
            make_cancel_request(1),
            make_cancel_request(1),
        ],
        outbox_event=[
            {"event_id": "waiting", "retry_count": 9},
            {"event_id": "done", "processed_at": after_export(hours=1)},
            {"event_id": "spent", "retry_count": 12},
            {"event_id": "broken", "payload": "{} x"},
        ],
    )
    add_file(folder, "outbox_event", [{"event_id": "waiting", "retry_count": 9}])
    patch_target = "shoptally.plans.commands.processing.decide_cancellations"
    with patch(patch_target, side_effect=OSError("stopped by the test")), pytest.raises(
        OSError
    ):
        run_relay_order_events(spark, folder, target, files_per_batch=1)
    delivered_df = run_relay_order_events(spark, folder, target)
    assert collect_rows(
        delivered_df, "origin", "source_id", "event_type", "retry_count"
    ) == [
        ("NEW", "1", "OrderCreated", 1),
        ("NEW", "2", "OrderCancelled", 1),
        ("STORED", "waiting", "OrderCreated", 10),
    ]
    created, cancelled = records(
        delivered_df.filter("origin = 'NEW'").orderBy("source_id")
    )
    for event, extra_fields in ((created, {"customerId": 1}), (cancelled, {})):
        payload = json.loads(event["payload"])
        assert UUID(payload.pop("correlationId")) != UUID(event["event_id"])
        assert (
            payload
            == {"orderId": int(event["aggregate_id"]), "tenantId": 1} | extra_fields
        )
    shop = Shop(spark, target)
    expected_dead_letters = [("broken", 10), ("spent", 12)]
    for undelivered_df in (
        shop["outbox_dead_letter"],
        shop["outbox_event"].filter("processed_at IS NULL"),
    ):
        assert (
            collect_rows(undelivered_df, "event_id", "retry_count")
            == expected_dead_letters
        )
