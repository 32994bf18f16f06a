"""Creating, claiming, acknowledging and dead-lettering events writes a new outbox version."""

import json
from uuid import UUID

import pytest

from shoptally import Shop
from shoptally.plans.integration import events, idempotency, outbox
from tests.support.exports import after_export, read_rows
from tests.support.results import records, collect_rows, collect_values


def get_retry_counts(spark, target: str) -> dict[str, int]:
    return dict(
        collect_rows(Shop(spark, target)["outbox_event"], "event_id", "retry_count")
    )


def test_missing_events_are_created_once(spark, messy, target):
    orders = {
        str(order["order_id"]): order for order in read_rows(messy, "sales_order")
    }
    required_keys = {("Order", order_id, "OrderCreated") for order_id in orders}
    required_keys |= {
        ("Order", order_id, "OrderCancelled")
        for order_id in orders
        if orders[order_id]["status"] == "CANCELLED"
    }

    def get_event_key(event: dict) -> tuple:
        return event["aggregate_type"], event["aggregate_id"], event["event_type"]

    existing_events = read_rows(messy, "outbox_event")
    new_events = records(events.run_order_events_json(spark, messy, target))

    assert sorted(map(get_event_key, new_events)) == sorted(
        required_keys - set(map(get_event_key, existing_events))
    )
    ids = {
        UUID(event[column])
        for event in new_events
        for column in ("event_id", "correlation_id")
    }
    assert len(ids) == 2 * len(new_events)
    for event in new_events:
        order = orders[event["aggregate_id"]]
        is_creation = event["event_type"] == "OrderCreated"
        expected_fields = [
            ("orderId", order["order_id"]),
            ("tenantId", order["tenant_id"]),
            (
                ("customerId", order["customer_id"])
                if is_creation
                else ("reason", order["notes"])
            ),
            ("correlationId", event["correlation_id"]),
        ]
        assert [*json.loads(event["payload"]).items()] == [
            field for field in expected_fields if None not in field
        ]
        assert (event["tenant_id"], event["retry_count"]) == (order["tenant_id"], 0)
    assert events.run_order_events_json(spark, messy, target).isEmpty()
    assert Shop(spark, target)["outbox_event"].count() == len(existing_events) + len(
        new_events
    )


def test_claims_increment_retry_count_until_event_is_dead_lettered(
    spark, export, target
):
    input_dir = export(outbox_event=[{"retry_count": 9}, {}, {}, {}])
    for expected in (["1", "2"], ["2", "3"]):
        claimed_df = outbox.run_claim_outbox_batch(
            spark, input_dir, target, batch_size=2
        )
        assert collect_values(claimed_df, "event_id") == expected
        assert collect_values(
            outbox.run_outbox_dead_letters(spark, input_dir, target), "event_id"
        ) == ["1"]
    assert get_retry_counts(spark, target) == {"1": 10, "2": 2, "3": 1, "4": 0}


def test_pending_events_are_split_into_batches(spark, export, target):
    input_dir = export(
        outbox_event=[
            {"occurred_at": after_export(days=1)},
            {},
            {},
            {"retry_count": 10},
        ]
    )
    batches_df = outbox.run_batch_pending_events(spark, input_dir, target, batch_size=2)
    assert collect_rows(batches_df, "batch_number", "batch_position", "event_id") == [
        (1, 1, "2"),
        (1, 2, "3"),
        (2, 1, "1"),
    ]
    assert get_retry_counts(spark, target) == {"1": 1, "2": 1, "3": 1, "4": 10}
    with pytest.raises(ValueError, match="batch_size"):
        outbox.run_batch_pending_events(spark, input_dir, target, batch_size=0)


def test_receipts_record_first_delivery_and_last_error(spark, export, target, tmp_path):
    input_dir = export(outbox_event=[{}, {}, {"processed_at": after_export()}, {}])
    receipts = [
        ("1", after_export(hours=1), "busy"),
        ("1", after_export(hours=3), None),
        ("1", after_export(hours=2), None),
        ("2", after_export(hours=2), "down"),
        ("2", after_export(hours=1), "slow"),
        ("3", after_export(hours=1), None),
    ]
    receipts_path = str(tmp_path / "receipts")
    spark.createDataFrame(receipts, outbox.RECEIPT_SCHEMA).write.parquet(receipts_path)
    outbox.run_acknowledge_events(spark, input_dir, receipts_path, target)
    outbox_df = Shop(spark, target)["outbox_event"]
    assert collect_rows(outbox_df, "event_id", "processed_at", "last_error") == [
        ("1", after_export(hours=2), "busy"),
        ("2", None, "down"),
        ("3", after_export(), None),
        ("4", None, None),
    ]


def test_idempotency_keys_are_purged_at_exact_expiry_time(spark, export, target):
    entries = [
        {"idempotency_key": str(hour), "expires_at": after_export(hours=hour)}
        for hour in (1, 2, 2)
    ]
    input_dir = export(idempotency_ledger=entries)
    idempotency.run_purge_expired_keys(
        spark, input_dir, target, as_of=after_export(hours=1)
    )
    assert collect_values(
        Shop(spark, target)["idempotency_ledger"], "idempotency_key"
    ) == ["2"]


def test_field_type_mismatch_nulls_only_that_column(spark, export):
    # Synthetic values, some with nested fields that share a top-level field's name.
    invalid_values = ["true", "1e2", "1e400", "9" * 50]
    invalid_values += ['[1,{"tenantId":8}]', '{"x":{"a":1,"a":2},"tenantId":8}']
    payloads = [
        f'{{"tenantId":3,"{field}":{value},"customerId":4}}'
        for field in ("orderId", "reason")
        for value in invalid_values
    ]
    input_dir = export(outbox_event=[{"payload": payload} for payload in payloads])
    parsed_df = events.run_unpack_outbox_events(spark, input_dir).drop(
        "event_id", "event_type"
    )
    assert collect_rows(parsed_df) == [(True, None, 3, 4, None, None)] * len(payloads)


def test_strings_resembling_other_json_types_are_preserved(spark, export):
    reasons = ["", "-1.5e3", "5", '["a"]', "null", "true", '{"a":"b"}']
    input_dir = export(
        outbox_event=[{"payload": json.dumps({"reason": reason})} for reason in reasons]
    )
    assert (
        collect_values(events.run_unpack_outbox_events(spark, input_dir), "reason")
        == reasons
    )


def test_invalid_payloads_are_quarantined_unchanged(spark, export, target):
    input_dir = export(outbox_event=[{}, {"payload": " [1] "}])
    events.run_unpack_outbox_events(spark, input_dir, target)
    assert collect_rows(Shop(spark, target)["payload_quarantine"]) == [
        ("2", "OrderCreated", " [1] ")
    ]
