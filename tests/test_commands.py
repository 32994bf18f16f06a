"""Batch command processing matches sequential processing and applies each command exactly once."""

import json
from collections import Counter

import pytest

from shoptally import Shop
from shoptally.plans.commands import jobs
from shoptally.settings import ACTOR
from tests.support.exports import (
    make_cancel_request,
    make_order_request,
    after_export,
    make_payment_request,
    read_rows,
)
from tests.support.one_by_one import (
    ACCEPTED_OUTCOMES,
    ReferenceProcessor,
    read_sorted_requests,
)
from tests.support.results import records, collect_rows, collect_values


def get_stock_by_product(shop: Shop) -> dict[int, int]:
    return dict(collect_rows(shop["product"], "product_id", "stock_quantity"))


def assert_created_orders_match_reference(spark, input_dir: str, target: str) -> None:
    reference = ReferenceProcessor(input_dir)
    expected = reference.work_off(reference.create, "CREATE_ORDER")

    results = collect_rows(jobs.run_create_orders(spark, input_dir, target))

    assert [(command_id, outcome) for command_id, outcome, _ in results] == sorted(
        expected.items()
    )
    order_ids = {command_id: order_id for command_id, _, order_id in results}
    new_order_ids = [
        order_id for _, outcome, order_id in results if outcome == "CREATED"
    ]
    assert len(set(new_order_ids) - set(reference.orders) - {None}) == len(
        new_order_ids
    )
    for command in read_sorted_requests(input_dir, "CREATE_ORDER"):
        outcome, order_id = (
            expected[command["command_id"]],
            order_ids[command["command_id"]],
        )
        if outcome == "REPLAYED":
            original = reference.keys[command["tenant_id"], command["idempotency_key"]]
            assert order_id == int(
                original.get("resource_id") or order_ids[original["command_id"]]
            )
        elif outcome != "CREATED":
            assert order_id is None
    assert get_stock_by_product(Shop(spark, target)) == reference.stock


def test_messy_commands_cover_every_outcome(messy):
    reference = ReferenceProcessor(messy)
    error_codes = {
        "50003",
        "50010",
        "50011",
        "52001",
        "52002",
        "52003",
        "52004",
        "52010",
        "52011",
    }
    other_outcomes = {
        "REPLAYED",
        "MALFORMED",
        "KEY_TAKEN",
        "INVALID",
        "UNKNOWN_OPERATION",
    }
    assert (
        set(reference.work_off(reference.any_call).values())
        == ACCEPTED_OUTCOMES | error_codes | other_outcomes
    )


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_create_orders(spark, request, target, data):
    assert_created_orders_match_reference(spark, request.getfixturevalue(data), target)


def test_create_orders_for_tenants_too_large_for_one_task(
    spark, messy, target, tiny_tasks
):
    assert_created_orders_match_reference(spark, messy, target)


def test_basic_procedure_ignores_tenants_and_idempotency_keys(spark, messy, target):
    reference = ReferenceProcessor(messy)
    expected = []
    for command in read_sorted_requests(messy, "CREATE_ORDER"):
        outcome = reference.create_basic(command)
        total = reference.total(command) if outcome == "CREATED" else None
        expected.append((command["command_id"], outcome, total))

    assert collect_rows(jobs.run_create_orders_basic(spark, messy, target)) == sorted(
        expected
    )
    shop = Shop(spark, target)
    assert get_stock_by_product(shop) == reference.stock
    for customer_id, tenant_id in collect_rows(
        shop.last_written("sales_order"), "customer_id", "tenant_id"
    ):
        assert tenant_id == reference.homes[customer_id]
    assert {"outbox_event", "idempotency_ledger"}.isdisjoint(shop.written_tables)


def test_stock_after_orders(spark, messy, target):
    reference = ReferenceProcessor(messy)
    stock_before = reference.stock
    order_counts = Counter()
    for command in read_sorted_requests(messy, "CREATE_ORDER"):
        if reference.create(command) == "CREATED":
            order_counts.update(line["product_id"] for line in command["order_lines"])

    assert collect_rows(jobs.run_stock_after_orders(spark, messy, target)) == sorted(
        (
            product,
            stock_before[product],
            order_counts[product],
            stock_before[product] - stock_after,
            stock_after,
        )
        for product, stock_after in reference.stock.items()
    )
    assert get_stock_by_product(Shop(spark, target)) == reference.stock


def test_cancellation_restock_preserves_unaffected_products(spark, messy, target):
    reference = ReferenceProcessor(messy)
    reference.work_off(reference.cancel, "CANCEL_ORDER")
    for _ in range(2):
        jobs.run_cancellation_restock(spark, messy, target)
        assert get_stock_by_product(Shop(spark, target)) == reference.stock


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_mixed_commands_match_reference(spark, request, target, data):
    input_dir = request.getfixturevalue(data)
    reference = ReferenceProcessor(input_dir)
    expected = reference.work_off(reference.any_call)

    result_df = jobs.run_replay_order_commands(spark, input_dir, target)

    assert collect_rows(result_df, "command_id", "accepted") == sorted(
        (command_id, outcome in ACCEPTED_OUTCOMES)
        for command_id, outcome in expected.items()
    )
    shop = Shop(spark, target)
    outcome_counts = Counter(expected.values())
    assert dict(collect_rows(shop["command_log"], "command_id", "outcome")) == expected
    assert get_stock_by_product(shop) == reference.stock
    statuses = collect_rows(shop["sales_order"], "order_id", "status")
    assert len(statuses) == len(reference.orders) + outcome_counts["CREATED"]
    assert {
        (order_id, order["status"]) for order_id, order in reference.orders.items()
    } <= set(statuses)
    assert (
        dict(collect_rows(shop["payment"].groupBy("order_id").sum("amount")))
        == reference.paid
    )
    new_event_count = outcome_counts["CREATED"] + outcome_counts["CANCELLED"]
    assert shop["order_status_history"].count() == new_event_count
    assert (
        shop["outbox_event"].count()
        == len(read_rows(input_dir, "outbox_event")) + new_event_count
    )
    for table in ("order_item", "payment", "stock_movement", "order_status_history"):
        ids = collect_values(shop[table], shop[table].columns[0])
        assert len(set(ids)) == len(ids)


def test_commands_see_earlier_writes_from_other_command_types(
    spark, export, target, setting
):
    cases = [
        (make_cancel_request(1), False),
        (make_order_request("a", (1, 3)), False),
        (make_payment_request(1, 300), True),
        (make_cancel_request(1), True),
        (make_order_request("a", (1, 3)), True),
        (make_order_request("b", (1, 1)), False),
        (make_cancel_request(2), True),
        (make_payment_request(2, 10), False),
    ]
    input_dir = export(
        shop_customer=[{}],
        product=[{"stock_quantity": 0}],
        sales_order=[{"status": "SHIPPED"}, {"status": "PENDING"}],
        order_item=[{"quantity": 3}, {"order_id": 2}],
        order_command=[command for command, _ in cases],
    )
    with setting(ACTOR, "night shift"):
        results = collect_rows(
            jobs.run_replay_order_commands(spark, input_dir, target, audited=True)
        )

    assert [accepted for *_, accepted in results] == [accepted for _, accepted in cases]
    audit_df = Shop(spark, target)["audit_event"].filter("entity_id = '1'")
    audit_rows = collect_rows(
        audit_df, "audit_id", "changed_by", "before_json", "after_json"
    )
    assert [
        (changed_by, json.loads(before)["status"], json.loads(after)["status"])
        for _, changed_by, before, after in audit_rows
    ] == [("night shift", "SHIPPED", "PAID"), ("night shift", "PAID", "CANCELLED")]


def test_order_creation_is_atomic_and_idempotent(
    spark, export, target, stopped_before_publishing
):
    command = make_order_request(
        "key", (1, 2), (2, 1), requested_at=after_export(hours=1)
    )
    input_dir = export(
        shop_customer=[{}],
        product=[{"unit_price": 12.5}, {}, {}],
        order_item=[{"order_id": 90_000}],
        order_command=[command, command, make_order_request("other", (3, 11))],
    )

    with stopped_before_publishing():
        jobs.run_create_orders(spark, input_dir, target)
    assert Shop(spark, target).written_tables == []
    results = collect_rows(jobs.run_create_orders(spark, input_dir, target))
    assert collect_rows(jobs.run_create_orders(spark, input_dir, target)) == results

    shop = Shop(spark, target)
    order_id = results[0][2]
    assert results == [
        (1, "CREATED", order_id),
        (2, "REPLAYED", order_id),
        (3, "52004", None),
    ]
    assert order_id > 90_000
    assert collect_rows(shop["sales_order"]) == [
        (order_id, 1, 1, after_export(hours=1), "PENDING", 0, None)
    ]
    items_df = shop["order_item"].filter(f"order_id = {order_id}")
    assert collect_rows(items_df, "product_id", "quantity", "unit_price") == [
        (1, 2, 12.5),
        (2, 1, 10),
    ]
    assert get_stock_by_product(shop) == {1: 8, 2: 9, 3: 10}
    assert collect_rows(shop["stock_movement"].drop("movement_id")) == [
        (1, order_id, "OUT", 2, after_export(hours=1), "Order reservation"),
        (2, order_id, "OUT", 1, after_export(hours=1), "Order reservation"),
    ]
    assert collect_rows(shop["idempotency_ledger"]) == [
        (
            1,
            "key",
            "CREATE_ORDER",
            str(order_id),
            "hash",
            after_export(hours=1),
            after_export(hours=25),
        )
    ]
    (transition,), (event,) = records(shop["order_status_history"]), records(
        shop["outbox_event"]
    )
    assert (transition["from_status"], transition["to_status"]) == (None, "PENDING")
    assert (transition["reason"], event["event_type"]) == (
        "Order created",
        "OrderCreated",
    )
    assert json.loads(event["payload"]) == {
        "orderId": order_id,
        "tenantId": 1,
        "customerId": 1,
        "correlationId": transition["correlation_id"],
    }
    assert collect_rows(shop["refused_command"], "idempotency_key", "outcome") == [
        ("other", "52004")
    ]


def test_rejected_overpayment_does_not_block_smaller_payment(spark, export, target):
    input_dir = export(
        sales_order=[{"status": "PENDING"}],
        order_item=[{"unit_price": 100}],
        order_command=[make_payment_request(1, amount) for amount in (60, 50, 40)],
    )
    for _ in range(2):
        results = collect_rows(jobs.run_register_payments(spark, input_dir, target))
        assert results == [
            (1, 1, "PARTIAL", 60),
            (2, 1, "50011", 60),
            (3, 1, "SETTLED", 100),
        ]
    shop = Shop(spark, target)
    assert collect_values(shop["payment"], "amount") == [40, 60]
    assert collect_values(shop["sales_order"], "status") == ["PAID"]


def test_payments_for_order_too_large_for_one_task(spark, export, tiny_tasks):
    input_dir = export(
        sales_order=[{"status": "PENDING"}],
        order_item=[{"unit_price": 1000}],
        order_command=[make_payment_request(1, i * 37 % 101) for i in range(300)],
    )
    reference = ReferenceProcessor(input_dir)
    expected = [
        (command["command_id"], 1, reference.pay(command), reference.paid[1])
        for command in read_sorted_requests(input_dir)
    ]
    assert collect_rows(jobs.run_register_payments(spark, input_dir)) == expected


def test_cancellation_is_applied_exactly_once(spark, export, target):
    input_dir = export(
        product=[{"stock_quantity": 5}],
        sales_order=[{}, {}],
        order_item=[{"quantity": 2}, {"quantity": 1}, {"order_id": 2}],
        order_command=[
            make_cancel_request(1, reason='too "big"'),
            make_cancel_request(1),
        ],
    )
    for _ in range(2):
        results = collect_rows(jobs.run_cancel_orders(spark, input_dir, target))
        assert results == [(1, 1, "CANCELLED", "PAID", 3), (2, 1, "52011", None, None)]
    shop = Shop(spark, target)
    assert get_stock_by_product(shop) == {1: 8}
    assert collect_rows(shop["sales_order"], "order_id", "status") == [
        (1, "CANCELLED"),
        (2, "PAID"),
    ]
    assert collect_rows(
        shop["stock_movement"], "movement_type", "quantity", "reason"
    ) == [("IN", quantity, 'Cancellation: too "big"') for quantity in (1, 2)]
    (transition,), (event,) = records(shop["order_status_history"]), records(
        shop["outbox_event"]
    )
    assert (transition["from_status"], transition["to_status"]) == ("PAID", "CANCELLED")
    assert json.loads(event["payload"]) == {
        "orderId": 1,
        "tenantId": 1,
        "reason": transition["reason"],
        "correlationId": transition["correlation_id"],
    }
