"""Test that every job that writes orders can commit its audit records in the same version."""

import pytest

from shoptally import Shop
from shoptally.catalog import all_jobs
from tests.support.exports import (
    make_cancel_request,
    make_order_request,
    after_export,
    make_payment_request,
)
from tests.support.results import records, collect_rows, collect_values


@pytest.mark.parametrize(
    "job, action, status",
    [
        ("create_orders", "INSERT", "PENDING"),
        ("create_orders_basic", "INSERT", "PENDING"),
        ("stream_create_orders", "INSERT", "PENDING"),
        ("register_payments", "UPDATE", "PAID"),
        ("stream_register_payments", "UPDATE", "PAID"),
        ("cancel_orders", "UPDATE", "CANCELLED"),
    ],
)
def test_order_and_audit_record_are_committed_atomically(
    spark, export, target, job, action, status
):
    export_dir = export(
        shop_customer=[{}],
        product=[{}],
        sales_order=[{"status": "PENDING"}],
        order_item=[{}],
        order_command=[
            make_order_request("key", (1, 1)),
            make_payment_request(1, 100),
            make_cancel_request(1),
        ],
    )
    all_jobs()[job](spark, export_dir, target, audited=True)
    shop = Shop(spark, target)
    audit_df = shop["audit_event"].selectExpr(
        "action_type", "json_tuple(after_json, 'status')"
    )
    assert collect_rows(audit_df) == [(action, status)]
    for earlier_version in range(1, shop.edition):
        written_tables = Shop(spark, target, earlier_version).written_tables
        assert (
            "sales_order" not in written_tables and "audit_event" not in written_tables
        )


def test_sequential_jobs_produce_one_continuous_audit_trail(spark, export, target):
    guessed_id = 500_000
    export_dir = export(
        shop_customer=[{}],
        product=[{}],
        sales_order=[
            {
                "status": "SHIPPED",
                "discount_amount": 5,
                "order_date": after_export(seconds=1.5),
            }
        ],
        order_item=[{}],
        order_command=[
            make_order_request("key", (1, 1)),
            make_payment_request(1, 45),
            make_payment_request(1, 50),
            make_cancel_request(1),
            make_cancel_request(guessed_id),
            make_cancel_request(2**63 - 1),
        ],
    )

    def make_order_json(status: str) -> str:
        return (
            f'{{"order_id":1,"customer_id":1,"status":"{status}","discount_amount":5.0000,'
            '"order_date":"2026-08-31T00:00:01"}'
        )

    job = all_jobs()["audit_order_commands"]
    audit_df = job(spark, export_dir, target)
    (insert_record,) = records(audit_df.filter("action_type = 'INSERT'"))
    assert (insert_record["before_json"], insert_record["after_status"]) == (
        None,
        "PENDING",
    )
    assert int(insert_record["entity_id"]) > guessed_id
    updates_df = audit_df.filter("action_type = 'UPDATE'")
    assert collect_rows(updates_df, "command_id", "before_json", "after_json") == [
        (3, make_order_json("SHIPPED"), make_order_json("PAID")),
        (4, make_order_json("PAID"), make_order_json("CANCELLED")),
    ]
    assert collect_rows(job(spark, export_dir, target)) == collect_rows(audit_df)
    audit_ids = collect_values(Shop(spark, target)["audit_event"], "audit_id")
    assert len(audit_ids) == len(set(audit_ids)) == 3
