"""Tests for point-in-time restore of orders from the audit trail and for audit trail validation."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import date_trunc, expr, lit

from shoptally import Shop
from shoptally.plans.history.audit import (
    AUDITED_FIELDS,
    AppendToAuditTrail,
    run_audit_order_changes,
)
from shoptally.plans.history.orders import run_merge_order_changes
from shoptally.plans.history.restore import (
    run_restore_orders_from_audit,
    find_audit_errors,
)
from shoptally.sources.changes import Replace
from tests.support.exports import after_export
from tests.support.results import collect_rows

MAX_DECIMAL = Decimal("999999999999999.9999")


def apply_feed(spark, folder: str, target: str) -> Shop:
    run_audit_order_changes(spark, folder, target)
    run_merge_order_changes(spark, folder, target)
    return Shop(spark, target)


def write(order_id: int, hour: int, **columns) -> dict:
    return {"order_id": order_id, "changed_at": after_export(hours=hour)} | columns


def test_changes_after_restore_point_are_rolled_back(spark, export, target):
    base_order = {"order_date": after_export(seconds=1.75)}
    truncated_ts = after_export(seconds=1)
    folder = export(
        sales_order=[
            base_order,
            base_order | {"status": 'a "b"\n', "discount_amount": MAX_DECIMAL},
            {},
            {},
        ],
        order_change=[
            write(2, 3, is_deleted=True),
            write(2, 4, is_deleted=True),
            write(3, 2, status="SHIPPED", **base_order),
            write(3, 3, status="PENDING"),
            write(3, 3, status="CANCELLED"),
            write(4, 1, is_deleted=True),
            write(4, 3),
            write(5, 3),
        ],
    )
    shop_before = apply_feed(spark, folder, target)
    assert collect_rows(
        run_restore_orders_from_audit(spark, target, after_export(hours=2), target)
    ) == [
        (1, 1, "PAID", 0, truncated_ts, 0, True),
        (2, 1, 'a "b"\n', MAX_DECIMAL, truncated_ts, 1, False),
        (3, 1, "SHIPPED", 0, truncated_ts, 2, True),
    ]
    shop_after = Shop(spark, target)
    assert shop_after["audit_fault"].isEmpty()
    for table in ("sales_order", "audit_event"):
        assert collect_rows(shop_after[table]) == collect_rows(shop_before[table])


def test_full_rollback_restores_exported_orders(
    spark, messy, target, no_broadcasts, tiny_tasks
):
    apply_feed(spark, messy, target)
    restored_df = run_restore_orders_from_audit(
        spark, target, after_export(days=-5000), target
    )
    exported_df = Shop(spark, messy)["sales_order"]
    exported_df = exported_df.withColumn(
        "order_date", date_trunc("second", "order_date")
    )
    columns = ("order_id", *AUDITED_FIELDS)
    assert collect_rows(restored_df, *columns) == collect_rows(exported_df, *columns)
    assert Shop(spark, target)["audit_fault"].isEmpty()


def test_corrupted_records_are_reported_and_never_appended(spark, export, target):
    changes = [write(1, hour, discount_amount=hour) for hour in range(1, 5)]
    shop = apply_feed(spark, export(sales_order=[{}], order_change=changes), target)
    # Deliberately corrupt the trail: truncate the first before-image and drop the third record.
    truncated_json = expr("IF(change_id = 1, left(before_json, 20), before_json)")
    corrupted_df = (
        shop["audit_event"]
        .filter("change_id != 3")
        .withColumn("before_json", truncated_json)
    )
    assert collect_rows(find_audit_errors(corrupted_df), "changed_at", "fault") == [
        (after_export(hours=1), "BAD_JSON"),
        (after_export(hours=4), "BROKEN_CHAIN"),
    ]
    oversized_id_df = shop["audit_event"].withColumn("entity_id", lit("7" * 101))
    truncate_orders = Replace(shop["sales_order"].limit(0))
    for audit_df, error_code in (
        (corrupted_df, "BAD_JSON"),
        (oversized_id_df, "TOO_LONG"),
    ):
        with pytest.raises(ValueError, match=error_code):
            shop.publish(
                {
                    "sales_order": truncate_orders,
                    "audit_event": AppendToAuditTrail(audit_df),
                }
            )
    assert Shop(spark, target).edition == 2
