"""Tests that jobs writing to the same target neither lose nor skip stock updates."""

import pytest

from shoptally import Shop
from shoptally.catalog import all_jobs
from tests.support.exports import make_cancel_request, make_order_request
from tests.support.results import collect_rows

# Stock delta posted by each job. A delta posted by several jobs is applied only once.
RESERVATION, RETURN, SALE = -4, 20, -3
BOOKINGS = {
    "derive_stock_movements": 0,
    "stock_after_orders": RESERVATION,
    "cancellation_restock": RETURN,
    "create_orders": RESERVATION,
    "post_finalised_orders": SALE,
    "cancel_orders": RETURN,
}


@pytest.mark.parametrize(
    "jobs", [[*BOOKINGS], [*reversed(BOOKINGS)]], ids=["forth", "back"]
)
def test_stock_deltas_apply_once_regardless_of_job_order(spark, export, target, jobs):
    folder = export(
        shop_customer=[{}],
        product=[{"stock_quantity": 10}, {"stock_quantity": 7}],
        sales_order=[{"status": "SHIPPED"}, {"status": "PENDING"}],
        order_item=[{"quantity": 3}, {"order_id": 2, "quantity": 20}],
        order_command=[make_order_request("key", (1, 4)), make_cancel_request(2)],
    )
    applied_deltas = set()
    for name in [*jobs[:3], *jobs[1:]]:
        all_jobs()[name](spark, folder, target)
        applied_deltas.add(BOOKINGS[name])
        products_df = Shop(spark, target)["product"]
        assert collect_rows(products_df, "product_id", "stock_quantity") == [
            (1, 10 + sum(applied_deltas)),
            (2, 7),
        ]
        assert dict(products_df.dtypes)["stock_quantity"] == "int"


def test_stock_is_capped_at_int_max_and_overflow_is_recorded(spark, export, target):
    folder = export(
        product=[{"stock_quantity": 10}],
        sales_order=[{}],
        order_item=[{"quantity": 2**31 - 1}],
        order_command=[make_cancel_request(1)],
    )
    all_jobs()["cancel_orders"](spark, folder, target)
    shop = Shop(spark, target)
    assert collect_rows(shop["product"], "stock_quantity") == [(2**31 - 1,)]
    assert collect_rows(shop["stock_overflow"]) == [(1, 10)]
