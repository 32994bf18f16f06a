"""Tests that the customer profile shuffles only needed columns and handles nulls and duplicates."""

import re

from shoptally.plans.reports.customers import run_customer_profile
from tests.support.results import collect_rows


def test_shuffles_exclude_status_quantity_and_price(
    spark, messy, no_broadcasts, capsys
):
    run_customer_profile(spark, messy).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    shuffled_columns = set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
    assert "product_id" in shuffled_columns
    assert not shuffled_columns & {"status", "quantity", "unit_price"}


def test_handles_null_keys_null_values_and_duplicate_orders(
    spark, export, no_broadcasts
):
    folder = export(
        shop_customer=[{}, {}, {}, {}],
        sales_order=[
            {"order_id": 1},
            {"order_id": 1},
            {"order_id": 2, "customer_id": 2},
            {"order_id": 3, "customer_id": 3, "status": None},
            {"order_id": None, "customer_id": 3},
            {"order_id": 4, "customer_id": None},
        ],
        order_item=[
            {"order_id": 1, "product_id": 5, "quantity": 2},
            {"order_id": 1, "product_id": None},
            {"order_id": 2, "product_id": 6},
            {"order_id": 2, "product_id": 6, "quantity": None},
            *({"order_id": order_id} for order_id in (3, None, 4)),
        ],
    )
    columns = ["has_ordered", "cancelled_orders", "finalised_orders", "net_revenue"]
    profile_df = run_customer_profile(spark, folder)
    assert collect_rows(profile_df, "customer_id", *columns, "top_product_id") == [
        (1, True, 0, 2, 600, 5),
        (2, True, 0, 1, 100, 6),
        (3, True, 0, 0, 0, None),
        (4, False, 0, 0, 0, None),
    ]
