"""The lifecycle stream aggregates each order's lines once, even when its day is recomputed."""

from shoptally import Shop
from shoptally.sources.changes import Replace
from shoptally.streaming.commands import LINE_SUMS, kept_totals
from tests.support.results import collect_rows, collect_values


def test_stored_totals_are_reused_without_source_lines(spark, export, target):
    input_dir = export(
        sales_order=[{"discount_amount": 5}, {}, {}],
        order_item=[{}, {"quantity": 2}, {"order_id": 2}],
    )
    shop = Shop(spark, input_dir).branch(target)
    orders_df = shop["sales_order"]
    assert collect_values(
        kept_totals(shop, orders_df.filter("order_id = 1")), "net_amount"
    ) == [295]
    shop.publish({"order_item": Replace(shop["order_item"].filter("order_id != 1"))})
    assert collect_rows(kept_totals(shop, orders_df), "order_id", "net_amount") == [
        (1, 295),
        (2, 100),
    ]
    assert collect_values(shop[LINE_SUMS], "order_id") == [1, 2]
