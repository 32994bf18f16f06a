"""Boundary tests for values exactly at a threshold and for zero totals."""

from decimal import Decimal

import pytest

from shoptally.plans.reports import customers, inventory, products
from tests.support.exports import after_export
from tests.support.results import collect_rows, collect_values


@pytest.fixture
def shop_with_revenues(export):
    """Return a factory for exports in which customer n spends the n-th amount on product n."""

    def build_export(*amounts: float) -> str:
        ids = range(1, len(amounts) + 1)
        return export(
            shop_customer=[{}] * len(amounts),
            product=[{}] * len(amounts),
            sales_order=[{"customer_id": i} for i in ids],
            order_item=[
                {"order_id": i, "product_id": i, "unit_price": amount}
                for i, amount in zip(ids, amounts)
            ],
        )

    return build_export


def test_cumulative_share_at_exactly_80_and_95_percent(spark, shop_with_revenues):
    input_dir = shop_with_revenues(0.56, 0.24, 0.15, 0.05)
    assert collect_values(products.run_abc_classes(spark, input_dir), "abc_class") == [
        "A",
        "A",
        "B",
        "C",
    ]
    assert collect_values(
        customers.run_pareto_customers(spark, input_dir), "customer_id"
    ) == [1, 2]


def test_shares_are_null_when_total_is_zero(spark, shop_with_revenues):
    input_dir = shop_with_revenues(5, -5)
    classes_df = products.run_abc_classes(spark, input_dir)
    assert (
        collect_rows(classes_df, "cumulative_share", "abc_class") == [(None, "C")] * 2
    )
    ranking_df = products.run_product_month_ranking(spark, input_dir)
    assert collect_rows(ranking_df, "revenue_rank", "revenue_share") == [
        (1, None),
        (2, None),
    ]
    assert customers.run_pareto_customers(spark, input_dir).isEmpty()


def test_single_customer_has_percentile_zero(spark, shop_with_revenues):
    clv_df = customers.run_customer_clv(spark, shop_with_revenues(5))
    assert collect_rows(clv_df, "active_days", "revenue_percentile") == [(1, 0)]


def test_stock_cover_at_exactly_7_and_21_days(spark, export):
    expected_health = {48: "CRITICAL", 49: "REORDER", 146: "REORDER", 147: "HEALTHY"}
    input_dir = export(
        product=[
            {"product_id": stock, "stock_quantity": stock} for stock in expected_health
        ],
        stock_movement=[
            {"product_id": stock, "movement_type": "OUT", "quantity": 210}
            for stock in expected_health
        ],
    )
    cover_df = inventory.run_stock_cover(spark, input_dir)
    assert (
        dict(collect_rows(cover_df, "stock_quantity", "inventory_health"))
        == expected_health
    )
    replenishment_df = inventory.run_replenishment_priorities(spark, input_dir)
    assert collect_rows(replenishment_df, "stock_quantity", "units_needed") == [
        (48, 99),
        (49, 98),
        (146, 1),
    ]


def test_retention_is_rounded_half_up(spark, export):
    first_orders = [
        {"customer_id": i, "order_date": after_export(days=-45)} for i in range(32)
    ]
    retention_df = customers.run_cohort_retention(
        spark, export(sales_order=[*first_orders, {}])
    )
    assert collect_values(retention_df, "retention_rate") == [Decimal("0.0313"), 1]
