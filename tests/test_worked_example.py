"""End-to-end tests of posting and reporting on six orders, with precomputed expected values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from shoptally import Shop
from shoptally.catalog import all_jobs
from tests.support.exports import write_export
from tests.support.results import collect_rows

JUNE, JULY, AUGUST = (date(2026, month, 1) for month in (6, 7, 8))

# Demo dataset. Products: (unit price, opening stock). Orders: (customer ID, order date, status,
# discount, quantity by product ID).
PRODUCTS = [(6499.9, 12), (4299.9, 8), (449.9, 30), (189.9, 45), (2299.9, 15)]
ORDERS = [
    (1, "2026-06-10 13:00", "PAID", 100, {1: 1, 4: 1}),
    (2, "2026-06-18 15:30", "SHIPPED", 0, {3: 2, 5: 1}),
    (1, "2026-07-03 10:15", "SHIPPED", 50, {2: 1, 3: 1}),
    (3, "2026-07-21 17:40", "PAID", 0, {5: 2}),
    (4, "2026-08-05 09:20", "CANCELLED", 0, {4: 3}),
    (2, "2026-08-17 14:10", "PAID", 25, {3: 1, 4: 2}),
]

EXPECTED_REPORTS = {
    "monthly_sales": (
        "month_start orders customers net_revenue units_sold",
        [(JUNE, 2, 2, 9789.5, 5), (JULY, 2, 2, 9299.6, 4), (AUGUST, 1, 1, 804.7, 3)],
    ),
    "customer_rfm": (
        "customer_id recency_days frequency monetary recency_score frequency_score monetary_score",
        [
            (1, 59, 2, 11289.6, 1, 2, 3),
            (2, 14, 2, 4004.4, 3, 3, 1),
            (3, 41, 1, 4599.8, 2, 1, 2),
        ],
    ),
    "product_month_ranking": (
        "month_start revenue_rank product_id revenue_share mom_growth",
        [
            (JUNE, 1, 1, 0.6573, None),
            (JUNE, 2, 5, 0.2326, None),
            (JUNE, 3, 3, 0.0910, None),
            (JUNE, 4, 4, 0.0192, None),
            (JULY, 1, 5, 0.4920, 1.0),
            (JULY, 2, 2, 0.4599, None),
            (JULY, 3, 3, 0.0481, -0.5),
            (AUGUST, 1, 3, 0.5422, 0.0),
            (AUGUST, 2, 4, 0.4578, 1.0),
        ],
    ),
    "pareto_customers": (
        "customer_id cumulative_share",
        [(1, 0.5675), (2, 1.0), (3, 0.7987)],
    ),
    "cohort_retention": (
        "cohort_month month_number active_customers cohort_size retention_rate",
        [
            (JUNE, 0, 2, 2, 1.0),
            (JUNE, 1, 1, 2, 0.5),
            (JUNE, 2, 1, 2, 0.5),
            (JULY, 0, 1, 1, 1.0),
        ],
    ),
    "customer_clv": (
        "customer_id avg_ticket active_days estimated_annual_clv revenue_percentile",
        [
            (1, 5644.8, 24, 171696, 1),
            (2, 2002.2, 61, 23960.7541, 0),
            (3, 4599.8, 1, 1678927, 0.5),
        ],
    ),
    "abc_classes": (
        "product_id cumulative_share abc_class",
        [
            (1, 0.6677, "A"),
            (2, 0.8819, "B"),
            (3, 0.9716, "C"),
            (4, 1.0, "C"),
            (5, 0.3438, "A"),
        ],
    ),
    "stock_cover": (
        "product_id stock_quantity days_of_cover inventory_health",
        [
            (1, 11, None, "NO_DEMAND"),
            (2, 7, None, "NO_DEMAND"),
            (3, 26, 780, "HEALTHY"),
            (4, 42, 630, "HEALTHY"),
            (5, 12, None, "NO_DEMAND"),
        ],
    ),
}


def round_to_four_decimals(rows: list[tuple]) -> list[tuple]:
    def round_value(value):
        return round(float(value), 4) if isinstance(value, float | Decimal) else value

    return [tuple(map(round_value, row)) for row in rows]


@pytest.fixture(scope="module")
def posted(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("demo")
    source_dir = write_export(
        base_dir / "export",
        shop_customer=[{}] * 4,
        product=[
            {"unit_price": price, "stock_quantity": stock} for price, stock in PRODUCTS
        ],
        sales_order=[
            {
                "customer_id": customer_id,
                "order_date": datetime.fromisoformat(order_date).replace(tzinfo=UTC),
                "status": status,
                "discount_amount": discount,
            }
            for customer_id, order_date, status, discount, _ in ORDERS
        ],
        order_item=[
            {
                "order_id": order_id,
                "product_id": product_id,
                "quantity": quantity,
                "unit_price": PRODUCTS[product_id - 1][0],
            }
            for order_id, (*_, line_items) in enumerate(ORDERS, 1)
            for product_id, quantity in line_items.items()
        ],
    )
    all_jobs()["post_finalised_orders"](spark, source_dir, str(base_dir / "posted"))
    return str(base_dir / "posted")


def test_posting_settles_finalised_orders(spark, posted):
    shop = Shop(spark, posted)
    assert round_to_four_decimals(
        collect_rows(shop["payment"], "external_reference", "amount", "method")
    ) == [
        ("PAY-1", 6589.8, "PIX"),
        ("PAY-2", 3199.7, "CARD"),
        ("PAY-3", 4699.8, "PIX"),
        ("PAY-4", 4599.8, "CARD"),
        ("PAY-6", 804.7, "CARD"),
    ]
    assert shop["stock_movement"].count() == 9


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_values(spark, posted, name):
    columns, expected = EXPECTED_REPORTS[name]
    assert (
        round_to_four_decimals(
            collect_rows(all_jobs()[name](spark, posted), *columns.split())
        )
        == expected
    )


@pytest.mark.parametrize("name", ["monthly_sales", "customer_rfm"])
def test_report_is_registered_as_view(spark, posted, name):
    report_df = all_jobs()[name](spark, posted)
    assert collect_rows(spark.sql(f"SELECT * FROM vw_{name}")) == collect_rows(
        report_df
    )


def test_demand_window_starts_exactly_30_days_before_as_of(spark, posted):
    stock_cover_df = all_jobs()["stock_cover"](
        spark, posted, as_of=datetime(2026, 8, 20, 17, 40)
    )
    assert collect_rows(stock_cover_df.filter("product_id = 5"), "days_of_cover") == [
        (180,)
    ]


def test_growth_can_be_limited_to_consecutive_months(spark, posted):
    ranking_df = all_jobs()["product_month_ranking"](spark, posted, calendar=True)
    rows_with_growth = collect_rows(ranking_df.dropna(), "month_start", "product_id")
    assert rows_with_growth == [(JULY, 3), (JULY, 5), (AUGUST, 3)]


@pytest.mark.parametrize("suite", ["data_quality_suite", "integration_test_suite"])
def test_posted_data_passes_validation_suites(spark, posted, suite):
    assert all_jobs()[suite](spark, posted, strict=True).isEmpty()
