"""Test reports and data quality checks on small datasets with hand-computed expected results."""

import hashlib
from datetime import date

import pytest

from shoptally.catalog import all_jobs
from tests.support.exports import make_order_request, after_export
from tests.support.results import collect_rows

JULY, AUGUST = date(2026, 7, 1), date(2026, 8, 1)
END_OF_JULY = after_export(days=-30, seconds=-1)
START_OF_AUGUST = after_export(days=-30)


@pytest.fixture
def run(spark, export):
    """Return a function that runs a job on the given tables."""
    return lambda job_name, **tables: all_jobs()[job_name](spark, export(**tables))


def orders(*headers: dict) -> dict[str, list[dict]]:
    """Build orders with IDs starting at 1, each with one line item worth 100."""
    lines = [{"order_id": order_id} for order_id in range(1, len(headers) + 1)]
    return {"sales_order": list(headers), "order_item": lines}


def make_stock_movement(signed_quantity: int, days: int = 0, **overrides) -> dict:
    movement = {
        "movement_type": "IN" if signed_quantity > 0 else "OUT",
        "quantity": abs(signed_quantity),
    }
    return movement | {"occurred_at": after_export(days=days)} | overrides


def test_customer_revenue_counts_only_sales(run):
    first_order = {"order_date": END_OF_JULY}
    last_order = {"order_date": after_export(), "discount_amount": 130}
    report_df = run(
        "customer_revenue", **orders(first_order, last_order, {"status": "paid"})
    )
    assert collect_rows(report_df) == [(1, 2, 70, END_OF_JULY, after_export())]


def test_rfm_scores_equal_ranks_when_tenant_has_fewer_than_five_buyers(run):
    report_df = run(
        "tenant_customer_rfm",
        tenant=[{}, {}, {"is_active": False}],
        shop_customer=[{}, {}, {"tenant_id": 2}, {"tenant_id": 3}],
        **orders(
            {"order_date": after_export(seconds=-1)},
            {"customer_id": 2, "discount_amount": 1},
            {"customer_id": 3, "tenant_id": 2},
            {"customer_id": 3},
            {"customer_id": 4, "tenant_id": 3},
        ),
    )
    assert collect_rows(report_df) == [
        (1, 1, 1, 1, 100, 2, 1, 2),
        (2, 1, 10, 1, 99, 1, 2, 1),
        (3, 2, 10, 1, 100, 1, 1, 1),
    ]


def test_customer_profile_breaks_ties_by_lowest_product_id_and_sums_all_payments(run):
    report_df = run(
        "customer_profile",
        shop_customer=[{}, {}],
        sales_order=[{"order_date": END_OF_JULY}, {"status": "CANCELLED"}],
        order_item=[
            {"product_id": 9},
            {"product_id": 4, "quantity": 2, "unit_price": 50},
        ],
        payment=[{}, {"order_id": 2, "amount": 5}],
    )
    assert collect_rows(report_df) == [
        (1, 1, True, 1, 105, 1, 200, JULY, END_OF_JULY, 4),
        (2, 1, False, 0, 0, 0, 0, None, None, None),
    ]


def test_order_balance_counts_duplicate_payments_and_has_null_amount_due_without_lines(
    run,
):
    report_df = run(
        "order_balance",
        sales_order=[
            {"discount_amount": 10},
            {"status": "PENDING"},
            {"status": "CANCELLED"},
        ],
        order_item=[{}, {"order_id": 3}],
        payment=[{"amount": 90}, {"amount": 90}, {"order_id": 7}],
    )
    assert collect_rows(report_df) == [
        (1, 1, "PAID", 90, 180, 2, -90),
        (2, 1, "PENDING", None, 0, 0, None),
    ]


def test_detects_each_payment_exception_type(run):
    paid_by_order = {1: 100, 2: 100.0001, 3: 99.9999, 5: 1}
    edge_case_orders = [
        {"status": "CANCELLED"},
        {"discount_amount": 101},
        {"status": "PENDING"},
    ]
    report_df = run(
        "payment_exceptions",
        payment=[
            {"order_id": order_id, "amount": amount}
            for order_id, amount in paid_by_order.items()
        ],
        **orders({}, {}, {}, {}, *edge_case_orders),
    )
    expected_findings = [
        "OVERPAID",
        "UNDERPAID",
        "UNPAID",
        "REFUND_OWED",
        "NEGATIVE_DUE",
    ]
    assert collect_rows(report_df, "order_id", "finding") == list(
        enumerate(expected_findings, 2)
    )


def test_receivables_change_aging_bucket_at_midnight_after_30_60_and_90_days(run):
    dates = [
        after_export(days=-days, seconds=-offset)
        for days in (30, 60, 90)
        for offset in (0, 1)
    ]
    report_df = run(
        "receivables_aging",
        payment=[{"amount": 40}, {"order_id": 8, "amount": 500}],
        **orders(
            *(
                {"order_date": order_date}
                for order_date in [*dates, after_export(days=5), after_export()]
            )
        ),
    )
    assert collect_rows(report_df) == [
        (1, "0-30", 2, 1, 160, dates[0]),
        (1, "31-60", 2, 1, 200, dates[2]),
        (1, "61-90", 2, 1, 200, dates[4]),
        (1, "91+", 1, 1, 100, dates[5]),
    ]


def test_cash_is_attributed_to_payment_month(run):
    report_df = run(
        "monthly_cash_reconciliation",
        payment=[
            {"paid_at": START_OF_AUGUST},
            {"order_id": 2, "amount": 7, "method": "pix"},
            {"order_id": 3},
        ],
        **orders({"order_date": END_OF_JULY}, {"status": "CANCELLED"}),
    )
    assert collect_rows(report_df) == [
        (1, JULY, 100, 0, 0, 0, 0, 0, 0, 0, 100),
        (1, AUGUST, 0, 107, 100, 0, 0, 0, 7, 7, -107),
    ]


def test_low_stock_includes_products_at_reorder_level(run):
    report_df = run(
        "low_stock_products",
        product=[{"stock_quantity": quantity} for quantity in (3, 2, -1)],
    )
    assert collect_rows(report_df, "product_id") == [(2,), (3,)]


def test_stock_running_balance_is_ordered_by_timestamp_then_id(run):
    movements = [
        make_stock_movement(-4, 1),
        make_stock_movement(-3),
        make_stock_movement(5),
        make_stock_movement(9, movement_type="in"),
    ]
    report_df = run("stock_ledger_balance", stock_movement=movements)
    balances = collect_rows(
        report_df, "movement_id", "signed_quantity", "balance_after"
    )
    assert balances == [(1, -4, -2), (2, -3, -3), (3, 5, 2), (4, 0, 2)]


def test_demand_uses_rolling_window_of_30_calendar_days(run):
    movements = [
        make_stock_movement(36),
        make_stock_movement(-30),
        make_stock_movement(1, 29),
        make_stock_movement(1, 30),
    ]
    report_df = run("rolling_stock_cover", stock_movement=movements)
    stock_cover = [row[2:] for row in collect_rows(report_df)]
    assert stock_cover == [
        (6, 30, 6, "CRITICAL"),
        (7, 30, 7, "REORDER"),
        (8, 0, None, "NO_DEMAND"),
    ]


def test_stockout_ends_when_daily_closing_balance_is_positive(run):
    movements = [
        make_stock_movement(2),
        make_stock_movement(-2, 1),
        make_stock_movement(-1, 2),
        make_stock_movement(1, 3),
        make_stock_movement(4, 5),
        make_stock_movement(-4, 8),
    ]
    assert collect_rows(run("stockout_periods", stock_movement=movements)) == [
        (1, date(2026, 9, 1), date(2026, 9, 5), -1, 4),
        (1, date(2026, 9, 8), None, 0, None),
    ]


def test_stock_is_valued_at_latest_price_as_of_month_end(run):
    report_df = run(
        "month_end_stock_value",
        product=[{}, {}],
        stock_movement=[
            make_stock_movement(3, occurred_at=END_OF_JULY),
            make_stock_movement(4, product_id=2),
        ],
        price_change=[
            {"price": 5, "changed_at": END_OF_JULY},
            {"price": 7, "changed_at": START_OF_AUGUST},
            {"price": 0},
        ],
    )
    assert collect_rows(report_df) == [(1, JULY, 1, 3, 15, 0), (1, AUGUST, 2, 7, 21, 1)]


@pytest.mark.parametrize(
    "name, rows",
    [
        ("product_sales", [(1, "SKU", "Product", 110, 3)]),
        ("category_net_sales", [(AUGUST, 1, 1, 3, 110, 70)]),
        (
            "allocate_discount",
            [(1, 1, 1, 100, 20, 80), (2, 1, 1, 10, 20, -10), (3, 1, 9, 100, 20, 80)],
        ),
    ],
)
def test_handles_discounted_order_with_duplicate_and_unknown_products(run, name, rows):
    lines = [{}, {"quantity": 2, "unit_price": 5}, {"product_id": 9}, {"order_id": 2}]
    headers = [{"discount_amount": 60}, {"status": "PENDING"}]
    assert (
        collect_rows(run(name, product=[{}, {}], sales_order=headers, order_item=lines))
        == rows
    )


def test_revenue_shares_exclude_unknown_tenants(run):
    report_df = run(
        "tenant_summary",
        tenant=[{}, {"is_active": False}, {}],
        shop_customer=[{}, {"is_active": False}],
        product=[{}],
        **orders({}, {}, {}, {"status": "PENDING"}, {"tenant_id": 2}, {"tenant_id": 9}),
    )
    assert collect_rows(report_df) == [
        (1, "PRO", True, 1, 1, 4, 3, 300, 0.75),
        (2, "PRO", False, 0, 0, 1, 1, 100, 0.25),
        (3, "PRO", True, 0, 0, 0, 0, 0, 0),
    ]


def test_sessions_with_inactive_or_missing_tenant_return_no_rows(run):
    tenants = [{}, {}, {"is_active": False}, {}]
    order_tables = orders({}, {"tenant_id": 2}, {"tenant_id": 2}, {"tenant_id": 3})
    assert collect_rows(
        run("tenant_session_views", tenant=tenants, **order_tables)
    ) == [
        ("FIRST", AUGUST, 1, 1, 1, 100, 1),
        ("LAST", AUGUST, 2, 2, 1, 200, 2),
    ]


def test_reports_each_request_line_validation_status(run):
    request = make_order_request(
        "key", (1, 0), (1, 1), (9, 1), (2, 1), (3, 11), (4, 10)
    )
    products = [{}, {"tenant_id": 2}, {}, {}]
    report_df = run("check_request_lines", order_command=[request], product=products)
    assert [row[4:] for row in collect_rows(report_df)] == [
        ("MALFORMED", None, None),
        ("REPEATED", None, None),
        ("UNKNOWN", None, None),
        ("OTHER_TENANT", None, None),
        ("SHORT", 10, 110),
        ("OK", 10, 100),
    ]


def test_idempotency_key_expires_at_exactly_24_hours(run):
    report_df = run(
        "resolve_idempotency",
        idempotency_ledger=[{"idempotency_key": "stored", "resource_id": "77"}],
        order_command=[
            make_order_request("key"),
            make_order_request(
                "key", requested_at=after_export(hours=24, microseconds=-1)
            ),
            make_order_request("key", requested_at=after_export(hours=24)),
            make_order_request("stored", request_hash="other"),
            make_order_request("key", tenant_id=2),
            make_order_request(None),
        ],
    )
    assert collect_rows(report_df) == [
        (1, "FIRST", 1, None),
        (2, "REPLAYED", 1, None),
        (3, "EXPIRED", 1, None),
        (4, "CONFLICT", None, "77"),
        (5, "FIRST", 5, None),
        (6, "NO_KEY", None, None),
    ]


def test_fingerprint_ignores_idempotency_key_and_line_order(run):
    customer_fields = {"tenant_id": 2, "customer_id": 15}
    canonical_text = "2|15|0.0000|9:1,40:3"
    requests = [
        make_order_request("a", (40, 3), (9, 1), **customer_fields),
        make_order_request("b", (9, 1), (40, 3), discount_amount=0, **customer_fields),
        make_order_request(
            "c", (5, None), (None, 2), customer_id=None, discount_amount=1.5
        ),
    ]
    report_df = run("request_fingerprints", order_command=requests)
    first, second, third = (row[1:] for row in collect_rows(report_df))
    assert (
        first
        == second
        == (canonical_text, hashlib.sha256(canonical_text.encode()).hexdigest(), 2)
    )
    assert third[::2] == ("1||1.5000|:2,5:", 1)


def test_outbox_event_is_dead_lettered_after_ten_attempts(run):
    events = [
        {"retry_count": 9},
        {"retry_count": 9, "event_id": "1"},
        {"retry_count": 10, "occurred_at": END_OF_JULY},
        {"processed_at": after_export(seconds=4.5)},
        {"processed_at": after_export(seconds=-1), "retry_count": 10},
    ]
    report_df = run("outbox_backlog", outbox_event=events)
    assert collect_rows(report_df) == [
        (1, "OrderCreated", 2, 1, 1, after_export(), 1.75)
    ]


def test_snapshot_diff_omits_reverted_changes(run):
    changes = [
        {"status": "SHIPPED"},
        {},
        {"order_id": 2, "tenant_id": 5, "notes": ""},
        {"order_id": 3, "tenant_id": 5, "is_deleted": True},
        {"order_id": 4},
        {"order_id": 5},
        {"order_id": 5, "is_deleted": True},
    ]
    assert collect_rows(
        run("audit_snapshot_diff", sales_order=[{}] * 3, order_change=changes)
    ) == [
        (2, "UPDATE", 5, "tenant_id,notes", "PAID", "PAID"),
        (3, "DELETE", 1, None, "PAID", None),
        (4, "INSERT", 1, None, None, "PAID"),
    ]


def test_as_of_price_includes_change_at_order_timestamp(run):
    changes = [{"price": 80}, {"price": 90}, {"price": -1}]
    changes.append({"price": 70, "changed_at": after_export(microseconds=1)})
    order_tables = orders(
        {"order_date": after_export()}, {"order_date": after_export(seconds=-1)}
    )
    report_df = run("price_as_of_order", price_change=changes, **order_tables)
    assert collect_rows(report_df) == [(1, 1, 100, 90, 10), (2, 1, 100, None, None)]


def test_duplicate_customers_match_transitively_by_email_and_document_within_tenant(
    run,
):
    customers = [
        {"email": "a@example.com"},
        {"email": " A@example.com ", "document_number": "7"},
        {"document_number": "7", "email": " "},
        {"email": "a@example.com", "tenant_id": 2},
        {"email": "7"},
        {"email": ""},
    ]
    report_df = run("duplicate_customer_groups", shop_customer=customers)
    assert collect_rows(report_df) == [(1, 1, 1, 3), (2, 1, 1, 3), (3, 1, 1, 3)]


def test_duplicate_keys_match_exactly_except_for_normalised_email(run):
    customers = [
        {"email": email} for email in ("a@example.com", " A@example.com", None, None)
    ]
    report_df = run(
        "dq_duplicate_keys", shop_customer=customers, order_item=[{"product_id": 5}] * 3
    )
    assert collect_rows(report_df) == [
        ("order_item.order_product", "1|5", 3),
        ("shop_customer.email_normalised", "a@example.com", 2),
    ]


def test_lengths_count_code_points_and_optional_strings_may_be_missing(run):
    customers = [
        {"document_number": "😀" * 20, "full_name": " " * 151, "email": ""},
        {},
    ]
    report_df = run("dq_required_and_lengths", shop_customer=customers)
    assert collect_rows(report_df.filter("max_length IS NOT NULL")) == [
        ("shop_customer.document_number", 20, 1, 0, 20, True),
        ("shop_customer.email", 254, 1, 0, 0, False),
        ("shop_customer.full_name", 150, 0, 1, 151, False),
    ]


@pytest.mark.parametrize(
    "name, failure",
    [
        ("dq_not_null", ("product.sku", 3, 1, False)),
        ("dq_primary_keys", ("product", 3, 2, False)),
    ],
)
def test_detects_null_value_and_duplicate_primary_key(run, name, failure):
    report_df = run(
        name, product=[{}, {"product_id": 1}, {"sku": None}], sales_order=[{}]
    )
    assert collect_rows(report_df.filter("NOT passed")) == [failure]
