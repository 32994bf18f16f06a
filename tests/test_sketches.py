"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date

import pytest

from shoptally.plans.reports import sketches
from shoptally.plans.reports.customers import run_customer_rfm
from shoptally.plans.reports.sales import run_order_totals
from tests.support.exports import read_rows
from tests.support.results import records, collect_rows, run_reference_sql


@pytest.fixture(params=["messy", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def period_start(sale: dict, months: int) -> date:
    order_ts = sale["order_date"].astimezone(UTC)
    return date(order_ts.year, (order_ts.month - 1) // months * months + 1, 1)


def test_active_customers(spark, folder):
    buyers = defaultdict(list)
    for sale in run_reference_sql(run_order_totals, folder):
        for grain, months in (("MONTH", 1), ("QUARTER", 3), ("YEAR", 12)):
            buyers[sale["tenant_id"], grain, period_start(sale, months)].append(
                sale["customer_id"]
            )

    estimates = collect_rows(sketches.run_approx_active_customers(spark, folder))

    assert [row[:4] for row in estimates] == sorted(
        (*k, len(ids)) for k, ids in buyers.items()
    )
    for *group_key, _, estimate in estimates:
        assert estimate == pytest.approx(len(set(buyers[tuple(group_key)])), rel=0.05)


def test_order_value_quantiles(spark, folder):
    net_amounts = defaultdict(list)
    for sale in run_reference_sql(run_order_totals, folder):
        net_amounts[sale["tenant_id"], period_start(sale, 1)].append(sale["net_amount"])

    estimates = collect_rows(sketches.run_approx_order_value_quantiles(spark, folder))

    assert [row[:2] for row in estimates] == sorted(net_amounts)
    for tenant, month, order_count, avg_order_value, *quantiles in estimates:
        values = sorted(net_amounts[tenant, month])
        assert (order_count, avg_order_value) == (
            len(values),
            pytest.approx(float(sum(values)) / len(values)),
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert bisect_left(values, quantile) / order_count <= probability + 0.01
            assert bisect_right(values, quantile) / order_count >= probability - 0.01


def test_rfm_scores(spark, folder):
    scored_rows = records(sketches.run_approx_rfm_scores(spark, folder))

    measures = ("customer_id", "recency_days", "frequency", "monetary")
    assert sorted([row[name] for name in measures] for row in scored_rows) == sorted(
        [row[name] for name in measures]
        for row in run_reference_sql(run_customer_rfm, folder)
    )
    tolerance = 0.01 + 1 / len(scored_rows)
    for measure, sign in (("recency_days", -1), ("frequency", 1), ("monetary", 1)):
        column = f"{measure.removesuffix('_days')}_score"
        values, scores = zip(
            *sorted((sign * row[measure], row[column]) for row in scored_rows)
        )
        assert list(scores) == sorted(scores)
        assert len(set(zip(values, scores))) == len(set(values))
        for value, score in zip(values, scores):
            pct_rank = bisect_left(values, value) / len(values)
            assert (
                1 + int(5 * (pct_rank - tolerance))
                <= score
                <= min(5, 1 + int(5 * (pct_rank + tolerance)))
            )


def test_top_products(spark, folder):
    tenant_by_order = {
        s["order_id"]: s["tenant_id"]
        for s in run_reference_sql(run_order_totals, folder)
    }
    lines = [
        line
        for line in read_rows(folder, "order_item")
        if line["order_id"] in tenant_by_order
    ]
    exact_counts = Counter(
        (tenant_by_order[line["order_id"]], line["product_id"]) for line in lines
    )
    totals = Counter(tenant for tenant, _ in exact_counts.elements())

    estimates = collect_rows(sketches.run_approx_top_products(spark, folder))

    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in estimates}
    for tenant, product, total, estimate in estimates:
        assert total == totals[tenant]
        assert (
            abs(estimate - exact_counts[tenant, product])
            <= 0.005 * total
            <= exact_counts[tenant, product]
        )
