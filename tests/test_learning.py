"""Models outperform their baselines on held-out data, with no leakage from after the cutoff."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from shoptally import Shop
from shoptally.plans.learning.customers import (
    run_learn_customer_value,
    run_learn_repurchase,
)
from shoptally.plans.learning.demand import run_learn_product_demand
from shoptally.plans.learning.linear import Forecaster
from shoptally.plans.learning.segments import run_learn_customer_segments
from shoptally.plans.reports.sales import run_order_totals
from tests.support.exports import EXPORT_TIME, copy_export, read_rows
from tests.support.results import collect_rows, run_reference_sql

REPURCHASE_CUTOFF = datetime(2026, 6, 2, tzinfo=UTC)
VALUE_CUTOFF = datetime(2026, 3, 4, tzinfo=UTC)
DEMAND_CUTOFF = datetime(2026, 8, 1, tzinfo=UTC)


def roc_area(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def sum_before_and_after_cutoff(
    cutoff: datetime, days: int, events: list[tuple]
) -> tuple[Counter, Counter]:
    """Sum `(key, time, amount)` events by key over the windows before and starting at `cutoff`."""
    before, after = Counter(), Counter()
    for key, event_time, amount in events:
        if -timedelta(days=days) <= event_time - cutoff < timedelta(days=days):
            (before if event_time < cutoff else after)[key] += amount
    return before, after


def test_repurchase(spark, sample, target):
    last_purchase, repeat_customers = {}, set()
    for order in sorted(
        read_rows(sample, "sales_order"), key=lambda order: order["order_date"]
    ):
        if (
            order["status"] in ("PAID", "SHIPPED")
            and order["order_date"] < REPURCHASE_CUTOFF
        ):
            last_purchase[order["customer_id"]] = order["order_date"].timestamp()
        elif (
            order["status"] in ("PAID", "SHIPPED") and order["order_date"] < EXPORT_TIME
        ):
            repeat_customers.add(order["customer_id"])

    rows = collect_rows(run_learn_repurchase(spark, sample, target))

    assert [row[:2] for row in rows] == [
        (customer, customer in repeat_customers) for customer in sorted(last_purchase)
    ]
    customers, labels, probabilities = map(np.array, zip(*rows))
    baseline_metrics = (
        labels.var(),
        roc_area(np.array([last_purchase[customer] for customer in customers]), labels),
    )
    model_metrics = (
        np.mean((probabilities - labels) ** 2),
        roc_area(probabilities, labels),
    )
    assert (
        model_metrics[0] < baseline_metrics[0]
        and model_metrics[1] >= baseline_metrics[1] - 0.02
    )
    metric_rows = collect_rows(Shop(spark, target)["repurchase_model_quality"])
    assert [row[1:] for row in metric_rows] == [
        pytest.approx(baseline_metrics),
        pytest.approx(model_metrics),
    ]


def test_customer_value(spark, sample, target):
    sales = run_reference_sql(run_order_totals, sample)
    sales = [
        (sale["customer_id"], sale["order_date"], sale["net_amount"]) for sale in sales
    ]
    before, after = sum_before_and_after_cutoff(VALUE_CUTOFF, 180, sales)
    customers = sorted(
        {customer for customer, order_date, _ in sales if order_date < VALUE_CUTOFF}
    )

    rows = collect_rows(run_learn_customer_value(spark, sample, target))

    assert [row[:3] for row in rows] == [
        (customer, before[customer], after[customer]) for customer in customers
    ]
    _, baseline, actual, predicted = np.array(rows, float).T
    errors = {
        "baseline": np.abs(baseline - actual).mean(),
        "model": np.abs(predicted - actual).mean(),
    }
    assert errors["model"] < errors["baseline"]
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.5
    )
    metrics_df = Shop(spark, target)["customer_value_model_quality"]
    assert dict(
        collect_rows(metrics_df, "predictor", "mean_absolute_error")
    ) == pytest.approx(errors)


def test_product_demand(spark, sample, target):
    outbound_movements = [
        (movement["product_id"], movement["occurred_at"], movement["quantity"])
        for movement in read_rows(sample, "stock_movement")
        if movement["movement_type"] == "OUT"
    ]
    before, after = (
        +sums
        for sums in sum_before_and_after_cutoff(DEMAND_CUTOFF, 30, outbound_movements)
    )
    product_ids = sorted(
        product["product_id"] for product in read_rows(sample, "product")
    )

    rows = collect_rows(run_learn_product_demand(spark, sample, target))

    assert [row[:3] for row in rows] == [
        (product_id, before[product_id], after[product_id])
        for product_id in product_ids
    ]
    baseline, actual, forecast = np.log1p(np.array(rows, float).T[1:])
    errors = {
        "baseline": np.mean((baseline - actual) ** 2),
        "model": np.mean((forecast - actual) ** 2),
    }
    assert forecast.min() >= 0 and errors["model"] <= 0.8 * errors["baseline"]
    metrics_df = Shop(spark, target)["product_demand_model_quality"]
    assert dict(collect_rows(metrics_df)) == pytest.approx(errors)
    assert (
        collect_rows(run_learn_product_demand(spark, sample, target, refit=False))
        == rows
    )


@pytest.mark.parametrize(
    "job, table, time, cutoff",
    [
        (run_learn_repurchase, "sales_order", "order_date", REPURCHASE_CUTOFF),
        (run_learn_customer_value, "sales_order", "order_date", VALUE_CUTOFF),
        (run_learn_product_demand, "stock_movement", "occurred_at", DEMAND_CUTOFF),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, sample, tmp_path, job, table, time, cutoff
):
    pre_cutoff_rows = [row for row in read_rows(sample, table) if row[time] < cutoff]
    full_df = job(spark, sample)
    pre_cutoff_df = job(
        spark, copy_export(sample, tmp_path, **{table: pre_cutoff_rows})
    )
    key_col, *_, prediction_col = full_df.columns
    assert collect_rows(pre_cutoff_df, key_col, prediction_col) == collect_rows(
        full_df, key_col, prediction_col
    )


def test_segments_have_lower_inertia_than_monetary_quintiles(spark, sample, target):
    rows = collect_rows(run_learn_customer_segments(spark, sample, target))

    data = np.array(sorted(rows, key=lambda row: (row[3], row[0])), float)
    features, monetary, segment = np.log1p(data[:, 1:4].clip(0)), data[:, 3], data[:, 4]
    features = (features - features.mean(0)) / features.std(0)
    masks = [segment == segment_id for segment_id in range(1, 6)]
    centroids = np.array([features[mask].mean(0) for mask in masks])
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(2).argmin(1) + 1

    def compute_inertia(clusters) -> float:
        return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)

    assert np.all(np.diff([monetary[mask].mean() for mask in masks]) > 0)
    assert np.mean(nearest_segment == segment) >= 0.95
    assert compute_inertia(features[mask] for mask in masks) <= 0.8 * compute_inertia(
        np.array_split(features, 5)
    )
    assert (
        collect_rows(run_learn_customer_segments(spark, sample, target, refit=False))
        == rows
    )


@pytest.mark.parametrize(
    "family, count, label, predictions",
    [
        ("gaussian", 2, "2 * id + 1", [1, 3]),
        ("gaussian", 1, "7", [7]),
        ("binomial", 2, "id", [0, 1]),
        ("binomial", 3, "0", [0, 0, 0]),
    ],
)
def test_fit_handles_small_training_sets_and_constant_labels(
    spark, family, count, label, predictions
):
    forecaster = Forecaster("model", family, {"x": "id * 1d"}, label)
    train_df = spark.range(count)
    predictions_df = train_df.withColumn(
        "y", forecaster.predict(forecaster.fit(train_df))
    )
    assert [y for _, y in collect_rows(predictions_df)] == pytest.approx(
        predictions, abs=0.05
    )
