"""Repurchase probability and customer value models."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    when,
)

from shoptally.functions.commerce import is_finalised
from shoptally.functions.money import money_sum, ratio
from shoptally.operators.ordering import Ordering
from shoptally.plans.learning.linear import (
    Forecaster,
    with_age_at_cutoffs,
    log_features,
    round_prediction,
)
from shoptally.plans.reports.sales import read_sales
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import ShopWithArchive

REPURCHASE_HORIZON = timedelta(days=90)
VALUE_HORIZON = timedelta(days=180)

# Time constants, in days, for the exponentially decayed purchase counts.
_DECAY_DAYS = (30, 90, 270)
_PURCHASE_FEATURES = log_features(
    ["recency", "tenure", *(f"faded_{days}" for days in _DECAY_DAYS)]
)

# Prior weight, in purchases, for smoothing a customer's average order value to the global mean.
_TYPICAL_PURCHASES = 10

REPURCHASE = Forecaster(
    "repurchase_model",
    "binomial",
    _PURCHASE_FEATURES
    | log_features(["purchases"])
    | {"missed_purchases": "ln(1 + recency * purchases / (tenure + 30))"},
    label="bought",
)

# Purchase count is fitted on a linear scale so that forecasts stay proportional for very
# high-volume customers. These outliers are down-weighted to keep them from dominating the fit.
CUSTOMER_VALUE = Forecaster(
    "customer_value_model",
    "gaussian",
    _PURCHASE_FEATURES | {"past_purchases": "past_purchases"},
    label="actual_purchases",
    trust="1 / (1 + faded_270)",
    averages={"typical_ticket": "double(sum(spent)) / sum(purchases)"},
)


def _aggregate_purchase_features(
    purchases: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate `with_age_at_cutoffs` output for each customer and cutoff with a prior purchase."""
    past_age = when(col("age") > 0, col("age"))
    return (
        purchases.groupBy("customer_id", "shift")
        .agg(
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            count(past_age).alias("purchases"),
            *(
                F.sum(exp(-past_age / days)).alias(f"faded_{days}")
                for days in _DECAY_DAYS
            ),
            *extra_aggs,
        )
        .filter("purchases > 0")
    )


def build_repurchase_dataset(orders: DataFrame, cutoff: datetime) -> DataFrame:
    purchases = with_age_at_cutoffs(
        orders.filter(is_finalised()), "order_date", cutoff, REPURCHASE_HORIZON, 1
    )
    return _aggregate_purchase_features(
        purchases, bool_or(col("age") <= 0).alias("bought")
    )


def build_customer_value_dataset(sales: DataFrame, cutoff: datetime) -> DataFrame:
    age = col("age")
    net_amount = col("net_amount")
    is_recent = (age > 0) & (age <= VALUE_HORIZON.days)
    return _aggregate_purchase_features(
        with_age_at_cutoffs(sales, "order_date", cutoff, VALUE_HORIZON, 1),
        money_sum(when((age > 0) & (net_amount > 0), net_amount)).alias("spent"),
        count_if(is_recent).alias("past_purchases"),
        count_if(age <= 0).alias("actual_purchases"),
        money_sum(when(is_recent, net_amount)).alias("past_revenue"),
        money_sum(when(age <= 0, net_amount)).alias("actual_revenue"),
    )


def predicted_revenue(weights: Mapping[str, float]) -> Column:
    """Return expected purchases times smoothed order value for `build_customer_value_dataset` rows."""
    expected_purchases = greatest(CUSTOMER_VALUE.predict(weights), lit(0.0))
    smoothed_spend = col("spent") + _TYPICAL_PURCHASES * weights["typical_ticket"]
    return round_prediction(
        expected_purchases * smoothed_spend / (col("purchases") + _TYPICAL_PURCHASES)
    )


def area_under_roc(scores: DataFrame, label_col: str) -> DataFrame:
    """Compute the exact ROC AUC for each `predictor`, counting ties as half."""
    counts_by_score = scores.groupBy("predictor", "score").agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    cumulative_counts = Ordering.of(scores, ["predictor"], ["score"]).running_sums(
        counts_by_score, {"reached": col("negatives")}
    )
    u_statistic = F.sum(col("positives") * (col("reached") - col("negatives") / 2))
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_counts.groupBy("predictor").agg(
        ratio(u_statistic, pair_count).alias("roc_area")
    )


def evaluate_repurchase_model(predictions: DataFrame) -> DataFrame:
    """Compare the model with a recency baseline (ROC AUC) and the best constant baseline (MSE)."""
    scores = predictions.selectExpr(
        "bought",
        "stack(2, 'model', probability, 'baseline', -recency) AS (predictor, score)",
    )
    errors = predictions.selectExpr(
        "avg(pow(probability - int(bought), 2)) AS model",
        "var_pop(int(bought)) AS baseline",
    ).unpivot([], None, "predictor", "mean_squared_error")
    return errors.join(area_under_roc(scores, "bought"), "predictor", "left")


def evaluate_customer_value_model(predictions: DataFrame) -> DataFrame:
    """Compare the model with a naive baseline that repeats the previous horizon's revenue."""
    unpivoted = predictions.selectExpr(
        "actual_revenue",
        "stack(2, 'model', predicted_revenue, 'baseline', double(past_revenue))"
        " AS (predictor, guess)",
    )
    return unpivoted.groupBy("predictor").agg(
        avg(F.abs(col("guess") - col("actual_revenue"))).alias("mean_absolute_error"),
        ratio(F.sum("guess"), F.sum("actual_revenue")).alias("share_of_actual_total"),
    )


def run_learn_repurchase(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = DEFAULT_AS_OF - REPURCHASE_HORIZON,
    refit: bool = True,
) -> DataFrame:
    """Return repurchase probabilities and actual outcomes for the 90 days from `cutoff`.

    If `refit` is false, score the new cutoff with the model already stored in `target`.
    """
    shop = ShopWithArchive(spark, data_dir).branch(target)
    dataset = materialize(build_repurchase_dataset(shop["sales_order"], cutoff))
    weights = REPURCHASE.weights(shop, dataset, refit)
    probability = round_prediction(REPURCHASE.predict(weights))
    predictions = dataset.filter("shift = 0").withColumn("probability", probability)
    REPURCHASE.publish(shop, weights, evaluate_repurchase_model(predictions))
    return predictions.select("customer_id", "bought", "probability")


def run_learn_customer_value(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = DEFAULT_AS_OF - VALUE_HORIZON,
    refit: bool = True,
) -> DataFrame:
    """Return each customer's predicted and actual net revenue for the 180 days from `cutoff`.

    If `refit` is false, score the new cutoff with the model already stored in `target`.
    """
    shop = ShopWithArchive(spark, data_dir).branch(target)
    dataset = materialize(build_customer_value_dataset(read_sales(shop), cutoff))
    weights = CUSTOMER_VALUE.weights(shop, dataset, refit)
    predictions = dataset.filter("shift = 0").select(
        "customer_id",
        "past_revenue",
        "actual_revenue",
        predicted_revenue(weights).alias("predicted_revenue"),
    )
    CUSTOMER_VALUE.publish(shop, weights, evaluate_customer_value_model(predictions))
    return predictions
