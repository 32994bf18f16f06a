"""Product demand forecasting using multiple lookback windows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, expr, greatest, lit, log1p

from shoptally.functions.dates import is_within
from shoptally.model.vocabulary import STOCK_OUT
from shoptally.plans.learning.linear import (
    Forecaster,
    with_age_at_cutoffs,
    log_features,
    round_prediction,
    explode_cutoff_shifts,
)
from shoptally.plans.reports.inventory import DEMAND_DAYS
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import ShopWithArchive

HORIZON = timedelta(days=DEMAND_DAYS)

_EARLIER_CUTOFFS = 3
_LOOKBACK_DAYS = (7, DEMAND_DAYS, 90, 180, 365)

# Demand spans orders of magnitude, so it is fitted on a log scale.
DEMAND = Forecaster(
    "product_demand_model",
    "gaussian",
    log_features(
        [f"{metric}_{days}" for metric in ("units", "picks") for days in _LOOKBACK_DAYS]
    ),
    label="ln(1 + actual_units)",
)


def build_demand_dataset(
    products: DataFrame, movements: DataFrame, cutoff: datetime
) -> DataFrame:
    """Aggregate OUT movements into lookback features and actual demand per product and cutoff."""
    start_time = (
        cutoff - _EARLIER_CUTOFFS * HORIZON - timedelta(days=max(_LOOKBACK_DAYS))
    )
    outbound = movements.filter(
        (col("movement_type") == STOCK_OUT)
        & is_within("occurred_at", start_time, cutoff + HORIZON)
    )
    agg_exprs = ["greatest(sum(quantity) FILTER (WHERE age <= 0), 0) AS actual_units"]
    for days in _LOOKBACK_DAYS:
        lookback_filter = f"FILTER (WHERE age > 0 AND age <= {days})"
        agg_exprs.append(
            f"greatest(sum(quantity) {lookback_filter}, 0) AS units_{days}"
        )
        agg_exprs.append(f"count(*) {lookback_filter} AS picks_{days}")
    demand = (
        with_age_at_cutoffs(outbound, "occurred_at", cutoff, HORIZON, _EARLIER_CUTOFFS)
        .groupBy("product_id", "shift")
        .agg(*map(expr, agg_exprs))
    )
    product_cutoffs = products.select(
        "product_id", explode_cutoff_shifts(_EARLIER_CUTOFFS)
    )
    return product_cutoffs.join(demand, product_cutoffs.columns, "left").fillna(0)


def evaluate_demand_model(forecast: DataFrame) -> DataFrame:
    """Compare the model with a naive baseline that repeats the last 30 days' demand."""
    unpivoted = forecast.selectExpr(
        "actual_units",
        "stack(2, 'model', forecast_units, 'baseline', double(past_units)) AS (predictor, guess)",
    )
    error = F.pow(log1p("guess") - log1p("actual_units"), 2)
    return unpivoted.groupBy("predictor").agg(
        avg(error).alias("mean_squared_log_error")
    )


def run_learn_product_demand(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = DEFAULT_AS_OF - HORIZON,
    refit: bool = True,
) -> DataFrame:
    """Return each product's forecast and actual demand for the 30 days from `cutoff`.

    If `refit` is false, forecast from the new cutoff with the model already stored in `target`.
    """
    shop = ShopWithArchive(spark, data_dir).branch(target)
    dataset = materialize(
        build_demand_dataset(shop["product"], shop["stock_movement"], cutoff)
    )
    weights = DEMAND.weights(shop, dataset, refit)
    forecast_units = expm1(greatest(DEMAND.predict(weights), lit(0.0)))
    forecast = dataset.filter("shift = 0").select(
        "product_id",
        col(f"units_{DEMAND_DAYS}").alias("past_units"),
        "actual_units",
        round_prediction(forecast_units).alias("forecast_units"),
    )
    DEMAND.publish(shop, weights, evaluate_demand_model(forecast))
    return forecast
