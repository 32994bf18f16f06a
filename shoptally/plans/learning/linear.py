"""Generalised linear models, fitted with MLlib and persisted as a small table of weights.

Models are trained on earlier cutoffs, whose outcomes are already known. Fitting uses no sampling
and therefore doesn't depend on how rows are partitioned.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    exp,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
)

from shoptally.errors import InputError
from shoptally.functions.dates import timestamp_literal
from shoptally.sources.changes import Replace
from shoptally.sources.shop import Shop

INTERCEPT = "(intercept)"

_RIDGE_PENALTY = 1e-3
_DECIMALS = 4


@dataclass(frozen=True)
class Forecaster:
    """A model specification: named SQL `features`, a SQL `label` and the `table` for its weights.

    `family` is gaussian for regression or binomial for a probability. `trust` is the sample weight
    expression. `averages` are SQL aggregates over the training data, stored with the model weights.
    """

    table: str
    family: str
    features: Mapping[str, str]
    label: str
    trust: str = "1"
    averages: Mapping[str, str] = field(default_factory=dict)

    def fit(self, training_df: DataFrame) -> dict[str, float]:
        """Fit weights by feature. Raise `InputError` if no row has a non-zero label or feature."""
        labelled = training_df.selectExpr(
            "*", f"double({self.label}) AS label", f"{self.trust} AS trust"
        )
        features_sql = ", ".join(self.features.values())
        nonzero_count_sql = (
            f"count_if(exists(array(label, {features_sql}), value -> value != 0))"
        )
        nonzero_count, *averages = labelled.selectExpr(
            nonzero_count_sql, *self.averages.values()
        ).first()
        if not nonzero_count:
            raise InputError(
                f"{self.table} has no history to learn from; choose a later cutoff"
            )
        averages_by_name = {
            name: value or 0.0 for name, value in zip(self.averages, averages)
        }
        features = array_to_vector(expr(f"array({features_sql})"))
        model = GeneralizedLinearRegression(
            family=self.family, weightCol="trust", regParam=_RIDGE_PENALTY, tol=1e-4
        ).fit(labelled.select("label", "trust", features.alias("features")))
        weights = dict(zip(self.features, model.coefficients.tolist()))
        return averages_by_name | {INTERCEPT: model.intercept} | weights

    def predict(self, weights: Mapping[str, float]) -> Column:
        terms = (
            expr(feature) * weights[name] for name, feature in self.features.items()
        )
        score = sum(terms, lit(weights[INTERCEPT]))
        return 1 / (1 + exp(-score)) if self.family == "binomial" else score

    def weights(self, shop: Shop, dataset: DataFrame, refit: bool) -> dict[str, float]:
        """Fit on the earlier cutoffs in `dataset` if `refit`, otherwise load the stored weights."""
        return (
            self.fit(dataset.filter("shift > 0"))
            if refit
            else dict(shop[self.table].collect())
        )

    def publish(
        self, shop: Shop, weights: Mapping[str, float], metrics: DataFrame
    ) -> None:
        """Write the weights to `table` and the evaluation metrics to `<table>_quality`."""
        weights_df = build_weights_table(shop.spark, weights)
        shop.publish(
            {self.table: Replace(weights_df), f"{self.table}_quality": Replace(metrics)}
        )


def round_prediction(prediction: Column) -> Column:
    """Round a prediction to remove floating-point noise caused by summation order in the fit."""
    return F.round(prediction, _DECIMALS)


def build_weights_table(spark: SparkSession, weights: Mapping[str, float]) -> DataFrame:
    weights_map = create_map(
        *(lit(item) for entry in weights.items() for item in entry)
    )
    return spark.range(1, numPartitions=1).select(
        explode(weights_map).alias("term", "weight")
    )


def explode_cutoff_shifts(num_earlier_cutoffs: int) -> Column:
    """Explode to one row per cutoff: `shift` 0 is the scoring cutoff, n is n horizons earlier."""
    return explode(sequence(lit(0), lit(num_earlier_cutoffs))).alias("shift")


def with_age_at_cutoffs(
    events: DataFrame,
    time_col: str,
    cutoff: datetime,
    horizon: timedelta,
    num_earlier_cutoffs: int,
) -> DataFrame:
    """Replicate events for each cutoff and add their `age` in days relative to that cutoff.

    Age is positive before the cutoff, and zero or negative within the forecast horizon.
    Later events are dropped, so no data from the scoring cutoff onward leaks into earlier cutoffs.
    """
    day = timedelta(days=1)
    age_days = (unix_micros(timestamp_literal(cutoff)) - unix_micros(time_col)) / (
        day.total_seconds() * 1e6
    )
    return (
        events.select("*", explode_cutoff_shifts(num_earlier_cutoffs))
        .withColumn("age", age_days - col("shift") * (horizon / day))
        .filter(col("age") > -(horizon / day))
    )


def log_features(columns: Sequence[str]) -> dict[str, str]:
    return {column: f"ln(1 + greatest({column}, 0))" for column in columns}
