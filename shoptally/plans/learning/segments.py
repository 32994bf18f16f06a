"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from shoptally.plans.reports.customers import RFM_MEASURES, compute_known_customer_rfm
from shoptally.plans.reports.sales import read_sales
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import ShopWithArchive

SEGMENT_MODEL = "customer_segment_model"


def _log_rfm_features() -> list[Column]:
    return [log1p(greatest(measure, lit(0))) for measure in RFM_MEASURES]


@dataclass(frozen=True)
class Segmentation:
    """Standardisation parameters for the log RFM features, and the centres of segments 1 to n."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm: DataFrame, num_segments: int) -> "Segmentation":
        """Fit the cluster centres and number the segments by ascending mean `monetary`."""
        means, stddevs = rfm.agg(
            array(*map(avg, _log_rfm_features())),
            array(*map(stddev_pop, _log_rfm_features())),
        ).first()
        if None in means:
            zeros = [0.0] * len(RFM_MEASURES)
            return cls(zeros, zeros, [zeros])
        features = array_to_vector(array(*cls(means, stddevs, []).point()))
        kmeans = KMeans(k=num_segments, seed=0, initSteps=3, tol=5e-3, maxIter=100)
        model = kmeans.fit(rfm.select(features.alias("features")))
        centres = [centre.tolist() for centre in model.clusterCenters()]
        segment_stats = (
            rfm.groupBy(cls(means, stddevs, centres).segment().alias("segment"))
            .agg(avg("monetary").alias("wealth"))
            .collect()
        )
        segment_stats.sort(key=lambda row: (row.wealth, row.segment))
        return cls(means, stddevs, [centres[row.segment - 1] for row in segment_stats])

    @classmethod
    def read(cls, model_df: DataFrame) -> "Segmentation":
        return cls(**model_df.first().asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = (lit(value).alias(name) for name, value in vars(self).items())
        return spark.range(1, numPartitions=1).select(*columns)

    def point(self) -> list[Column]:
        return [
            (value - mean) / stddev if stddev else lit(0.0)
            for value, mean, stddev in zip(
                _log_rfm_features(), self.means, self.deviations
            )
        ]

    def segment(self) -> Column:
        """Return the 1-based index of the nearest cluster centre. Requires the RFM columns."""
        features = self.point()
        distances = array(
            *(
                sum(F.pow(x - c, 2) for x, c in zip(features, centre))
                for centre in self.centres
            )
        )
        return array_position(distances, array_min(distances)).cast("int")


def run_learn_customer_segments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    segments: int = 5,
    refit: bool = True,
) -> DataFrame:
    """Assign buyers to segments. If `refit` is false, use the model already stored in `target`."""
    shop = ShopWithArchive(spark, data_dir).branch(target)
    rfm = materialize(
        compute_known_customer_rfm(read_sales(shop), shop["shop_customer"], as_of)
    )
    if refit:
        shop.publish(
            {SEGMENT_MODEL: Replace(Segmentation.fit(rfm, segments).to_table(spark))}
        )
    return rfm.withColumn("segment", Segmentation.read(shop[SEGMENT_MODEL]).segment())
