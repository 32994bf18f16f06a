"""Defaults and session settings shared across jobs."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Default `as_of` timestamp for reports. They never read the system clock, so reruns are
# reproducible.
DEFAULT_AS_OF = datetime(2026, 8, 31, tzinfo=UTC)

ACTOR = "spark.shoptally.actor"
MAX_TASK_ROWS = "spark.shoptally.maxTaskRows"


def actor(spark: SparkSession) -> str:
    """Return the user recorded in history and audit rows, defaulting to the Spark user."""
    return spark.conf.get(ACTOR, None) or spark.sparkContext.sparkUser()


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum size of a group of dependent rows that a single task may process."""
    return int(spark.conf.get(MAX_TASK_ROWS, "1000000"))
