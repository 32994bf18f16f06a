"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptally.sources.files import HadoopFileSystem

_short_lived_folder: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_work_folder(spark: SparkSession) -> str:
    """Return this library's subfolder of the shared `spark.checkpoint.dir` folder.

    The setting is optional only in local mode, which falls back to a temporary folder without
    modifying the session configuration.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = _create_local_temp_folder()
    return f"{checkpoint_dir.rstrip('/')}/shoptally"


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job with no explicit target."""
    return f"{get_work_folder(spark)}/output-{uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the application or `short_lived_scratch` exits."""
    return f"{_short_lived_folder.get() or _get_application_scratch_folder(get_work_folder(spark))}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a `new_scratch_folder` and read it back, so that it is computed only once.

    This truncates the lineage like `checkpoint()`. Unlike a checkpoint, Parquet supports column
    pruning and provides accurate size statistics, which Spark uses to choose broadcast joins.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, as required for streaming micro-batches."""
    with HadoopFileSystem(spark).temporary_folder(get_work_folder(spark)) as folder:
        token = _short_lived_folder.set(folder)
        try:
            yield
        finally:
            _short_lived_folder.reset(token)


@cache
def _create_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="shoptally-")).as_uri()


@cache
def _get_application_scratch_folder(parent: str) -> str:
    return HadoopFileSystem(SparkSession.active()).folder_until_exit(parent)
