"""A text quality classifier that only requires labelled examples of good text.

It learns to distinguish trusted documents from the overall corpus (`positive_unlabelled`) using
only text statistics (`text_features`). Scoring requires no shuffle.
"""

import warnings
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, pmod, xxhash64

from shoptally.llm.arrays import list_array
from shoptally.llm.frames import doc_id, partition_count, materialise, to_utf8_bytes
from shoptally.llm.positive_unlabelled import (
    Classifier,
    BatchAggregator,
    DatasetAggregator,
    fit,
)
from shoptally.llm.text_features import FEATURES, text_features
from shoptally.llm.texts import Texts, slice_bounds
from shoptally.sources.scratch import short_lived_scratch

THRESHOLD = 0.7
SAMPLE_ROWS = 20_000

# Documents per task in a training pass. This can be large, as features are far smaller than texts.
ROWS_PER_TASK = 50_000


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    prior: float | None = None,
) -> Classifier | None:
    """Fit a model with the `doc_id`s in `trusted` as positives and all documents as unlabelled.

    At most `sample_rows` trusted documents are sampled by hash. Unlabelled data is never sampled:
    it is held in memory up to `sample_rows` rows, and otherwise read in passes. `prior` is the
    fraction of good documents in the corpus, and is estimated if not given. Null, duplicate and
    unknown ids in `trusted` are ignored. If no document is trusted, this warns and returns None.
    """
    trusted_ids = materialise(
        trusted.select(doc_id()).intersect(documents.select(doc_id()))
    )
    sampled_ids = broadcast(
        _sample_by_hash(trusted_ids, sample_rows).orderBy("doc_id").limit(sample_rows)
    )
    texts = documents.select(doc_id(), to_utf8_bytes())
    positives = _sample_features(texts.join(sampled_ids, "doc_id"), sample_rows)
    if not len(positives):
        warnings.warn("no document is trusted, so none can be rejected", stacklevel=2)
        return None
    with short_lived_scratch(documents.sparkSession):
        return fit(positives, _prepare_unlabelled_features(texts, sample_rows), prior)


def quality_score(model: Classifier | None) -> Column:
    """Score `text` from 0 to 1, treating null as empty. Without a model, every row scores 1."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_extract_features(texts)), pa.float64())

    return score(to_utf8_bytes()) if model else lit(1.0)


def drop_low_quality(
    documents: DataFrame, model: Classifier | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `quality_score` is at least `threshold`."""
    return documents.filter(quality_score(model) >= threshold)


def _sample_by_hash(df: DataFrame, target_rows: int) -> DataFrame:
    """Sample about `target_rows` rows by hash, keeping all rows if there are no more than that."""
    return df.filter(pmod(xxhash64("*"), lit(max(1, df.count()))) < target_rows)


def _extract_features(column: pa.Array) -> np.ndarray:
    chunks = (
        Texts.of(column[start:end].to_pylist()) for start, end in slice_bounds(column)
    )
    return np.vstack([text_features(texts) for texts in chunks])


def _featurise_texts(texts: DataFrame) -> DataFrame:
    def featurise_batches(batches):
        for batch in batches:
            values = _extract_features(batch["text"]).ravel()
            bounds = np.arange(len(batch) + 1) * len(FEATURES)
            yield pa.record_batch(
                {"draw": batch["draw"], "features": list_array(bounds, values)}
            )

    hashed_texts = texts.select(xxhash64("text", "doc_id").alias("draw"), "text")
    return hashed_texts.mapInArrow(
        featurise_batches, "draw long, features array<double>"
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _sample_features(texts: DataFrame, max_rows: int) -> np.ndarray:
    sample = _featurise_texts(texts).orderBy("draw").limit(max_rows)
    return _to_feature_matrix(sample.toArrow()["features"].combine_chunks())


def _prepare_unlabelled_features(
    texts: DataFrame, max_in_memory_rows: int
) -> np.ndarray | DatasetAggregator:
    n_rows = texts.count()
    if n_rows <= max_in_memory_rows:
        return _sample_features(texts, n_rows)
    features = materialise(_featurise_texts(texts).select("features"))
    return partial(
        _aggregate_features, features.coalesce(partition_count(n_rows, ROWS_PER_TASK))
    )


def _aggregate_features(
    described: DataFrame, tally: BatchAggregator
) -> tuple[np.ndarray, np.ndarray]:
    def aggregate_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                list(tally(_to_feature_matrix(batch["features"]))), ["key", "amount"]
            )

    partial_sums = described.mapInArrow(aggregate_batches, "key long, amount long")
    totals = partial_sums.groupBy("key").agg(F.sum("amount").alias("amount")).toArrow()
    return totals["key"].to_numpy(), totals["amount"].to_numpy()
