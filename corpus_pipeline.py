"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` contains the `documents`, `labels` and `benchmark` tables. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptally.llm.decontamination import drop_contaminated
from shoptally.llm.frames import read_table, materialise
from shoptally.llm.jobs import default_tokenizer, trusted_documents
from shoptally.llm.near_duplicates import drop_near_duplicates
from shoptally.llm.packing import tokenize_and_split, pack_pieces
from shoptally.llm.quality import drop_low_quality, fit_quality_model
from shoptally.llm.secrets import redact_secrets


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as empty. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(
        docs, trusted_documents(read_table(spark, sf_dir, "labels"))
    )
    return drop_low_quality(docs, model)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` if present, preserving all rows and nulls."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in the packed sequences.

    Null text is encoded as a single end token.
    """
    return pack_pieces(tokenize_and_split(docs, default_tokenizer()))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
