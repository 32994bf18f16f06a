import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from shoptally.llm.frames import materialise
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 60 + doc_id % 200)) for doc_id in range(100, 400)
]
BENCHMARK_ITEM = generate_text(1000, 33)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write clean documents plus one case per stage. The low-quality text and password are synthetic."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = CLEAN_DOCUMENTS + [
        (doc_id, generate_text(doc_id, 90).upper().replace(" ", "!! "))
        for doc_id in range(400, 450)
    ]
    rows += [
        (500, CLEAN_DOCUMENTS[90][1]),
        (501, replace_random_words(CLEAN_DOCUMENTS[91][1], 0, 1)),
    ]
    rows += [
        (502, f"{generate_text(502, 99)} {BENCHMARK_ITEM}"),
        (503, f"{generate_text(503, 199)} Password: madeupword"),
    ]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    documents(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    labels_df = documents(spark, CLEAN_DOCUMENTS).select(
        "doc_id", lit(1).alias("quality")
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.mark.filterwarnings("ignore:no document is trusted")
@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows() + CLEAN_DOCUMENTS], ids=["empty", "odd"]
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_and_edge_case_input(spark, folder, name, rows):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    result_df = materialise(dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder))
    assert result_df.filter("doc_id BETWEEN 100 AND 399").count() == (
        len(CLEAN_DOCUMENTS) if rows else 0
    )
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()
