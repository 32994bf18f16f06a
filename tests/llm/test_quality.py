import zlib

import numpy as np
import pytest
from shoptally.llm.positive_unlabelled import fit
from shoptally.llm.quality import drop_low_quality, fit_quality_model, quality_score
from shoptally.llm.text_features import FEATURES, text_features
from shoptally.llm.texts import Texts
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support.results import collect_rows, collect_values


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_text_features_are_independent_of_other_texts_in_batch():
    texts = [b"a b", b"", b"A b a b a #1!\nsame\nsame", b"a"]
    batch_features = text_features(Texts.of(texts))
    assert np.array_equal(
        batch_features, np.vstack([text_features(Texts.of([text])) for text in texts])
    )
    assert not batch_features[1].any()
    features = dict(zip(FEATURES, batch_features[2], strict=True))
    names = (
        "symbols repeated_words commonest_word repeated_triples repeated_lines".split()
    )
    assert [features[name] for name in names] == [1 / 24, 4 / 8, 2 / 8, 1 / 8, 1 / 3]


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9, 1.0])
def test_fit_learns_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)

    def generate_samples(count: int, positive_rate: float):
        is_positive = rng.random(count) < positive_rate
        return (
            rng.normal(size=(count, 4)) + np.outer(~is_positive, [6, 0, -4, 0]),
            is_positive,
        )

    model = fit(generate_samples(1000, 1)[0], generate_samples(4000, prior)[0])
    features, is_positive = generate_samples(4000, prior)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert np.mean((model.score(features) >= 0.7) == is_positive) > 0.97


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 40 + doc_id % 200)) for doc_id in range(100, 400)
    ]
    # Synthetic, deliberately corrupted text.
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 90).replace(" ", "### "))
        for doc_id in range(400, 440)
    ]
    low_quality_rows += [(doc_id, "Buy " * doc_id) for doc_id in range(440, 480)]
    corpus_df = documents(spark, make_edge_case_rows() + clean_rows + low_quality_rows)
    trusted_df = documents(spark, clean_rows[::2] * 2 + [(None, None), (9999, None)])
    model = fit_quality_model(corpus_df, trusted_df, sample_rows=300)
    filtered_df = drop_low_quality(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert collect_values(
        filtered_df.filter("doc_id BETWEEN 100 AND 999"), "doc_id"
    ) == list(range(100, 400))
    scores = collect_rows(corpus_df.select("doc_id", quality_score(model)))
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2]
    )


def test_trains_on_full_corpus_when_it_exceeds_sample_size(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 40 + doc_id % 200)) for doc_id in range(1500)
    ]
    # Synthetic, deliberately corrupted text.
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 90).replace(" ", "### "))
        for doc_id in range(1500, 2400)
    ]
    low_quality_rows += [
        (doc_id, "Buy " * (doc_id - 2300)) for doc_id in range(2400, 2500)
    ]
    corpus_df = documents(spark, clean_rows + low_quality_rows)
    trusted_df = documents(spark, clean_rows[:200])
    multi_pass_model, in_memory_model = (
        fit_quality_model(corpus_df, trusted_df, sample_rows)
        for sample_rows in (200, 2500)
    )
    features = text_features(
        Texts.of([text.encode() for _, text in clean_rows + low_quality_rows])
    )
    assert multi_pass_model.prior == pytest.approx(in_memory_model.prior, abs=0.001)
    assert multi_pass_model.score(features) == pytest.approx(
        in_memory_model.score(features), abs=0.01
    )


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_warns_and_keeps_all_rows_without_trusted_documents(spark, rows):
    corpus_df = documents(spark, rows)
    with pytest.warns(UserWarning, match="no document is trusted"):
        model = fit_quality_model(corpus_df, documents(spark, [(2, None)]))
    assert drop_low_quality(corpus_df, model).count() == len(rows)
