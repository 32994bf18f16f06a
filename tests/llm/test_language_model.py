import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from shoptally.llm.counting import TaskSizing
from shoptally.llm.language_model import Smoothing, score_texts
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    extract_words,
)
from tests.support.results import connect, collect_rows

BEGIN, END = "begin", "end"


class ReferenceModel:
    """Reference n-gram model that applies the smoothing formula recursively to in-memory counts."""

    def __init__(self, texts, smoothing: Smoothing):
        self.smoothing = smoothing
        self.counts = Counter()
        self.totals = Counter()
        for text in texts:
            for history, token in self.events(text):
                for suffix in (history[start:] for start in range(len(history) + 1)):
                    self.counts[suffix, token] += 1
                    self.totals[suffix] += 1
        self.types = [token for history, token in self.counts if not history]

    def events(self, text):
        tokens = (BEGIN, *extract_words(text), END)
        max_history = self.smoothing.order - 1
        return [
            (tokens[max(0, i - max_history) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token) -> float:
        count = self.counts[history, token]
        total = self.totals[history]
        pseudocount = self.smoothing.added
        if not history:
            return (count + pseudocount) / (total + pseudocount * (len(self.types) + 1))
        prior_weight = self.smoothing.strength * max(total, 1) ** self.smoothing.growth
        return (count + prior_weight * self.probability(history[1:], token)) / (
            total + prior_weight
        )

    def report(self, text):
        ngrams = self.events(text)
        in_vocab_count = sum(self.counts[(), token] > 0 for _, token in ngrams)
        unigram_log_prob = sum(
            math.log10(self.probability((), token)) for _, token in ngrams
        )
        log_prob = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return len(ngrams), in_vocab_count, self.totals[()], unigram_log_prob, log_prob


def approx_scores(rows: list[tuple]) -> list[tuple]:
    return [
        (*row[:5], *(pytest.approx(score, rel=1e-10) for score in row[5:]))
        for row in rows
    ]


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(["a b c a b", "a b d", ""], Smoothing())
    for history in [(BEGIN,), (BEGIN, b"a"), (b"a", b"b"), (b"d", b"b"), (b"x", b"y")]:
        tokens = [*model.types, b"unknown"]
        assert sum(
            model.probability(history, token) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_automaton_scores_match_reference_model(spark, order):
    rows = make_edge_case_rows() + [
        (doc_id, replace_random_words(generate_text(doc_id % 5, 200), doc_id, 30))
        for doc_id in range(20, 60)
    ]
    is_held_out = {doc_id: doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows}
    smoothing = Smoothing(order)
    model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], smoothing
    )
    scored_df = score_texts(
        documents(spark, rows),
        expr("doc_id % 3 = 0"),
        smoothing,
        TaskSizing(5_000, 20_000),
    )
    expected = sort_rows(
        (doc_id, is_held_out[doc_id], *model.report(text)) for doc_id, text in rows
    )
    assert collect_rows(scored_df.drop("perplexity")) == approx_scores(expected)


def test_empty_training_set(spark):
    scored_df = score_texts(documents(spark, [(1, "a b"), (2, None)]), lit(True))
    assert collect_rows(scored_df) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]
    assert score_texts(documents(spark, []), lit(False)).isEmpty()
