"""Score texts with an n-gram model, implemented as a weighted automaton with failure arcs.

Each history seen in training is a state, and each n-gram is an arc weighted by its smoothed log
probability. A state's failure arc leads to the history without its oldest word and carries the
backoff weight (Allauzen, Mohri and Roark, 2003). Each text is scored in one left-to-right pass.

The model is never pruned or collected on a single machine. Each document block fetches the counts
of its own n-grams and builds only the states and arcs it can reach. This works because the
smoothing depends only on counts. With a Dirichlet prior (MacKay and Peto, 1995):

    P(w | h) = (c(h w) + m(h) * P(w | shorter h)) / (c(h) + m(h)).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from shoptally.llm.arrays import sizes_to_bounds, combine_hashes, ranges
from shoptally.llm.counting import DocumentBlock, Corpus, TaskSizing
from shoptally.llm.frames import doc_id, self_cleaning, to_utf8_bytes

# End-of-text token. In a history it also serves as the start-of-text marker.
_END_TOKEN_HASH = np.uint64(1)
_ROOT_STATE = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for the n-gram model.

    `added` is the unigram pseudocount, and histories use the prior `m(h) = strength * c(h)**growth`.
    The prior grows with the count because new words keep following frequent histories (Heaps' law).
    """

    order: int = 3
    added: float = 0.1
    strength: float = 4.0
    growth: float = 0.8

    def prior(self, counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(counts, 1) ** self.growth


@dataclass(frozen=True)
class BackoffAutomaton:
    """Weighted automaton for an n-gram model with backoff.

    Arc `i` consumes label `arcs[i] % n_labels` in state `arcs[i] // n_labels`. The root has an arc
    for every label, including out-of-vocabulary words, and no failure arc.
    """

    order: int
    n_labels: int
    start: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state and return the next states and accumulated weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_labels + labels[pending]
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the log probability of each label given the preceding labels.

        Labels are split into lanes for vectorised processing. A state depends on at most
        `order - 1` labels, so a warm-up of that length puts each lane in the correct state.
        """
        n_warmup = self.order - 1
        lane_starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = []
        for offset in range(-n_warmup, _LANE_TOKENS):
            if offset == 0:
                states[0] = self.start
            states, weight = self.step(
                states, labels.take(lane_starts + offset, mode="clip")
            )
            weights.append(weight)
        return np.column_stack(weights[n_warmup:]).ravel()[: len(labels)]


@self_cleaning
def score_texts(
    documents: DataFrame,
    held_out: Column,
    smoothing: Smoothing = Smoothing(),
    grain: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score every document.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end token. Each output
    row has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    (corpus-wide), `base_score` (log10 probability under the unigram model), `score` (log10
    probability under the full model) and the full model's `perplexity`.

    A null or empty text contains only the end token. A null `held_out` is treated as true.
    Duplicate rows each count towards training. With no training data, every token maps to the
    single unknown token and all scores are 0.
    """
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    corpus = Corpus(documents.select(doc_id(), is_held_out, to_utf8_bytes()), grain)
    count_dfs = [
        corpus.count(partial(_count_ngrams, order))
        for order in range(1, smoothing.order + 1)
    ]
    n_types, n_train = count_dfs[0].agg(F.sum("n_keys"), F.sum("n_counted")).first()
    scored_df = corpus.map(
        count_dfs,
        partial(_score, smoothing, n_types or 0, n_train or 0),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return scored_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _hash_ngrams(block: DocumentBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's end position and hash. N-grams never cross document boundaries."""
    tokens = hashes = np.insert(block.words, np.cumsum(block.sizes), _END_TOKEN_HASH)
    for _ in range(1, order):
        hashes = combine_hashes(np.roll(hashes, 1), tokens)
    positions = np.flatnonzero(ranges(2, block.sizes + 1) >= order)
    return positions, hashes[positions]


def _count_ngrams(order: int, block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
    positions, hashes = _hash_ngrams(block, order)
    held_out = np.repeat(block.rows["held_out"].to_numpy(), block.sizes + 1)[positions]
    keys, counts = np.unique(hashes, return_counts=True)
    held_out_keys, held_out_counts = np.unique(hashes[held_out], return_counts=True)
    counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
    return keys, counts


def _numbered(block: DocumentBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the n-gram ending at each position, and one end position for each id."""
    positions, hashes = _hash_ngrams(block, order)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    ngram_ids = np.zeros(len(block.words) + len(block.sizes), np.int32)
    position_by_id = np.zeros(len(unique_hashes), np.int32)
    ngram_ids[positions], position_by_id[inverse] = inverse, positions
    return ngram_ids, position_by_id


def _build_automaton(
    block: DocumentBlock,
    labels: np.ndarray,
    unigram_probs: np.ndarray,
    counts: list,
    smoothing: Smoothing,
) -> BackoffAutomaton:
    """Build the automaton one order at a time, with (n-1)-grams as states and n-grams as arcs."""
    n_labels = len(unigram_probs)
    end_label = labels[-1]
    max_order = smoothing.order
    state_offsets = [
        None,
        *(1 + sizes_to_bounds([len(order_counts) for order_counts in counts])).tolist(),
    ]

    def get_states(order: int, ngram_ids: np.ndarray) -> np.ndarray:
        return (
            state_offsets[order] + ngram_ids
            if order
            else np.full_like(ngram_ids, _ROOT_STATE)
        )

    ngram_ids, probs, suffixes = (
        labels,
        unigram_probs,
        np.arange(n_labels, dtype=np.int32),
    )
    arcs = [np.arange(n_labels)]
    weights = [np.log10(unigram_probs)]
    targets = [get_states(min(1, max_order - 1), suffixes)]
    start_state = targets[0][end_label]
    failure_targets = [[_ROOT_STATE]]
    failure_weights = [[0.0]]
    for order in range(2, max_order + 1):
        history_counts = counts[order - 2]
        ngram_counts = counts[order - 1]
        prior = smoothing.prior(history_counts)
        normaliser = history_counts + prior
        failure_targets.append(get_states(order - 2, suffixes))
        failure_weights.append(np.log10(prior / normaliser))

        lower_order_ids, (ngram_ids, position_by_id) = ngram_ids, _numbered(
            block, order
        )
        histories = lower_order_ids[position_by_id - 1]
        suffixes = lower_order_ids[position_by_id]
        probs = (ngram_counts + prior[histories] * probs[suffixes]) / normaliser[
            histories
        ]
        seen_ids = np.flatnonzero(ngram_counts).astype(np.int32)
        arc_labels = labels[position_by_id[seen_ids]]
        next_states = (
            get_states(order, seen_ids)
            if order < max_order
            else get_states(order - 1, suffixes[seen_ids])
        )
        arcs.append(
            get_states(order - 1, histories[seen_ids]) * np.int64(n_labels) + arc_labels
        )
        targets.append(np.where(arc_labels == end_label, start_state, next_states))
        weights.append(np.log10(probs[seen_ids]))
    tables = map(np.concatenate, (targets, weights, failure_targets, failure_weights))
    return BackoffAutomaton(
        max_order, n_labels, start_state, pd.Index(np.concatenate(arcs)), *tables
    )


def _score(
    smoothing: Smoothing,
    n_types: int,
    n_train: int,
    block: DocumentBlock,
    counts: list[np.ndarray],
) -> pa.Table:
    labels = _numbered(block, 1)[0]
    unigram_probs = (counts[0] + smoothing.added) / (
        n_train + smoothing.added * (n_types + 1)
    )
    log_probs = _build_automaton(
        block, labels, unigram_probs, counts, smoothing
    ).traverse(labels)
    sum_by_document = partial(
        np.add.reduceat, indices=sizes_to_bounds(block.sizes + 1)[:-1]
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "held_out": block.rows["held_out"],
            "n_tokens": block.sizes + 1,
            "n_known": sum_by_document((counts[0] > 0)[labels], dtype=np.int64),
            "train_tokens": np.full(len(block.sizes), n_train),
            "base_score": sum_by_document(np.log10(unigram_probs)[labels]),
            "score": sum_by_document(log_probs),
        }
    )
