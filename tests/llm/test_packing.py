import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptally.llm.bin_packing import (
    Bins,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from shoptally.llm.tokenizing import Encoder
from tests.support.results import collect_rows

FRAGMENTS = [
    *(" ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", " ", "　", "\x85", "\x1c", "\0"),
    *(
        "the",
        "Word",
        "été",
        "ÿ×÷",
        "日本",
        "😀",
        "'s",
        "'ll",
        "12",
        ".",
        ",",
        "!?",
        "<|endoftext|>",
    ),
]


@cache
def tokenizer_and_encoder(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def generate_reference_chunks(rows, capacity: int):
    tokenizer = tokenizer_and_encoder("byte_bpe_50k.json")[0]
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, zlib.crc32(
                token_ids[start:end]
            )


def get_sequence_lengths(packed_df) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def compute_min_bins(items: list[int], capacity: int) -> int:
    @cache
    def solve(num_placed: int, loads: tuple[int, ...]) -> int:
        if num_placed == len(items):
            return len(loads)
        return min(
            solve(
                num_placed + 1,
                tuple(sorted([*loads[:i], load + items[num_placed], *loads[i + 1 :]])),
            )
            for i, load in enumerate([*loads, 0])
            if load + items[num_placed] <= capacity
        )

    return solve(0, ())


def count_planned_lengths(plan: list[Bins]) -> Counter:
    return Counter(length for bins in plan for length in bins.lengths * bins.count)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@example(texts=["\n\n<|endoftext|>", "a  <|endoftext|>"])
def test_per_word_encoding_matches_full_text_tokenization(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


@settings(max_examples=500)
@given(st.lists(st.integers(4, 30), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining = reduce_by_dominance(Counter(items), 30)
    assert count_planned_lengths(fixed_bins) + remaining == Counter(items)
    num_bins = sum(bins.count for bins in fixed_bins) + compute_min_bins(
        list(remaining.elements()), 30
    )
    assert num_bins == compute_min_bins(items, 30)


def test_dominance_reduction_packs_singletons_pairs_and_triples():
    fixed_bins, remaining = reduce_by_dominance(
        {99: 10**12, 70: 3, 30: 3, 45: 1, 29: 1, 25: 1}, 100
    )
    assert fixed_bins == [Bins((99,), 10**12), Bins((70, 30), 3), Bins((45, 29, 25), 1)]
    assert not remaining


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30)))
def test_histogram_best_fit_matches_per_item_best_fit(histogram):
    loads = []
    for item in sorted(Counter(histogram).elements(), reverse=True):
        best_fit_load = max((load for load in loads if load + item <= 50), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + item)
    plan = best_fit_decreasing(histogram, 50)
    assert sorted(
        sum(bins.lengths) for bins in plan for _ in range(bins.count)
    ) == sorted(loads)
    assert (
        count_planned_lengths(plan)
        == count_planned_lengths(plan_bins(histogram, 50))
        == histogram
    )
