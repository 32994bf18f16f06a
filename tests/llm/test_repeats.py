import hashlib
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from shoptally.llm.repeats import remove_repeats
from shoptally.llm.run_index import RunLengthIndex, build_suffix_array
from shoptally.llm.texts import Texts
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.results import collect_rows


def brute_force_remove_repeats(rows, min_length: int) -> list[tuple]:
    def hash_windows(text):
        return (
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        )

    def remove_duplicate_spans(doc_id, text):
        duplicate_mask = bytearray(len(text))
        spans = []
        offset = 0
        for start, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        for is_duplicate, run in groupby(duplicate_mask):
            end = offset + len(list(run))
            spans = spans + [(offset, end)] * is_duplicate
            offset = end
        return (
            doc_id,
            len(text),
            spans,
            bytes(byte for byte, masked in zip(text, duplicate_mask) if not masked),
        )

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hash_counts = Counter(
        window_hash for _, text in encoded_rows for window_hash in hash_windows(text)
    )
    return sort_rows(remove_duplicate_spans(*row) for row in encoded_rows)


@settings(max_examples=300)
@given(st.lists(st.text("ab\0é", max_size=25).map(str.encode), min_size=1, max_size=6))
def test_matching_statistics_equal_longest_repeat_at_each_position(texts):
    substring_counts = Counter(
        t[a:b] for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)
    )
    expected = [
        sum(
            substring_counts[text[start:end]] > 1
            for end in range(start + 1, len(text) + 1)
        )
        for text in texts
        for start in range(len(text) + 1)
    ]
    assert RunLengthIndex(Texts.of(texts)).matching_statistics().tolist() == expected


def test_duplicate_texts_do_not_increase_run_count():
    text = generate_text(0, 100).encode()
    assert (
        RunLengthIndex(Texts.of([text] * 200)).n_runs
        == RunLengthIndex(Texts.of([text])).n_runs
    )


def test_suffix_array_is_sorted_when_positions_do_not_fit_in_sort_keys():
    text = generate_text(0, 400_000).encode()
    suffix_array = build_suffix_array(Texts.of([text]))
    prefixes = [text[start : start + 60] for start in suffix_array[::50]]
    assert len(text) > 2**21 and len(set(suffix_array.tolist())) == len(text) + 1
    assert prefixes == sorted(prefixes)


def test_minimum_repeat_length_boundary(spark):
    at_threshold = generate_text(0, 99).encode("ascii", "ignore").decode()[:400]
    below_threshold = "xyz" * 133
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, below_threshold),
        (4, below_threshold),
        (5, "a" * 401),
    ]
    result_df = remove_repeats(documents(spark, rows + [(6, "b" * 400)]))
    deduplicated_texts = [text for _, text in collect_rows(result_df, "doc_id", "kept")]
    assert deduplicated_texts == [
        b"<>",
        b"[]",
        below_threshold.encode(),
        below_threshold.encode(),
        b"",
        b"b" * 400,
    ]


@pytest.mark.parametrize(
    "length, shard_bytes", [(400, 1 << 19), (400, 4000), (30, 20_000)]
)
def test_matches_brute_force_on_edge_cases_and_shared_passages(
    spark, no_broadcasts, length, shard_bytes
):
    rows = make_edge_case_rows() + [
        (n, replace_random_words(generate_text(50 + n % 3, 300), n, 3))
        for n in range(20, 32)
    ]
    rows += [
        (
            n,
            f"{generate_text(n, 70)}{generate_text(99, 75)}{generate_text(n + 500, 70)}",
        )
        for n in range(100, 160)
    ]
    rows += [
        (200, f"{generate_text(7, 80)} and again {generate_text(7, 80)}"),
        (201, "éa" * 900),
    ]
    result_df = remove_repeats(documents(spark, rows), length, shard_bytes)
    assert sort_rows(result_df.collect()) == brute_force_remove_repeats(rows, length)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
