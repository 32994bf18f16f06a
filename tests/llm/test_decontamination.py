import random
from collections import defaultdict

import pytest

from shoptally.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    extract_words,
)
from tests.support.results import collect_rows

WORD_PATTERN = rb"[0-9a-z\x80-\xff]+"


def brute_force_contamination(rows, items, window=15, min_matches=12) -> list[tuple]:
    overlaps = set()
    inverted_index = defaultdict(list)
    for item_id, text in set(items):
        if len(words := extract_words(text, WORD_PATTERN)) >= 7:
            for pos, word in enumerate(words):
                inverted_index[word].append(
                    (item_id, min(min_matches, len(words)), pos)
                )
    for doc_id, text in rows:
        diagonals = defaultdict(list)
        for pos, word in enumerate(extract_words(text, WORD_PATTERN)):
            for item_id, required, item_pos in inverted_index[word]:
                diagonals[item_id, required, pos - item_pos].append(pos)
        for (item_id, required, offset), matches in diagonals.items():
            if spans := [
                (a, b)
                for a, b in zip(matches, matches[required - 1 :])
                if b - a < window
            ]:
                first, last = spans[0][0], spans[-1][1]
                overlaps.add((doc_id, item_id, first, first - offset, last - first + 1))
    return sort_rows(overlaps)


def test_config_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapConfig(masks=OverlapConfig().masks[:-1])


def test_find_overlaps_matches_brute_force(spark):
    rng = random.Random(0)
    items = [(n, generate_text(1000 + n, n)) for n in range(5, 45)] + [
        (None, generate_text(999, 30)),
        (1, None),
    ]
    items += items[-5:]

    def make_contaminated_text(doc_id: int) -> str:
        item_text = rng.choice(items[:-1])[1] or "nothing"
        excerpt = " ".join(item_text.split()[rng.choice([0, 0, 3]) :]) or item_text
        num_edits = rng.choice([0, 1, excerpt.count(" ") // 4, excerpt.count(" ") // 3])
        return f"{generate_text(doc_id, doc_id % 3 * 9)} {replace_random_words(excerpt, doc_id, num_edits)} {generate_text(-doc_id, doc_id % 2 * 9)}"

    rows = make_edge_case_rows() + [
        (doc_id, make_contaminated_text(doc_id)) for doc_id in range(100, 700)
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows), documents(spark, items, "item_id")
    )
    expected = brute_force_contamination(rows, items)
    assert 200 < len(expected) < 550
    assert collect_rows(overlaps_df.drop("key")) == expected


def test_detects_contamination_despite_word_case_and_punctuation_changes(spark):
    words = [f"w{i}" for i in range(40)]
    benchmark_df = documents(spark, [(1, " ".join(words))], "item_id")

    def replace_every_nth(step: int) -> str:
        return " ".join(
            "other" if pos % step == 0 else word for pos, word in enumerate(words)
        )

    contaminated_rows = [
        (20, replace_every_nth(4)),
        (None, ",\n".join(words).upper()),
        (9, " ".join(words[5:17])),
    ] * 2
    clean_rows = make_edge_case_rows() + [
        (21, replace_every_nth(3)),
        (22, " ".join(words[:11])),
    ]
    corpus_df = documents(spark, contaminated_rows + clean_rows)
    flagged_df = flag_contaminated(corpus_df, benchmark_df)
    assert flagged_df.count() == corpus_df.count()
    expected = [(None, True, 1, 40), (9, True, 1, 12), (20, True, 1, 39)]
    assert collect_rows(flagged_df.filter("contaminated")) == sort_rows(expected * 2)
    assert collect_rows(drop_contaminated(corpus_df, benchmark_df)) == collect_rows(
        documents(spark, clean_rows)
    )


def test_matching_is_case_insensitive_across_unicode_scripts(spark):
    # Synthetic benchmark items.
    stems = ["été", "señal", "straße", "λόγος", "слово", "ﬁn", "ılık"]
    case_pairs = [(stem, stem.upper()) for stem in stems] + [
        ("iyi", "İYİ"),
        ("ÇÀ", "çà"),
    ]
    items, contaminated_rows = (
        [
            (doc_id, " ".join(f"{doc_id}x{n}{stem}" for n in range(30)))
            for doc_id, stem in enumerate(variants)
        ]
        for variants in zip(*case_pairs)
    )
    clean_rows = [(20, contaminated_rows[0][1].replace("É", "È"))]
    corpus_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = documents(spark, items, "item_id")
    expected = [(doc_id, True, 1, 30) for doc_id, _ in contaminated_rows] + [
        (20, False, 0, 0)
    ]
    assert collect_rows(flag_contaminated(corpus_df, benchmark_df)) == expected
    assert collect_rows(drop_contaminated(corpus_df, benchmark_df)) == collect_rows(
        documents(spark, clean_rows)
    )


def test_empty_inputs(spark):
    rows = [(1, generate_text(0, 30))]
    flagged_df = flag_contaminated(
        documents(spark, rows), documents(spark, [], "item_id")
    )
    assert collect_rows(flagged_df) == [(1, False, 0, 0)]
    assert flag_contaminated(
        documents(spark, []), documents(spark, rows, "item_id")
    ).isEmpty()
