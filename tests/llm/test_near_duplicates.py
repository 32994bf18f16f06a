import random
from itertools import combinations

import numpy as np
import pytest

from shoptally.llm.count_tree import (
    CountTree,
    SetSimilarityJoin,
    count_vectors,
    meets_jaccard_threshold,
)
from shoptally.llm.counting import TaskSizing
from shoptally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shoptally.operators import components
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    extract_words,
)
from tests.support.results import collect_rows


def brute_force_near_duplicates(rows, similarity=SimilarityConfig()) -> list[tuple]:
    def build_shingles(words):
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        return {tuple(words[start : start + similarity.width]) for start in starts}

    shingle_sets = [build_shingles(extract_words(text)) for _, text in rows]
    cluster_ids = np.arange(len(rows))
    degrees = np.zeros(len(rows), int)
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size and 100 * intersection_size >= similarity.percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            cluster_ids[cluster_ids == cluster_ids[a]] = cluster_ids[b]
            degrees[[a, b]] += 1
    min_doc_ids = {}
    for (doc_id, _), cluster_id in zip(rows, cluster_ids):
        if doc_id is not None:
            min_doc_ids[cluster_id] = min(doc_id, min_doc_ids.get(cluster_id, doc_id))
    return sort_rows(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            map(min_doc_ids.get, cluster_ids),
            degrees,
        )
    )


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build near-duplicates around the threshold, overlapping excerpts and texts sharing a passage."""
    rng = random.Random(1)
    source_words = generate_text(100, 900).split()
    texts = [
        replace_random_words(generate_text(200 + n % 4, 100), n, rng.randrange(5))
        for n in range(240)
    ]
    texts += [
        " ".join(source_words[n:][: rng.randrange(60, 90)]) for n in range(0, 800, 5)
    ]
    texts += [
        f"{generate_text(300, 60)} {generate_text(n, rng.randrange(1, 25))}"
        for n in range(400, 480)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(120)]
    return list(zip(rng.sample(range(100, 5000), len(texts)), texts))


def test_count_tree_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(0)
    base_sets = rng.integers(0, 2**63, (100, 120)).astype(np.uint64)
    sets = [base[rng.random(120) < 0.88] for base in np.repeat(base_sets, 5, axis=0)]
    sizes = np.array([len(members) for members in sets])
    set_ids = np.arange(len(sets))
    vectors = count_vectors(np.concatenate(sets), sizes)
    candidate_pairs = set(
        zip(*CountTree(vectors, sizes).search(vectors, sizes, 75, set_ids, set_ids))
    )
    python_sets = [set(members.tolist()) for members in sets]
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(
            len(python_sets[a] & python_sets[b]), sizes[a], sizes[b], 75
        )
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) <= 4 * len(sets)


def test_cluster_of_n_sets_yields_n_minus_one_spanning_links():
    sets = [np.delete(np.arange(400, dtype=np.uint64), i) for i in range(300)]
    set_ids = np.arange(300)
    join = SetSimilarityJoin(sets, np.full(300, 399), set_ids, 75)
    assert len(list(join.spanning_links(set_ids, set_ids))) == 299


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 104).split()
    rows = [(1, words), (2, words[:79]), (3, words[26:])]
    clusters_df = cluster_near_duplicates(
        documents(spark, [(doc_id, " ".join(w)) for doc_id, w in rows])
    )
    assert collect_rows(clusters_df) == [(1, 100, 1), (2, 75, 1), (3, 74, 3)]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=3, percent=90)], ids=str
)
def test_clustering_with_small_blocks_matches_brute_force(
    spark, no_broadcasts, similarity
):
    rows = make_edge_case_rows() + make_near_duplicate_rows()
    sizing_options = {"grain": TaskSizing(50_000, 30_000), "block_shingles": 4000}
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), True, similarity=similarity, **sizing_options
    )
    assert collect_rows(clusters_df) == brute_force_near_duplicates(rows, similarity)


def test_union_find_edge_count_is_bounded_for_large_corpus(spark, monkeypatch):
    union_find = components._union_find
    edge_counts = []

    def union_find_spy(edges):
        edge_counts.append(edges.count())
        return union_find(edges)

    monkeypatch.setattr(components, "_union_find", union_find_spy)
    doc_ids = range(18_000)
    rows = [
        (doc_id, " ".join(f"f{doc_id // 3}w{n}" for n in range(7 + doc_id % 3)))
        for doc_id in doc_ids
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert collect_rows(clusters_df) == [
        (doc_id, 3 + doc_id % 3, doc_id - doc_id % 3) for doc_id in doc_ids
    ]
    assert max(edge_counts) <= 10_000


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_rows() + [
        (2, ""),
        (0, replace_random_words(generate_text(3, 90), 0, 1)),
    ]
    expected = list(rows)
    for duplicate in [
        (5, "oNE"),
        (None, generate_text(1, 90)),
        (8, generate_text(2, 90)),
        (9, generate_text(3, 90)),
    ]:
        expected.remove(duplicate)
    assert collect_rows(drop_near_duplicates(documents(spark, rows))) == collect_rows(
        documents(spark, expected)
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
