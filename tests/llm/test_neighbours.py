import numpy as np
import pytest
from shoptally.llm.neighbours import build_index, search_index
from shoptally.llm.small_world import Graph
from tests.support.results import collect_rows

SCHEMA = "vec_id long, embedding array<double>, shard string, score string"


def create_embeddings_df(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def brute_force_neighbours(rows, query_ids, k: int) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    neighbours = []
    for query_id in sorted(query_ids):
        scores = (vectors * vectors[ids == query_id]).cumsum(axis=1)[:, -1]
        top_k = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, start=1)
        ]
    return neighbours


def compute_recall(actual, expected) -> float:
    actual = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    return np.mean(
        [(query_id, vec_id, score) in actual for query_id, _, vec_id, score in expected]
    )


@pytest.mark.parametrize(
    "shape", ["sphere", "unequal lengths", "clusters", "one tight cluster"]
)
def test_single_graph_search_has_high_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8192, 64))
    if shape == "clusters":
        vectors += 5 * vectors[rng.integers(0, 40, len(vectors))]
    if shape == "one tight cluster":
        vectors[::3] += 15 * vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "unequal lengths":
        vectors *= rng.lognormal(0, 0.7, (len(vectors), 1))
    vectors = vectors.astype(np.float32)
    graph = Graph.build(vectors, links=16, beam=100)
    queries = vectors[::20]
    assert [len(layer) for layer in graph.layers] == [8192, 512, 32, 2]
    exact_top_k = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    approx_top_k = graph.search(queries, 200)[:, :20]
    assert (exact_top_k[:, :, None] == approx_top_k[:, None, :]).any(
        axis=2
    ).mean() > 0.95


def test_search_merges_shards_and_breaks_ties_by_id(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    build_index(create_embeddings_df(spark, rows), shard_rows=700).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert index_df.selectExpr("sum(size(flatten(vec_ids)))").first()[0] == len(rows)
    actual = collect_rows(
        search_index(index_df, create_embeddings_df(spark, rows[::20]), block_rows=60)
    )
    expected = brute_force_neighbours(rows, range(0, 3000, 20), 20)
    assert len(actual) == len(expected) and compute_recall(actual, expected) > 0.98
    assert actual[:20] == expected[:20]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1e30, 2.0]),
        (3, [1.0, 0.0]),
        (4, [1e-30, 1.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [1.0, float("nan")]),
    ]
    invalid_rows += [
        (11, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
        valid_rows[0],
        (4, [0.0, 9.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, valid_rows + [(5, [2.0])] + invalid_rows
    )
    neighbours_df = search_index(
        build_index(embeddings_df, shard_rows=3), embeddings_df, block_rows=1
    )
    assert collect_rows(neighbours_df) == brute_force_neighbours(
        valid_rows + [(5, [2.0, 0.0])], range(1, 6), 20
    )


def test_empty_inputs(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).isEmpty()
    assert search_index(build_index(single_row_df), empty_df).isEmpty()
    assert search_index(build_index(single_row_df), single_row_df).isEmpty()
