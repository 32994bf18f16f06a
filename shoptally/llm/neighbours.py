"""Approximate nearest neighbour search by inner product, with one small-world graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster.
The index is a table with one row per shard, and can be written and read like any other table. Each
block of queries searches every shard, and the per-shard results are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from shoptally.llm.arrays import sizes_to_bounds, list_array, mix64, ranges
from shoptally.llm.frames import partition_count, materialise
from shoptally.llm.small_world import Graph

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid double-precision `embedding` per `vec_id`.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros, or contains a null
    or non-finite value. For duplicate ids, the lexicographically largest vector is kept.
    """
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    return (
        vectors.filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('infinity'))")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def build_index(
    embeddings: DataFrame,
    shard_rows: int = SHARD_ROWS,
    n_links: int = 16,
    beam_width: int = 100,
) -> DataFrame:
    """Index the vectors retained by `prepare_vectors`. Shorter vectors are zero-padded.

    Each shard's row holds its distinct `vectors`, the `vec_ids` of each vector, and a flattened
    `neighbours` array per graph layer, along with the layers' `degrees`.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        order = np.argsort(mix64(ids.view(np.uint64)))
        ids, vectors, node_by_vector = (
            ids[order],
            _to_padded_matrix(rows["embedding"].combine_chunks())[order],
            {},
        )
        nodes = np.array(
            [
                node_by_vector.setdefault(row.tobytes(), len(node_by_vector))
                for row in vectors
            ]
        )
        vectors = vectors[np.unique(nodes, return_index=True)[1]]
        layers = Graph.build(_scale_to_float32(vectors), n_links, beam_width).layers
        columns = {
            "vectors": list_array(
                np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel()
            ),
            "vec_ids": list_array(
                sizes_to_bounds(np.bincount(nodes)), ids[np.lexsort([ids, nodes])]
            ),
            "neighbours": pa.array([layer.ravel() for layer in layers]),
            "degrees": pa.array([layer.shape[1] for layer in layers]),
        }
        nested = {
            name: list_array([0, len(column)], column)
            for name, column in columns.items()
        }
        return pa.table({"shard": rows["shard"][:1], **nested})

    shard = pmod(
        xxhash64("vec_id"), lit(partition_count(embeddings.count(), shard_rows))
    )
    by_shard = prepare_vectors(embeddings).withColumn("shard", shard).groupBy("shard")
    return materialise(
        by_shard.applyInArrow(
            build_shard,
            "shard long, vectors array<array<double>>, vec_ids array<array<long>>, "
            "neighbours array<array<int>>, degrees array<long>",
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 200,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the `k` approximate nearest neighbours of each query retained by `prepare_vectors`.

    Output columns are `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact inner product
    in double precision. A query's own id is excluded, and ties go to the smaller id. If there are
    fewer than `k` candidates, all are returned. A larger `beam_width` improves recall.
    """

    def search_block(shards: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [
            _search_shard(shards[row:], query_block, k, beam_width)
            for row in range(len(shards))
        ]
        return pa.concat_tables([_SEARCH_RESULT_SCHEMA.empty_table(), *results])

    queries = materialise(prepare_vectors(queries))
    n_blocks = partition_count(queries.count(), block_rows)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    query_blocks = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
    query_blocks = query_blocks.withColumn(
        "shard", expr(f"explode(sequence(0L, {last_shard}))")
    )
    replicated_index = index.withColumn(
        "block", expr(f"explode(sequence(0L, {n_blocks - 1}))")
    )
    candidates = (
        replicated_index.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(query_block):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    vectors = _to_padded_matrix(shard["vectors"][0].values)
    ids_by_node = shard["vec_ids"][0].values
    layers = [
        flat_layer.values.to_numpy().reshape(-1, degree)
        for flat_layer, degree in zip(
            shard["neighbours"][0], shard["degrees"][0].as_py()
        )
    ]
    queries = _to_padded_matrix(
        query_block["embedding"].combine_chunks(), vectors.shape[1]
    )[:, : vectors.shape[1]]
    # Graph search runs in single precision, so over-fetch candidates and rescore them exactly.
    n_candidates = 2 * (k + 1)
    candidates = Graph(_scale_to_float32(vectors), layers).search(
        _scale_to_float32(queries, 1), max(beam_width, n_candidates)
    )
    query_indices, columns = np.nonzero(candidates[:, :n_candidates] >= 0)
    nodes = candidates[query_indices, columns]
    scores = sum(
        query_dim[query_indices] * vector_dim[nodes]
        for query_dim, vector_dim in zip(queries.T, vectors.T)
    )

    n_ids = ids_by_node.value_lengths().to_numpy()
    counts = np.minimum(n_ids[nodes], k + 1)
    ids = ids_by_node.flatten().to_numpy()[
        ranges(sizes_to_bounds(n_ids)[nodes], counts)
    ]
    query_indices, scores = np.repeat(query_indices, counts), np.repeat(scores, counts)
    query_ids = query_block["vec_id"].to_numpy()[query_indices]
    order = np.lexsort([ids, -scores, query_indices])
    order = order[ids[order] != query_ids[order]]
    order = order[ranges(0, np.bincount(query_indices[order])) < k]
    return pa.table(
        [query_ids[order], ids[order], scores[order]], schema=_SEARCH_RESULT_SCHEMA
    )


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(min_width, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to prevent products from overflowing, then cast to float32. Scaling preserves rankings."""
    max_abs = np.abs(vectors).max(axis=axis, keepdims=True)
    return (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
