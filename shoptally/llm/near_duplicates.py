"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

Similar pairs (links) are found with a count-vector R-tree (`count_tree`), one per block of shingle
sets. This module handles the blocking, which decides which sets to compare. It uses prefix
filtering: with shingles sorted by ascending frequency, two similar sets must share a shingle in
their prefixes. These prefix shingles are a set's *signatures*.

1. Count shingles across the corpus. Prune documents with too many unique shingles to match any
   other document, and deduplicate identical sets.
2. Assign each set a leader: the most typical set that shares a signature with it. Place each
   leader and its sets in a home block, or several for a large group, and self-join each block.
3. Where a signature still spans several clusters, probe the home blocks of the larger clusters
   with the sets of the smaller ones. This preserves connectivity without an all-pairs comparison
   inside a large cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    reverse,
    struct,
    xxhash64,
    zeroifnull,
)

from shoptally.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    list_array,
    group_indices,
    ranges,
    run_bounds,
)
from shoptally.llm.count_tree import GROUPS, SetSimilarityJoin
from shoptally.llm.counting import DocumentBlock, Corpus, TaskSizing
from shoptally.llm.frames import (
    doc_id,
    to_keyed_rows,
    partition_count,
    row_key,
    self_cleaning,
    materialise,
    sparse_lookup,
    split_by_join_candidacy,
    to_utf8_bytes,
)
from shoptally.operators.components import connected_components
from shoptally.operators.groups import lookup_join, union_all

BLOCK_SHINGLES = 500_000

# All links share one scope, so the graph is contracted to this many before a single task gets it.
LINKS_PER_TASK = 10_000

_SET_COLUMNS = ("size", "oddness", "shared", "signatures")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, and the minimum Jaccard similarity for a link, in `percent`."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")


def cluster_near_duplicates(
    documents: DataFrame, count_links: bool = False, **options
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its cluster.

    Text is split on whitespace, with A to Z lowercased. A text shorter than the shingle width forms
    a single shingle. A null or blank text has no shingles and no links. Duplicate rows are linked
    like any other identical texts. A row with a null id can connect other rows, but is ignored
    when choosing the `component_id`.

    `count_links` adds `n_links`, the number of rows directly linked to each row. Pairs are not
    stored, but each is compared, so the runtime is quadratic in a cluster's distinct texts.
    `options` accepts `similarity` and the task sizing parameters `grain` and `block_shingles`.
    """
    return _cluster_documents(documents, count_links, **options).drop(
        "key", "first_key"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep only the row with the smallest id in each cluster from `cluster_near_duplicates`."""
    clustered = _cluster_documents(documents, **options).filter("first_key IS NOT NULL")
    keep_flags = clustered.groupBy("key", F.expr("key = first_key AS stays")).count()
    keep_flags = keep_flags.filter("NOT stays OR count > 1")
    rows = to_keyed_rows(documents)
    unique_rows = sparse_lookup(rows, keep_flags).filter("stays IS NULL")
    # Identical rows share a key and are all removed above, so restore one copy of each retained row.
    duplicate_rows = split_by_join_candidacy(rows, keep_flags.filter("stays"))[
        0
    ].filter("stays")
    return union_all([unique_rows, duplicate_rows.dropDuplicates(["key"])]).select(
        "row.*"
    )


@self_cleaning
def _cluster_documents(
    documents: DataFrame,
    count_links: bool = False,
    similarity: SimilarityConfig = SimilarityConfig(),
    grain: TaskSizing = TaskSizing(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    corpus = Corpus(documents.select(doc_id(), row_key(), to_utf8_bytes()), grain)
    set_metadata = corpus.map(
        [corpus.count(partial(_count_shingles, similarity))],
        partial(_build_set_metadata, similarity),
        "doc_id long, key binary, size long, digest binary, oddness double, shared binary, "
        "signatures array<long>",
    )
    set_metadata = materialise(set_metadata)
    sets = materialise(
        set_metadata.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            *(first(name).alias(name) for name in _SET_COLUMNS),
        )
        .withColumn("node", monotonically_increasing_id())
        .withColumn("weight", col("size") + GROUPS)
    )
    home_blocks = _assign_home_blocks(sets, block_shingles)
    leaders = home_blocks.select(col("leader").alias("node"), "block")
    block_members = home_blocks.select("node", "block").union(leaders).distinct()
    links = _find_spanning_links(_plan_self_joins(block_members), sets, similarity)
    join_plan = _plan_block_joins(
        _with_component(home_blocks, links), sets, similarity, block_shingles
    )
    links = links.union(_find_spanning_links(join_plan, sets, similarity))

    doc_digests = set_metadata.select(
        "doc_id", "key", col("size").alias("n_shingles"), "digest"
    )
    clusters = _with_component(sets.select("digest", "node"), links)
    if count_links:
        clusters = clusters.join(
            _count_links(home_blocks, sets, similarity, block_shingles), "node"
        )
    clustered = materialise(lookup_join(doc_digests, clusters, ["digest"], "inner"))
    representatives = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias("first_key"),
    )
    singletons = doc_digests.filter("digest IS NULL").withColumn(
        "component_id", col("doc_id")
    )
    count_columns = [zeroifnull("n_links").alias("n_links")] if count_links else []
    return union_all(
        [lookup_join(clustered, representatives, ["component"]), singletons]
    ).select("doc_id", "key", "n_shingles", "component_id", "first_key", *count_columns)


def _build_shingle_sets(
    block: DocumentBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique shingle hashes and the distinct (document, shingle) index pairs."""
    padded = np.insert(block.words, np.repeat(np.cumsum(block.sizes), width), 0)
    hashes = padded[: len(padded) - width]
    for shift in range(1, width):
        hashes = combine_hashes(hashes, padded[shift : shift + len(hashes)])
    counts = np.maximum(block.sizes - width + 1, block.sizes > 0)
    hashes = hashes[ranges(sizes_to_bounds(block.sizes + width)[:-1], counts)]
    unique_hashes, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(group_indices(counts) << 32 | shingle_indices)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return unique_hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(
    similarity: SimilarityConfig, block: DocumentBlock
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, _, shingle_indices = _build_shingle_sets(block, similarity.width)
    return unique_hashes, np.bincount(shingle_indices)


def _build_set_metadata(
    similarity: SimilarityConfig, block: DocumentBlock, counts: list[np.ndarray]
) -> pa.Table:
    """Compute each document's set `size`, plus join metadata for those that may have a match.

    `oddness` is the mean inverse document frequency of the set's shingles, so it is low when they
    are common. A small hash-based jitter breaks ties between sets.
    """
    unique_hashes, documents, shingle_indices = _build_shingle_sets(
        block, similarity.width
    )
    hashes = unique_hashes[shingle_indices]
    doc_freqs = counts[0][shingle_indices]
    sizes = np.bincount(documents, minlength=len(block.sizes))
    n_unshared = np.bincount(documents[doc_freqs == 1], minlength=len(sizes))
    min_overlap = np.maximum(1, -(-similarity.percent * sizes // 100))
    n_signatures = np.maximum(0, sizes - min_overlap + 1 - n_unshared)
    bounds = sizes_to_bounds(sizes)
    rarity = np.zeros(len(sizes))
    digests = [None] * len(sizes)
    shared = [None] * len(sizes)
    for doc_index in np.flatnonzero(n_signatures):
        span = slice(bounds[doc_index], bounds[doc_index + 1])
        digest = xxhash.xxh3_128(hashes[span])
        hashes[span] = hashes[span][np.argsort(doc_freqs[span], kind="stable")]
        digests[doc_index] = digest.digest()
        shared[doc_index] = hashes[span][n_unshared[doc_index] :].tobytes()
        rarity[doc_index] = np.mean(1 / doc_freqs[span]) * (
            1 + digest.intdigest() / 2**148
        )
    signatures = hashes[ranges(bounds[:-1] + n_unshared, n_signatures)].view(np.int64)
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "key": block.rows["key"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "oddness": rarity,
            "shared": pa.array(shared, pa.binary()),
            "signatures": list_array(sizes_to_bounds(n_signatures), signatures),
        }
    )


def _node_partition(partition_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(partition_count_column))


def _assign_home_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a `leader` and a home `block` to every `node` that shares a signature with another."""
    postings = sets.select(
        "node", "oddness", "weight", explode("signatures").alias("signature")
    )
    signature_leaders = postings.groupBy("signature").agg(
        min_by("node", "oddness").alias("leader"),
        F.min("oddness").alias("least"),
        count("*").alias("holders"),
    )
    node_leaders = materialise(
        lookup_join(
            postings, signature_leaders.filter("holders > 1"), ["signature"], "inner"
        )
        .groupBy("node", "weight")
        .agg(min_by("leader", "least").alias("leader"))
    )
    n_blocks = partition_count(
        node_leaders.agg(F.sum("weight")).first()[0], block_shingles
    )
    salt_counts = node_leaders.groupBy("leader").agg(
        ceil(2 * F.sum("weight") / block_shingles).alias("parts")
    )
    block = pmod(xxhash64("leader", _node_partition("parts")), lit(n_blocks)).alias(
        "block"
    )
    return materialise(
        lookup_join(node_leaders, salt_counts, ["leader"]).select(
            "node", "weight", "leader", block
        )
    )


def _build_signature_postings(
    assignments: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return one row per set and `signature`, with a `rank` that orders clusters by size.

    If a signature is the first shingle that two sets share, only it and later shingles can
    overlap. This positional filter gives `reach`, the maximum size of a matching set.
    """
    ranks = assignments.groupBy("component").agg(
        F.expr("struct(count(*) n, component) AS rank")
    )
    return (
        lookup_join(assignments, ranks, ["component"])
        .join(sets.select("node", "size", "signatures"), "node")
        .select("*", posexplode(reverse("signatures")).alias("spare", "signature"))
        .withColumn("overlap", F.expr(f"({percent} * size + 99) div 100 + spare"))
        .withColumn(
            "reach", F.expr(f"(100 + {percent}) * overlap div {percent} - size")
        )
    )


def _plan_block_joins(
    assignments: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Plan cross-block joins: per `block` and `wave`, its members and a block-sized probe batch.

    A set probes the blocks where one of its signatures occurs in a set of higher rank and
    compatible size. Postings are aggregated per block first, so the join never enumerates set pairs.
    """
    assignments = materialise(assignments)
    postings = _build_signature_postings(assignments, sets, similarity.percent)
    bound_aggs = [
        F.expr(expr) for expr in ("max(rank) top", "min(size) least", "max(reach) most")
    ]
    size_filter = F.expr("size <= most AND least <= reach")
    spans_clusters = F.expr("min(component) != max(component) AS several")
    cross_cluster_signatures = (
        postings.groupBy("signature").agg(*bound_aggs, spans_clusters).filter("several")
    )
    postings = materialise(
        lookup_join(postings, cross_cluster_signatures, ["signature"], "inner")
        .filter(size_filter)
        .select(
            *assignments.columns,
            "signature",
            "size",
            "reach",
            "rank",
            F.expr("rank < top seeks"),
        )
    )
    target_blocks = postings.groupBy("signature", col("block").alias("host")).agg(
        *bound_aggs
    )
    probes = materialise(
        lookup_join(postings.filter("seeks"), target_blocks, ["signature"], "inner")
        .filter(size_filter & F.expr("rank < top AND block != host"))
        .selectExpr("node", "weight", "component", "host AS block")
        .distinct()
    )
    batch_counts = probes.groupBy("block").agg(
        ceil(F.sum("weight") / block_shingles).alias("waves")
    )
    probe_side = lookup_join(probes, batch_counts, ["block"]).withColumn(
        "wave", _node_partition("waves")
    )
    build_side = assignments.join(batch_counts, "block").withColumn(
        "wave", F.expr("explode(sequence(0L, waves - 1))")
    )
    return union_all(
        [
            probe_side.withColumn("visits", lit(True)),
            build_side.withColumn("visits", lit(False)),
        ]
    )


def _plan_self_joins(block_members: DataFrame) -> DataFrame:
    """Plan a self-join per block, in a separate `wave`. Null `visits` puts a set on both sides."""
    return block_members.selectExpr(
        "node", "block", "node AS component", "-1 AS wave", "boolean(NULL) AS visits"
    )


def _find_spanning_links(
    join_plan: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_block_links(
        block_sets: pa.Table, join: SetSimilarityJoin, probes: np.ndarray
    ) -> pa.Table:
        links = list(join.spanning_links(probes, block_sets["component"].to_numpy()))
        endpoints = block_sets["node"].to_numpy()[
            np.array(links, np.int64).reshape(-1, 2)
        ]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    return _run_block_joins(
        join_plan, sets, similarity, find_block_links, "a long, b long"
    )


def _count_links(
    home_blocks: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Compute `n_links` per set. Each pair is counted in the home block of its larger node id."""

    def count_block_links(
        block_sets: pa.Table, join: SetSimilarityJoin, probes: np.ndarray
    ) -> pa.Table:
        copies = block_sets["copies"].to_numpy()
        n_links = np.zeros(len(block_sets), np.int64)
        for probe, matches in join.all_links(probes, block_sets["node"].to_numpy()):
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
        return pa.table({"node": block_sets["node"], "n_links": n_links})

    singleton_clusters = home_blocks.withColumn("component", col("node"))
    cross_block_plan = _plan_block_joins(
        singleton_clusters, sets, similarity, block_shingles
    )
    join_plan = union_all([_plan_self_joins(home_blocks), cross_block_plan])
    counts = _run_block_joins(
        join_plan, sets, similarity, count_block_links, "node long, n_links long"
    )
    counts = counts.union(sets.selectExpr("node", "copies - 1"))
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _run_block_joins(
    join_plan: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    probe_fn: Callable,
    schema: str,
) -> DataFrame:
    """For each `block` and `wave`, index the build side and call `probe_fn` with the probe side."""

    def join_block(block_sets: pa.Table) -> pa.Table:
        block_sets = block_sets.sort_by("oddness")
        shared = [
            np.frombuffer(packed, np.uint64)
            for packed in block_sets["shared"].to_pylist()
        ]
        build_indices = np.flatnonzero(
            ~block_sets["visits"].fill_null(False).to_numpy()
        )
        join = SetSimilarityJoin(
            shared, block_sets["size"].to_numpy(), build_indices, similarity.percent
        )
        return probe_fn(
            block_sets,
            join,
            np.flatnonzero(block_sets["visits"].fill_null(True).to_numpy()),
        )

    join_plan = join_plan.select("block", "wave", "node", "component", "visits")
    set_data = sets.select("node", "copies", "size", "oddness", "shared")
    join_input = lookup_join(join_plan, set_data, ["node"], "inner")
    return materialise(
        join_input.groupBy("block", "wave").applyInArrow(join_block, schema)
    )


def _with_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.withColumn("scope", lit(0)), LINKS_PER_TASK)
    return lookup_join(nodes, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
