"""Exact substring deduplication: remove every long substring that occurs more than once in a corpus.

The corpus is too large for a single index, so it is sharded to co-locate identical substrings. The
*anchor* of a window of `length` bytes is its minimizer: the minimum hash of the n-grams inside it.
Consecutive windows with the same anchor form a *piece*. Pieces with a repeated anchor go to the
run-length index (`run_index`) of that anchor's shard, whose matching statistics mark the repeats.

Identical pieces are deduplicated before their bytes are shuffled. If an anchor is still skewed, its
pieces are split recursively with longer n-grams. In the worst case, the recursion ends when the
n-gram spans the whole window and each anchor has a single piece.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shoptally.llm.arrays import list_array, mix64, ranges, find_true_runs
from shoptally.llm.frames import (
    doc_id,
    partition_count,
    row_key,
    self_cleaning,
    materialise,
    sparse_lookup,
    to_utf8_bytes,
)
from shoptally.llm.run_index import RunLengthIndex
from shoptally.llm.texts import Texts, slice_batches
from shoptally.operators.groups import lookup_join

MIN_LENGTH = 400
SHARD_BYTES = 1 << 19

# Each recursive split divides the maximum number of windows per piece by this factor.
_REFINEMENT_FACTOR = 8
_SKEW_THRESHOLD_SHARDS = 2
_SPLIT_BATCH_BYTES = 1 << 16

# Rolling hash base. Any odd number works; this is the multiplier of Knuth's MMIX generator.
_HASH_BASE = 6364136223846793005


def remove_repeats(
    documents: DataFrame, length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Each output row has `doc_id`, `n_bytes`, the maximal
    `removed` spans as `(start, end)` UTF-8 byte offsets, and the `kept` bytes, which may start or
    end mid-character. Null text is treated as empty, and duplicate rows count as repeats of each
    other. `shard_bytes` is the target size of each index shard.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = documents.select(doc_id(), row_key(), to_utf8_bytes())
    sources = texts.select("key", "text", lit(1).cast("long").alias("copies"))
    spans = _find_repeated_spans(sources, length, length - length // 8, shard_bytes)
    spans_by_key = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return (
        sparse_lookup(texts, spans_by_key)
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary",
        )
    )


@self_cleaning
def _find_repeated_spans(
    texts: DataFrame, length: int, grams: int, shard_bytes: int
) -> DataFrame:
    """Return `(key, start, end)` spans covering the repeated substrings in `texts`.

    Each input row represents `copies` occurrences of its text. `grams` is the number of n-grams per
    window from which the anchor is chosen, so each n-gram is `length - grams + 1` bytes long.
    """
    occurrences = texts.mapInArrow(
        partial(_split_into_pieces, length, grams),
        "key binary, start int, size int, copies long, anchor long, digest binary, "
        "periodic boolean",
    )
    occurrences = materialise(occurrences)
    anchor_count = expr("sum(copies + int(periodic))").alias("uses")
    repeated_anchors = (
        occurrences.groupBy("anchor").agg(anchor_count).filter("uses > 1")
    )
    occurrences = materialise(
        lookup_join(
            occurrences, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
        )
    )
    pieces = occurrences.groupBy("anchor", "digest", "size").agg(
        least(F.sum("copies"), lit(2)).alias("copies"),
        F.min(struct("key", "start")).alias("source"),
    )
    pieces_by_source = pieces.groupBy("source.key").agg(
        collect_list(
            struct("source.start", "size", "anchor", "digest", "copies")
        ).alias("all")
    )
    pieces = (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(pieces_by_source, "key")
    )
    pieces = materialise(
        pieces.mapInArrow(
            _extract_piece_bytes,
            "size int, anchor long, digest binary, copies long, text binary",
        )
    )

    anchor_bytes = F.sum(col("size") * col("copies"))
    is_skewed = (
        (anchor_bytes > _SKEW_THRESHOLD_SHARDS * shard_bytes)
        & (count("*") > 1)
        & lit(grams > 1)
    )
    anchor_stats = pieces.groupBy("anchor").agg(
        anchor_bytes.alias("load"), is_skewed.alias("crowded")
    )
    total_bytes, has_skew = anchor_stats.agg(F.sum("load"), bool_or("crowded")).first()
    shard = pmod(
        xxhash64("anchor"), lit(partition_count(total_bytes, shard_bytes))
    ).alias("shard")

    def find_repeats_by_shard(df: DataFrame) -> DataFrame:
        by_shard = df.select(shard, "digest", "copies", "text").groupBy("shard")
        return by_shard.applyInArrow(
            lambda table: _find_shard_repeats(length, table),
            "digest binary, first long, last long",
        )

    if has_skew:
        skewed_anchors = materialise(anchor_stats.filter("crowded").select("anchor"))
        skewed_pieces = pieces.join(skewed_anchors, "anchor").select(
            col("digest").alias("key"), "text", "copies"
        )
        refined_spans = _find_repeated_spans(
            materialise(skewed_pieces),
            length,
            max(1, grams // _REFINEMENT_FACTOR),
            shard_bytes,
        )
        piece_spans = find_repeats_by_shard(
            pieces.join(skewed_anchors, "anchor", "left_anti")
        ).union(refined_spans)
    else:
        piece_spans = find_repeats_by_shard(pieces)
    return lookup_join(occurrences, piece_spans, ["digest"], "inner").selectExpr(
        "key", "start + first AS start", "start + last AS end"
    )


def _select_anchors(
    data: bytes, length: int, grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it equals the hash of the window's first n-gram.

    Both the rolling hashes and the sliding minima are computed by doubling the span at each step.
    """
    gram_length = length - grams + 1
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    span_length = 1
    while span_length < gram_length:
        offset = min(span_length, gram_length - span_length)
        hashes = (
            hashes[:-offset] * np.uint64(pow(_HASH_BASE, span_length, 1 << 64))
            + hashes[offset:]
        )
        span_length += offset
    anchors = hashes = mix64(hashes)
    span_length = 1
    while span_length < grams:
        offset = min(span_length, grams - span_length)
        anchors = np.minimum(anchors[:-offset], anchors[offset:])
        span_length += offset
    return anchors, anchors == hashes[: len(anchors)]


def _split_into_pieces(
    length: int, grams: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into pieces of at most `grams` windows and yield their metadata.

    Every window belongs to exactly one piece. A piece is `periodic` if it contains its anchor more
    than once, in which case it may have internal repeats.
    """
    for batch in slice_batches(batches):
        texts = Texts.of(batch["text"].to_pylist())
        chunk_starts = range(0, len(texts.data) - length + 1, _SPLIT_BATCH_BYTES)
        if not chunk_starts:
            continue
        chunks = (
            texts.data[start : start + _SPLIT_BATCH_BYTES + length - 1]
            for start in chunk_starts
        )
        anchors, is_first_gram = map(
            np.concatenate,
            zip(*(_select_anchors(chunk, length, grams) for chunk in chunks)),
        )
        anchor_changed = anchors[1:] != anchors[:-1]
        recurrences = np.flatnonzero(is_first_gram[:-1] & ~anchor_changed)
        split_points = np.union1d(1 + np.flatnonzero(anchor_changed), texts.bounds)
        text_indices = texts.text_at(split_points[:-1])
        run_ends = np.minimum(split_points[1:], texts.bounds[text_indices + 1] - length)
        piece_counts = np.maximum(0, -((split_points[:-1] - run_ends) // grams))
        starts = np.repeat(split_points[:-1], piece_counts) + grams * ranges(
            0, piece_counts
        )
        ends = (
            np.minimum(starts + grams, np.repeat(run_ends, piece_counts)) + length - 1
        )
        text_indices = np.repeat(text_indices, piece_counts)
        recurrence_starts, recurrence_ends = np.searchsorted(
            recurrences, [starts, ends - length]
        )
        spans = map(slice, starts.tolist(), ends.tolist())
        digests = [xxhash.xxh3_128_digest(texts.data[span]) for span in spans]
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "start": (starts - texts.bounds[text_indices]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "copies": batch["copies"].take(text_indices),
                "anchor": anchors[starts].view(np.int64),
                "digest": pa.array(digests, pa.binary()),
                "periodic": recurrence_ends > recurrence_starts,
            }
        )


def _extract_piece_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = Texts.of(batch["text"].to_pylist())
        pieces = pa.RecordBatch.from_struct_array(batch["all"].flatten())
        starts = (
            texts.bounds[batch["all"].value_parent_indices()]
            + pieces["start"].to_numpy()
        )
        spans = map(
            slice, starts.tolist(), (starts + pieces["size"].to_numpy()).tolist()
        )
        piece_bytes = pa.array([texts.data[span] for span in spans], pa.binary())
        yield pieces.drop_columns("start").append_column("text", piece_bytes)


def _find_shard_repeats(length: int, pieces: pa.Table) -> pa.Table:
    """Find repeats of at least `length` bytes in a shard, indexing duplicated pieces twice."""
    originals = pieces["text"].to_pylist()
    duplicates = pieces["text"].filter(pieces["copies"].to_numpy() > 1).to_pylist()
    texts = Texts.of(originals + duplicates)
    match_lengths = RunLengthIndex(texts).matching_statistics()[
        : texts.bounds[len(originals)]
    ]
    starts, ends = find_true_runs(match_lengths >= length)
    piece_indices = texts.text_at(starts)
    return pa.table(
        {
            "digest": pieces["digest"].take(piece_indices),
            "first": starts - texts.bounds[piece_indices],
            "last": ends - texts.bounds[piece_indices] + length - 1,
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        output_texts = batch["text"].to_pylist()
        texts, spans = Texts.of(output_texts), batch["spans"].flatten()
        offsets = texts.bounds[batch["spans"].value_parent_indices()]
        starts, ends = (
            offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        removal_mask = np.zeros(len(texts.data), bool)
        for span in map(slice, starts.tolist(), ends.tolist()):
            removal_mask[span] = True
        starts, ends = find_true_runs(removal_mask)
        text_indices = texts.text_at(starts)
        for i in np.unique(text_indices):
            is_removed = removal_mask[texts.bounds[i] : texts.bounds[i + 1] - 1]
            output_texts[i] = np.frombuffer(output_texts[i], np.uint8)[
                ~is_removed
            ].tobytes()
        removed_spans = pa.StructArray.from_arrays(
            [starts - texts.bounds[text_indices], ends - texts.bounds[text_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.bounds) - 1,
                "removed": list_array(
                    np.searchsorted(starts, texts.bounds), removed_spans
                ),
                "kept": pa.array(output_texts, pa.binary()),
            }
        )
