"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words selected by a mask and skips the ones in between (Ma, Tromp and Li,
2002). Documents and benchmark items are hashed at every word position with a set of masks chosen
so that every qualifying overlap shares at least one seed. The two sides are joined on the seed, and
each hit is verified by comparing its context words. A size-capped Bloom filter drops nearly all
document seeds before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    shiftright,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from shoptally.llm.arrays import mix64
from shoptally.llm.frames import (
    doc_id,
    to_keyed_rows,
    row_key,
    materialise,
    sparse_lookup,
    to_utf8_bytes,
)
from shoptally.llm.texts import ALPHANUMERIC, Texts, slice_batches
from shoptally.operators.groups import lookup_join

# Bloom filter bits per seed. The total size is capped at 32 MB.
FILTER_BITS_PER_SEED = 64
MAX_FILTER_BITS = 1 << 28

_PROBE_SHIFTS = (36, 18, 0)

# Sentinels for out-of-bounds positions, one per join side. Context word hashes are always larger.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = 0, 1


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: at least `matches` of `window` aligned words must be equal.

    The `masks` are validated to detect every such window. An item with fewer than `matches` words
    must appear in full. An item shorter than every mask is indistinguishable from ordinary
    language and never matches.
    """

    window: int = 15
    matches: int = 12
    masks: tuple[str, ...] = (
        "1111111",
        "110110111",
        "1110101011",
        "101011000111",
        "111000011011",
    )

    def __post_init__(self):
        if any(
            mask.strip("0") != mask or len(mask) > self.window for mask in self.masks
        ):
            raise ValueError(
                "a mask must begin and end with 1, and fit into the window"
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.window - self.matches):
            mismatch_bits = sum(1 << position for position in mismatches)
            if all(shifted_mask & mismatch_bits for shifted_mask in shifted_masks):
                raise ValueError(
                    f"the masks miss a window replaced as in {mismatch_bits:0{self.window}b}"
                )

    @property
    def surroundings(self) -> np.ndarray:
        """Offsets from a seed's first word that a window containing the seed can cover."""
        return np.arange(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per alignment of a document and a `benchmark` item (`item_id`, `text`).

    Each row has the document's `doc_id` and `key`, the `item_id`, the overlap's start position in
    the document (`first_word`) and in the item (`item_word`), and its length from the first to the
    last matching word (`n_words`). Words are runs of letters and digits, compared case-insensitively
    in every script. Null and empty texts never match, and duplicate rows on either side count once.
    """
    items_df = benchmark.select(col("item_id").cast("bigint"), to_utf8_bytes())
    items_df = materialise(
        items_df.mapInArrow(
            partial(_extract_seeds, overlap, _OUTSIDE_ITEM, None),
            "item_id long, seed long, word long, n_words long, around binary",
        )
    )
    doc_seeds_df = documents.select(doc_id(), row_key(), to_utf8_bytes()).mapInArrow(
        partial(
            _extract_seeds, overlap, _OUTSIDE_DOCUMENT, _build_bloom_filter(items_df)
        ),
        "doc_id long, key binary, seed long, word long, n_words long, around binary",
    )
    items_df = items_df.selectExpr(
        "item_id",
        "seed",
        "word AS item_word",
        "n_words AS item_words",
        "around AS item_around",
    )
    verified_df = doc_seeds_df.join(items_df, "seed").mapInArrow(
        partial(_verify_hits, overlap),
        "doc_id long, key binary, item_id long, shift long, first long, last long",
    )
    return (
        verified_df.groupBy("doc_id", "key", "item_id", "shift")
        .agg(
            F.min("first").alias("first_word"),
            (F.min("first") - col("shift")).alias("item_word"),
            (F.max("last") - F.min("first") + 1).alias("n_words"),
        )
        .drop("shift")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and `longest_overlap` (in words) for each row."""
    overlap_stats_df = (
        find_overlaps(documents, benchmark, overlap)
        .groupBy("key")
        .agg(
            count_distinct(struct("item_id")).alias("items"),
            F.max("n_words").alias("words"),
        )
    )
    return lookup_join(
        documents.select(doc_id(), row_key()), overlap_stats_df, ["key"]
    ).select(
        "doc_id",
        isnotnull("items").alias("contaminated"),
        zeroifnull("items").alias("n_items"),
        zeroifnull("words").alias("longest_overlap"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows matched by `find_overlaps`. An empty benchmark drops nothing."""
    contaminated_df = (
        find_overlaps(documents, benchmark, overlap).groupBy("key").count()
    )
    return (
        sparse_lookup(to_keyed_rows(documents), contaminated_df)
        .filter(isnull("count"))
        .select("row.*")
    )


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    n_bits = min(
        MAX_FILTER_BITS,
        1 << (FILTER_BITS_PER_SEED * (seeds_df.count() + 1)).bit_length(),
    )
    bit_indices = [
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    sparse_bitmap = (
        seeds_df.select(explode(array(*bit_indices)).alias("slot"))
        .groupBy(shiftright("slot", 6).alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[sparse_bitmap["index"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    candidate_indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bit_indices = (seeds >> shift).view(np.int64) & (8 * len(bloom) - 1)
        hits = np.flatnonzero(
            bloom.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1 == 1
        )
        candidate_indices = candidate_indices[hits]
        seeds = seeds[hits]
    return candidate_indices


def _casefold(text: bytes) -> bytes:
    """Apply full Unicode case folding, which unlike lowercasing equates German sharp s with "SS".

    Dotted and dotless i are normalised to "i" because their case mapping is language-dependent.
    """
    return (
        text.decode().casefold().replace("\u0131", "i").replace("i\u0307", "i").encode()
    )


def _extract_seeds(
    overlap: OverlapConfig,
    outside: int,
    bloom: np.ndarray | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield seeds with their position (`word`) and context (`around`), filtered by any `bloom`."""
    multipliers = (
        mix64(np.arange(1, max(map(len, overlap.masks)) + 1, dtype=np.uint64)) | 1
    )
    for batch in slice_batches(batches):
        words = Texts.of(list(map(_casefold, batch["text"].to_pylist()))).words(
            ALPHANUMERIC
        )
        hashes = words.hashes()
        padded = np.pad(hashes, (0, len(multipliers)))
        terms = [
            padded[i : i + len(hashes)] * multiplier
            for i, multiplier in enumerate(multipliers)
        ]
        for mask in overlap.masks:
            seeds = sum(term for term, bit in zip(terms, mask) if bit == "1")
            starts = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(bloom, seeds)
            )
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            fits_in_text = starts + len(mask) <= words.bounds[text_indices + 1]
            starts = starts[fits_in_text]
            text_indices = text_indices[fits_in_text]
            if not len(starts):
                continue
            text_starts = words.bounds[text_indices]
            word_counts = words.counts[text_indices]
            positions = starts[:, None] + overlap.surroundings
            in_bounds = (positions >= text_starts[:, None]) & (
                positions < (text_starts + word_counts)[:, None]
            )
            context = np.where(
                in_bounds,
                hashes.take(positions, mode="clip").astype("<u4") | 2,
                outside,
            )
            yield (
                batch.drop_columns("text")
                .take(text_indices)
                .append_column("seed", pa.array(seeds[starts].view(np.int64)))
                .append_column("word", pa.array(starts - text_starts))
                .append_column("n_words", pa.array(word_counts))
                .append_column("around", pa.array([row.tobytes() for row in context]))
            )


def _verify_hits(
    overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield hits in qualifying windows, with the first and last matching word of those windows."""
    offsets = overlap.surroundings
    window = overlap.window
    for hits in batches:
        doc_context, item_context = (
            np.frombuffer(b"".join(hits[column].to_pylist()), "<u4").reshape(
                -1, len(offsets)
            )
            for column in ("around", "item_around")
        )
        is_match = doc_context == item_context
        min_matches = np.minimum(overlap.matches, hits["item_words"].to_numpy())
        meets_threshold = (
            sliding_window_view(is_match, window, axis=1).sum(axis=2)
            >= min_matches[:, None]
        )
        padded = np.pad(meets_threshold, ((0, 0), (window - 1, window - 1)))
        is_match &= sliding_window_view(padded, window, axis=1).any(axis=2)
        seed_starts = hits["word"].to_numpy()
        yield (
            hits.select(["doc_id", "key", "item_id"])
            .append_column(
                "shift", pa.array(seed_starts - hits["item_word"].to_numpy())
            )
            .append_column(
                "first", pa.array(seed_starts + offsets[0] + is_match.argmax(axis=1))
            )
            .append_column(
                "last",
                pa.array(seed_starts + offsets[-1] - is_match[:, ::-1].argmax(axis=1)),
            )
            .filter(meets_threshold.any(axis=1))
        )
