"""Pack tokenized documents into training sequences, splitting only those that are too long.

The packing is planned for the whole corpus at once from a histogram of piece lengths
(`bin_packing`). Pieces and planned slots are then both sorted by length and matched by position.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    crc32,
    expr,
    struct,
)

from shoptally.llm.arrays import sizes_to_bounds, group_indices, ranges
from shoptally.llm.bin_packing import Bins, plan_bins
from shoptally.llm.frames import doc_id, materialise, to_utf8_bytes
from shoptally.llm.memory import releasing
from shoptally.llm.texts import slice_batches
from shoptally.llm.tokenizing import Encoder
from shoptally.operators.ranking import add_row_numbers

CAPACITY = 1024
END_ID = 2

_ENCODE_BATCH_BYTES = 4 << 20


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Splitting starts from the end, so only the first piece can be shorter than `capacity`. A null or
    empty text yields a single one-token piece. Each row has `doc_id`, the `piece` index, the token
    offset `start`, `length`, `token_ids` as little-endian uint32 values, and their `ids_crc32`.
    `tokenizer_file` is a `tokenizers` JSON file on the machine that submits the job.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @releasing
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, _ENCODE_BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            ids, bounds = encoder.encode(batch["text"].to_pylist())
            ids, sizes = np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1
            n_pieces = -(-sizes // capacity)
            doc_indices = group_indices(n_pieces)
            piece_indices = ranges(0, n_pieces)
            ends = (
                sizes[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": [
                        ids[start:end].tobytes()
                        for start, end in pairwise(sizes_to_bounds(lengths))
                    ],
                }
            )

    pieces = documents.select(doc_id(), to_utf8_bytes()).mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece from `tokenize_and_split` a `sequence_id` and `offset`, leaving no gaps.

    Pieces of equal length are assigned in id order, so the packing is deterministic. Duplicate
    rows each get their own slot. Drop `token_ids` first if only the layout is needed.
    """
    pieces = materialise(pieces)
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    slots = _build_slot_table(plan_bins(histogram, capacity))
    group_starts = sizes_to_bounds(slots["each"] * slots["count"])[:-1]

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        slot = ranks.to_numpy() - 1
        group = np.searchsorted(group_starts, slot, "right") - 1
        entries = slots[group]
        sequence, position = np.divmod(slot - group_starts[group], entries["each"])
        return pa.StructArray.from_arrays(
            [
                entries["sequence"] + sequence,
                entries["offset"] + position * entries["length"],
            ],
            ["sequence_id", "offset"],
        )

    ranked = add_row_numbers(
        pieces, "_rank", ["length", "doc_id", "piece", "ids_crc32"]
    )
    return ranked.withColumn("_place", assign_slots("_rank")).select(
        *pieces.columns, "_place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `token_ids` per `sequence_id`, with their start `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "token_ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            expr(
                "reduce(pieces.token_ids, X'', (head, ids) -> concat(head, ids)) AS token_ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(plan: list[Bins]) -> np.ndarray:
    """Build a lookup table of slot groups, sorted by piece `length`.

    Each entry covers `count` sequences starting at id `sequence`. Every one of them holds `each`
    pieces of that length, starting at `offset`.
    """
    slots, sequence_id = [], 0
    for bins in plan:
        offset = 0
        for length, run in groupby(bins.lengths):
            n_pieces = len(list(run))
            slots.append((length, sequence_id, bins.count, offset, n_pieces))
            offset += length * n_pieces
        sequence_id += bins.count
    fields = [
        (name, np.int64) for name in ("length", "sequence", "count", "offset", "each")
    ]
    return np.array(sorted(slots), fields)
