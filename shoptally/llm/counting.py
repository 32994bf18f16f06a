"""Compute exact corpus-wide n-gram counts and join them back to the documents that contain them.

Exploding to one row per n-gram would multiply the data size, and the full count table is too large
for a single machine. Documents are therefore stored in blocks of hashed words. Each block
pre-aggregates its counts and sends one packed request to each shard that owns some of its keys.
Each shard sums the counts and returns the totals in request order, so keys are shuffled only once.
A hot key costs at most one entry per block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from shoptally.llm.arrays import sizes_to_bounds, run_bounds
from shoptally.llm.frames import partition_count, materialise
from shoptally.llm.texts import Texts, slice_batches
from shoptally.operators.groups import union_all


@dataclass(frozen=True)
class TaskSizing:
    """Target data sizes per task. These affect memory use and speed, never results."""

    block_bytes: int = 4 << 20
    shard_keys: int = 1 << 20


@dataclass(frozen=True)
class DocumentBlock:
    """A batch of documents: non-text columns, per-document word counts and all word hashes."""

    rows: pa.Table
    sizes: np.ndarray
    words: np.ndarray


# Returns a block's sorted, distinct 64-bit keys and the partial count for each key.
BlockCounter = Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]]


class Corpus:
    """Documents with a binary `text` column, tokenised on whitespace and stored in blocks."""

    def __init__(self, documents: DataFrame, grain: TaskSizing = TaskSizing()):
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_encode_block, slice_batches(batches, grain.block_bytes))

        metadata_schema = documents.drop("text").schema.simpleString()
        blocks_df = documents.mapInArrow(
            encode_batches,
            f"rows array<{metadata_schema}>, n_tokens long, sizes binary, vocabulary binary, words binary",
        )
        blocks_df = blocks_df.withColumn("block", monotonically_increasing_id())
        # Skip Parquet compression: blocks are already compressed. Up to 100 share a Parquet page,
        # and a codec would hold off-heap buffers of that size on the executor.
        self._blocks = materialise(blocks_df, compression="none")
        self._shards = partition_count(
            self._blocks.agg(F.sum("n_tokens")).first()[0], grain.shard_keys
        )

    def count(self, block_counter: BlockCounter) -> DataFrame:
        """Aggregate per-block counts into corpus-wide totals, for use in `map`.

        Summing `n_keys` gives the number of keys with a non-zero count, and summing `n_counted`
        gives the total of those counts.
        """
        n_shards = self._shards

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, block_id in enumerate(batch["block"].to_pylist()):
                    yield _build_count_requests(
                        block_id,
                        *block_counter(_decode_block(batch, row_index)),
                        n_shards,
                    )

        requests_df = self._blocks.mapInArrow(
            build_requests, "block long, shard long, keys binary, counts binary"
        )
        responses_df = requests_df.groupBy("shard").applyInArrow(
            _resolve_count_requests,
            "block long, shard long, counts binary, n_keys long, n_counted long",
        )
        return materialise(responses_df)

    def map(
        self,
        count_dfs: Sequence[DataFrame],
        func: Callable[[DocumentBlock, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and the totals for its keys from each of `count_dfs`."""
        n_count_dfs = len(count_dfs)

        def apply_to_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            totals = [[np.zeros(0, np.int64)] for _ in range(n_count_dfs)]
            for response in responses.sort_by("shard").to_pylist():
                totals[response["tally"]].append(
                    _unpack_integers(response["counts"]).view(np.int64)
                )
            return func(
                _decode_block(blocks, 0), [np.concatenate(parts) for parts in totals]
            )

        responses_df = union_all(
            df.select("block", "shard", "counts", lit(index).alias("tally"))
            for index, df in enumerate(count_dfs)
        )
        cogrouped = self._blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(apply_to_block, schema)


def _encode_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    parts = [
        Texts.of(part["text"].to_pylist()).words()
        for part in slice_batches([documents])
    ]
    words = pa.array(
        np.concatenate([part.hashes() for part in parts])
    ).dictionary_encode()
    rows = documents.drop_columns("text").to_struct_array()
    return pa.record_batch(
        {
            "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
            "n_tokens": [len(words) + len(rows)],
            "sizes": [_pack_integers(np.concatenate([part.counts for part in parts]))],
            "vocabulary": [words.dictionary.to_numpy().tobytes()],
            "words": [_pack_integers(words.indices.to_numpy())],
        }
    )


def _decode_block(blocks: pa.RecordBatch | pa.Table, row_index: int) -> DocumentBlock:
    vocabulary = np.frombuffer(blocks["vocabulary"][row_index].as_py(), np.uint64)
    sizes = _unpack_integers(blocks["sizes"][row_index].as_py()).view(np.int64)
    word_ids = _unpack_integers(blocks["words"][row_index].as_py()).view(np.int64)
    return DocumentBlock(
        pa.Table.from_struct_array(blocks["rows"][row_index].values),
        sizes,
        vocabulary[word_ids],
    )


def _build_count_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    shard_ids = ((keys >> 32) * n_shards >> 32).view(np.int64)
    bounds = run_bounds(shard_ids)
    spans = [slice(start, end) for start, end in pairwise(bounds)]
    key_deltas = [np.diff(keys[span], prepend=np.uint64(0)) for span in spans]
    return pa.record_batch(
        {
            "block": np.full(len(spans), block_id),
            "shard": shard_ids[bounds[:-1]],
            "keys": pa.array(map(_pack_integers, key_deltas), pa.binary()),
            "counts": pa.array(
                [_pack_integers(counts[span]) for span in spans], pa.binary()
            ),
        }
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    keys = [
        np.cumsum(_unpack_integers(packed)) for packed in questions["keys"].to_pylist()
    ]
    counts = np.concatenate(
        [_unpack_integers(packed) for packed in questions["counts"].to_pylist()]
    )
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(unique_keys), np.uint64)
    np.add.at(totals, inverse, counts)
    bounds = sizes_to_bounds([len(request_keys) for request_keys in keys])
    is_first_row = np.arange(len(keys)) == 0
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "counts": [
                _pack_integers(totals[inverse[start:end]])
                for start, end in pairwise(bounds)
            ],
            "n_keys": is_first_row * np.count_nonzero(totals),
            "n_counted": is_first_row * int(totals.sum()),
        }
    )


def _pack_integers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes for a better ratio."""
    byte_width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view("<u8").ravel()
