"""Text batches stored in one byte buffer, so tasks can process many documents per NumPy call."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptally.llm.arrays import sizes_to_bounds, hash_spans, run_bounds, find_true_runs

# This byte never occurs in UTF-8.
TERMINATOR = b"\xff"

# Small enough for the arrays derived from one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 19


def byte_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0.

    `TERMINATOR` always maps to 0.
    """
    values = (bytes([value]) for value in range(256))
    return bytes(
        value != TERMINATOR and bool(re.fullmatch(pattern, value)) for value in values
    )


NON_SPACE = byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_table(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Word spans in `data`. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each followed by `TERMINATOR`. Text `i` starts at `bounds[i]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Texts":
        return cls(
            TERMINATOR.join([*texts, b""]),
            sizes_to_bounds([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self, table: bytes = NON_SPACE) -> Words:
        """Split the texts into maximal runs of bytes matched by a `byte_table`, lowercasing A-Z."""
        starts, ends = find_true_runs(np.frombuffer(self.data.translate(table), bool))
        return Words(
            self.data.lower(), starts, ends, np.searchsorted(starts, self.bounds)
        )


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return `(start, end)` row ranges that split a column into slices of about `target_bytes`."""
    starts = sizes_to_bounds(pc.binary_length(texts).to_numpy() + 1)[:-1]
    return pairwise(run_bounds(starts // target_bytes).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `target_bytes` in their `text` column."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], target_bytes):
            yield batch[start:end]
