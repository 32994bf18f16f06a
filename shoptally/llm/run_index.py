"""A run-length BWT index for computing the matching statistics of texts against themselves.

The Burrows-Wheeler transform (BWT) of repetitive text has few runs. The index stores one entry per
run, built from the suffix array samples at both ends of the run (Gagie, Navarro and Prezza, 2018).
Each text is traversed backwards by LF mapping. Within a run, adjacent suffixes are preceded by the
same byte, so their longest common prefix (LCP) grows by one. At a run boundary, the match moves to
the nearest other run of that byte, and its length is precomputed from the two samples (Bannai,
Gagie and I, 2020).
"""

import numpy as np

from shoptally.llm.arrays import sizes_to_bounds, sliding_uint64, run_bounds
from shoptally.llm.texts import Texts


class RunLengthIndex:
    """A run-length BWT index that stores neither the texts nor their suffix array.

    Row `i` corresponds to the empty suffix of text `i`.
    """

    def __init__(self, texts: Texts):
        data = np.frombuffer(texts.data, np.uint8)
        suffix_array = build_suffix_array(texts)
        bwt = data[suffix_array - 1]
        bounds = run_bounds(bwt)
        first_samples = suffix_array[bounds[:-1]]
        last_samples = suffix_array[bounds[1:] - 1]

        # A stable sort by byte puts the runs in the order of their rows after one LF mapping step.
        run_heads = bwt[bounds[:-1]]
        order = np.argsort(run_heads, kind="stable")
        prev_runs, next_runs = order[:-1], order[1:]
        boundary_lcps = 1 + _common_prefix_lengths(
            texts, last_samples[prev_runs], first_samples[next_runs]
        )
        boundary_lcps[run_heads[prev_runs] != run_heads[next_runs]] = 0

        runs = np.zeros((5, len(run_heads)), np.int32)
        first_row, last_row, lf_offset, first_lcp, last_lcp = runs
        first_row[:], last_row[:] = bounds[:-1], bounds[1:] - 1
        lf_offset[order] = (
            len(texts) + sizes_to_bounds(np.diff(bounds)[order])[:-1] - first_row[order]
        )
        first_lcp[next_runs], last_lcp[prev_runs] = boundary_lcps, boundary_lcps
        self._runs = runs.T.copy()
        self._text_bounds = texts.bounds

        is_run_start = np.zeros(len(data) + -len(data) % 64, bool)
        is_run_start[bounds[:-1]] = True
        self._begins = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._runs_before = sizes_to_bounds(np.bitwise_count(self._begins)) - 1

    @property
    def n_runs(self) -> int:
        return len(self._runs)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position."""
        lengths = np.diff(self._text_bounds) - 1
        rows = np.argsort(-lengths)
        positions = self._text_bounds[rows + 1] - 1
        match_lengths = np.zeros(self._text_bounds[-1], np.int32)
        prev_lcp = next_lcp = np.zeros(len(rows), np.int32)
        for n_active in len(rows) - np.cumsum(np.bincount(lengths))[:-1]:
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            first_row, last_row, lf_offset, first_lcp, last_lcp = self._runs.take(
                self._run_of(rows), 0
            ).T
            prev_lcp = np.where(rows == first_row, first_lcp, prev_lcp[:n_active] + 1)
            next_lcp = np.where(rows == last_row, last_lcp, next_lcp[:n_active] + 1)
            match_lengths[positions] = np.maximum(prev_lcp, next_lcp)
            rows = rows + lf_offset
        return match_lengths

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        run_start_bits = self._begins.take(word_indices) << (~rows & 63).view(np.uint64)
        return self._runs_before.take(word_indices) + np.bitwise_count(run_start_bits)


def build_suffix_array(texts: Texts) -> np.ndarray:
    """Build the suffix array of the texts. Terminators sort first, in text order.

    Uses prefix doubling with one sort per pass. Each 64-bit sort key packs as many ranks as fit,
    plus the position if there is room for it.
    """
    size = len(texts.data)
    ranks = np.frombuffer(texts.data, np.uint8).astype(np.uint32) + len(texts)
    ranks[texts.bounds[1:] - 1] = np.arange(len(texts))
    positions = np.arange(size, dtype=np.uint64)
    position_bits = size.bit_length()
    prefix_length, max_rank = 1, len(texts) + 255
    while True:
        ranks_per_key = (64 - position_bits) // max_rank.bit_length()
        keys = ranks.astype(np.uint64)
        for offset in range(
            prefix_length, max(2, ranks_per_key) * prefix_length, prefix_length
        ):
            keys <<= max_rank.bit_length()
            keys[: max(0, size - offset)] |= ranks[offset:]
        if ranks_per_key >= 2:
            keys <<= position_bits
            keys |= positions
            keys.sort()
            order = (keys & ((1 << position_bits) - 1)).view(np.int64)
            keys >>= position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        dense_ranks = np.zeros(size, np.uint32)
        np.cumsum(keys[1:] != keys[:-1], out=dense_ranks[1:])
        prefix_length = max(2, ranks_per_key) * prefix_length
        max_rank = int(dense_ranks[-1])
        if max_rank == size - 1:
            return order
        ranks[order] = dense_ranks


def _common_prefix_lengths(
    texts: Texts, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair within its texts, comparing 8 bytes at a time."""
    windows = sliding_uint64(texts.data)
    limits = np.repeat(texts.bounds[1:] - 1, np.diff(texts.bounds))[left] - left
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    while len(pending):
        diff_bits = windows[left] ^ windows[right]
        lengths[pending] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matching = np.flatnonzero(
            (diff_bits == 0) & (lengths[pending] < limits[pending])
        )
        pending = pending[matching]
        left = left[matching] + 8
        right = right[matching] + 8
    return np.minimum(lengths, limits)
