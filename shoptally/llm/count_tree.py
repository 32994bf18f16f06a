"""Jaccard similarity join for a block of sets, using an R-tree over their count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their element-wise minima. Computing that sum against a
bounding box's upper corner bounds the overlap with every set in the box (Zhang et al., 2017).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from shoptally.llm.arrays import sizes_to_bounds, group_indices, ranges, run_bounds

GROUPS = 256
FANOUT = 8

_PROBE_BATCH_SIZE = 16
_VERIFY_BATCH_SIZE = 32


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Check whether `100 * intersection >= percent * union`."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def count_vectors(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one count vector per set, given the sets' concatenated token hashes and lengths."""
    flat_indices = group_indices(lengths) * GROUPS + (tokens % GROUPS).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(lengths) * GROUPS)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, GROUPS)


class CountTree:
    """A packed R-tree. Each node stores its bounding box's upper corner and minimum set size."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        self._members = _spatial_sort(
            np.column_stack([sizes, vectors]), np.arange(len(sizes))
        )
        self._levels = [(vectors[self._members], sizes[self._members])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            parents = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, parents)

    def search(
        self,
        vectors: np.ndarray,
        sizes: np.ndarray,
        percent: int,
        query_labels: np.ndarray,
        labels,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, member) pairs, sorted by query and descending similarity bound.

        A node is pruned if all its members' `labels` equal the query's entry in `query_labels`.
        """
        queries = np.arange(len(sizes))
        nodes = np.zeros(len(sizes), np.int64)
        labels = labels[self._members]
        for depth, (corners, min_sizes) in enumerate(self._levels, start=1):
            child_counts = np.minimum(FANOUT, len(min_sizes) - nodes * FANOUT)
            queries = np.repeat(queries, child_counts)
            nodes = ranges(nodes * FANOUT, child_counts)
            starts = np.arange(0, len(labels), FANOUT ** (len(self._levels) - depth))
            has_other_label = (
                np.minimum.reduceat(labels, starts)[nodes] != query_labels[queries]
            )
            has_other_label |= (
                np.maximum.reduceat(labels, starts)[nodes] != query_labels[queries]
            )
            queries = queries[has_other_label]
            nodes = nodes[has_other_label]
            max_overlap = np.minimum(vectors[queries], corners[nodes]).sum(
                axis=1, dtype=np.int64
            )
            can_match = meets_jaccard_threshold(
                max_overlap,
                sizes[queries],
                np.maximum(min_sizes[nodes], max_overlap),
                percent,
            )
            queries = queries[can_match]
            nodes = nodes[can_match]
            max_overlap = max_overlap[can_match]
        order = np.lexsort(
            [-max_overlap / (sizes[queries] + min_sizes[nodes]), queries]
        )
        return queries[order], self._members[nodes[order]]


def _spatial_sort(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sort indices by recursively splitting on the widest axis, keeping bounding boxes compact."""
    if len(indices) <= FANOUT:
        return indices
    split_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_spatial_sort(points, indices[:split]), _spatial_sort(points, indices[split:])]
    )


class SetSimilarityJoin:
    """Jaccard similarity join of probe sets against the `indexed` sets.

    `sets` may omit tokens that are unique to one set, but `sizes` must still count them.
    """

    def __init__(
        self, sets: list, sizes: np.ndarray, indexed: np.ndarray, percent: int
    ):
        tokens = np.concatenate(sets)
        self._sizes = sizes
        self._indexed = indexed
        self._percent = percent
        self._lengths = np.array([len(token_set) for token_set in sets])
        self._starts = sizes_to_bounds(self._lengths)
        self._vectors = count_vectors(tokens, self._lengths)
        self._tree = CountTree(self._vectors[indexed], sizes[indexed])
        self._tokens = np.unique(tokens, return_inverse=True)[1]
        self._holder = np.full(len(tokens), -1, np.int32)

    def all_links(
        self, probes: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with all similar sets that have a greater id."""
        for probe, candidates in self._candidates(probes, ids):
            if len(candidates := candidates[ids[candidates] > ids[probe]]):
                yield probe, self._confirmed(probe, candidates)

    def spanning_links(
        self, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges that connect each probe to all similar sets.

        Sets with equal `labels` are already in the same connected component and are never
        compared, so a cluster of near duplicates costs about one exact check per member.
        """
        labels = labels.copy()
        for probe, candidates in self._candidates(probes, labels):
            while len(candidates := candidates[labels[candidates] != labels[probe]]):
                for match in self._confirmed(probe, candidates[:_VERIFY_BATCH_SIZE]):
                    if labels[match] != labels[probe]:
                        labels[labels == labels[match]] = labels[probe]
                        yield probe, match
                candidates = candidates[_VERIFY_BATCH_SIZE:]

    def _candidates(self, probes: np.ndarray, labels: np.ndarray):
        """Yield each probe with its R-tree candidates, excluding sets that share its label."""
        for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probes[batch_start : batch_start + _PROBE_BATCH_SIZE]
            points = self._vectors[batch], self._sizes[batch]
            queries, members = self._tree.search(
                *points, self._percent, labels[batch], labels[self._indexed]
            )
            for start, end in pairwise(run_bounds(queries)):
                yield batch[queries[start]], self._indexed[members[start:end]]

    def _confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        starts = self._starts
        lengths = self._lengths[candidates]
        self._holder[self._tokens[starts[probe] : starts[probe + 1]]] = probe
        is_shared = (
            self._holder[self._tokens[ranges(starts[candidates], lengths)]] == probe
        )
        overlap = np.add.reduceat(
            is_shared, sizes_to_bounds(lengths)[:-1], dtype=np.int64
        )
        return candidates[
            meets_jaccard_threshold(
                overlap, self._sizes[probe], self._sizes[candidates], self._percent
            )
        ]
