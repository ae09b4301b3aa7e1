"""Jaccard set similarity join using an R-tree of count vectors (based on Zhang et al., 2020).

Tokens are hashed into groups, and each set is represented by its vector of token counts per group. The sum of the
element-wise minima of two vectors is an upper bound on their sets' overlap. The same sum against the upper corner
of a bounding box bounds the overlap with every set inside it, so whole subtrees can be pruned. Exact intersections
are computed only for the remaining candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bagframe.llm.arrays import lengths_to_offsets, concat_ranges

TOKEN_GROUPS = 128
LEAF_POINTS = 16
FAN_OUT = 4


@dataclass(frozen=True)
class Node:
    """An R-tree node. The similarity bound needs only its bounding box's upper corner and the minimum set size."""

    upper: np.ndarray
    least_size: int
    members: np.ndarray
    children: list["Node"]


class CountTree:
    """An R-tree over a subset of the points, bulk-loaded top-down by splitting on the highest-variance dimension."""

    def __init__(
        self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray, percent: int
    ):
        self._points = points
        self._sizes = sizes
        self._percent = percent
        self._root = self._load(members)

    def _load(self, members: np.ndarray) -> Node:
        points, children = self._points[members], []
        if len(members) > LEAF_POINTS:
            order = np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
            children = [
                self._load(part) for part in np.array_split(members[order], FAN_OUT)
            ]
        return Node(points.max(axis=0), self._sizes[members].min(), members, children)

    def _within_reach(
        self, queries: np.ndarray, upper_corner: np.ndarray, size: int
    ) -> np.ndarray:
        max_overlap = np.minimum(self._points[queries], upper_corner).sum(
            axis=1, dtype=np.int64
        )
        return queries[
            is_similar(max_overlap, self._sizes[queries], size, self._percent)
        ]

    def candidates(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed point with its candidates: higher-index query points that may be similar to it."""
        stack = [(self._root, queries)]
        while stack:
            node, queries = stack.pop()
            queries = self._within_reach(queries, node.upper, node.least_size)
            if not len(queries):
                continue
            stack.extend((child, queries) for child in node.children)
            for member in () if node.children else node.members:
                candidates = self._within_reach(
                    queries[queries > member], self._points[member], self._sizes[member]
                )
                if len(candidates):
                    yield member, candidates


def is_similar(
    overlap: np.ndarray, sizes: np.ndarray, other_size: int, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (sizes + other_size - overlap)


class _TokenSets:
    """Sets of 64-bit tokens, stored as count vectors and dictionary-encoded for fast intersection."""

    def __init__(self, token_lists: pa.ChunkedArray):
        tokens = pc.list_flatten(token_lists).to_numpy()
        self._lengths = pc.list_value_length(token_lists).to_numpy()
        self._bounds = lengths_to_offsets(self._lengths)
        bins = (
            np.repeat(np.arange(len(token_lists)) * TOKEN_GROUPS, self._lengths)
            + tokens % TOKEN_GROUPS
        )
        counts = np.bincount(bins, minlength=len(token_lists) * TOKEN_GROUPS)
        self.points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            -1, TOKEN_GROUPS
        )
        unique_tokens, self._codes = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(unique_tokens), bool)

    def overlaps(self, index: int, candidates: np.ndarray) -> np.ndarray:
        codes = self._codes[self._bounds[index] : self._bounds[index + 1]]
        lengths = self._lengths[candidates]
        self._marks[codes] = True
        is_shared = self._marks[
            self._codes[concat_ranges(self._bounds[candidates], lengths)]
        ]
        self._marks[codes] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )


def join_cell(cell: pa.Table, percent: int, count_all: bool) -> pa.Table:
    """Join probe-side sets (``visits``) to smaller build-side sets (``resides``) and aggregate the matches per doc.

    Returns one row per matched ``doc``, with ``n_links`` (its match count, weighted by each match's ``copies``) and
    ``leader`` (the smallest ``doc`` in its connected component within this cell). If ``count_all`` is false, pairs
    that are already connected are skipped, which gives the same ``leader`` but undercounts ``n_links``.
    """
    cell = cell.sort_by([("n_shingles", "ascending"), ("doc", "ascending")])
    docs, sizes, copies = (
        cell[name].to_numpy() for name in ("doc", "n_shingles", "copies")
    )
    build_rows, probe_rows = (
        np.flatnonzero(cell[name].to_numpy()) for name in ("resides", "visits")
    )
    sets = _TokenSets(cell["shared"])
    components = docs.copy()
    n_links = np.zeros(len(docs), np.int64)
    for row, candidates in CountTree(
        sets.points, sizes, build_rows, percent
    ).candidates(probe_rows):
        if not count_all:
            candidates = candidates[components[candidates] != components[row]]
        matches = candidates[
            is_similar(
                sets.overlaps(row, candidates), sizes[candidates], sizes[row], percent
            )
        ]
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
        components_to_merge = np.unique(components[np.append(matches, row)])
        if len(components_to_merge) > 1:
            components[np.isin(components, components_to_merge)] = components_to_merge[
                0
            ]
    return pa.table({"doc": docs, "leader": components, "n_links": n_links}).filter(
        n_links > 0
    )
