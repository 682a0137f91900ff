"""Set similarity self-join using a packed R-tree over count vectors.

Each set is mapped to a point by hashing its tokens into buckets and counting them per bucket. The
sum of two points' element-wise minima is an upper bound on their sets' intersection size, and a
node's upper corner gives that bound for all points in its subtree (Zhang et al., "A
Transformation-Based Framework for KNN Set Similarity Search").
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np

from crewlens.llm import arrays
from crewlens.llm.texts import TokenSets

FANOUT = 4
MIN_DIMENSIONS = 64
MAX_DIMENSIONS = 8192
# Number of coordinates compared per search step.
COORDINATES_PER_BATCH = 1 << 21


class Points(NamedTuple):
    """Flattened count vectors. Larger sets have more dimensions, always a power of two."""

    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sets: TokenSets, buckets_per_token: float) -> Self:
        target_dims = np.clip(
            sets.sizes * buckets_per_token, MIN_DIMENSIONS, MAX_DIMENSIONS
        )
        dimensions = 1 << np.ceil(np.log2(target_dims)).astype(np.int64)
        offsets = arrays.sizes_to_offsets(dimensions)
        buckets = sets.tokens.view(np.int64) & np.repeat(dimensions - 1, sets.sizes)
        counts = np.bincount(
            buckets + np.repeat(offsets[:-1], sets.sizes), minlength=offsets[-1]
        )
        return cls(counts.astype(np.uint16), offsets)

    def matrix(self, rows: np.ndarray, dimensions: int) -> np.ndarray:
        """Project the selected points to `dimensions` columns, summing buckets of wider vectors."""
        row_widths = np.diff(self.offsets)[rows]
        matrix = np.empty((len(rows), dimensions), self.counts.dtype)
        for width in np.unique(row_widths):
            mask = row_widths == width
            counts = self.counts[
                arrays.concat_ranges(self.offsets[rows[mask]], row_widths[mask])
            ]
            matrix[mask] = counts.reshape(-1, width // dimensions, dimensions).sum(
                axis=1
            )
        return matrix


class _Level(NamedTuple):
    """Bounding boxes of the nodes at one level of the tree."""

    corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    first_tile: np.ndarray
    last_tile: np.ndarray

    def parents(self) -> Self:
        starts = np.arange(0, len(self.corner), FANOUT)
        reducers = (np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
        return _Level(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )


def label_components(
    points: Points,
    tiles: np.ndarray,
    preconnected: np.ndarray,
    min_percent: int,
    verify: Callable[[int, int], bool] | None = None,
) -> np.ndarray:
    """Label each point with a representative of its connected component within its tile.

    Two points are linked if the upper bound on their Jaccard similarity is at least `min_percent`
    and `verify`, if given, accepts them. A tile's `preconnected` points are known to share a
    component. Node pairs that are already connected are pruned, so a group of near duplicates
    costs about one comparison per member.
    """
    labels, components = np.arange(len(tiles)), {}

    def union(left: int, right: int) -> None:
        smaller, larger = sorted(
            (components.pop(root, [root]) for root in labels[[left, right]]), key=len
        )
        labels[smaller] = larger[0]
        larger += smaller
        components[larger[0]] = larger

    connected_rows = np.flatnonzero(preconnected)[np.argsort(tiles[preconnected])]
    for i in np.flatnonzero(~arrays.run_start_mask(tiles[connected_rows])):
        union(connected_rows[i - 1], connected_rows[i])
    for left, right in find_candidate_pairs(
        points, tiles, preconnected, labels, min_percent
    ):
        if labels[left] != labels[right] and (verify is None or verify(left, right)):
            union(left, right)
    return labels


def find_candidate_pairs(
    points: Points,
    tiles: np.ndarray,
    sides: np.ndarray,
    labels: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield unique same-tile pairs with different labels and a similarity bound >= `min_percent`.

    One tree is built per dimensionality. It also includes higher-dimensional points whose set
    sizes are close enough to match. Points are packed by tile, join side and size.
    """
    sizes = arrays.segment_sums(points.counts, points.offsets)
    dimensions = np.diff(points.offsets)
    order = np.lexsort((sizes, sides, tiles))
    widths = dimensions.tolist()
    for width in set(widths):
        in_size_range = min_percent * sizes <= 100 * sizes[dimensions == width].max()
        rows = order[(in_size_range & (dimensions >= width))[order]]
        leaves = _Level(
            points.matrix(rows, width), *[sizes[rows]] * 2, *[tiles[rows]] * 2
        )
        for left, right in _traverse_node_pairs(leaves, rows, labels, min_percent):
            if width in (widths[left], widths[right]):
                yield left, right


def _traverse_node_pairs(
    leaves: _Level, rows: np.ndarray, labels: np.ndarray, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Traverse node pairs depth-first. The caller may merge `labels` in place while iterating."""
    levels = [leaves]
    while len(levels[-1].corner) > 1:
        levels.append(levels[-1].parents())
    child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
    batch_size = max(1, COORDINATES_PER_BATCH // leaves.corner.shape[1])
    stack = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        if pairs.shape[1] > batch_size:
            stack.append((height, pairs[:, batch_size:]))
        level, (left, right) = levels[height], pairs[:, :batch_size]
        is_valid = (left <= right) & (right < len(level.corner))
        left, right = left[is_valid], right[is_valid]

        starts = np.arange(0, len(rows), FANOUT**height)
        min_label, max_label = (
            reducer.reduceat(labels[rows], starts)
            for reducer in (np.minimum, np.maximum)
        )
        labels_differ = (min_label[left] != max_label[right]) | (
            max_label[left] != min_label[right]
        )
        in_size_range = 100 * level.largest[left] >= min_percent * level.smallest[right]
        is_candidate = (
            labels_differ
            & in_size_range
            & (level.last_tile[left] >= level.first_tile[right])
        )
        left = left[is_candidate]
        right = right[is_candidate]

        max_overlap = np.minimum(level.corner[left], level.corner[right]).sum(
            axis=1, dtype=np.uint32
        )
        max_overlap = np.minimum(
            max_overlap, np.minimum(level.largest[left], level.largest[right])
        )
        min_union = level.smallest[left] + level.smallest[right] - max_overlap
        pairs = np.stack([left, right])[:, 100 * max_overlap >= min_percent * min_union]
        if height == 0:
            for batch in np.array_split(rows[pairs], pairs.shape[1] // 256 + 1, axis=1):
                yield from zip(*batch[:, labels[batch[0]] != labels[batch[1]]].tolist())
        elif pairs.size:
            stack.append(
                (
                    height - 1,
                    (FANOUT * pairs[:, :, None] + child_offsets).reshape(2, -1),
                )
            )
