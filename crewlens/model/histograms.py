"""Per-partition histogram aggregation over blocks of binned rows for gradient boosting."""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Residuals are summed as integer multiples of this unit, so sums are independent of partitioning.
# A residual is at most 4, which leaves room for 8 billion rows per label in 64 bits.
RESIDUAL_UNIT = 2.0**-28
BATCHES_PER_BLOCK = 12
# Features are aggregated in joint histograms, capped at a size that fits in the CPU cache.
MAX_JOINT_BINS = 4096
BINNED_ROWS_SCHEMA = "label long, watched boolean, bins binary"

# Rows sharing a label: (label, whether they are validation rows, bins by feature, margins).
Block = tuple[int, bool, np.ndarray, np.ndarray]
# Per level, each split node's (feature, last left bin). Node n has children 2n and 2n + 1.
Levels = Sequence[Mapping[int, tuple[int, int]]]
# A fitted tree and its margin increments, indexed by leaf node.
BoostingStep = tuple[Levels, np.ndarray]


def binned(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and pack rows of `label`, `watched` and `features` into `BINNED_ROWS_SCHEMA` batches."""

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        values = batch["features"].flatten().to_numpy().reshape(-1, len(thresholds)).T
        return (
            np.asarray(batch["label"]),
            np.asarray(batch["watched"]),
            assign_bins(thresholds, values),
        )

    for chunks in batched(map(bin_batch, batches), BATCHES_PER_BLOCK):
        labels, val_mask, bins = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
        )
        for label, is_val in product((0, 1), (False, True)):
            if packed := bins.compress(
                (labels == label) & (val_mask == is_val), 1
            ).tobytes():
                yield pa.record_batch(
                    {"label": [label], "watched": [is_val], "bins": [packed]}
                )


def assign_bins(thresholds: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Return the bin index of each value, with shape (features, rows)."""
    return np.array(
        list(map(np.searchsorted, thresholds, values)), _get_bin_dtype(thresholds)
    )


def first_block(
    thresholds: Sequence[np.ndarray], row: tuple[int, bool, bytes]
) -> Block:
    """Unpack a `BINNED_ROWS_SCHEMA` row into a block with zero margins."""
    label, is_val, packed = row
    bins = np.frombuffer(packed, _get_bin_dtype(thresholds)).reshape(
        len(thresholds), -1
    )
    return label, is_val, bins, np.zeros(bins.shape[1])


def advanced(steps: Sequence[BoostingStep], block: Block) -> Block:
    """Return the block with the predictions of `steps` added to its margins."""
    label, is_val, bins, margins = block
    return label, is_val, bins, update_margins(steps, bins, margins)


def update_margins(
    steps: Sequence[BoostingStep], bins: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return the margins with the predictions of `steps` added."""
    for levels, leaf_values in steps:
        margins = margins + _take(leaf_values, _route_to_nodes(levels, bins))
    return margins


def quantize_residuals(label: int | np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return each row's absolute residual in integer multiples of `RESIDUAL_UNIT`."""
    return np.rint(4 / RESIDUAL_UNIT / (1 + np.exp((4.0 * label - 2.0) * margins)))


def totals(
    sizes: Sequence[int],
    steps: Sequence[BoostingStep],
    levels: Levels,
    nodes: Sequence[int],
    with_loss: bool,
    blocks: Iterable[Block],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Aggregate histograms for `nodes` below `levels`, after applying `steps` to the margins.

    Histograms hold row counts and quantized residual sums, indexed by node, statistic, label and
    bin (concatenated across features). `with_loss` also sums the validation loss per label, in the
    same units as the residuals.
    """
    groups = _group_features(sizes)
    loss = np.zeros(2, np.int64)
    shapes = [(len(nodes), *(sizes[feature] for feature in group)) for group in groups]
    joint_hists = [np.zeros((2, 2, math.prod(shape)), np.int64) for shape in shapes]
    node_to_slot = np.full(2 << len(levels), -1, np.int8)
    node_to_slot[list(nodes)] = range(len(nodes))

    for label, is_val, bins, margins in blocks:
        if is_val:
            if with_loss:
                signed_logits = (4.0 * label - 2.0) * update_margins(
                    steps, bins, margins
                )
                losses = 2 * np.logaddexp(0, -signed_logits)
                loss[label] += np.rint(losses / RESIDUAL_UNIT).astype(np.int64).sum()
            continue
        slots = _take(node_to_slot, _route_to_nodes(levels, bins))
        if slots.min() < 0:
            rows = np.flatnonzero(slots >= 0)
            slots = _take(slots, rows)
            bins = _take(bins, rows)
            margins = _take(margins, rows)
        residuals = quantize_residuals(label, update_margins(steps, bins, margins))
        for group, (counts, sums) in zip(groups, joint_hists, strict=True):
            num_cells = counts.shape[1]
            cells = slots.astype(np.min_scalar_type(num_cells))
            for feature in group:
                cells *= sizes[feature]
                cells += bins[feature]
            cells = cells.astype(np.intp)
            counts[label] += np.bincount(cells, minlength=num_cells)
            sums[label] += np.bincount(cells, residuals, num_cells).astype(np.int64)

    by_feature = {}
    for group, shape, hist in zip(groups, shapes, joint_hists, strict=True):
        hist = hist.reshape(2, 2, *shape)
        for feature in group:
            by_feature[feature] = hist.reshape(*hist.shape[:4], -1).sum(axis=4)
            hist = hist.sum(axis=3)
    histograms = np.concatenate(
        [by_feature[feature] for feature in sorted(by_feature)], axis=-1
    )
    yield np.moveaxis(histograms, 2, 0), loss


def _get_bin_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def _group_features(sizes: Sequence[int]) -> list[list[int]]:
    """Greedily pack features into groups of at most `MAX_JOINT_BINS` bin combinations."""
    groups: list[list[int]] = []
    for feature in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        for group in groups:
            if math.prod(sizes[index] for index in (*group, feature)) <= MAX_JOINT_BINS:
                group.insert(0, feature)
                break
        else:
            groups.append([feature])
    return groups


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the last axis. Indices are always in range; clipping is faster than bounds checking."""
    return values.take(indices, axis=-1, mode="clip")


def _route_to_nodes(levels: Levels, bins: np.ndarray) -> np.ndarray:
    """Return the node each row reaches. Unsplit nodes route their rows to the left child."""
    nodes = np.ones(bins.shape[1], np.uint8)
    for level in levels:
        children = nodes + nodes
        for node, (feature, split_bin) in level.items():
            children += ((nodes == node) & (bins[feature] > split_bin)).view(np.uint8)
        nodes = children
    return nodes
