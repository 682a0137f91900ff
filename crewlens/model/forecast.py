"""Guessing the next tree's histograms, so that one job can count several of its levels.

A guess only decides what is counted. Every split that is kept comes from a count of all rows.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from crewlens.model import histograms
from crewlens.model.histograms import BoostingStep

# About 20 MB of histograms for 19 features of 64 bins.
MAX_CACHED_PATHS = 512

# The turns from the root to a node: a feature, its last left bin, and whether the rows go right.
Path = tuple[tuple[int, int, bool], ...]


class HistogramEstimator:
    """The histograms of a fixed sample, each corrected by how far off it was when last counted.

    One tree moves the residuals only a little, so the sample's error stays nearly the same.
    """

    def __init__(
        self,
        labels: np.ndarray,
        bins: np.ndarray,
        sizes: Sequence[int],
        counts: np.ndarray,
    ) -> None:
        self._labels = labels
        self._bins = bins
        self._margins = np.zeros(len(labels))
        self._shape = (2, len(sizes), max(sizes))
        places = labels[:, None], np.arange(len(sizes)), bins.T
        self._cells = np.ascontiguousarray(np.ravel_multi_index(places, self._shape))
        self._scale = (counts / np.bincount(labels, minlength=2).clip(1))[:, None, None]
        self._units = histograms.quantize_residuals(labels, self._margins)
        self._samples: dict[Path, np.ndarray] = {}
        self._errors: dict[frozenset, np.ndarray] = {}

    def histogram(self, path: Path) -> np.ndarray:
        """What a count of all rows on a path is likely to give."""
        return self._sampled(path) + self._errors.get(frozenset(path), 0)

    def advance(self, counted: Mapping[Path, np.ndarray], step: BoostingStep) -> None:
        """Learn from the histograms that were counted for a tree, and move on past that tree."""
        for path, histogram in counted.items():
            self._errors.pop(frozenset(path), None)
            self._errors[frozenset(path)] = histogram - self._sampled(path)
        while len(self._errors) > MAX_CACHED_PATHS:
            del self._errors[next(iter(self._errors))]
        self._margins = histograms.update_margins([step], self._bins, self._margins)
        self._units = histograms.quantize_residuals(self._labels, self._margins)
        self._samples.clear()

    def _sampled(self, path: Path) -> np.ndarray:
        if path not in self._samples:
            on_path = np.ones(len(self._labels), bool)
            for feature, last_left, goes_right in path:
                on_path &= (self._bins[feature] > last_left) == goes_right
            cells = self._cells[on_path].ravel()
            width = np.prod(self._shape)
            units = self._units[on_path].repeat(len(self._bins))
            measures = np.bincount(cells, minlength=width), np.bincount(
                cells, units, width
            )
            self._samples[path] = self._scale * np.reshape(measures, (2, *self._shape))
        return self._samples[path]
