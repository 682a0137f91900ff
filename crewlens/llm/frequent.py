"""Detect frequent hashes (hot keys) that would cause skew when grouping by hash."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from crewlens.llm.texts import chunks

MIN_SAMPLE_COUNT = 4
# Together with SLOTS_PER_HASH, this caps the broadcast table at 16 MB.
MAX_FREQUENT_HASHES = 500_000
SLOTS_PER_HASH = 32


class FrequentHashFilter(NamedTuple):
    """Broadcast membership filter for frequent hashes, with a few percent false positives."""

    flags: Broadcast

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        flags = self.flags.value
        return flags[hashes.view(np.int64) & (len(flags) - 1)]

    def last(self, hashes: np.ndarray) -> np.ndarray:
        """Remap the hashes so that frequent ones sort last."""
        return (hashes >> 1) | (self.holds(hashes).astype(np.uint64) << 63)


def find_frequent_hashes(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    total_hashes: int,
    fraction: float,
) -> FrequentHashFilter:
    """Find frequent hashes by sampling the `text` column, which has about `total_hashes` hashes.

    The sample only affects partitioning. Results do not depend on which hashes it finds.
    """

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, counts = np.unique(hash_fn(chunk["text"]), return_counts=True)
            yield pa.record_batch({"hash": hashes.view(np.int64), "n": counts})

    counts = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(count_hashes, "hash long, n long")
    )
    # Only about MAX_FREQUENT_HASHES hashes can reach this count, which keeps the final sort small.
    min_count = max(MIN_SAMPLE_COUNT, fraction * total_hashes / MAX_FREQUENT_HASHES)
    frequent = (
        counts.groupBy("hash").agg(F.sum("n").alias("n")).where(col("n") >= min_count)
    )
    top_hashes = (
        frequent.orderBy(desc("n"), "hash")
        .limit(MAX_FREQUENT_HASHES)
        .toArrow()["hash"]
        .to_numpy()
    )
    flags = np.zeros(1 << (SLOTS_PER_HASH * len(top_hashes)).bit_length(), bool)
    flags[top_hashes & (len(flags) - 1)] = True
    return FrequentHashFilter(texts.sparkSession.sparkContext.broadcast(flags))
