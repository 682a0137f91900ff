"""Cluster exact and near duplicates into families so corpus statistics count each family once.

Texts in the same language are linked if their MinHash signatures match in an entire LSH band. A
family is a connected component of those links. Clustering shuffles only hashes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    when,
    xxhash64,
)

from crewlens.llm import arrays
from crewlens.llm.texts import (
    TokenSets,
    Texts,
    chunks,
    to_list_array,
    build_shingle_sets,
)
from crewlens.operators.components import connected_components
from crewlens.operators.joins import lookup_join
from crewlens.runtime.scratch import materialize_table, tracked_scratch
from crewlens.runtime.sizes import estimate_size_bytes

SHINGLE_WORDS = 5
# Two texts match in at least one band with probability 99.8% at Jaccard 0.8, and 1.4% at 0.3.
NUM_BANDS = 20
ROWS_PER_BAND = 6
# Approximate size of the duplicates' in-memory hash table relative to their Parquet size.
MEMORY_FACTOR = 4


def assign_duplicate_families(
    docs: DataFrame,
    is_eligible: Callable[[Texts], np.ndarray],
    max_broadcast_bytes: int,
) -> DataFrame:
    """Add `family` and `weight` to every row of `docs` (`text`, `lang`, `fingerprint`).

    Each family's representative is chosen from the texts that pass `is_eligible`. Its rows share a
    total weight of 1 and all other rows get 0, so weighted counts over eligible texts are integers.
    Duplicates are broadcast if they fit in `max_broadcast_bytes`; otherwise a shuffle join is used.
    """
    lang_hash = xxhash64(col("lang").cast("string"))
    docs = docs.withColumn(
        "text_id", xxhash64("text").bitwiseXOR(shiftleft(lang_hash, 1))
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            lowercased = Texts.of(pc.ascii_lower(chunk["text"]))
            sets = build_shingle_sets(lowercased, lowercased.words(), SHINGLE_WORDS)
            yield pa.record_batch(
                {
                    "text_id": chunk["text_id"],
                    "eligible": is_eligible(Texts.of(chunk["text"])),
                    "keys": _compute_band_keys(sets, chunk["language"].to_numpy()),
                }
            )

    texts = docs.select("text_id", "text", lang_hash.alias("language"))
    with tracked_scratch(docs.sparkSession) as free_scratch:
        signatures = texts.mapInArrow(
            compute_signatures, "text_id long, eligible boolean, keys array<long>"
        )
        duplicates = materialize_table(
            _cluster_duplicates(materialize_table(signatures))
        )
        free_scratch(keep=1)
    singleton_defaults = {
        "family": coalesce("family", "text_id"),
        "weight": coalesce("weight", lit(1.0)),
    }
    if MEMORY_FACTOR * estimate_size_bytes(duplicates) <= max_broadcast_bytes:
        joined = docs.join(broadcast(duplicates), "text_id", "left")
    else:
        joined = lookup_join(docs, duplicates, "text_id", spread_by="fingerprint")
    return joined.withColumns(singleton_defaults).drop("text_id")


def _compute_band_keys(sets: TokenSets, lang_hashes: np.ndarray) -> pa.ListArray:
    """Hash each band of each set's signature together with its language. Empty sets get no keys."""
    non_empty = sets.sizes > 0
    starts = sets.offsets[:-1][non_empty]
    tokens = sets.tokens.astype(np.uint32)
    multipliers = arrays.mix64(
        np.arange(1, NUM_BANDS * ROWS_PER_BAND + 1, dtype=np.uint64)
    ).astype(np.uint32)
    keys = np.tile(lang_hashes[non_empty].view(np.uint64), (NUM_BANDS, 1))
    for i, multiplier in enumerate(multipliers | 1):
        min_hashes = np.minimum.reduceat(tokens * multiplier, starts)
        keys[i % NUM_BANDS] = arrays.mix64(keys[i % NUM_BANDS] + min_hashes)
    return to_list_array(
        keys.T.ravel().view(np.int64), arrays.sizes_to_offsets(NUM_BANDS * non_empty)
    )


def _cluster_duplicates(signatures: DataFrame) -> DataFrame:
    """Return the `family` and per-row `weight` of each `text_id` whose family has multiple rows."""
    postings = signatures.select("text_id", explode("keys").alias("key"))
    id_ranges = postings.groupBy("key").agg(
        F.min("text_id").alias("hub"), F.max("text_id").alias("last")
    )
    hubs = materialize_table(id_ranges.where(col("hub") != col("last")).drop("last"))
    edges = lookup_join(postings, hubs, "key", "inner", spread_by="text_id").select(
        "text_id", "hub"
    )
    roots = connected_components(edges).toDF("text_id", "root")

    texts = (
        signatures.groupBy("text_id", "eligible").count().join(roots, "text_id", "left")
    )
    texts = materialize_table(texts.withColumn("family", coalesce("root", "text_id")))
    representative = F.min(when(col("eligible"), col("text_id"))).alias("chosen")
    families = texts.groupBy("family").agg(representative, F.sum("count").alias("rows"))
    families = materialize_table(families.where(col("rows") > 1).drop("rows"))
    weight = when(col("text_id") == col("chosen"), 1 / col("count")).otherwise(0.0)
    members = lookup_join(texts, families, "family", "inner", spread_by="text_id")
    return members.select("text_id", "family", weight.alias("weight"))
