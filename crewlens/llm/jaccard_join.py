"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

A single tree over the corpus would not fit in one task, so candidates are pruned in three steps:

1. Prefix filtering: similar sets must share one of their rarest shingles. The sets that share such
   a shingle form a *cell*. Identical sets are deduplicated.
2. Each cell's coarse count vectors are indexed in an R-tree. Sets whose similarity bound allows a
   match are merged into *candidate groups*. No text has been shuffled yet.
3. Each text is shuffled once, to its candidate group, where an R-tree of fine count vectors
   generates candidate pairs that are then verified against their shingles.

Shingles are compared as 64-bit fingerprints.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    length,
    struct,
    to_json,
    zeroifnull,
)

from crewlens.llm import arrays, rtree
from crewlens.llm.documents import select_id_and_text
from crewlens.llm.frequent import find_frequent_hashes
from crewlens.llm.texts import (
    TokenSets,
    Texts,
    chunks,
    count_shared_tokens,
    build_shingle_sets,
)
from crewlens.llm.tiles import BLOCK_BYTES, connect_groups, count_neighbours
from crewlens.operators.components import connected_components
from crewlens.operators.joins import lookup_join
from crewlens.runtime.scratch import materialize_table
from crewlens.runtime.sizes import get_shuffle_partitions

SHINGLE_WORDS = 5
MIN_PERCENT = 80

COARSE_GROUPS_PER_TOKEN = 1 / 8
FINE_GROUPS_PER_TOKEN = 1
SAMPLE_FRACTION = 0.02
SHINGLES_PER_BUCKET = 4_000_000
POSTING_CHUNK_BYTES = 2 << 20

_POSTING_DTYPE = np.dtype([("token", "<u8"), ("id", "<i8")])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. Two documents are linked if the Jaccard similarity of their shingles is at least
    `min_percent`. Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the
    smallest ID in the component) and `copy_of` (the smallest ID with an identical shingle set).
    `count_links` adds `n_links`, the exact number of documents each one is linked to. Unlike
    finding the components, this is quadratic in the size of a near-duplicate group.

    Null texts and texts without words have no links. Rows with a null ID have no links and a null
    component. Rows that share an ID count as one document with the links of all their texts. Other
    columns are ignored, and empty input returns no rows. `block_bytes` does not affect results.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    docs = select_id_and_text(docs)
    docs_with_id = docs.where(col("doc_id").isNotNull())
    profiles = materialize_table(_build_profiles(docs, shingle_words))
    by_digest = profiles.where(col("digest").isNotNull()).groupBy("digest")
    distinct_sets = by_digest.agg(F.min("doc_id"), F.min("n_shingles"), F.min("point"))
    distinct_sets = materialize_table(distinct_sets.toDF("digest", "id", "n", "point"))

    def label_by_bound(
        payloads: pa.Array, tiles: np.ndarray, joined: np.ndarray
    ) -> np.ndarray:
        data, offsets = Texts.of(payloads)
        points = rtree.Points(data.view(np.uint16), offsets // 2)
        return rtree.label_components(points, tiles, joined, min_percent)

    def label_by_jaccard(
        payloads: pa.Array, tiles: np.ndarray, joined: np.ndarray
    ) -> np.ndarray:
        points, verify = _build_fine_filter(payloads, shingle_words, min_percent)
        return rtree.label_components(points, tiles, joined, min_percent, verify)

    def find_similar_pairs(
        payloads: pa.Array, tiles: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple]:
        points, verify = _build_fine_filter(payloads, shingle_words, min_percent)
        candidate_pairs = rtree.find_candidate_pairs(
            points, tiles, sides, np.arange(len(tiles)), min_percent
        )
        return (pair for pair in candidate_pairs if verify(*pair))

    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    cells = _cells(docs_with_id, shingle_words, min_percent, n_shingles)
    points = distinct_sets.select("id", col("point").alias("payload"))
    cells = cells.join(
        points.select("id", length("payload").alias("weight")), "id"
    ).distinct()
    candidates = connect_groups(cells, points, label_by_bound, block_bytes)

    candidates = candidates.select(
        col("root").alias("group"), explode(array("node", "root")).alias("id")
    )
    candidates = candidates.distinct().join(
        distinct_sets.select("id", (8 * col("n")).alias("weight")), "id"
    )
    texts = docs_with_id.toDF("id", "payload")
    labeled = _assign_components(
        profiles,
        distinct_sets,
        connect_groups(candidates, texts, label_by_jaccard, block_bytes),
    )
    if not count_links:
        return labeled
    copy_counts = labeled.groupBy(col("copy_of").alias("id")).agg(
        count_distinct("doc_id")
    )
    copy_counts = materialize_table(copy_counts.toDF("id", "copies"))
    neighbour_counts = count_neighbours(
        candidates.join(copy_counts, "id"), texts, find_similar_pairs, block_bytes
    )
    n_links = col("copies") - 1 + zeroifnull("partners")
    link_counts = (
        copy_counts.join(neighbour_counts, "id", "left")
        .select("id", n_links)
        .toDF("copy_of", "n_links")
    )
    with_counts = lookup_join(
        labeled, materialize_table(link_counts), "copy_of", spread_by="doc_id"
    )
    return with_counts.select(*labeled.columns, zeroifnull("n_links").alias("n_links"))


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest ID in each near-duplicate group.

    See `find_near_duplicate_groups`. Ties are broken by text order. Rows with a null ID are all kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, min_percent)
    representatives = groups.where(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    rows = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", tiebreaker)
    )
    first_rows = rows.withColumn("place", row_number).where(col("place") == 1)
    deduplicated = first_rows.join(representatives, "doc_id", "left_semi").select(
        "row.*"
    )
    return deduplicated.union(docs.where(col("doc_id").isNull()))


def _build_shingle_sets(column: pa.Array, width: int, token_fn=None) -> TokenSets:
    texts = Texts.of(pc.ascii_lower(column))
    return build_shingle_sets(texts, texts.words(), width, token_fn)


def _build_fine_filter(
    texts: pa.Array, width: int, min_percent: int
) -> tuple[rtree.Points, Callable[[int, int], bool]]:
    """Return the fine count vectors of `texts` and an exact Jaccard check for any pair of them."""
    sets = _build_shingle_sets(texts, width)

    def verify(left: int, right: int) -> bool:
        left_set = sets.at(left)
        right_set = sets.at(right)
        overlap = count_shared_tokens(left_set, right_set)
        return 100 * overlap >= min_percent * (len(left_set) + len(right_set) - overlap)

    return rtree.Points.of(sets, FINE_GROUPS_PER_TOKEN), verify


def _build_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Compute each row's set size, coarse count vector and set digest (null if it cannot match)."""

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = _build_shingle_sets(chunk["text"], width)
            counts, offsets = rtree.Points.of(sets, COARSE_GROUPS_PER_TOKEN)
            digests = [
                xxhash.xxh3_128_digest(sets.at(row)) for row in range(len(chunk))
            ]
            unmatchable = (sets.sizes == 0) | chunk["doc_id"].is_null().to_numpy(
                zero_copy_only=False
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": pa.array(digests, pa.binary(), mask=unmatchable),
                    "point": Texts(counts.view(np.uint8), 2 * offsets).to_arrow(),
                }
            )

    return docs.mapInArrow(
        compute_profiles, "doc_id long, n_shingles long, digest binary, point binary"
    )


def _cells(docs: DataFrame, width: int, min_percent: int, n_shingles: int) -> DataFrame:
    """Return prefix filter cells as (`group`, `id`) rows, so any two similar sets share a group.

    This holds for any fixed shingle order. Long shingles sort first because they are rare, and
    boilerplate sorts last. A cell's ID is a hash of its members, so shingles shared by the same
    documents collapse into one cell. Frequent shingles are emitted without being grouped.
    """
    frequent = find_frequent_hashes(
        docs,
        lambda column: _build_shingle_sets(column, width).tokens,
        n_shingles,
        SAMPLE_FRACTION,
    )
    n_buckets = max(get_shuffle_partitions(docs), n_shingles // SHINGLES_PER_BUCKET)

    def rarity_sort_key(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        rank = (63 - np.minimum(lengths, 63)) | frequent.holds(hashes).astype(
            np.int64
        ) << 6
        return rank.astype(np.uint64) << 57 | hashes >> 7

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=POSTING_CHUNK_BYTES):
            sets = _build_shingle_sets(chunk["text"], width, rarity_sort_key)
            prefix_lengths = np.minimum(
                sets.sizes * (100 - min_percent) // 100 + 1, sets.sizes
            )
            tokens = sets.tokens[
                arrays.concat_ranges(sets.offsets[:-1], prefix_lengths)
            ]
            ids = np.repeat(chunk["doc_id"].to_numpy(), prefix_lengths)
            bucket_ids = (
                arrays.mix64(np.where(tokens >> 63, ids.view(np.uint64), tokens))
                % n_buckets
            )
            order = np.argsort(bucket_ids)
            offsets = arrays.run_offsets(bucket_ids[order])
            postings = np.empty(len(order), _POSTING_DTYPE)
            postings["token"], postings["id"] = tokens[order], ids[order]
            packed = Texts(
                postings.view(np.uint8), offsets * postings.itemsize
            ).to_arrow()
            distinct_buckets = bucket_ids[order[offsets[:-1]]].view(np.int64)
            yield pa.record_batch({"bucket": distinct_buckets, "postings": packed})

    def group_postings(bucket: pa.Table) -> pa.Table:
        postings = Texts.of(bucket["postings"].combine_chunks()).data.view(
            _POSTING_DTYPE
        )
        order = np.argsort(postings["token"])
        tokens = postings["token"][order]
        ids = postings["id"][order]
        offsets = arrays.run_offsets(tokens)
        sizes = np.diff(offsets)
        is_frequent = tokens >> 63 == 1
        cell_ids = arrays.segment_sums(
            arrays.mix64(~ids.view(np.uint64)), offsets, np.uint64
        )
        groups = np.where(is_frequent, tokens, np.repeat(cell_ids, sizes))
        is_shared = is_frequent | np.repeat(sizes > 1, sizes)
        return pa.table(
            {"group": groups[is_shared].view(np.int64), "id": ids[is_shared]}
        )

    posting_blocks = docs.mapInArrow(emit_postings, "bucket long, postings binary")
    return posting_blocks.groupBy("bucket").applyInArrow(
        group_postings, "group long, id long"
    )


def _assign_components(
    profiles: DataFrame, distinct_sets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Assign each row the component of its shingle set's representative."""
    copy_of = distinct_sets.select("digest", col("id").alias("copy_of"))
    df = lookup_join(profiles.drop("point"), copy_of, "digest", spread_by="doc_id")
    df = materialize_table(
        df.withColumn("copy_of", coalesce("copy_of", "doc_id")).drop("digest")
    )
    # If an ID has several different texts, merge their components.
    copy_edges = df.select("doc_id", "copy_of").dropna().distinct()
    shared_ids = materialize_table(
        copy_edges.groupBy("doc_id").count().where(col("count") > 1)
    )
    if not shared_ids.isEmpty():
        roots = connected_components(
            roots.union(copy_edges.join(shared_ids, "doc_id", "left_semi"))
        )
    df = lookup_join(df, roots.toDF("copy_of", "root"), "copy_of", spread_by="doc_id")
    component = coalesce("root", "copy_of").alias("component_id")
    return df.select("doc_id", "n_shingles", component, "copy_of")
