"""Merge-on-read upserts whose cost scales with the size of the changes rather than the table."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from crewlens.operators.latest import get_latest_per_key
from crewlens.runtime import files
from crewlens.runtime.frames import create_literal_df
from crewlens.runtime.scratch import materialize_table
from crewlens.sinks.releases import OutputFolder, Release

# The number of hash buckets is part of the storage layout: do not change it for an existing table.
NUM_BUCKETS = 16
MAX_LAYERS = 8

_MANIFEST_FILE = "_layers.json"


def hash_bucket(name: str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Hash a column to a bucket number to distribute its values evenly across partitions."""
    return pmod(xxhash64(name), lit(num_buckets))


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by every release in `folder`.

    `partition` must be a non-null integer derived from the key, and defaults to a hash bucket.
    Each release writes a delta layer for the changed partitions only, plus a manifest of active
    layers. Partitions that reach MAX_LAYERS are compacted to one layer to bound read amplification.
    """

    def __init__(
        self, folder: OutputFolder, name: str, key: str, partition: Column | None = None
    ) -> None:
        self.folder = folder
        self.name = name
        self.key = key
        self.partition = hash_bucket(key) if partition is None else partition

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions of the rows in `near`."""
        return self._current(self._layers() if near is None else self._partitions(near))

    def rows_for(self, changes: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `changes`, which should be materialized.

        The scan is pruned to the matching partitions and to row groups within the key range.
        """
        min_key, max_key = changes.agg(F.min(self.key), F.max(self.key)).first()
        in_range_df = self.read(near=changes).where(
            col(self.key).between(min_key, max_key)
        )
        return in_range_df.join(changes, self.key, "left_semi")

    def upsert(self, release: Release, changes: DataFrame) -> None:
        """Upsert rows as part of a pending release. `changes` must have at most one row per key."""
        layers = self._layers() if self.folder.releases else {}
        if parts_to_compact := [
            part for part, versions in layers.items() if len(versions) >= MAX_LAYERS
        ]:
            changes = self._overlay(
                self._current(parts_to_compact), materialize_table(changes)
            )
        versioned_df = changes.withColumn("_release", lit(release.number))
        partitioned_df = versioned_df.withColumn("part", self.partition).hint(
            "rebalance", "part"
        )
        location = release.location(self.name)
        partitioned_df.sortWithinPartitions("part", self.key).write.parquet(
            location, partitionBy="part"
        )
        for part in files.list_names(self.folder.spark, location):
            if part.startswith("part="):
                previous_versions = (
                    [] if part in parts_to_compact else layers.get(part, [])
                )
                layers[part] = [*previous_versions, release.version]
        manifest = json.dumps(
            {"schema": versioned_df.schema.jsonValue(), "layers": layers}
        )
        files.create_file(
            self.folder.spark, files.child(location, _MANIFEST_FILE), manifest
        )

    def _manifest(self) -> dict:
        location = files.child(self.folder.latest().location(self.name), _MANIFEST_FILE)
        return json.loads(files.read_text(self.folder.spark, location))

    def _layers(self) -> dict[str, list[str]]:
        """Return the active versions of each partition directory, oldest first."""
        return self._manifest()["layers"]

    def _partitions(self, df: DataFrame) -> list[str]:
        return [
            f"part={part}" for (part,) in df.select(self.partition).distinct().collect()
        ]

    def _current(self, parts: Iterable[str]) -> DataFrame:
        spark = self.folder.spark
        manifest = self._manifest()
        base_paths = []
        delta_paths = []
        for part in parts:
            for layer_index, version in enumerate(manifest["layers"].get(part, [])):
                location = files.child(self.folder.root, self.name, version, part)
                (delta_paths if layer_index else base_paths).append(location)
        schema = StructType.fromJson(manifest["schema"])
        reader = spark.read.schema(schema)
        df = (
            reader.parquet(*base_paths)
            if base_paths
            else create_literal_df(spark, [], schema)
        )
        if delta_paths:
            changes = get_latest_per_key(
                reader.parquet(*delta_paths), [self.key], ["_release"]
            )
            df = self._overlay(df, changes).select(*schema.names)
        return df.drop("_release")

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        return changes.unionByName(
            base_df.join(changes.select(self.key), self.key, "left_anti")
        )
