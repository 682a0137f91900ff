"""Write-audit-publish: replace all of a job's output tables atomically.

A job writes plain Parquet and CSV to new directories, validates the output, and commits by creating
an empty marker file. Readers only see committed releases, so an interrupted or failed job leaves
the previous release in place. Nothing is ever overwritten or deleted::

    <output_dir>/<table>/v000002-9f3c1a7e/part-...
    <output_dir>/_published/v000002-9f3c1a7e-<key>

Each table has a stable parent directory for access control. An output directory belongs to one job
and supports a single writer at a time.

Append-only tables are compacted in tiers: every 8th release also stores a compacted copy of the
last 8, every 64th of the last 64, and so on. Reads open a few dozen directories even after years.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewlens.errors import NothingPublished
from crewlens.runtime import files
from crewlens.runtime.scratch import checkpoint_table, create_scratch_dir
from crewlens.runtime.session import run_concurrently

log = logging.getLogger(__name__)

MARKER_FOLDER = "_published"
SCHEMA_FILE = "_schema.json"
LINKS_FILE = "_links.json"
# The compaction factor is part of the storage layout: do not change it for existing output.
MERGED_RELEASES = 8

# Standard CSV that preserves text; by default Spark trims values and escapes with '\'.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class OutputFolder:
    """A directory of one job's published releases. `root` defaults to shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else create_scratch_dir(spark)
        self.schemas: dict[str, StructType] = {}
        markers = files.list_names(spark, files.child(self.root, MARKER_FOLDER))
        releases = (
            Release.from_marker(self, name) for name in markers if name.startswith("v")
        )
        self.releases = sorted(releases, key=lambda release: release.number)

    def subfolder(self, *names: str) -> OutputFolder:
        """Return a nested output directory with its own releases."""
        return OutputFolder(self.spark, files.child(self.root, *names))

    @contextmanager
    def publish(self, key: str = "") -> Iterator[Release]:
        """Yield a new release and commit it if the block exits without an error.

        `key` is an idempotency key for the run or batch, which a rerun can look up with `find`.
        """
        number = self.releases[-1].number + 1 if self.releases else 1
        release = Release(self, number, uuid4().hex[:8], key)
        yield release
        files.create_file(
            self.spark, files.child(self.root, MARKER_FOLDER, release.marker)
        )
        self.releases.append(release)
        log.info("published %s in %s", release.version, self.root)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a single-table release and return the written table."""
        with self.publish() as release:
            return release.write(name, df)

    def append_once(self, name: str, df: DataFrame, key: str) -> None:
        """Append rows unless `key` is already published. Use `read_all` to read the full table."""
        if not self.find(key):
            with self.publish(key) as release:
                release.append(name, df)

    def find(self, key: str) -> Release | None:
        """Return the latest release published under `key`, or None."""
        return next(
            (release for release in reversed(self.releases) if release.key == key), None
        )

    def latest(self) -> Release:
        """Return the latest published release."""
        if not self.releases:
            raise NothingPublished(f"nothing has been published in {self.root}")
        return self.releases[-1]

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(name)

    def read_all(self, name: str) -> DataFrame:
        """Read an append-only table across all releases."""
        reader = self.spark.read.schema(self.read(name).schema)
        return reader.parquet(*_appended_locations(self.releases, name))


@dataclass(frozen=True)
class Release:
    """The tables written by one job run. `attempt` prevents path collisions between retries."""

    folder: OutputFolder
    number: int
    attempt: str
    key: str

    @classmethod
    def from_marker(cls, folder: OutputFolder, marker: str) -> Release:
        """Parse a release from its marker file name."""
        number, attempt, key = marker.removeprefix("v").split("-", 2)
        return cls(folder, int(number), attempt, unquote(key))

    @property
    def version(self) -> str:
        """The name of this release's subdirectory under each table."""
        return f"v{self.number:06d}-{self.attempt}"

    @property
    def marker(self) -> str:
        """The file name of this release's commit marker."""
        return f"{self.version}-{quote(self.key, safe='')}"

    @property
    def span(self) -> int:
        """The number of releases that `append` compacts, up to and including this one."""
        span = 1
        while self.number % (span * MERGED_RELEASES) == 0:
            span *= MERGED_RELEASES
        return span

    def location(self, name: str) -> str:
        """Return a table's data directory for this release."""
        return files.child(self.folder.root, name, self.version)

    def merged_location(self, name: str) -> str:
        """Return the directory for a table's compacted rows from the last `span` releases."""
        return f"{self.location(name)}-merged"

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table as Parquet and read it back."""
        df.write.parquet(self.location(name), partitionBy=partition_by)
        if partition_by:
            # An empty partitioned write leaves no data files to infer the schema from.
            schema_file = files.child(self.location(name), SCHEMA_FILE)
            files.create_file(self.folder.spark, schema_file, df.schema.json())
        self.folder.schemas[name] = df.schema
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows and read them back, compacting if due. Use `read_all` for the full table."""
        written_df = self.write(name, df)
        if self.span > 1:
            recent_releases = [
                r for r in self.folder.releases if r.number > self.number - self.span
            ]
            reader = self.folder.spark.read.schema(df.schema)
            compacted_df = reader.parquet(
                self.location(name), *_appended_locations(recent_releases, name)
            )
            compacted_df.hint("rebalance").write.parquet(self.merged_location(name))
        return written_df

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and read them back."""
        writes = [
            partial(self.write, name, df, partition_by) for name, df in tables.items()
        ]
        return dict(
            zip(tables, run_concurrently(self.folder.spark, writes), strict=True)
        )

    def write_with_csv(self, name: str, report: DataFrame) -> DataFrame:
        """Write a report as Parquet, with a CSV copy in `<name>_csv`.

        Both the CSV copy and the returned DataFrame preserve row order.
        """
        checkpointed_df = checkpoint_table(report)
        checkpointed_df.write.options(**CSV_OPTIONS).csv(self.location(f"{name}_csv"))
        self.write(name, checkpointed_df)
        return checkpointed_df

    def link(self, name: str, locations: Iterable[str]) -> None:
        """Link external Parquet data to a table. Write the table's own rows, if any, first."""
        spark = self.folder.spark
        links_json = json.dumps(
            [files.to_absolute_uri(spark, location) for location in locations]
        )
        files.create_file(
            spark, files.child(self.location(name), LINKS_FILE), links_json
        )

    def locations(self, name: str) -> list[str]:
        """Return the table's data directory and all linked locations."""
        links_json = files.read_text(
            self.folder.spark, files.child(self.location(name), LINKS_FILE)
        )
        return [self.location(name), *json.loads(links_json or "[]")]

    def read_csv(self, name: str) -> DataFrame:
        """Read a table's CSV copy using the table's schema."""
        reader = self.folder.spark.read.schema(self.read(name).schema).options(
            **CSV_OPTIONS
        )
        # With the default nullValue, Spark would also read quoted empty strings as null.
        return reader.csv(self.location(f"{name}_csv"), nullValue="\0")

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from this release."""
        if name not in self.folder.schemas:
            self.folder.schemas[name] = self._stored_schema(name)
        reader = self.folder.spark.read.schema(self.folder.schemas[name])
        return reader.parquet(*self.locations(name))

    def _stored_schema(self, name: str) -> StructType:
        spark = self.folder.spark
        location = self.location(name)
        if schema_json := files.read_text(spark, files.child(location, SCHEMA_FILE)):
            return StructType.fromJson(json.loads(schema_json))
        return spark.read.parquet(*self.locations(name)).schema


def _appended_locations(releases: list[Release], name: str) -> Iterator[str]:
    """Yield the fewest directories that cover each row appended by `releases` exactly once."""
    compacted_range = range(0)
    for release in reversed(releases):
        if release.number in compacted_range:
            continue
        if release.span > 1 and files.exists(
            release.folder.spark, release.merged_location(name)
        ):
            compacted_range = range(release.number - release.span + 1, release.number)
            yield release.merged_location(name)
        else:
            yield release.location(name)
