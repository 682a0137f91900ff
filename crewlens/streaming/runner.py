"""Run streaming queries, publishing each micro-batch to an output folder exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crewlens.errors import require
from crewlens.runtime import files
from crewlens.runtime.frames import create_literal_df
from crewlens.runtime.scratch import tracked_scratch
from crewlens.sinks.releases import OutputFolder, Release
from crewlens.sources.tables import stream_files, get_table_locations

FILES_PER_BATCH = 1000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_source_stream(
    data_dir: str, name: str, output: OutputFolder, files_per_batch: int
) -> DataFrame:
    """Read a source table as the input stream for an output folder.

    The output folder is pinned to the source paths from its first run. A reload contains the old
    rows under new file names, so switching to it would double-count them.
    """
    spark = output.spark
    marker_path = files.child(output.root, "_source")
    locations = get_table_locations(spark, data_dir, [name])[name]
    source_uris = "\n".join(
        files.to_absolute_uri(spark, location) for location in locations
    )
    if (pinned_uris := files.read_text(spark, marker_path)) is None:
        files.create_file(spark, marker_path, source_uris)
    require(
        not pinned_uris or pinned_uris == source_uris,
        f"{name} was reloaded; use a new output folder",
    )
    return stream_files(spark, name, locations, files_per_batch)


def process_available_batches(
    stream: DataFrame,
    output: OutputFolder,
    apply_batch: Callable[[DataFrame, Release], None],
) -> None:
    """Process all available input, publishing each batch's output as one release.

    The checkpoint is stored in the output folder. On restart, Spark replays the last batch; if that
    batch was already published, it is not applied again. If no input has arrived yet, an empty
    batch is published so that the output tables always exist.
    """

    def publish_batch(batch: DataFrame, release_key: str) -> None:
        with tracked_scratch(output.spark) as free_scratch, output.publish(
            release_key
        ) as release:
            apply_batch(batch, release)
            free_scratch()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        release_key = f"batch-{batch_id}"
        if output.find(release_key):
            # A replayed batch must still be evaluated, or its state would not be committed.
            batch.write.format("noop").mode("append").save()
            return
        publish_batch(batch, release_key)

    with _default_to_rocksdb(stream.sparkSession):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", files.child(output.root, "_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    if not output.releases:
        publish_batch(create_literal_df(output.spark, [], stream.schema), "start")


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB, which lets state exceed the heap, unless a state store is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
