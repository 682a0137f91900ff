"""Tests for publishing, upserts, the outbox and scratch space across reruns and failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from crewlens.errors import NothingPublished
from crewlens.jobs import results_sql
from crewlens.jobs.merge import merge_updates
from crewlens.runtime import files, scratch
from crewlens.runtime.frames import create_literal_df
from crewlens.schemas import LONG, STRING, build_schema
from crewlens.sinks import outbox, releases, upserts
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import read_tables
from tests.support import Stopped, assert_matches_sql, assert_rows, collect_rows, stop


def pairs(spark, *rows):
    return create_literal_df(spark, rows, build_schema(key=LONG, payload=STRING))


def test_uncommitted_release_is_not_visible(spark, output_dir):
    with pytest.raises(NothingPublished):
        OutputFolder(spark, output_dir).read("table")
    OutputFolder(spark, output_dir).replace("table", pairs(spark, (1, "old")))
    with pytest.raises(Stopped), OutputFolder(spark, output_dir).publish() as release:
        release.write("table", pairs(spark, (1, "unchecked")))
        stop()
    assert_rows(OutputFolder(spark, output_dir).read("table"), [(1, "old")])

    OutputFolder(spark, output_dir).replace("table", pairs(spark, (1, "new")))
    assert_rows(OutputFolder(spark, output_dir).read("table"), [(1, "new")])


def test_append_once_is_idempotent_per_key(spark, output_dir):
    for i, key in enumerate(
        ["2026-01-05", "retry: a/b %", "2026-01-05", "retry: a/b %"]
    ):
        OutputFolder(spark, output_dir).append_once("log", pairs(spark, (i, key)), key)
    log_df = OutputFolder(spark, output_dir).read_all("log")
    assert_rows(log_df, [(0, "2026-01-05"), (1, "retry: a/b %")])


def test_compaction_limits_directories_scanned(spark, output_dir, monkeypatch):
    monkeypatch.setattr(releases, "MERGED_RELEASES", 3)
    dir_counts = []
    for i in range(1, 14):
        OutputFolder(spark, output_dir).append_once(
            "log", pairs(spark, (i, "")), str(i)
        )
        log_df = OutputFolder(spark, output_dir).read_all("log")
        assert_rows(log_df, [(key, "") for key in range(1, i + 1)])
        dir_counts.append(len({Path(path).parent for path in log_df.inputFiles()}))
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]


def test_aborted_and_uncompacted_releases_keep_rows_exactly_once(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(releases, "MERGED_RELEASES", 2)
    output = OutputFolder(spark, output_dir)
    rows = [(key, "kept") for key in range(4)]
    for row in rows[:3]:
        output.replace("log", pairs(spark, row))
    with pytest.raises(Stopped), output.publish() as release:
        release.append("log", pairs(spark, (3, "unchecked")))
        stop()
    assert_rows(output.read_all("log"), rows[:3])
    output.append_once("log", pairs(spark, rows[3]), "last")
    assert_rows(OutputFolder(spark, output_dir).read_all("log"), rows)


def test_csv_round_trip_preserves_edge_case_strings(spark, output_dir):
    rows = list(
        enumerate([" padded ", 'a "b", c', "two\nlines", "back\\", "", None, "𠮷"])
    )
    with OutputFolder(spark, output_dir).publish() as release:
        assert_rows(release.write_with_csv("report", pairs(spark, *rows)), rows)
    assert_rows(release.read_csv("report"), rows)


def test_layer_compaction_preserves_upserts(spark, output_dir, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_LAYERS", 2)
    expected = {}
    for step in range(7):
        updates = {step % 2: f"step {step}", 10 + step: None}
        keyed_table = upserts.KeyedTable(
            OutputFolder(spark, output_dir), "table", "key"
        )
        with keyed_table.folder.publish() as release:
            keyed_table.upsert(release, pairs(spark, *updates.items()))
        expected |= updates
        assert_rows(keyed_table.read(), expected.items())


def test_files_scanned_per_upsert_stay_bounded_across_releases(spark, output_dir):
    keyed_table = upserts.KeyedTable(
        OutputFolder(spark, output_dir), "table", "key", col("key") % 2
    )
    file_counts = []
    for step in range(20):
        updates_df = pairs(spark, (2 * step, "even"), *[(1, "odd")] * (step == 0))
        with keyed_table.folder.publish() as release:
            keyed_table.upsert(release, updates_df)
        file_counts.append(len(keyed_table.read(near=updates_df).inputFiles()))
    assert max(file_counts) == upserts.MAX_LAYERS and keyed_table.read().count() == 21
    assert len(list(Path(output_dir).glob("table/*/part=1"))) == 1


def test_incremental_merge_with_late_replayed_and_failed_batches_matches_full_merge(
    spark, odd_data, output_dir, monkeypatch
):
    employees_df, updates_df = read_tables(spark, odd_data, "hris", "hris_updates")

    def merge_batch(predicate):
        return merge_updates(
            employees_df, updates_df.where(predicate), OutputFolder(spark, output_dir)
        )

    rows_before_failure = collect_rows(merge_batch("update_id >= 50"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "create_file", stop)
        merge_batch("update_id < 50")
    assert_rows(merge_batch("false"), rows_before_failure)
    merge_batch("update_id < 60")
    assert_matches_sql(
        merge_batch("update_id < 20"), odd_data, results_sql.MERGED_EMPLOYEES
    )


def test_failed_alert_does_not_block_others_and_is_retried(spark, output_dir, caplog):
    alerts_df = pairs(spark, (1, "fine"), (2, "refused"))

    def failing_notify(alert_id, payload):
        if payload == "refused":
            raise ConnectionError("no answer")

    def post(notify=None):
        return outbox.post_alerts(OutputFolder(spark, output_dir), alerts_df, notify)

    assert_rows(post(failing_notify), [(1, "fine")])
    (failure,) = outbox.read_failed_alerts(OutputFolder(spark, output_dir)).collect()
    assert (
        failure.key == 2
        and "no answer" in failure.error
        and "1 alerts failed" in caplog.text
    )
    post()
    assert_rows(post(failing_notify), [(1, "fine"), (2, "refused")])
    assert outbox.read_posted_alerts(OutputFolder(spark, output_dir)).count() == 2


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_root = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    materialized_df = scratch.materialize_table(spark.range(3))
    assert all(
        path.startswith(checkpoint_root.as_uri())
        for path in materialized_df.inputFiles()
    )


def test_cleanup_removes_only_tracked_scratch_dirs(spark, tmp_path):
    untracked_dir = scratch.create_scratch_dir(spark)
    with scratch.tracked_scratch(spark) as cleanup:
        older_dir = scratch.create_scratch_dir(spark)
        latest_dir = scratch.create_scratch_dir(spark)
        cleanup(keep=1)
    files.remove_temp_dir(spark, str(tmp_path))
    paths = (untracked_dir, older_dir, latest_dir, tmp_path)
    assert [Path(path).exists() for path in paths] == [True, False, True, True]


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.ensure_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
