"""Tests for the nightly pipeline, including failures and restarts."""

from threading import Barrier

import pyarrow.parquet as pq
import pytest

from crewlens.errors import CheckFailed, NothingPublished
from crewlens.jobs import executive, modelling, nightly, publishing, snapshot
from crewlens.jobs.results_sql import NIGHTLY_ROW_COUNTS
from crewlens.model.boosting import TreeSettings
from crewlens.sinks.outbox import read_posted_alerts
from crewlens.sinks.releases import OutputFolder, Release
from tests import odd_rows
from tests.statements import STATEMENTS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    recorded_stages,
    stop,
    write_tables,
)


@pytest.fixture
def refresh(spark, medium_data, output_dir):
    def run(run_id):
        return nightly.nightly_refresh(
            spark, medium_data, output_dir, run_id, TreeSettings(2)
        )

    return run


def read_stage_statuses(spark, output_dir, run_id):
    entries = nightly.read_stage_log(OutputFolder(spark, output_dir), run_id)
    return [
        f"{row.stage} {row.status}" for row in entries.orderBy("logged_at").collect()
    ]


def test_failed_run_resumes_and_matches_uninterrupted_run(
    spark, medium_data, output_dir, refresh, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(publishing, "publish_reports", stop)
        patch.setattr(modelling, "publish_model", stop)
        refresh("monday")
    with pytest.raises(NothingPublished):
        nightly.get_published_run_folder(spark, output_dir)

    # Without a run ID, the unfinished run is resumed even if the date has changed.
    assert_matches_sql(refresh(None), medium_data, NIGHTLY_ROW_COUNTS)
    assert_matches_sql(refresh("monday"), medium_data, NIGHTLY_ROW_COUNTS)
    assert read_stage_statuses(spark, output_dir, "monday") == [
        "sources finished",
        "pulls finished",
        "reports failed",
        "integration finished",
        "model failed",
        "executive blocked",
        "reports finished",
        "model finished",
        "executive finished",
    ]

    counts = refresh("tuesday")
    assert_matches_sql(counts, medium_data, NIGHTLY_ROW_COUNTS)
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(snapshot, "publish_snapshot", stop)
        refresh("wednesday")

    output = OutputFolder(spark, output_dir)
    current = nightly.get_published_run_folder(spark, output_dir)
    assert current.root.endswith("tuesday")
    notices = output.read_all("notice")
    assert (
        notices.columns == ["run_id", "completed_at", "message"]
        and notices.count() == 2
    )
    assert_rows(
        modelling.read_model_log(output).select("run_id"), [("monday",), ("tuesday",)]
    )
    alert_count = read_posted_alerts(output.subfolder(modelling.OUTBOX)).count()
    assert alert_count == dict(counts.collect())["alerts"] > 0
    high_risk = (
        current.subfolder("model").read(modelling.SCORED).where("risk_segment = 'High'")
    )
    published_list = current.subfolder("executive").read(executive.HIGH_RISK_LIST)
    assert_rows(published_list, high_risk.select(*published_list.columns).collect())


def test_new_run_starts_only_after_previous_run_completes(spark, output_dir):
    def start():
        return nightly.start_run(
            "", OutputFolder(spark, output_dir), None, TreeSettings(), None
        )

    first_run = start()
    assert start().run_id == first_run.run_id
    nightly.complete_run(first_run, {})
    assert start().run_id != first_run.run_id


def test_independent_stages_run_concurrently_and_downstream_stages_wait(
    spark, output_dir
):
    barrier = Barrier(2, timeout=60)

    def wait_at_barrier(run, folder):
        barrier.wait()
        return {}

    def assert_upstream_finished(run, folder):
        assert run.folder("stage_log").find("second.finished")
        return {}

    stages = {
        "first": (wait_at_barrier, None),
        "second": (wait_at_barrier, None),
        "third": (assert_upstream_finished, "second"),
    }
    run = nightly.start_run(
        "", OutputFolder(spark, output_dir), "monday", TreeSettings(), None
    )
    nightly.complete_run(run, stages)
    assert read_stage_statuses(spark, output_dir, "monday") == [
        f"{stage} finished" for stage in stages
    ]


def test_run_scans_tickets_once_to_load_and_once_to_aggregate(
    spark, tmp_path, output_dir, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = odd_rows.generate_tables(seed=1)
    # Replicate the tickets so their scans can be identified by input row count.
    tables["case_log"] *= 100
    data_dir = write_tables(tmp_path / "data", **tables)
    with monkeypatch.context() as patch, recorded_stages(spark) as stages:
        patch.setattr(executive, "assess_departments", stop)
        counts = nightly.nightly_refresh(
            spark, data_dir, output_dir, "a/b 1%", TreeSettings(1)
        )
    assert sum(stage.inputRecords() >= len(tables["case_log"]) for stage in stages) == 2
    assert_matches_sql(counts, data_dir, NIGHTLY_ROW_COUNTS)

    def read_published(stage, name):
        return (
            nightly.get_published_run_folder(spark, output_dir)
            .subfolder(stage)
            .read(name)
        )

    bands = read_published("reports", "ticket_vs_attrition")
    integrated = read_published("integration", "analytics_ready")
    assert_matches_sql(bands, data_dir, STATEMENTS["ticket_vs_attrition"])
    assert_matches_sql(integrated, data_dir, STATEMENTS["integrate_and_validate"])
    recomputed = executive.publish_sheets(
        read_published("model", modelling.SCORED), OutputFolder(spark)
    )
    assert_rows(read_published("executive", executive.SUMMARY), recomputed.collect())


def test_shared_table_is_unpersisted_after_stage_failure(spark, output_dir):
    df = spark.range(7)

    def share_table(run, folder):
        run.share(df)
        assert df.storageLevel.useDisk and not df.storageLevel.useMemory
        return {}

    run = nightly.start_run(
        "", OutputFolder(spark, output_dir), "monday", TreeSettings(), None
    )
    with pytest.raises(ExceptionGroup):
        nightly.complete_run(
            run, {"first": (share_table, None), "second": (stop, "first")}
        )
    assert read_stage_statuses(spark, output_dir, "monday") == [
        "first finished",
        "second failed",
    ]
    assert not df.storageLevel.useDisk


def test_load_counts_rows_without_rescanning(spark, tmp_path, output_dir):
    parts = {
        "hris": {
            "part [1] 5%.parquet": [(1,)] * 900,
            "part{2}.parquet": [(None,)] * 100,
        },
        "id_bridge": {"empty.parquet": []},
        "ats": {},
        "case_log": {"a+b.parquet": [(1,)]},
    }
    for name, files in parts.items():
        (folder := tmp_path / "data" / f"{name}.parquet").mkdir(parents=True)
        for file_name, rows in files.items():
            pq.write_table(make_arrow_table(name, rows), folder / file_name)
    original_conf = spark.conf.getAll
    with recorded_stages(spark) as stages:
        counts = snapshot.publish_snapshot(
            str(tmp_path / "data"), OutputFolder(spark, output_dir)
        )
    assert counts == {"hris": 1000, "id_bridge": 0, "ats": 0, "case_log": 1}
    assert 1001 <= sum(stage.inputRecords() for stage in stages) < 1100
    assert spark.conf.getAll == original_conf


def test_load_with_missing_rows_is_not_published(
    spark, odd_data, output_dir, monkeypatch
):
    write = Release.write
    monkeypatch.setattr(
        Release, "write", lambda release, name, df, _: write(release, name, df.limit(1))
    )
    with pytest.raises(CheckFailed):
        snapshot.load_source_tables(spark, odd_data, output_dir)
    assert not OutputFolder(spark, output_dir).releases
