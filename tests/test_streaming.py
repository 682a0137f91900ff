"""Tests that streams match batch results across arrival orders, batch boundaries and crashes."""

import os
import shutil
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crewlens.catalog import JOBS
from crewlens.runtime import files
from crewlens.sinks.releases import MARKER_FOLDER, OutputFolder
from crewlens.streaming import department_alerts, ticket_summary
from tests.statements import STATEMENTS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    read_rows,
    stop,
)

STREAM_SOURCES = {
    "stream_daily_case_volume": "case_log",
    "stream_department_alerts": "case_log",
    "stream_identity_review": "ats",
    "stream_risk_upsert": "hris_updates",
    "stream_payload_ticket_summary": "api_payloads",
}


def write_source_file(data_dir, table_name, rows):
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{uuid4()}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_with_out_of_order_input_and_crashes_matches_batch_result(
    spark, odd_data, tmp_path, output_dir, monkeypatch, name
):
    source_table = STREAM_SOURCES[name]
    data_dir = str(tmp_path / "data")
    shutil.copytree(
        odd_data, data_dir, ignore=shutil.ignore_patterns(f"{source_table}.parquet")
    )
    rows = read_rows(odd_data, source_table)
    Random(4).shuffle(rows)
    original_create_file = files.create_file

    def crash_after_commit(session, location, *args):
        original_create_file(session, location, *args)
        if MARKER_FOLDER in location:
            stop()

    def run_stream():
        return JOBS[name](spark, data_dir, output_dir, files_per_batch=1)

    write_source_file(data_dir, source_table, rows[0::3])
    run_stream()
    for batch_rows in (rows[1::3], [], rows[2::3]):
        write_source_file(data_dir, source_table, batch_rows)
    for crash in (stop, crash_after_commit):
        with monkeypatch.context() as patch:
            patch.setattr(files, "create_file", crash)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_stream()

    assert_matches_sql(run_stream(), odd_data, STATEMENTS[name])
    assert len(OutputFolder(spark, output_dir).releases) == 4


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_returns_result_for_empty_source_dir(spark, odd_data, tmp_path, name):
    source_table = STREAM_SOURCES[name]
    data_dir = str(tmp_path / "data")
    shutil.copytree(
        odd_data, data_dir, ignore=shutil.ignore_patterns(f"{source_table}.parquet")
    )
    Path(data_dir, f"{source_table}.parquet").mkdir()
    result_df = JOBS[name](spark, data_dir)
    write_source_file(data_dir, source_table, [])
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])


def test_micro_batch_cleans_up_scratch_tables(spark, odd_data, output_dir):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_root.glob("crewlens-*"))
    ticket_summary.stream_payload_ticket_summary(spark, odd_data, output_dir)
    assert set(checkpoint_root.glob("crewlens-*")) == existing_dirs


def test_new_file_with_old_mtime_is_processed(spark, tmp_path, output_dir):
    count_tickets = JOBS["stream_daily_case_volume"]
    write_source_file(tmp_path, "case_log", [{"case_id": 1, "logged_at": 0}])
    count_tickets(spark, str(tmp_path), output_dir)
    os.utime(
        write_source_file(tmp_path, "case_log", [{"case_id": 2, "logged_at": 0}]),
        (10**9, 10**9),
    )
    assert_rows(
        count_tickets(spark, str(tmp_path), output_dir).select("tickets"), [(2,)]
    )


def test_department_alert_fires_only_on_transition_to_flagged(
    spark, tmp_path, output_dir
):
    data_dir = str(tmp_path)
    attrition_by_dept = {"Arts": "Yes", "Music": "No", "Sport": "No"}
    employees = [
        {"employee_id": key, "department": dept, "attrition": attrition}
        for key, (dept, attrition) in enumerate(attrition_by_dept.items())
    ]
    write_source_file(data_dir, "hris", employees)
    write_source_file(
        data_dir,
        "id_bridge",
        [(key, None, None, dept) for key, dept in enumerate(attrition_by_dept)],
    )
    cumulative_alert_counts = []
    for requesters in (["Music"], ["Arts"] * 5, ["Arts"]):
        write_source_file(
            data_dir, "case_log", [(0, email, "Pay") for email in requesters]
        )
        department_alerts.stream_department_alerts(spark, data_dir, output_dir)
        alerts_df = OutputFolder(spark, output_dir).read_all(department_alerts.ALERTS)
        cumulative_alert_counts.append(alerts_df.count())
    assert cumulative_alert_counts == [0, 1, 1]
    assert_rows(alerts_df.select("message"), [("ALERT: Arts — attrition 100.0%",)])


def test_quarantine_retains_rejected_payloads_across_batches(
    spark, tmp_path, output_dir
):
    # Synthetic invalid API responses: an HTTP error and malformed JSON.
    for payload in [
        (1, "cases", 0, 500, '{"data": []}'),
        (2, "cases", 0, 200, '{"data": ['),
    ]:
        write_source_file(tmp_path, "api_payloads", [payload])
    ticket_summary.stream_payload_ticket_summary(spark, str(tmp_path), output_dir, 1)
    quarantine_df = OutputFolder(spark, output_dir).read_all(ticket_summary.QUARANTINE)
    assert_rows(
        quarantine_df.select("payload_id", "reason"),
        [(1, "http_error"), (2, "malformed")],
    )
