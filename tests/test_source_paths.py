"""End-to-end tests from API pulls, exports and loads to downstream jobs. All data is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from crewlens.catalog import JOBS
from crewlens.errors import CheckFailed
from crewlens.jobs import export_refresh, nightly, onboarding, pulled_sources, snapshot
from crewlens.jobs.sql_report import sql_text_report
from crewlens.model.boosting import TreeSettings
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import read_table
from tests.statements import STATEMENTS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    utc_timestamp,
    read_rows,
    write_tables,
)

SINGLE_TREE_SETTINGS = TreeSettings(trees=1)


def make_hris_line(employee_id, department, attrition):
    return f"{employee_id},,{department}{',' * 11}{attrition}"


def test_nightly_refresh_runs_on_loaded_csv_files(spark, tmp_path, output_dir):
    lines = [
        make_hris_line(key, "Arts", "Yes" if key % 3 else "No") for key in range(10)
    ]
    (tmp_path / "hris.csv").write_text("\n".join(["header", *lines]))
    loaded_dir = str(tmp_path / "loaded")
    onboarding.load_csv_files(spark, str(tmp_path), loaded_dir)
    counts = dict(
        nightly.nightly_refresh(
            spark, loaded_dir, output_dir, settings=SINGLE_TREE_SETTINGS
        ).collect()
    )
    assert (counts["attrition_scored"], counts["staged_records"], len(counts)) == (
        10,
        0,
        14,
    )


def test_loaded_snapshot_supports_streaming_and_batch_reads(
    spark, odd_data, tmp_path, output_dir
):
    loaded_dir = str(tmp_path / "loaded")
    job_name = "stream_daily_case_volume"
    snapshot.load_source_tables(spark, odd_data, loaded_dir)
    assert_matches_sql(
        JOBS[job_name](spark, loaded_dir, output_dir), odd_data, STATEMENTS[job_name]
    )
    payloads = read_rows(odd_data, "api_payloads")
    assert read_table(spark, loaded_dir, "api_payloads").count() == len(payloads)

    snapshot.load_source_tables(spark, odd_data, loaded_dir)
    with pytest.raises(CheckFailed, match="reloaded"):
        JOBS[job_name](spark, loaded_dir, output_dir)


def test_onboarding_writes_only_new_rows(spark, tmp_path, output_dir):
    line = (1, "ats", "a.csv", 2, "12,Bo,,,,,")
    data_dir = write_tables(tmp_path / "data", ats=[(11, "Al")], export_lines=[line])
    onboarding.onboard_business_unit(spark, data_dir, output_dir)
    written_df = spark.read.parquet(
        OutputFolder(spark, output_dir).latest().location("ats")
    )
    assert_rows(written_df.select("candidate_id"), [(12,)])
    review_queue_df = JOBS["stream_identity_review"](spark, output_dir)
    assert_rows(review_queue_df.select("candidate_id"), [(11,), (12,)])


def test_late_arriving_pull_does_not_overwrite_newer_records(
    spark, tmp_path, output_dir
):
    def ingest_payload(payload_id, pulled_at, *records):
        payload = (
            payload_id,
            "employees",
            utc_timestamp(pulled_at),
            200,
            json.dumps({"data": records}),
        )
        payload_dir = tmp_path / str(payload_id)
        data_dir = write_tables(
            payload_dir, hris=[(1, 30, "Arts"), (2, 40)], api_payloads=[payload]
        )
        return pulled_sources.integrate_pulled_records(spark, data_dir, output_dir)

    ingest_payload(1, "2026-01-05T20:00", {"employee_id": 1, "age": 32})
    result_df = ingest_payload(
        2, "2026-01-05T08:00", {"employee_id": 1, "age": 31}, {"employee_id": 3}
    )
    assert_rows(
        result_df.select("employee_id", "age", "department", "employee_payload_id"),
        [(1, 32, None, 1), (2, 40, None, None), (3, None, None, 2)],
    )
    merged_dir = f"{output_dir}/{pulled_sources.SOURCES}"
    assert_rows(JOBS["turnover_overall"](spark, merged_dir), [(3, 0, 0.0)])


def test_export_refresh_updates_all_outputs_and_quarantines_duplicate_ids(
    spark, tmp_path, output_dir
):
    exports = [
        ("hris", make_hris_line(1, "Arts", "Yes")),
        ("hris", make_hris_line(1, "Sport", "No")),
        ("hris", make_hris_line(2, "Arts", "No")),
        ("hris", make_hris_line(3, "", "Yes")),
        ("id_bridge", "1,11,Al,a@x"),
        ("id_bridge", "2,broken,Bo,a@x"),
        ("ats", "11,Al,,,Agency,,"),
        *[("case_log", "5,a@x,Pay,,")] * 2,
    ]
    lines = [
        (line_id, name, "a.csv", 99 - line_id, text)
        for line_id, (name, text) in enumerate(exports)
    ]
    data_dir = write_tables(tmp_path / "data", hris=[(77,)], export_lines=lines)
    result_df = export_refresh.refresh_from_exports(
        spark, data_dir, output_dir, settings=SINGLE_TREE_SETTINGS
    )
    assert_rows(
        result_df.where("risk_score BETWEEN 0 AND 1").drop(
            "is_train", "risk_score", "risk_segment"
        ),
        [
            (1, "Arts", "Agency", "OK", 2, 1, 50.0, False),
            (2, "Arts", None, "REVIEW", 0, 0, 50.0, False),
            (3, None, None, "REVIEW", 0, 1, 100.0, None),
        ],
    )
    run_folder = nightly.get_published_run_folder(spark, output_dir)
    quarantine_df = run_folder.subfolder("sources").read(export_refresh.QUARANTINE)
    assert_rows(
        quarantine_df.select("line_id", "reason"),
        [(1, "repeated_id"), (5, "bad_value")],
    )
    assert run_folder.subfolder("executive").read("executive_summary").count() == 6


def test_export_refresh_returns_no_rows_for_empty_input(spark, empty_data):
    assert export_refresh.refresh_from_exports(spark, empty_data).isEmpty()


def test_sql_report_overwrites_only_its_own_output(spark, odd_data, output_dir):
    def publish(name, statement):
        return sql_text_report(spark, odd_data, output_dir, statement, name)

    publish("kept", "SELECT count(*) AS people, '{}' AS braces FROM hris;")
    publish("ids", "SELECT 0 AS id -- a first try")
    latest_df = publish("ids", "SELECT employee_id AS id FROM hris ORDER BY id DESC")
    expected_ids = sorted(
        (row["employee_id"] for row in read_rows(odd_data, "hris")), reverse=True
    )
    assert_rows(latest_df, zip(expected_ids), ordered=True)
    output = OutputFolder(spark, output_dir)
    (part_file,) = Path(output.subfolder("ids").latest().location("ids_csv")).glob(
        "part-*"
    )
    assert part_file.read_text().split() == ["id", *map(str, expected_ids)]
    assert_rows(output.subfolder("kept").read("kept"), [(60, "{}")])
    with pytest.raises(ParseException):
        publish("command", "DROP TABLE hris")
    with pytest.raises(ValueError, match="report name"):
        publish("../elsewhere", "SELECT 1")


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_payload_id_lookup_does_not_rescan_merged_tables(
    spark, request, data, output_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = request.getfixturevalue(data)
    result_df = pulled_sources.integrate_pulled_records(spark, data_dir, output_dir)
    assert not any(
        f"{output_dir}/{pulled_sources.SOURCES}" in path
        for path in result_df.inputFiles()
    )
    assert_matches_sql(result_df, data_dir, STATEMENTS["integrate_pulled_records"])
