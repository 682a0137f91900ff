"""Tests for reading CSV exports and writing ticket envelopes. Malformed lines are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from crewlens.errors import CheckFailed
from crewlens.jobs import export_refresh, exports, onboarding
from crewlens.plans.reports import turnover_overall
from crewlens.sinks.envelopes import write_envelopes
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.csv_files import read_csv_lines
from crewlens.sources.exports import bad_lines, parse_export_rows
from tests.support import assert_rows, table


def make_export_lines_df(spark, export, *texts):
    numbered = enumerate(("header", *texts), start=1)
    return table(
        spark, "export_lines", [(n, export, "a.csv", n, text) for n, text in numbered]
    )


def test_fields_are_unquoted_but_not_trimmed(spark):
    lines = make_export_lines_df(
        spark, "id_bridge", '1,"2","Lee, ""Al""", a@b ', '-3,,"",\\', "", '4,5,"""",'
    )
    assert_rows(
        parse_export_rows(lines, "id_bridge"),
        [
            (2, 1, 2, 'Lee, "Al"', " a@b "),
            (3, -3, None, None, "\\"),
            (5, 4, 5, '"', None),
        ],
    )


def test_long_quoted_field_is_not_truncated(spark):
    name = 'x",' * 50_000
    line = '1,2,"' + name.replace('"', '""') + '",'
    rows = parse_export_rows(
        make_export_lines_df(spark, "id_bridge", line), "id_bridge"
    )
    assert_rows(rows.select("true_name"), [(name,)])


def test_bad_line_gets_first_matching_rejection_reason(spark):
    expected = {
        '1,"open,d,r,s,7,2025-01-31': ("bad_shape", None),
        ",n,d,r,s,x": ("bad_shape", None),
        "1,n,d,r,s,7,2025-01-31,": ("bad_shape", None),
        " ": ("bad_shape", None),
        '"",n,d,r,s,x,2025-01-31': ("missing_id", None),
        "candidate_id,n,d,r,s,days,hire_date": ("bad_value", "candidate_id"),
        "1,n,d,r,s, 7,never": ("bad_value", "time_to_hire_days"),
        "1,n,d,r,s,7.0,": ("bad_value", "time_to_hire_days"),
        "1,n,d,r,s,2147483648,": ("bad_value", "time_to_hire_days"),
        "1,n,d,r,s,7,2025-02-29": ("bad_value", "hire_date"),
        "1,n,d,r,s,7,2025-1-31": ("bad_value", "hire_date"),
    }
    lines = make_export_lines_df(
        spark, "ats", *expected, "1,n,d,r,s,-2147483648,2024-02-29"
    )
    actual = bad_lines(lines).collect()
    assert {row.line: (row.reason, row.bad_column) for row in actual} == expected


def test_load_overwrites_previous_load(spark, output_dir):
    for texts in (["1,,,", "x,,,"], ["2,,,", "2,,,"]):
        output = OutputFolder(spark, output_dir)
        counts = exports.load_exports(
            make_export_lines_df(spark, "id_bridge", *texts), output
        )
    assert_rows(counts, [("id_bridge", 1, 2, 2, 0, 1, 6)])
    assert_rows(output.read("id_bridge"), [(2, None, None, None)] * 2)
    assert output.read("quarantine").isEmpty()


def test_load_with_missing_lines_is_not_published(spark, output_dir, monkeypatch):
    monkeypatch.setattr(exports, "bad_lines", lambda lines: bad_lines(lines).limit(0))
    with pytest.raises(CheckFailed):
        exports.load_exports(
            make_export_lines_df(spark, "id_bridge", "x,,,"),
            OutputFolder(spark, output_dir),
        )
    assert not OutputFolder(spark, output_dir).releases


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    texts = ["header", "", *(f"{number},,," for number in range(500))]
    (tmp_path / "id_bridge_1.csv").write_bytes("\r\n".join(texts).encode())
    (tmp_path / "ats.csv").write_text("header\n")
    (tmp_path / "notes.csv").write_text("ignored\n")
    lines = read_csv_lines(spark, str(tmp_path))
    assert_rows(
        lines.select("export_name", "line_no", "line"),
        [
            ("ats", 1, "header"),
            *(("id_bridge", n, t) for n, t in enumerate(texts, start=1)),
        ],
    )


def test_reports_run_on_loaded_csv_files(spark, tmp_path, output_dir):
    rows = [
        f"{key}{',' * 13}{attrition}"
        for key, attrition in enumerate(["Yes", "No", "No"])
    ]
    (tmp_path / "hris.csv").write_text("\n".join(["header", *rows, rows[0], "broken"]))
    outcomes = onboarding.load_csv_files(spark, str(tmp_path), output_dir).drop(
        "export_name"
    )
    assert_rows(outcomes, [("added", 3), ("repeated_line", 1), ("bad_shape", 1)])
    assert_rows(turnover_overall(spark, output_dir), [(3, 1, 33.33)])


def test_onboarding_deduplicates_by_id_and_quarantines_duplicates(spark, output_dir):
    lines = make_export_lines_df(
        spark, "id_bridge", "1,,New,", "2,,Bo,", '2,,"Bo",', "2,,Al,", "2,,,"
    )
    current = {"id_bridge": table(spark, "id_bridge", [(1, None, "Old")])}
    output = OutputFolder(spark, output_dir)
    with output.publish() as release:
        onboarding.ingest_export_lines(lines, current, release)
    assert_rows(output.read("id_bridge"), [(2, None, "Bo", None)])
    assert_rows(
        output.read(onboarding.QUARANTINE).select("line_no", "reason"),
        [
            (2, "known_id"),
            (4, "repeated_line"),
            (5, "conflicting_id"),
            (6, "conflicting_id"),
        ],
    )


def test_envelopes_respect_page_size_and_declare_record_count(spark, output_dir):
    cases = spark.range(0, 25, numPartitions=2).select(lit(7).alias("case_id"))
    write_envelopes(cases, "case_log", output_dir, page_size=10)
    parts = Path(output_dir).glob("part-*")
    envelopes = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    assert sum(envelope["total_records"] for envelope in envelopes) == 25
    for envelope in envelopes:
        assert envelope["source"] == "case_log" and envelope["total_records"] <= 10
        assert envelope["data"] == [{"case_id": 7}] * envelope["total_records"]


def test_deduplication_avoids_shuffling_export_when_duplicates_are_few(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    ids = [*range(5000), 7, 4999, 7]
    lines = make_export_lines_df(
        spark, "id_bridge", *(f"{key},{key},Ann Lee,ann@corp.example" for key in ids)
    )
    deduplicated, duplicates = export_refresh._split_duplicates(lines, "id_bridge")
    assert_rows(
        deduplicated.select("employee_id", "line_id"),
        [(key, key + 2) for key in range(5000)],
    )
    assert_rows(
        duplicates.select("employee_id", "line_id"),
        [(7, 5002), (4999, 5003), (7, 5004)],
    )
    deduplicated.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
