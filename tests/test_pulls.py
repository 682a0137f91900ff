"""Tests for parsing and staging API responses. Malformed bodies are synthetic."""

import json

import pytest

from crewlens.jobs import pulls
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.payloads import validate_payloads, parse_endpoint_records
from tests.support import Stopped, assert_rows, utc_timestamp, stop, table, write_tables

MONDAY = utc_timestamp("2026-01-05T23:59:59")
TUESDAY = utc_timestamp("2026-01-06T00:00:00")


def make_validated_payloads(spark, endpoint, *bodies):
    rows = [
        (payload_id, endpoint, MONDAY, 200, body)
        for payload_id, body in enumerate(bodies)
    ]
    return validate_payloads(table(spark, "api_payloads", rows))


def make_cases_payload(payload_id, pulled_at, *case_ids, total=None, status=200):
    records = [
        {"case_id": case_id, "email": "a@b", "ticket_category": "Pay"}
        for case_id in case_ids
    ]
    body = json.dumps({"total_records": total or len(records), "data": records})
    return payload_id, "cases", pulled_at, status, body


def test_payload_must_be_single_json_object_with_data_array(spark):
    expected = {
        ' {"data": [1, null, {}], "total_records": 3}\n': ("ok", 3, 3),
        '{"d\\u0061ta": [], "total_records": -1}': ("mismatch", -1, 0),
        '{"data": [{}], "total_records": "1"}': ("no_total", None, 1),
        '{"data": [{}], "total_records": 1.0}': ("no_total", None, 1),
        '{"total_records": {"n": [1]}, "data": [{}]}': ("no_total", None, 1),
        '{"total_records": {"a": 1, "a": 2}, "data": [{}]}': ("no_total", None, 1),
        '{"total_records": "\\u0031", "data": [{}]}': ("no_total", None, 1),
        '{"total_records": 1, "data": [{"email": "1"}], "end_of_frame": "x"}': (
            "ok",
            1,
            1,
        ),
        '{"total_records": 99999999999999999999, "data": []}': ("mismatch", None, 0),
        **dict.fromkeys(
            [
                '{"data": [{"case_id": 1}]},{"end_of_frame": true}',
                '{"data": [{"case_id": 1}, {"case',
                '{"data": []} trailing',
                '{"data": []},{"data": []}',
                '{"data": []},null]} trailing',
                '[{"data": []}]',
                '{"data": {"case_id": 1}}',
                '{"data": "[]"}',
                '{"data": ""}',
                '{"Data": []}',
                '{"data": [NaN]}',
                "{'data': []}",
                "null",
                "",
            ],
            ("malformed", None, None),
        ),
    }
    actual = make_validated_payloads(spark, "cases", *expected).collect()
    assert {
        r.body: (r.status, r.declared_records, r.received_records) for r in actual
    } == expected


def test_only_json_objects_are_parsed_as_records(spark):
    record = {"case_id": 1, "email": 'a":\\'}
    body = json.dumps({"data": [json.dumps(record), [record], record]})
    actual = parse_endpoint_records(
        make_validated_payloads(spark, "cases", body), "cases"
    )
    assert_rows(
        actual.select("position", "case_id", "email"),
        [(1, None, None), (2, None, None), (3, *record.values())],
    )


def test_invalid_value_nulls_only_its_own_field(spark):
    records = [
        {
            "case_id": "1",
            "email": 'zoë\t"𠮷"',
            "days_to_resolve": 2**31,
            "escalated": 1,
        },
        {
            "days_to_resolve": {"escalated": [5]},
            "case_id": 2**40,
            "extra": {"email": "x"},
        },
        {"escalated": True, "days_to_resolve": 1.5, "email": "", "case_id": 2**70},
        None,
        [{"case_id": 5}],
    ]
    actual = parse_endpoint_records(
        make_validated_payloads(spark, "cases", json.dumps({"data": records})), "cases"
    )
    assert_rows(
        actual.select("position", "case_id", "email", "days_to_resolve", "escalated"),
        [
            (1, None, 'zoë\t"𠮷"', None, 1),
            (2, 2**40, None, None, None),
            (3, None, "", None, None),
            (4, None, None, None, None),
            (5, None, None, None, None),
        ],
    )


def test_double_fields_accept_only_finite_json_numbers(spark):
    expected = {"3": 3.0, "25e-1": 2.5, '"2.5"': None, '"NaN"': None, "1e999": None}
    body = (
        '{"data": ['
        + ",".join(f'{{"tenure_years": {text}}}' for text in expected)
        + "]}"
    )
    actual = parse_endpoint_records(
        make_validated_payloads(spark, "employees", body), "employees"
    )
    assert_rows(
        actual.select("position", "tenure_years"), enumerate(expected.values(), start=1)
    )


def test_rejected_and_miscounted_payloads_are_staged_separately(spark, output_dir):
    payloads = [
        make_cases_payload(1, MONDAY, 1, 2),
        make_cases_payload(2, MONDAY, 2, total=9),
        make_cases_payload(3, MONDAY, 3, status=503),
    ]
    payloads_df = table(spark, "api_payloads", payloads)
    counts = pulls.stage_pulls(payloads_df, OutputFolder(spark, output_dir))
    assert_rows(counts, [("cases", MONDAY.date(), 3, 1, 1, 3, 2)])

    def select_staged(name, *columns):
        return pulls.read_staged(OutputFolder(spark, output_dir), name).select(*columns)

    assert_rows(
        select_staged("quarantine", "body", "reason"), [(payloads[2][-1], "http_error")]
    )
    assert_rows(
        select_staged("miscounted_payloads", "payload_id", "declared_records"), [(2, 9)]
    )
    assert_rows(select_staged("ticket_summary", "email", "ticket_count"), [("a@b", 2)])
    assert select_staged("employees", "employee_id").isEmpty()


def test_rerun_overwrites_only_its_pull_date_even_after_failure(
    spark, tmp_path, output_dir, monkeypatch
):
    original = [make_cases_payload(1, MONDAY, 1), make_cases_payload(2, TUESDAY, 2, 3)]
    pulls.ingest_api_pulls(
        spark, write_tables(tmp_path / "a", api_payloads=original), output_dir
    )
    corrected = [make_cases_payload(1, MONDAY, 8), make_cases_payload(2, TUESDAY, 9)]
    data_dir = write_tables(tmp_path / "b", api_payloads=corrected)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(pulls, "require", stop)
        pulls.ingest_api_pulls(spark, data_dir, output_dir)

    pulls.ingest_api_pulls(spark, data_dir, output_dir, pull_date=TUESDAY.date())

    cases = pulls.read_staged(OutputFolder(spark, output_dir), "cases")
    assert_rows(
        cases.select("pull_date", "case_id"), [(MONDAY.date(), 1), (TUESDAY.date(), 9)]
    )
