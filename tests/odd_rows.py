"""Generate small source tables of edge cases and dirty data. All names and values are synthetic."""

import csv
import io
import json
from datetime import date, timedelta
from random import Random

from crewlens.schemas import ATS, CASE_RECORD, HRIS, ID_BRIDGE
from tests.support import utc_timestamp

EMPLOYEE_IDS = [-(2**63), -7, 0, *range(2**33, 2**33 + 66), 2**63 - 1]
CANDIDATE_IDS = [-1, 0, *range(2**34, 2**34 + 88)]

DEPARTMENTS = [
    *["Live Desk"] * 2,
    "LIVE DESK",
    "Live Desk ",
    '#Art,\r"Live"\n',
    "",
    "nan",
    None,
]
FLAGS = ["Yes", "Yes", "No", "No", "yes", "No ", None]
SURVEY_SCORES = [1, 1, 2, 2, 3, 4, 0, -1, 2**31 - 1, None]
FIRST_NAMES = [
    "Robert",
    "Bob",
    "ROBERT",
    "Kate",
    "Katherine",
    "Zoë",
    "Zoe\u0308",
    "Иван",
    "𠮷an",
]
LAST_NAMES = [" Ames", "\tAMES", "\u00a0J. Ames ", "  O'Neil-Díaz", "\u2003Bell\n", ""]
EMAILS = [
    *(f"person.{number}@corp.example" for number in range(12)),
    *["front.desk@corp.example"] * 6,
    "robert.ames@corp.example",
    "Front.Desk@corp.example",
    " front.desk@corp.example ",
    "",
    None,
]
DATES = [
    date(2019, 3, 15),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 2, 28),
    date(2025, 3, 30),
    date(2025, 3, 31),
    date(2025, 6, 29),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
TIMESTAMPS = [
    utc_timestamp("1969-12-31T23:59:59.5"),
    utc_timestamp("2024-01-31T23:59:59.999999"),
    utc_timestamp("2024-02-01T00:00:00"),
    utc_timestamp("2024-12-31T13:00:00"),
    utc_timestamp("2025-03-30T01:30:00"),
    utc_timestamp("2025-12-31T23:00:00"),
]
INVALID_NUMBERS = [
    "many",
    "1.5.",
    " 7",
    "+7",
    "1e3",
    "NaN",
    "99999999999999999999",
    "2025-02-30",
    "",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine source tables. Keys are unique except in exact duplicate rows."""
    random = Random(seed)
    hris = [_random_employee(random, key) for key in random.sample(EMPLOYEE_IDS, 60)]
    ats = [_random_candidate(random, key) for key in random.sample(CANDIDATE_IDS, 70)]
    bridge = [
        _random_bridge_row(random, key) for key in random.sample(EMPLOYEE_IDS, 60)
    ]
    cases = [_random_case(random, key) for key in range(200)]
    updates = [_random_update(random, key) for key in range(80)]
    records_by_export = {
        "hris": hris,
        "ats": ats,
        "id_bridge": bridge,
        "case_log": cases,
        "payroll": hris,
    }
    return {
        "hris": hris,
        "ats": ats,
        "id_bridge": bridge,
        "case_log": cases + cases[:1] * 100 + random.sample(cases, 20),
        "employment_spells": [_random_spell(random, key) for key in range(160)],
        "hris_updates": updates + random.sample(updates, 20),
        "api_payloads": [_random_payload(random, key) for key in range(90)],
        "export_lines": _random_export_lines(random, records_by_export),
        "nicknames": [
            {"short_name": short_name, "full_name": full_name}
            for short_name in ("Bob", "BOB", "kate", None)
            for full_name in ("Robert", "Katherine", "Mary Kate", "", None)
        ],
    }


def _random_row(random: Random, **choices: list) -> dict:
    return {column: random.choice(values) for column, values in choices.items()}


def _random_name(random: Random) -> str | None:
    if random.random() < 0.15:
        return random.choice([None, "", " \t", "pasted " * 300])
    return (
        random.choice(["", " "])
        + random.choice(FIRST_NAMES)
        + random.choice(LAST_NAMES)
    )


def _random_employee(random: Random, key: int) -> dict:
    return _random_row(
        random,
        employee_id=[key],
        age=[20, 21, 64, 65, None],
        department=DEPARTMENTS,
        job_role=["Editor", "Editor", "editor", "ｚEditor", "𠮷", None],
        tenure_years=[-1.0, 0.0, 0.1, 1.0, 1.5, 2.0, 5.0, 10.0, None],
        annual_salary=[
            -(10**12),
            -1,
            0,
            34000,
            44999,
            45000,
            61250,
            220001,
            10**14,
            None,
        ],
        job_satisfaction=SURVEY_SCORES,
        engagement_score=SURVEY_SCORES,
        work_life_balance=SURVEY_SCORES,
        over_time=FLAGS,
        years_since_last_promotion=[-0.1, 0.0, 0.285, 1.005, 3.0, 3.1, 12.0, None],
        performance_rating=SURVEY_SCORES,
        work_mode=["Office", "Office", None],
        attrition=FLAGS,
    )


def _random_candidate(random: Random, key: int) -> dict:
    return _random_row(
        random,
        candidate_id=[key],
        candidate_name=[_random_name(random)],
        department=DEPARTMENTS,
        role_hired_for=["Editor", None],
        hire_source=["Referral", "referral", "Agency", "", None],
        time_to_hire_days=[-3, 6, 7, 30, 31, 95, 96, 2**31 - 1, None],
        hire_date=[*DATES, None],
    )


def _random_bridge_row(random: Random, key: int) -> dict:
    return _random_row(
        random,
        employee_id=[key],
        candidate_id=[*CANDIDATE_IDS, *[None] * 15],
        true_name=[_random_name(random)],
        email=[*EMAILS[3:], *[f"silent.{key}@corp.example"] * 5],
    )


def _random_case(random: Random, key: int) -> dict:
    opened_at = random.choice(TIMESTAMPS)
    delays = [timedelta(0), timedelta(hours=48), timedelta(hours=48, microseconds=1)]
    return _random_row(
        random,
        case_id=[key],
        email=EMAILS,
        ticket_category=["Payroll", "Payroll", "payroll ", "Löhne\n\\", "", None],
        days_to_resolve=[-1, 0, 1, 2, 30, 31, 2**31 - 1, None],
        escalated=[0, 0, 1, 2, -1, None],
        opened_at=[opened_at] * 8 + [None],
        logged_at=[opened_at + delay for delay in delays],
    )


def _random_spell(random: Random, key: int) -> dict:
    return _random_row(
        random,
        spell_id=[key],
        employee_id=EMPLOYEE_IDS + [0] * 20,
        worker_type=["Employee", "Employee", "Contractor", "Intern", "intern", None],
        start_date=[*DATES, *DATES[:4], None],
        end_date=[*DATES, *[None] * 5],
        separation_type=["Voluntary", "Voluntary", "Involuntary", "voluntary", None],
        regretted=[0, 1, 1, 2, None],
    )


def _random_update(random: Random, key: int) -> dict:
    record = _random_employee(random, random.choice(EMPLOYEE_IDS + [0] * 30))
    return (
        _random_row(
            random, update_id=[key], changed_at=TIMESTAMPS[:3], logged_at=TIMESTAMPS
        )
        | record
    )


def _random_payload(random: Random, key: int) -> dict:
    record_factories = {
        "employees": _random_employee,
        "candidates": _random_candidate,
        "cases": _random_case,
        "payroll": _random_case,
    }
    endpoint = random.choice(list(record_factories))
    record_ids = [random.choice(EMPLOYEE_IDS[:30]) for _ in range(random.randrange(6))]
    records = [
        record_factories[endpoint](random, record_id) for record_id in record_ids
    ]
    for record in records:
        del record[random.choice(list(record))]
        record[random.choice([*record, "extra"])] = random.choice(["7", "many", None])
    total_records = random.choice(
        [len(records)] * 4 + [len(records) + 1, -1, "3", 2.5, None]
    )
    data = random.choice([records] * 8 + [None, {}])
    body = json.dumps(
        {"data": data, "total_records": total_records},
        default=str,
        indent=key % 2 or None,
    )
    return _random_row(
        random,
        payload_id=[key],
        endpoint=[endpoint],
        pulled_at=TIMESTAMPS[1:4],
        http_status=[200] * 8 + [500, None],
        body=[body] * 14 + [body[:-1], body + "}", f"[{body}]", "<html>", "", None],
    )


def _random_export_lines(
    random: Random, records_by_export: dict[str, list[dict]]
) -> list[dict]:
    schemas = {"ats": ATS, "id_bridge": ID_BRIDGE, "case_log": CASE_RECORD}
    lines = []
    for export_name, records in records_by_export.items():
        columns = schemas.get(export_name, HRIS).names
        for part in range(2):
            header = ",".join(columns)
            data_lines = [
                _random_csv_line(random, [row[c] for c in columns])
                for row in records[part:60:2]
            ]
            lines += [
                {
                    "export_name": export_name,
                    "file_name": f"{export_name}_{part}",
                    "line_no": line_no,
                    "line": text,
                }
                for line_no, text in enumerate(
                    [header, *data_lines, "", header, data_lines[0]], start=1
                )
            ]
    return [line | {"line_id": key} for key, line in enumerate(lines)]


def _random_csv_line(random: Random, values: list) -> str:
    if random.random() < 0.4:
        values[random.randrange(len(values))] = random.choice(INVALID_NUMBERS)
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    ).writerow(values)
    line = "".join(buffer.getvalue().splitlines())
    return random.choice(
        [line] * 12 + [line + ",", line.partition(",")[2], line + ',"open']
    )
