"""Explicit schemas for the source tables. Types are never inferred from source data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


HRIS = build_schema(
    employee_id=LONG,
    age=INT,
    department=STRING,
    job_role=STRING,
    tenure_years=DOUBLE,
    annual_salary=LONG,
    job_satisfaction=INT,
    engagement_score=INT,
    work_life_balance=INT,
    over_time=STRING,
    years_since_last_promotion=DOUBLE,
    performance_rating=INT,
    work_mode=STRING,
    attrition=STRING,
)

ATS = build_schema(
    candidate_id=LONG,
    candidate_name=STRING,
    department=STRING,
    role_hired_for=STRING,
    hire_source=STRING,
    time_to_hire_days=INT,
    hire_date=DATE,
)

ID_BRIDGE = build_schema(
    employee_id=LONG, candidate_id=LONG, true_name=STRING, email=STRING
)

# Ticket schema for exports and API responses, which omit the two timestamps.
CASE_RECORD = build_schema(
    case_id=LONG,
    email=STRING,
    ticket_category=STRING,
    days_to_resolve=INT,
    escalated=INT,
)

CASE_LOG = StructType(
    [*CASE_RECORD, *build_schema(opened_at=TIMESTAMP, logged_at=TIMESTAMP)]
)

EMPLOYMENT_SPELLS = build_schema(
    spell_id=LONG,
    employee_id=LONG,
    worker_type=STRING,
    start_date=DATE,
    end_date=DATE,
    separation_type=STRING,
    regretted=INT,
)

HRIS_UPDATES = StructType(
    [*build_schema(update_id=LONG, changed_at=TIMESTAMP, logged_at=TIMESTAMP), *HRIS]
)

API_PAYLOADS = build_schema(
    payload_id=LONG, endpoint=STRING, pulled_at=TIMESTAMP, http_status=INT, body=STRING
)

EXPORT_LINES = build_schema(
    line_id=LONG, export_name=STRING, file_name=STRING, line_no=INT, line=STRING
)

NICKNAMES = build_schema(short_name=STRING, full_name=STRING)

TABLES = {
    "hris": HRIS,
    "ats": ATS,
    "id_bridge": ID_BRIDGE,
    "case_log": CASE_LOG,
    "employment_spells": EMPLOYMENT_SPELLS,
    "hris_updates": HRIS_UPDATES,
    "api_payloads": API_PAYLOADS,
    "export_lines": EXPORT_LINES,
    "nicknames": NICKNAMES,
}

# Row schema of each CSV export.
EXPORT_RECORDS = {
    "hris": HRIS,
    "ats": ATS,
    "id_bridge": ID_BRIDGE,
    "case_log": CASE_RECORD,
}

# Element schema of each API endpoint's `data` array.
ENDPOINT_RECORDS = {"employees": HRIS, "candidates": ATS, "cases": CASE_RECORD}
