"""DuckDB reference SQL for the queries in `extracts`."""

from crewlens.plans.shared_sql import (
    VALIDATED_PAYLOADS,
    HRIS_TYPES,
    validate_export_lines,
    parse_endpoint_records,
)

_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{index}] AS {sql_type}) AS {name}"
    for index, (name, sql_type) in enumerate(HRIS_TYPES.items(), start=1)
)
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN p.{name} IS DISTINCT FROM h.{name} THEN '{name}' END"
    for name in HRIS_TYPES
)

EMPLOYEE_EXPORT_ROWS = f"""
SELECT line_id, {_TYPED_FIELDS} FROM {validate_export_lines("hris")} WHERE reason IS NULL"""

PULLED_EMPLOYEE_RECORDS = (
    f"SELECT * FROM {parse_endpoint_records('employees', HRIS_TYPES)}"
)

PAYLOAD_RECONCILIATION = f"""
SELECT payload_id, endpoint, status, declared_records, received_records FROM {VALIDATED_PAYLOADS}"""

PULL_DRIFT = f"""
SELECT employee_id, payload_id,
       CASE WHEN is_new THEN 'new' WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN status = 'changed' THEN differing END AS changed_columns
FROM (SELECT p.employee_id, payload_id, h.employee_id IS NULL AS is_new,
             concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS differing
      FROM ({PULLED_EMPLOYEE_RECORDS}) p LEFT JOIN hris h ON h.employee_id = p.employee_id
      WHERE p.employee_id IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY p.employee_id
          ORDER BY pulled_at DESC, payload_id DESC, position DESC) = 1)"""

EMPLOYEES_FILTERED = """
SELECT *, count(*) OVER () AS total_records
FROM hris WHERE department = 'Live Desk' AND attrition = 'Yes'"""

CANDIDATES_FILTERED = """
SELECT *, count(*) OVER () AS total_records FROM ats WHERE department = 'Live Desk'"""
