"""DuckDB SQL definitions of the batch job results."""

from crewlens.plans import reports_sql
from crewlens.plans.models_sql import ANALYTICS_READY
from crewlens.plans.risk_sql import DEPARTMENT_ANOMALIES
from crewlens.plans.shared_sql import (
    ATS_TYPES,
    ATTRITION_TEXT,
    VALIDATED_PAYLOADS,
    EMPLOYEE_TICKETS,
    EXPORT_TYPES,
    HIGH_RISK_COUNT,
    HRIS_TYPES,
    LATEST_UPDATES,
    SALARY_TEXT,
    SCORED_EMPLOYEES,
    RISK_SIGNALS,
    VALIDATED_MATCHES,
    validate_export_lines,
    compare_first_names,
    half_even,
    half_up,
    mean,
    parse_endpoint_records,
    utc_date,
)

_ALL_EXPORT_LINES = " UNION ALL ".join(
    f"SELECT * FROM {validate_export_lines(export)}" for export in EXPORT_TYPES
)

_ID_FIELDS = {
    "employees": "employee_id",
    "candidates": "candidate_id",
    "cases": "case_id",
}
_PULLED_IDS = " UNION ALL ".join(
    f"SELECT payload_id, position, {field} AS id FROM {parse_endpoint_records(endpoint, {field: 'BIGINT'})}"
    for endpoint, field in _ID_FIELDS.items()
)

_STANDARD_REPORTS = {
    "turnover_overall": (reports_sql.TURNOVER_OVERALL, "total_employees"),
    "turnover_by_dept": (reports_sql.TURNOVER_BY_DEPT, "headcount"),
    "turnover_by_tenure": (reports_sql.TURNOVER_BY_TENURE, "headcount"),
    "comp_analysis": (reports_sql.COMP_ANALYSIS, "headcount"),
    "engagement_by_dept": (reports_sql.ENGAGEMENT_BY_DEPT, "headcount"),
    "overtime_by_dept": (reports_sql.OVERTIME_BY_DEPT, "headcount"),
    "time_to_hire": (reports_sql.TIME_TO_HIRE, "hires"),
    "hire_source_effectiveness": (reports_sql.HIRE_SOURCE_EFFECTIVENESS, "total_hires"),
    "promotion_gap": (reports_sql.PROMOTION_GAP, "headcount"),
    "ticket_vs_attrition": (reports_sql.TICKET_VS_ATTRITION, "employees"),
}

_VALUE_RULES = (
    ("hris", "age", "BETWEEN 21 AND 64"),
    ("hris", "annual_salary", "BETWEEN 34000 AND 220000"),
    ("hris", "job_satisfaction", "BETWEEN 1 AND 4"),
    ("hris", "engagement_score", "BETWEEN 1 AND 4"),
    ("hris", "work_life_balance", "BETWEEN 1 AND 4"),
    ("hris", "performance_rating", "BETWEEN 2 AND 4"),
    ("hris", "tenure_years", ">= 0.1"),
    ("hris", "years_since_last_promotion", "BETWEEN 0 AND tenure_years"),
    ("hris", "over_time", "IN ('Yes', 'No')"),
    ("hris", "attrition", "IN ('Yes', 'No')"),
    ("ats", "time_to_hire_days", "BETWEEN 7 AND 95"),
    ("case_log", "days_to_resolve", "BETWEEN 0 AND 30"),
    ("case_log", "escalated", "IN (0, 1)"),
)

_TWO_RUN_NAME_COMPARISON = compare_first_names(
    """SELECT run_id, employee_id, true_name, candidate_name
       FROM (SELECT unnest([1, 2]) AS run_id, employee_id FROM hris
             UNION SELECT 2, employee_id FROM hris_updates)
       LEFT JOIN id_bridge USING (employee_id) LEFT JOIN ats USING (candidate_id)"""
)

EXPORT_LOAD_COUNTS = f"""
SELECT e.export_name, count(DISTINCT e.file_name) AS files, count(c.line_id) AS data_lines,
       count(c.line_id) FILTER (reason IS NULL) AS loaded_rows, count(reason) AS bad_lines,
       count(DISTINCT try_cast(fields[1] AS BIGINT)) FILTER (reason IS NULL) AS distinct_ids,
       coalesce(sum(len(fields) - list_count(fields)) FILTER (reason IS NULL), 0)::BIGINT
           AS null_fields
FROM export_lines e LEFT JOIN ({_ALL_EXPORT_LINES}) c ON c.line_id = e.line_id
WHERE e.export_name IN ('hris', 'ats', 'id_bridge', 'case_log') GROUP BY e.export_name"""

EXPORT_QUARANTINE = f"""
SELECT line_id, export_name, file_name, line_no, line, reason, bad_column
FROM ({_ALL_EXPORT_LINES}) WHERE reason IS NOT NULL"""

CASE_LISTING = (
    "SELECT case_id, email, ticket_category, days_to_resolve, escalated FROM case_log"
)

PULL_COUNTS = f"""
SELECT endpoint, {utc_date("pulled_at")} AS pull_date, count(DISTINCT payload_id) AS payloads,
       count(DISTINCT payload_id) FILTER (status IN ('http_error', 'malformed'))
           AS rejected_payloads,
       count(DISTINCT payload_id) FILTER (status = 'mismatch') AS mismatched_payloads,
       count(position) AS staged_records, count(DISTINCT id) AS distinct_ids
FROM {VALIDATED_PAYLOADS} LEFT JOIN ({_PULLED_IDS}) USING (payload_id)
WHERE endpoint IN ('employees', 'candidates', 'cases') GROUP BY endpoint, pull_date"""

REPORT_TOTALS = " UNION ALL ".join(f"""SELECT '{name}' AS report, count(*) AS row_count,
               coalesce(sum({count_column}), 0)::BIGINT AS people,
               (SELECT count(*) FROM hris) - people AS missing_people
        FROM ({query})""" for name, (query, count_column) in _STANDARD_REPORTS.items())

DEPARTMENT_SUMMARY = f"""
SELECT h.department, count(*) AS headcount, {reports_sql.TURNOVER_RATE} AS turnover_rate_pct,
       {reports_sql.OVERTIME_SHARE} AS overtime_pct, {reports_sql.STAGNANT_SHARE} AS stagnant_pct,
       {mean("annual_salary", 0)}::BIGINT AS avg_salary,
       {mean("engagement_score", 2)} AS avg_engagement,
       {mean("time_to_hire_days", 1)} AS avg_days_to_hire
FROM hris h LEFT JOIN id_bridge USING (employee_id) LEFT JOIN ats USING (candidate_id)
GROUP BY h.department"""

INTEGRATED_EMPLOYEES = ANALYTICS_READY

DATA_QUALITY_REPORT = f"""
SELECT employee_id, true_name, candidate_name, name_match_score
FROM {VALIDATED_MATCHES} WHERE name_match_score < 0.6"""

DOMAIN_AUDIT = " UNION ".join(
    f"""SELECT '{table}' AS source, #1 AS record_id, '{column}' AS column_name,
               if({column} IS NULL, 'missing', 'invalid') AS problem
        FROM {table} WHERE {column} IS NULL OR NOT ({column} {rule})"""
    for table, column, rule in _VALUE_RULES
)

QUALITY_AUDIT_TRAIL = f"""
SELECT run_id, employee_id, name_match_score,
       min(run_id) OVER (PARTITION BY employee_id) AS first_run_id
FROM {_TWO_RUN_NAME_COMPARISON} WHERE name_match_score < 0.6"""

TIER1_DEPARTMENT_METRICS = f"""
SELECT department, count(*) AS headcount,
       CASE WHEN count(*) >= 5 THEN {reports_sql.TURNOVER_RATE} END AS turnover_rate_pct,
       CASE WHEN count(engagement_score) >= 5 THEN {mean("engagement_score", 2)} END
           AS avg_engagement,
       count(*) < 5 AS suppressed
FROM hris GROUP BY department"""

TIER2_RISK_VIEW = f"""
SELECT employee_id, department, job_role, risk_segment,
       [s.feature FOR s IN held IF s.points = most][1] AS top_driver
FROM (SELECT *, list_max([s.points FOR s IN held]) AS most
      FROM (SELECT *, [s FOR s IN {RISK_SIGNALS} IF s.holds] AS held FROM {SCORED_EMPLOYEES}))"""

ANALYTICS_READY_GOVERNED = f"""
SELECT ready.* EXCLUDE (annual_salary, candidate_id), ticket_rows > 0 AS has_tickets
FROM ({ANALYTICS_READY}) ready JOIN {EMPLOYEE_TICKETS} USING (employee_id)"""

MERGED_EMPLOYEES = f"""
SELECT *, NULL::BIGINT AS last_update_id, 'untouched' AS change_type
FROM hris ANTI JOIN hris_updates USING (employee_id)
UNION ALL
SELECT {", ".join(HRIS_TYPES)}, update_id,
       if(employee_id IN (SELECT employee_id FROM hris), 'updated', 'inserted')
FROM {LATEST_UPDATES}"""

ANOMALY_ALERTS = f"""
SELECT department, attrition_rate, avg_tickets,
       'ALERT: ' || department || ' — attrition ' || rate_text AS message,
       json_object('department', department, 'attrition_rate', attrition_rate,
                   'avg_tickets', avg_tickets)::VARCHAR AS payload
FROM ({DEPARTMENT_ANOMALIES})
JOIN (SELECT department, {ATTRITION_TEXT} AS rate_text FROM hris GROUP BY department)
    USING (department)
WHERE anomaly_flag"""

EXECUTIVE_SUMMARY = f"""
SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['Total Headcount', 'Attrition Rate', 'High Risk Employees',
               'Avg Engagement Score (1-4)', 'Avg Annual Salary', 'Anomalous Departments'])
           AS metric,
       unnest(figures) AS value
FROM (SELECT [count(*)::VARCHAR, {ATTRITION_TEXT}, {HIGH_RISK_COUNT}::VARCHAR,
              printf('%.2f', {mean("engagement_score", 2, half_even)}), {SALARY_TEXT},
              (SELECT count(*) FROM ({DEPARTMENT_ANOMALIES}) WHERE anomaly_flag)::VARCHAR]
             AS figures
      FROM {SCORED_EMPLOYEES})"""

DASHBOARD_FACT = f"""
SELECT employee_id, h.department, a.hire_source, risk_score, risk_segment,
       d.attrition_rate AS dept_attrition_rate, d.anomaly_flag AS dept_anomaly_flag,
       s.attrition_rate_pct AS source_attrition_pct
FROM {SCORED_EMPLOYEES} h LEFT JOIN id_bridge USING (employee_id) LEFT JOIN ats a USING (candidate_id)
LEFT JOIN ({DEPARTMENT_ANOMALIES}) d ON d.department = h.department
LEFT JOIN ({reports_sql.HIRE_SOURCE_EFFECTIVENESS}) s ON s.hire_source = a.hire_source"""

NIGHTLY_ROW_COUNTS = f"""
SELECT 'hris' AS output_name, count(*) AS row_count FROM hris
UNION ALL SELECT 'ats', count(*) FROM ats
UNION ALL SELECT 'id_bridge', count(*) FROM id_bridge
UNION ALL SELECT 'case_log', count(*) FROM case_log
UNION ALL SELECT 'staged_records', count(*) FROM ({_PULLED_IDS})
UNION ALL SELECT 'sql_reports', sum(row_count)::BIGINT FROM ({REPORT_TOTALS})
UNION ALL SELECT 'analytics_ready', count(*) FROM hris
UNION ALL SELECT 'attrition_scored', count(*) FROM hris
UNION ALL SELECT 'data_quality_report', count(*) FROM ({DATA_QUALITY_REPORT})
UNION ALL SELECT 'feature_importance', 19
UNION ALL SELECT 'anomaly_flags', count(DISTINCT department) FROM hris
UNION ALL SELECT 'department_breakdown', count(DISTINCT department) FROM hris
UNION ALL SELECT 'alerts', count(*) FROM ({ANOMALY_ALERTS})
UNION ALL SELECT 'executive_summary', 6"""

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in EXPORT_TYPES
)

EMPLOYEE_DIRECTORY = """
SELECT employee_id, true_name, email, department, job_role
FROM hris JOIN id_bridge USING (employee_id)"""

SPELL_AUDIT = """
WITH spells AS (SELECT *, coalesce(end_date, DATE '9999-12-31') AS until FROM employment_spells)
SELECT 'spell_without_start' AS issue, spell_id AS record_id FROM spells WHERE start_date IS NULL
UNION SELECT 'spell_ends_before_start', spell_id FROM spells WHERE end_date < start_date
UNION SELECT 'spell_without_worker_type', spell_id FROM spells WHERE worker_type IS NULL
UNION SELECT 'spell_without_separation_type', spell_id FROM spells
      WHERE end_date IS NOT NULL AND separation_type IS NULL
UNION SELECT 'spell_with_regretted_dismissal', spell_id FROM spells
      WHERE separation_type = 'Involuntary' AND regretted = 1
UNION SELECT 'employee_without_spell', employee_id FROM hris ANTI JOIN spells USING (employee_id)
UNION SELECT 'employee_not_in_hris', employee_id FROM spells ANTI JOIN hris USING (employee_id)
UNION SELECT 'employee_with_overlapping_spells', employee_id
      FROM spells a JOIN spells b USING (employee_id)
      WHERE a.spell_id < b.spell_id AND a.start_date < least(a.until, b.until)
        AND b.start_date < least(a.until, b.until)
UNION SELECT 'employee_status_contradicts_spells', employee_id
      FROM hris JOIN spells USING (employee_id) GROUP BY employee_id, attrition
      HAVING bool_or(end_date IS NULL) = (attrition IS NOT DISTINCT FROM 'Yes')"""


def _line_outcomes_sql(export: str) -> str:
    types = EXPORT_TYPES[export]
    casts = ", ".join(
        f"try_cast(fields[{i}] AS {t})" for i, t in enumerate(types.values(), 1)
    )
    return f"""
        SELECT export_name,
               CASE WHEN reason IS NOT NULL THEN reason
                    WHEN id IN (SELECT {next(iter(types))} FROM {export}) THEN 'known_id'
                    WHEN record IS DISTINCT FROM first(record) OVER claims THEN 'conflicting_id'
                    WHEN row_number() OVER claims > 1 THEN 'repeated_line'
                    ELSE 'added' END AS outcome
        FROM (SELECT *, try_cast(fields[1] AS BIGINT) AS id, row({casts}) AS record
              FROM {validate_export_lines(export)})
        WINDOW claims AS (PARTITION BY reason, id ORDER BY file_name, line_no, line_id)"""


ONBOARDING_OUTCOMES = f"""
SELECT export_name, outcome, count(*) AS lines
FROM ({" UNION ALL ".join(map(_line_outcomes_sql, EXPORT_TYPES))}) GROUP BY export_name, outcome"""

_HRIS_COLUMNS_SQL = ", ".join(HRIS_TYPES)

EMPLOYEE_HISTORY = f"""
WITH records AS (
    SELECT *, NULL::BIGINT AS update_id, NULL::TIMESTAMPTZ AS valid_from FROM hris
    UNION ALL
    SELECT {_HRIS_COLUMNS_SQL}, update_id, changed_at FROM hris_updates
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY update_id DESC) = 1),
opening AS (
    SELECT * FROM records
    QUALIFY row({_HRIS_COLUMNS_SQL}) IS DISTINCT FROM
        lag(row({_HRIS_COLUMNS_SQL})) OVER (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST))
SELECT employee_id, (row_number() OVER in_time)::INTEGER AS version, * EXCLUDE (employee_id),
       lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM opening WINDOW in_time AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)"""

TICKETS_AND_ATTRITION = f"""
SELECT year(hire_date)::INTEGER AS hire_year, ticket_category, count(*) AS tickets,
       count(DISTINCT employee_id) AS employees,
       count(DISTINCT employee_id) FILTER (attrition = 'Yes') AS attritions,
       {half_up("100 * attritions", "employees", 2)} AS attrition_rate_pct
FROM hris JOIN id_bridge USING (employee_id) JOIN case_log USING (email)
LEFT JOIN ats USING (candidate_id)
GROUP BY hire_year, ticket_category ORDER BY hire_year NULLS FIRST, ticket_category NULLS FIRST"""


def _upsert_pulls_sql(table: str, endpoint: str, types: dict[str, str]) -> str:
    primary_key = next(iter(types))
    return f"""(SELECT {", ".join(types)}, payload_id
        FROM (SELECT * FROM {parse_endpoint_records(endpoint, types)} WHERE {primary_key} IS NOT NULL
              UNION ALL BY NAME SELECT * FROM {table})
        QUALIFY row_number() OVER (PARTITION BY {primary_key}
            ORDER BY pulled_at DESC NULLS LAST, payload_id DESC, position DESC) = 1)"""


INTEGRATED_PULLS = f"""
WITH staff AS MATERIALIZED {_upsert_pulls_sql("main.hris", "employees", HRIS_TYPES)},
     hired AS MATERIALIZED {_upsert_pulls_sql("main.ats", "candidates", ATS_TYPES)},
     hris AS (SELECT * EXCLUDE (payload_id) FROM staff),
     ats AS (SELECT * EXCLUDE (payload_id) FROM hired)
SELECT ready.*, staff.payload_id AS employee_payload_id, hired.payload_id AS candidate_payload_id
FROM ({ANALYTICS_READY}) ready JOIN staff USING (employee_id)
LEFT JOIN hired USING (candidate_id)"""
