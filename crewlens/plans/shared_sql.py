"""Shared SQL fragments for the DuckDB reference queries.

These are deliberately naive reimplementations that share no constants with the Spark code,
so a bug in either implementation shows up as a mismatch in the results.
"""

HRIS_TYPES = {
    "employee_id": "BIGINT",
    "age": "INTEGER",
    "department": "VARCHAR",
    "job_role": "VARCHAR",
    "tenure_years": "DOUBLE",
    "annual_salary": "BIGINT",
    "job_satisfaction": "INTEGER",
    "engagement_score": "INTEGER",
    "work_life_balance": "INTEGER",
    "over_time": "VARCHAR",
    "years_since_last_promotion": "DOUBLE",
    "performance_rating": "INTEGER",
    "work_mode": "VARCHAR",
    "attrition": "VARCHAR",
}
ATS_TYPES = {
    "candidate_id": "BIGINT",
    "candidate_name": "VARCHAR",
    "department": "VARCHAR",
    "role_hired_for": "VARCHAR",
    "hire_source": "VARCHAR",
    "time_to_hire_days": "INTEGER",
    "hire_date": "DATE",
}
BRIDGE_TYPES = {
    "employee_id": "BIGINT",
    "candidate_id": "BIGINT",
    "true_name": "VARCHAR",
    "email": "VARCHAR",
}
CASE_TYPES = {
    "case_id": "BIGINT",
    "email": "VARCHAR",
    "ticket_category": "VARCHAR",
    "days_to_resolve": "INTEGER",
    "escalated": "INTEGER",
}
EXPORT_TYPES = {
    "hris": HRIS_TYPES,
    "ats": ATS_TYPES,
    "id_bridge": BRIDGE_TYPES,
    "case_log": CASE_TYPES,
}

ATTRITION_COUNT = "count(*) FILTER (attrition = 'Yes')"
HIGH_RISK_COUNT = "count(*) FILTER (risk_score > 0.66)"

TENURE_BAND = """CASE WHEN tenure_years < 1 THEN '0-1 years' WHEN tenure_years < 2 THEN '1-2 years'
    WHEN tenure_years < 5 THEN '2-5 years' WHEN tenure_years < 10 THEN '5-10 years'
    ELSE '10+ years' END"""

RISK_SIGNALS = """[
    {feature: 'job_satisfaction', points: 15, holds: job_satisfaction <= 2},
    {feature: 'engagement_score', points: 14, holds: engagement_score <= 2},
    {feature: 'over_time', points: 13, holds: over_time = 'Yes'},
    {feature: 'work_life_balance', points: 11, holds: work_life_balance = 1},
    {feature: 'annual_salary', points: 14, holds: annual_salary < 45000},
    {feature: 'tenure_years', points: 16, holds: tenure_years <= 1.5},
    {feature: 'years_since_last_promotion', points: 9, holds: years_since_last_promotion > 3},
    {feature: 'department', points: 10, holds: department = 'Live Desk'}]"""

HIRES = """(SELECT h.*, a.hire_source, a.time_to_hire_days
    FROM hris h JOIN id_bridge USING (employee_id) JOIN ats a USING (candidate_id))"""

EMPLOYEE_TICKETS = """(
    SELECT employee_id, count(case_id) AS ticket_rows, count(ticket_category) AS ticket_count,
           coalesce(sum(escalated), 0)::BIGINT AS escalated_tickets,
           coalesce(avg(days_to_resolve), 0) AS avg_resolve_days
    FROM hris LEFT JOIN id_bridge USING (employee_id) LEFT JOIN case_log USING (email)
    GROUP BY employee_id)"""

VALIDATED_PAYLOADS = """(
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                   WHEN received_records IS NULL THEN 'malformed'
                   WHEN declared_records IS NULL THEN 'no_total'
                   WHEN declared_records <> received_records THEN 'mismatch' ELSE 'ok' END AS status
    FROM (SELECT *,
                 CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS parsable,
                 CASE WHEN json_type(parsable, '$.data') = 'ARRAY' THEN parsable END AS envelope,
                 json_array_length(envelope, '$.data')::BIGINT AS received_records,
                 CASE WHEN json_type(envelope, '$.total_records') IN ('BIGINT', 'UBIGINT')
                      THEN try_cast(envelope ->> '$.total_records' AS BIGINT)
                 END AS declared_records
          FROM api_payloads))"""


def half_up(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for a ratio of integers, rounded with ties away from zero."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif(({denominator})::HUGEINT, 0)"
    scaled_ratio = (
        f"(2 * {10**digits} * abs({num}) + abs({denom})) // (2 * abs({denom}))"
    )
    return f"((sign({num}) * sign({denom}) * ({scaled_ratio}))::DOUBLE / {10**digits})"


def half_even(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for a ratio of integers, rounded half to even. The denominator must be positive."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif(({denominator})::HUGEINT, 0)"
    doubled_num = f"(2 * {10**digits} * abs({num}))"
    tie_correction = f"({doubled_num} % (4 * {denom}) = {denom})::INTEGER"
    scaled_ratio = f"({doubled_num} + {denom}) // (2 * {denom}) - {tie_correction}"
    return f"((sign({num}) * ({scaled_ratio}))::DOUBLE / {10**digits})"


def percentage(condition: str, digits: int) -> str:
    """Build SQL for the rounded percentage of rows in a group that satisfy `condition`."""
    return half_up(f"100 * count(*) FILTER ({condition})", "count(*)", digits)


def mean(column: str, digits: int, round_fn=half_up) -> str:
    """Build SQL for the rounded mean of an integer column."""
    return round_fn(f"sum({column})", f"count({column})", digits)


def utc_date(timestamp: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def with_risk_scores(table: str) -> str:
    """Build SQL that adds rule-based risk points, score and segment to employee records."""
    return f"""(SELECT *,
        list_sum([CASE WHEN s.holds THEN s.points ELSE 0 END FOR s IN {RISK_SIGNALS}])::INTEGER
            AS risk_points,
        risk_points / 102 AS risk_score,
        CASE WHEN risk_score > 0.66 THEN 'High' WHEN risk_score > 0.33 THEN 'Medium'
             WHEN risk_score > 0 THEN 'Low' END AS risk_segment
        FROM {table})"""


def name_token(column: str, position: int) -> str:
    """Build SQL that extracts the lowercased first (1) or last (-1) token of a name."""
    return rf"lower(regexp_extract_all({column}, '[^\pZ\t-\r\x85]+')[{position}])"


def with_name_match_score(query: str) -> str:
    """Build SQL that adds the Ratcliff-Obershelp `name_match_score` for tokens `a` and `b`."""
    return f"""(WITH RECURSIVE compared AS MATERIALIZED ({query}),
        pieces(a, b, branch, x, y, common) AS (
            SELECT DISTINCT a, b, '', a, b, 0::BIGINT FROM compared
            UNION ALL
            SELECT a, b, branch || side,
                   if(side = 'l', left(x, i - 1), substr(x, i + n)),
                   if(side = 'l', left(y, j - 1), substr(y, j + n)),
                   if(side = 'l', n, 0)
            FROM (SELECT *, instr(y, substr(x, i, n)) AS j
                  FROM (SELECT *, unnest(range(1, length(x) - i + 2)) AS n
                        FROM (SELECT *, unnest(range(1, length(x) + 1)) AS i FROM pieces))
                  WHERE j > 0
                  QUALIFY row_number() OVER (PARTITION BY a, b, branch ORDER BY n DESC, i) = 1),
                 (VALUES ('l'), ('r')) sides(side))
        SELECT compared.*, coalesce(2 * common / (length(a) + length(b)), 0) AS name_match_score
        FROM compared
        LEFT JOIN (SELECT a, b, sum(common) AS common FROM pieces GROUP BY a, b) USING (a, b))"""


def compare_first_names(query: str) -> str:
    """Build SQL that scores first-name similarity for joined crosswalk and ATS rows."""
    token_exprs = (
        f"{name_token('true_name', 1)} AS a, {name_token('candidate_name', 1)} AS b"
    )
    return with_name_match_score(f"SELECT *, {token_exprs} FROM ({query})")


def parse_endpoint_records(endpoint: str, schema: dict[str, str]) -> str:
    """Build SQL that parses an endpoint's accepted payloads into typed records."""
    field_exprs = ", ".join(
        f"{_json_field(name, sql_type)} AS {name}" for name, sql_type in schema.items()
    )
    return f"""(SELECT payload_id, position, pulled_at, {field_exprs}
        FROM (SELECT *, unnest(json_extract(envelope, '$.data[*]')) AS record,
                     unnest(range(1, received_records + 1))::INTEGER AS position
              FROM {VALIDATED_PAYLOADS} WHERE endpoint = '{endpoint}'))"""


def validate_export_lines(export_name: str) -> str:
    """Build SQL that validates export data lines, adding `fields`, `reason` and `bad_column`."""
    schema = EXPORT_TYPES[export_name]
    patterns = {"DOUBLE": r"-?\d+(\.\d+)?", "DATE": r"\d{4}-\d\d-\d\d"}
    invalid_value_clauses = " ".join(
        f"""WHEN fields[{index}] IS NOT NULL AND (try_cast(fields[{index}] AS {sql_type}) IS NULL
            OR NOT regexp_full_match(fields[{index}], '{patterns.get(sql_type, "-?[0-9]+")}'))
            THEN '{name}'"""
        for index, (name, sql_type) in enumerate(schema.items(), start=1)
        if sql_type != "VARCHAR"
    )
    return f"""(SELECT *,
            CASE WHEN NOT regexp_full_match(line, '([^"]|"[^"]*")*')
                      OR len(fields) <> {len(schema)} THEN 'bad_shape'
                 WHEN fields[1] IS NULL THEN 'missing_id' END AS broken,
            CASE WHEN broken IS NOT NULL THEN NULL {invalid_value_clauses} END AS bad_column,
            CASE WHEN bad_column IS NULL THEN broken ELSE 'bad_value' END AS reason
        FROM (SELECT *,
                  [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
                   FOR f IN regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS fields
              FROM export_lines WHERE export_name = '{export_name}' AND line_no <> 1 AND line <> ''))"""


def _json_field(name: str, sql_type: str) -> str:
    cast_expr = f"try_cast(record ->> '$.{name}' AS {sql_type})"
    if sql_type in ("VARCHAR", "DATE"):
        return cast_expr
    allowed_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    return f"CASE WHEN json_type(record, '$.{name}') IN ({allowed_types}) THEN {cast_expr} END"


SCORED_EMPLOYEES = with_risk_scores("hris")

LATEST_UPDATES = """(SELECT * FROM hris_updates QUALIFY
    row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

VALIDATED_MATCHES = compare_first_names(
    """SELECT h.*, b.candidate_id, true_name, candidate_name, hire_source, time_to_hire_days,
              hire_date, a.candidate_id IS NOT NULL AS has_candidate
       FROM hris h LEFT JOIN id_bridge b USING (employee_id)
       LEFT JOIN ats a ON a.candidate_id = b.candidate_id"""
)

ATTRITION_TEXT = (
    f"printf('%.1f%%', {half_even(f'100 * {ATTRITION_COUNT}', 'count(*)', 1)})"
)
SALARY_TEXT = f"'$' || format('{{:,}}', {mean('annual_salary', 0, half_even)}::BIGINT)"
