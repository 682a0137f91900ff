"""DuckDB reference queries for each stream's expected result after all input is processed."""

from crewlens.plans.risk_sql import DEPARTMENT_ANOMALIES
from crewlens.plans.shared_sql import (
    CASE_TYPES,
    compare_first_names,
    parse_endpoint_records,
    with_risk_scores,
    utc_date,
)

DAILY_CASE_VOLUME = f"""
SELECT {utc_date("opened_at")} AS opened_date, ticket_category, count(*) AS tickets,
       count(*) FILTER (escalated = 1) AS escalated_tickets,
       count(*) FILTER (logged_at > opened_at + INTERVAL 48 HOURS) AS late_tickets
FROM (SELECT DISTINCT * FROM case_log) GROUP BY opened_date, ticket_category"""

DEPARTMENT_FLAGS = f"""
SELECT department, attrition_rate, avg_tickets, attrition_rate_z, avg_tickets_z, anomaly_flag
FROM ({DEPARTMENT_ANOMALIES})"""

IDENTITY_REVIEW_QUEUE = f"""
SELECT candidate_id, employee_id, name_match_score,
       if(employee_id IS NULL, 'no_bridge_row', 'name_mismatch') AS reason
FROM {compare_first_names("SELECT * FROM ats LEFT JOIN id_bridge USING (candidate_id)")}
WHERE name_match_score < 0.6"""

PULLED_TICKET_SUMMARY = f"""
SELECT email, count(ticket_category) AS ticket_count,
       coalesce(sum(escalated), 0)::BIGINT AS escalated_count,
       avg(days_to_resolve) AS avg_resolve_days
FROM (SELECT * FROM {parse_endpoint_records("cases", CASE_TYPES)} WHERE case_id IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY case_id ORDER BY pulled_at DESC, payload_id DESC, position DESC) = 1)
WHERE email IS NOT NULL GROUP BY email"""

CURRENT_RISK = f"""
SELECT employee_id, update_id, department, risk_score, risk_segment,
       max(risk_score) OVER (PARTITION BY employee_id) AS peak_risk_score
FROM {with_risk_scores("hris_updates")}
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, update_id DESC) = 1"""
