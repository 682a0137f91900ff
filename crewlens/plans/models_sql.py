"""DuckDB reference SQL for the model's input tables. Model outputs have no SQL equivalent."""

from crewlens.plans.shared_sql import EMPLOYEE_TICKETS, HRIS_TYPES, VALIDATED_MATCHES

_CATEGORY_CODE_EXPRS = ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce(ready.{name}, 'nan'))::INTEGER - 1 AS {name}"
    for name in (
        "department",
        "job_role",
        "over_time",
        "work_mode",
        "hire_source",
        "match_status",
    )
)

ANALYTICS_READY = f"""
SELECT {", ".join(HRIS_TYPES)}, candidate_id, hire_source, time_to_hire_days, hire_date,
       name_match_score, if(name_match_score >= 0.6, 'OK', 'REVIEW') AS match_status,
       ticket_count, escalated_tickets, avg_resolve_days
FROM {VALIDATED_MATCHES} JOIN {EMPLOYEE_TICKETS} USING (employee_id)"""

FEATURE_MATRIX = f"""
SELECT employee_id, if(attrition = 'Yes', 1, 0) AS label,
       * EXCLUDE (employee_id, candidate_id, hire_date, attrition) REPLACE ({_CATEGORY_CODE_EXPRS})
FROM ({ANALYTICS_READY}) ready"""
