"""DuckDB reference SQL for the queries in `reports`."""

from crewlens.plans.shared_sql import (
    EMPLOYEE_TICKETS,
    HIRES,
    ATTRITION_COUNT,
    TENURE_BAND,
    half_even,
    half_up,
    mean,
    percentage,
)

TURNOVER_RATE = percentage("attrition = 'Yes'", 2)
OVERTIME_SHARE = percentage("over_time = 'Yes'", 1)
STAGNANT_SHARE = percentage("years_since_last_promotion > 3", 1)

_PROMOTION_GAP_NANOYEARS_SUM = "sum(round(years_since_last_promotion * 1e9)::HUGEINT)"
_OVERTIME_ATTRITION_COUNT = "count(*) FILTER (over_time = 'Yes' AND attrition = 'Yes')"

TURNOVER_OVERALL = f"""
SELECT count(*) AS total_employees, {ATTRITION_COUNT} AS total_attrition,
       {TURNOVER_RATE} AS turnover_rate_pct
FROM hris"""

TURNOVER_BY_DEPT = f"""
SELECT department, count(*) AS headcount, {ATTRITION_COUNT} AS attritions,
       {TURNOVER_RATE} AS turnover_rate_pct
FROM hris GROUP BY department ORDER BY turnover_rate_pct DESC, department NULLS FIRST"""

TURNOVER_BY_TENURE = f"""
SELECT {TENURE_BAND} AS tenure_band, count(*) AS headcount, {TURNOVER_RATE} AS turnover_rate_pct
FROM hris GROUP BY tenure_band ORDER BY turnover_rate_pct DESC, tenure_band"""

COMP_ANALYSIS = f"""
SELECT department, count(*) AS headcount, min(annual_salary) AS min_salary,
       {mean("annual_salary", 0)}::BIGINT AS avg_salary, max(annual_salary) AS max_salary,
       {half_up("100 * (max_salary::HUGEINT - min_salary)", "min_salary", 1)} AS salary_range_pct
FROM hris GROUP BY department ORDER BY avg_salary DESC, department NULLS FIRST"""

ENGAGEMENT_BY_DEPT = f"""
SELECT department, {mean("engagement_score", 2)} AS avg_engagement,
       count(*) FILTER (engagement_score <= 2) AS low_engagement_count, count(*) AS headcount,
       {percentage("engagement_score <= 2", 1)} AS low_engagement_pct
FROM hris GROUP BY department ORDER BY low_engagement_pct DESC, department NULLS FIRST"""

ENGAGEMENT_SUPPRESSED = f"""
SELECT department, job_role, work_mode, count(*) AS headcount,
       CASE WHEN count(engagement_score) >= 5 THEN {mean("engagement_score", 2)} END
           AS avg_engagement,
       count(engagement_score) < 5 AS suppressed
FROM hris GROUP BY department, job_role, work_mode"""

OVERTIME_BY_DEPT = f"""
SELECT department, count(*) AS headcount, count(*) FILTER (over_time = 'Yes') AS overtime_count,
       {OVERTIME_SHARE} AS overtime_pct,
       {half_up(f"100 * {_OVERTIME_ATTRITION_COUNT}", "overtime_count", 1)} AS overtime_attrition_pct
FROM hris GROUP BY department ORDER BY overtime_pct DESC, department NULLS FIRST"""

PROMOTION_GAP = f"""
SELECT department,
       {half_up(_PROMOTION_GAP_NANOYEARS_SUM, "1000000000 * count(years_since_last_promotion)", 2)}
           AS avg_years_since_promo,
       count(*) FILTER (years_since_last_promotion > 3) AS stagnant_count, count(*) AS headcount,
       {STAGNANT_SHARE} AS stagnant_pct
FROM hris GROUP BY department ORDER BY stagnant_pct DESC, department NULLS FIRST"""

TIME_TO_HIRE = f"""
SELECT department, count(*) AS hires, {mean("time_to_hire_days", 1)} AS avg_days_to_hire,
       min(time_to_hire_days) AS min_days, max(time_to_hire_days) AS max_days
FROM {HIRES} GROUP BY department ORDER BY avg_days_to_hire DESC, department NULLS FIRST"""

TIME_TO_HIRE_MEDIAN = f"""
SELECT department, count(*) AS hires, median(time_to_hire_days::DOUBLE) AS median_days
FROM {HIRES} GROUP BY department"""

HIRE_SOURCE_EFFECTIVENESS = f"""
SELECT hire_source, count(*) AS total_hires, {ATTRITION_COUNT} AS attritions,
       {TURNOVER_RATE} AS attrition_rate_pct
FROM {HIRES} GROUP BY hire_source ORDER BY attrition_rate_pct, hire_source NULLS FIRST"""

HIRING_SOURCE_SUMMARY = f"""
SELECT hire_source, count(*) AS candidates,
       {mean("time_to_hire_days", 1, half_even)} AS avg_time_to_hire
FROM ats WHERE hire_source IS NOT NULL GROUP BY hire_source"""

TICKET_VS_ATTRITION = f"""
SELECT CASE WHEN ticket_rows BETWEEN 1 AND 3 THEN '1-3 tickets'
            WHEN ticket_rows BETWEEN 4 AND 7 THEN '4-7 tickets'
            ELSE '8+ tickets' END AS ticket_band,
       count(*) AS employees, {TURNOVER_RATE} AS attrition_rate_pct
FROM hris JOIN {EMPLOYEE_TICKETS} USING (employee_id)
GROUP BY ticket_band ORDER BY attrition_rate_pct DESC, ticket_band"""

TICKET_VS_ATTRITION_NULL_SAFE = f"""
SELECT CASE WHEN ticket_rows = 0 THEN '0 tickets' WHEN ticket_rows <= 3 THEN '1-3 tickets'
            WHEN ticket_rows <= 7 THEN '4-7 tickets'
            ELSE '8+ tickets' END AS ticket_band,
       count(*) AS employees, {TURNOVER_RATE} AS attrition_rate_pct
FROM hris JOIN {EMPLOYEE_TICKETS} USING (employee_id)
GROUP BY ticket_band ORDER BY attrition_rate_pct DESC, ticket_band"""

DEPARTMENT_COUNTS = """
SELECT department, count(*) AS headcount FROM hris WHERE department IS NOT NULL
GROUP BY department ORDER BY headcount DESC, department"""
