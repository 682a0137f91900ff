"""DuckDB reference SQL for the queries in `risk`."""

from crewlens.plans.shared_sql import (
    ATTRITION_TEXT,
    EMPLOYEE_TICKETS,
    HIGH_RISK_COUNT,
    LATEST_UPDATES,
    ATTRITION_COUNT,
    SALARY_TEXT,
    SCORED_EMPLOYEES,
    RISK_SIGNALS,
    TENURE_BAND,
    half_even,
    mean,
    with_risk_scores,
)

RULE_RISK_SCORE = f"""
SELECT employee_id, risk_points, risk_score, risk_segment, risk_points > 38 AS at_risk
FROM {SCORED_EMPLOYEES}"""

RULE_DRIVER_IMPORTANCE = f"""
SELECT feature, any_value(p) AS share_flagged,
       avg(abs(points / 102 * (flag - p))) AS mean_abs_contribution,
       row_number() OVER (
           ORDER BY any_value(points) * sum(flag) * sum(1 - flag) DESC, feature)::INTEGER
           AS importance_rank
FROM (SELECT *, avg(flag) OVER (PARTITION BY feature) AS p
      FROM (SELECT s.feature, s.points, if(s.holds, 1, 0) AS flag
            FROM (SELECT unnest({RISK_SIGNALS}) AS s FROM hris)))
GROUP BY feature"""

RULE_ROC_AUC = f"""
SELECT {ATTRITION_COUNT} AS leavers, count(*) - leavers AS stayers,
       (sum(mid_rank) FILTER (attrition = 'Yes') - leavers * (leavers + 1) / 2)
           / nullif(leavers * stayers, 0) AS roc_auc
FROM (SELECT attrition, rank() OVER (ORDER BY risk_points)
                        + (count(*) OVER (PARTITION BY risk_points) - 1) / 2 AS mid_rank
      FROM {SCORED_EMPLOYEES})"""

RULE_PRECISION_AT_K = f"""
SELECT employees, count(*) AS k, {ATTRITION_COUNT} AS hits, hits / k AS precision_at_k,
       min(risk_score) AS cutoff_score
FROM (SELECT *, count(*) OVER () AS employees,
             row_number() OVER (ORDER BY risk_score DESC, employee_id) AS place
      FROM {SCORED_EMPLOYEES})
WHERE place <= greatest(1, employees * 15 // 100) GROUP BY employees"""

RISK_SEGMENT_COUNTS = f"""
SELECT risk_segment, count(*) AS employees, count(*) / sum(count(*)) OVER () AS share,
       {ATTRITION_COUNT} AS leavers
FROM {SCORED_EMPLOYEES} GROUP BY risk_segment ORDER BY employees DESC, risk_segment NULLS FIRST"""

RISK_SEGMENT_MOVES = f"""
SELECT if(h.employee_id IS NULL, 'New', coalesce(h.risk_segment, 'None')) AS from_segment,
       coalesce(u.risk_segment, 'None') AS to_segment, count(*) AS employees
FROM {with_risk_scores(LATEST_UPDATES)} u LEFT JOIN {SCORED_EMPLOYEES} h ON h.employee_id = u.employee_id
GROUP BY from_segment, to_segment"""

KPI_BY_DEPARTMENT = f"""
SELECT grouping(department) = 1 AS is_total, department, count(*) AS headcount,
       {ATTRITION_COUNT} / nullif(count(*), 0) AS attrition_rate, {HIGH_RISK_COUNT} AS high_risk_count,
       avg(risk_score) AS avg_risk_score
FROM {SCORED_EMPLOYEES} GROUP BY ROLLUP (department)"""

AVG_RISK_BY_TENURE = f"""
SELECT {TENURE_BAND} AS tenure_band, count(*) AS employees, avg(risk_score) AS avg_risk_score
FROM {SCORED_EMPLOYEES} GROUP BY tenure_band"""

SALARY_RISK_BINS = f"""
SELECT floor(annual_salary / 10000)::BIGINT * 10000 AS salary_from,
       least(9, risk_points * 10 // 102) AS risk_bin, count(*) AS employees,
       avg(risk_score) AS avg_risk_score
FROM {SCORED_EMPLOYEES} GROUP BY salary_from, risk_bin"""

HIRE_SOURCE_RISK = f"""
SELECT hire_source, count(*) AS employees, {ATTRITION_COUNT} / count(*) AS attrition_rate,
       avg(risk_score) AS avg_risk_score, {HIGH_RISK_COUNT} AS high_risk_count
FROM {SCORED_EMPLOYEES} LEFT JOIN id_bridge USING (employee_id) LEFT JOIN ats USING (candidate_id)
GROUP BY hire_source"""

HIGH_RISK_LIST = f"""
SELECT employee_id, department, job_role, tenure_years, annual_salary, job_satisfaction,
       engagement_score, over_time, risk_score
FROM {SCORED_EMPLOYEES} WHERE risk_score > 0.66 ORDER BY risk_score DESC, employee_id"""

DEPARTMENT_BREAKDOWN = f"""
SELECT department, count(*) AS headcount, {ATTRITION_TEXT} AS attrition_rate,
       {SALARY_TEXT} AS avg_salary, {mean("engagement_score", 3, half_even)} AS avg_engagement,
       {HIGH_RISK_COUNT} AS high_risk_count
FROM {SCORED_EMPLOYEES} WHERE department IS NOT NULL GROUP BY department ORDER BY department"""

DEPARTMENT_ANOMALIES = f"""
SELECT *,
       (attrition_rate - avg(attrition_rate) OVER ())
           / nullif(stddev_samp(attrition_rate) OVER (), 0) AS attrition_rate_z,
       (avg_tickets - avg(avg_tickets) OVER ())
           / nullif(stddev_samp(avg_tickets) OVER (), 0) AS avg_tickets_z,
       coalesce(attrition_rate_z > 0.8 AND avg_tickets_z > 0.8, false) AS anomaly_flag
FROM (SELECT department, count(*) AS headcount, {ATTRITION_COUNT} / count(*) AS attrition_rate,
             avg(engagement_score) AS avg_engagement, avg(ticket_count) AS avg_tickets,
             {HIGH_RISK_COUNT} AS high_risk_count
      FROM {SCORED_EMPLOYEES} JOIN {EMPLOYEE_TICKETS} USING (employee_id)
      WHERE department IS NOT NULL GROUP BY department)"""

RISK_CALIBRATION = f"""
SELECT least(risk_points * 10 // 102, 9)::INTEGER AS risk_bin, count(*) AS employees,
       avg(risk_score) AS avg_risk_score, {ATTRITION_COUNT} / count(*) AS attrition_rate,
       sum({ATTRITION_COUNT}) OVER (ORDER BY risk_bin DESC) / nullif(sum({ATTRITION_COUNT}) OVER (), 0)
           AS leavers_reached
FROM {SCORED_EMPLOYEES} GROUP BY risk_bin ORDER BY risk_bin DESC"""
