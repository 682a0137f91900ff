"""DuckDB reference SQL for the queries in `periods`."""

from crewlens.plans.shared_sql import utc_date

_SPELLS = """(SELECT * FROM employment_spells
    WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
      AND coalesce(worker_type, '') NOT IN ('Contractor', 'Intern'))"""
_CALENDAR = f"""(SELECT unnest(generate_series(
        date_trunc('month', min(start_date)), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM {_SPELLS})"""
_TICKETS = f"""(SELECT DISTINCT case_id, email, {utc_date("opened_at")} AS opened_on,
        date_trunc('month', opened_on)::DATE AS month_start
    FROM case_log WHERE opened_at IS NOT NULL)"""

_ACTIVE_AT_CLOSE = """start_date <= last_day(month_start)
    AND coalesce(end_date > last_day(month_start), true)"""
_ACTIVE_AT_OPENING = (
    "start_date < month_start AND coalesce(end_date >= month_start, true)"
)
_ENDS_IN_MONTH = "end_date BETWEEN month_start AND last_day(month_start)"
_COUNT_EMPLOYEES_FILTER = "count(DISTINCT employee_id) FILTER"

HEADCOUNT_BY_MONTH = f"""
SELECT last_day(month_start) AS month_end, department, count(DISTINCT employee_id) AS headcount
FROM {_SPELLS} LEFT JOIN hris USING (employee_id) JOIN {_CALENDAR} ON {_ACTIVE_AT_CLOSE}
GROUP BY month_end, department"""

TURNOVER_BY_MONTH = f"""
SELECT * EXCLUDE (staff), separations / staff AS turnover_rate, voluntary / staff AS voluntary_rate,
       involuntary / staff AS involuntary_rate, regretted / staff AS regretted_rate
FROM (SELECT month_start,
             {_COUNT_EMPLOYEES_FILTER} ({_ACTIVE_AT_OPENING}) AS opening_headcount,
             {_COUNT_EMPLOYEES_FILTER} ({_ACTIVE_AT_CLOSE}) AS closing_headcount,
             {_COUNT_EMPLOYEES_FILTER} ({_ENDS_IN_MONTH}) AS separations,
             {_COUNT_EMPLOYEES_FILTER} ({_ENDS_IN_MONTH} AND separation_type = 'Voluntary') AS voluntary,
             {_COUNT_EMPLOYEES_FILTER} ({_ENDS_IN_MONTH} AND separation_type = 'Involuntary') AS involuntary,
             {_COUNT_EMPLOYEES_FILTER} ({_ENDS_IN_MONTH} AND separation_type = 'Voluntary' AND s.regretted = 1) AS regretted,
             nullif((opening_headcount + closing_headcount) / 2, 0) AS staff
      FROM {_CALENDAR} JOIN {_SPELLS} s ON start_date <= last_day(month_start)
      GROUP BY month_start)"""

CASE_VOLUME_BY_MONTH = f"""
SELECT month_start, tickets, count(DISTINCT employee_id) AS headcount,
       tickets / nullif(headcount, 0) AS tickets_per_employee
FROM (SELECT month_start, count(*) AS tickets FROM {_TICKETS} GROUP BY month_start)
LEFT JOIN {_SPELLS} ON {_ACTIVE_AT_CLOSE}
GROUP BY month_start, tickets"""

CASES_BEFORE_SEPARATION = f"""
SELECT separation_type, count(*) AS separations, sum(recent)::BIGINT AS tickets_last_90,
       sum(earlier)::BIGINT AS tickets_prior_90,
       count(*) FILTER (recent > earlier) AS separations_with_rise
FROM (SELECT separation_type,
             count(*) FILTER (end_date - opened_on BETWEEN 0 AND 89) AS recent,
             count(*) FILTER (end_date - opened_on BETWEEN 90 AND 179) AS earlier
      FROM employment_spells LEFT JOIN id_bridge USING (employee_id)
      LEFT JOIN {_TICKETS} USING (email)
      WHERE end_date IS NOT NULL GROUP BY spell_id, separation_type)
GROUP BY separation_type"""

DEPARTMENT_MONTHLY_SIGNALS = f"""
WITH months AS (SELECT DISTINCT month_start FROM {_TICKETS}),
staffing AS (
    SELECT employee_id, month_start, bool_or({_ACTIVE_AT_CLOSE}) AS active,
           bool_or({_ENDS_IN_MONTH}) AS separated
    FROM {_SPELLS} JOIN months ON start_date <= last_day(month_start)
    GROUP BY employee_id, month_start),
opened AS (
    SELECT employee_id, month_start, count(*) AS cases
    FROM id_bridge JOIN {_TICKETS} USING (email) GROUP BY employee_id, month_start)
SELECT month_start, department, count(*) FILTER (active) AS headcount,
       count(*) FILTER (separated) AS separations, coalesce(sum(cases), 0)::BIGINT AS tickets,
       tickets / nullif(headcount, 0) AS tickets_per_employee,
       CASE WHEN count(engagement_score) FILTER (active) >= 5
            THEN avg(engagement_score) FILTER (active) END AS avg_engagement
FROM (SELECT *, unnest((SELECT list(month_start) FROM months)) AS month_start FROM hris)
LEFT JOIN staffing USING (employee_id, month_start)
LEFT JOIN opened USING (employee_id, month_start)
GROUP BY month_start, department"""

FIRST_YEAR_RETENTION = f"""
SELECT hire_source, year(start_date)::INTEGER AS hire_year, count(*) AS hires,
       count(*) FILTER (end_date IS NULL OR end_date > anniversary) AS retained,
       retained / hires AS retention_rate
FROM (SELECT *, start_date + INTERVAL 1 YEAR AS anniversary FROM {_SPELLS}
      QUALIFY row_number() OVER (
          PARTITION BY employee_id ORDER BY start_date, end_date DESC NULLS FIRST) = 1)
JOIN id_bridge USING (employee_id) JOIN ats USING (candidate_id)
WHERE anniversary <= DATE '2025-12-31' GROUP BY hire_source, hire_year"""

RETENTION_CURVE = f"""
WITH spells AS (
    SELECT department, start_date, end_date FROM {_SPELLS} LEFT JOIN hris USING (employee_id)),
days AS (
    SELECT DISTINCT department, (end_date - start_date)::INTEGER AS tenure_days FROM spells
    WHERE end_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31')
SELECT *, product(1 - separations / at_risk) OVER (PARTITION BY department ORDER BY tenure_days)
           AS retention
FROM (SELECT d.department, tenure_days, count(*) AS at_risk,
             count(*) FILTER (start_date + tenure_days = end_date) AS separations
      FROM days d JOIN spells s ON s.department IS NOT DISTINCT FROM d.department
      WHERE start_date + tenure_days BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
        AND coalesce(start_date + tenure_days <= end_date, true)
      GROUP BY d.department, tenure_days)"""
