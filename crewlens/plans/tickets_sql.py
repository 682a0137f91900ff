"""DuckDB SQL equivalents of the queries in `tickets`."""

from crewlens.plans.shared_sql import EMPLOYEE_TICKETS, half_even, mean

CASE_SUMMARY = f"""
SELECT email, count(ticket_category) AS ticket_count,
       coalesce(sum(escalated), 0)::BIGINT AS escalated_count,
       {mean("days_to_resolve", 2, half_even)} AS avg_resolve_days
FROM case_log WHERE email IS NOT NULL GROUP BY email"""

CASE_CATEGORY_COUNTS = """
SELECT ticket_category, count(*) AS tickets FROM case_log WHERE ticket_category IS NOT NULL
GROUP BY ticket_category ORDER BY tickets DESC, ticket_category"""

CASE_COVERAGE = """
SELECT *, total_tickets / nullif(employees, 0) AS tickets_per_employee
FROM (SELECT count(*) AS total_tickets, count(DISTINCT email) AS distinct_requesters,
             (SELECT count(*) FROM hris JOIN id_bridge USING (employee_id)) AS employees
      FROM case_log)"""

EMPLOYEE_TICKET_COUNTS = """
SELECT employee_id, exact_tickets, loose_tickets
FROM (SELECT employee_id, count(case_id) AS exact_tickets
      FROM id_bridge LEFT JOIN case_log USING (email) GROUP BY employee_id)
JOIN (SELECT employee_id, count(case_id) AS loose_tickets
      FROM id_bridge b
      LEFT JOIN case_log c ON lower(trim(c.email, ' ')) = lower(trim(b.email, ' '))
      GROUP BY employee_id) USING (employee_id)"""

EMAIL_COLLISIONS = """
SELECT *, tickets * (holders - 1) AS extra_credits
FROM (SELECT email, count(*) AS holders, min(employee_id) AS first_employee_id,
             max(employee_id) AS last_employee_id,
             (SELECT count(*) FROM case_log c WHERE c.email = b.email) AS tickets
      FROM id_bridge b GROUP BY email HAVING count(email) > 1)"""

TICKET_RATE_GAP = f"""
SELECT employee_id, expected::DOUBLE AS expected_tickets, ticket_count,
       (ticket_count - expected)::DOUBLE AS gap
FROM (SELECT *, 1.8 + if(job_satisfaction <= 2, 2.4, 0) + if(engagement_score <= 2, 1.6, 0)
                + if(work_life_balance = 1, 1.9, 0) + if(over_time = 'Yes', 0.9, 0)
                + if(department = 'Live Desk', 1.1, 0) AS expected
      FROM hris JOIN id_bridge USING (employee_id) JOIN {EMPLOYEE_TICKETS} USING (employee_id))"""

FREQUENT_REQUESTERS = """
SELECT email, count(*) AS tickets,
       (SELECT count(*) FROM id_bridge b WHERE b.email = c.email) AS holders
FROM case_log c WHERE email IS NOT NULL
GROUP BY email HAVING 200 * count(*) >= (SELECT count(email) FROM case_log)"""
