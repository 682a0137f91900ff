"""DuckDB reference SQL for the queries in `identity`."""

from crewlens.plans.shared_sql import (
    VALIDATED_MATCHES,
    compare_first_names,
    name_token,
    with_name_match_score,
)

_EXPANDED_NICKNAMES = with_name_match_score(
    """SELECT employee_id, a, lower(full_name) AS b
       FROM validated JOIN nicknames ON lower(short_name) = validated.b"""
)
_SURNAME_MATCHES = compare_first_names(
    f"""SELECT employee_id, true_name, free.candidate_id, candidate_name
        FROM (SELECT * FROM id_bridge ANTI JOIN ats USING (candidate_id)) unlinked
        JOIN (SELECT * FROM ats ANTI JOIN id_bridge USING (candidate_id)) free
          ON {name_token("true_name", -1)} = {name_token("candidate_name", -1)}"""
)

MATCH_PASS_RATE = f"""
SELECT count(*) AS total, count(*) FILTER (name_match_score >= 0.6) AS passed,
       total - passed AS flagged,
       count(*) FILTER (name_match_score < 0.6 AND NOT has_candidate) AS flagged_without_candidate,
       passed / nullif(total, 0) AS pass_rate
FROM {VALIDATED_MATCHES}"""

NICKNAME_RESOLVED_MATCH = f"""
WITH validated AS MATERIALIZED {VALIDATED_MATCHES}
SELECT employee_id, v.name_match_score,
       greatest(v.name_match_score, max(s.name_match_score)) AS resolved_score,
       CASE WHEN resolved_score >= 0.6 THEN 'OK' ELSE 'REVIEW' END AS resolved_status
FROM validated v LEFT JOIN {_EXPANDED_NICKNAMES} s USING (employee_id)
GROUP BY employee_id, v.name_match_score"""

MISSING_LINK_SUGGESTIONS = f"""
SELECT employee_id, candidate_id, name_match_score,
       count(*) OVER (PARTITION BY employee_id) AS options
FROM {_SURNAME_MATCHES} WHERE name_match_score >= 0.6
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY name_match_score DESC, candidate_id) = 1"""

EMAIL_KEY_CHECK = """
SELECT employee_id,
       if(len(words) = 1, words[1], words[1] || '.' || words[-1]) || '@corp.example'
           AS derived_email,
       coalesce(derived_email = email, false) AS matches_stored
FROM (SELECT *,
             regexp_extract_all(lower(regexp_replace(true_name, '[^A-Za-z ]', '', 'g')), '[a-z]+')
                AS words
      FROM id_bridge)"""

KEY_AUDIT = """
SELECT 'employee_not_in_bridge' AS issue, employee_id AS record_id
      FROM hris ANTI JOIN id_bridge USING (employee_id)
UNION SELECT 'employee_without_candidate', employee_id
      FROM hris JOIN id_bridge USING (employee_id) ANTI JOIN ats USING (candidate_id)
UNION SELECT 'bridge_unknown_employee', employee_id
      FROM id_bridge ANTI JOIN hris USING (employee_id)
UNION SELECT 'candidate_not_in_bridge', candidate_id
      FROM ats ANTI JOIN id_bridge USING (candidate_id)
UNION SELECT 'candidate_shared', candidate_id
      FROM id_bridge GROUP BY candidate_id HAVING count(candidate_id) > 1
UNION SELECT 'case_unknown_email', case_id FROM case_log ANTI JOIN id_bridge USING (email)"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT x.employee_id, y.employee_id AS other FROM id_bridge x JOIN id_bridge y USING (email)
    UNION
    SELECT x.employee_id, y.employee_id FROM id_bridge x JOIN id_bridge y USING (candidate_id)),
reached(employee_id, other) AS (
    SELECT employee_id, employee_id FROM id_bridge
    UNION
    SELECT r.employee_id, l.other FROM reached r JOIN links l ON l.employee_id = r.other)
SELECT employee_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY employee_id"""

DUPLICATE_CANDIDATES = f"""
SELECT candidate_id, min(candidate_id) OVER hire AS first_candidate_id,
       count(*) OVER hire AS records
FROM (SELECT *, {name_token("candidate_name", 1)} AS given, {name_token("candidate_name", -1)} AS surname
      FROM ats)
WHERE given IS NOT NULL AND hire_date IS NOT NULL
WINDOW hire AS (PARTITION BY given, surname, hire_date, department, role_hired_for)
QUALIFY records > 1"""
