"""Run an analyst's ad hoc SQL query and publish the result."""

import re

from pyspark.sql import DataFrame, SparkSession

from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import CORE_TABLES, read_tables

# Attrition by ticket category and hire year. Both sides are pre-aggregated by email before the
# join, so a shared mailbox does not cause join fan-out.
TICKETS_AND_ATTRITION = """
WITH holders AS (
    SELECT email, year(hire_date) AS hire_year, count(*) AS people,
           count_if(attrition = 'Yes') AS leavers
    FROM hris JOIN id_bridge USING (employee_id) LEFT JOIN ats USING (candidate_id)
    GROUP BY ALL),
requests AS (SELECT email, ticket_category, count(*) AS raised FROM case_log GROUP BY ALL)
SELECT hire_year, ticket_category, sum(people * raised) AS tickets, sum(people) AS employees,
       sum(leavers) AS attritions,
       double(round(CAST(100 * sum(leavers) AS DECIMAL(19, 0)) / sum(people), 2))
           AS attrition_rate_pct
FROM holders JOIN requests USING (email)
GROUP BY hire_year, ticket_category
ORDER BY hire_year, ticket_category"""


def sql_text_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = TICKETS_AND_ATTRITION,
    report_name: str = "tickets_and_leaving",
) -> DataFrame:
    """Run a SQL query over the four source tables and publish the result as a table and as CSV.

    Each report is written to a subfolder named `report_name` and replaces only its own output.
    """
    if not re.fullmatch(r"[^\W_][\w-]*", report_name):
        raise ValueError("a report name consists of letters, digits, '_' and '-'")
    result = run_query(spark, data_dir, statement)
    with OutputFolder(spark, output_dir).subfolder(report_name).publish() as release:
        return release.write_with_csv(report_name, result)


def run_query(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a query that references the four source tables by name.

    The names are CTEs scoped to this query, so reports on different folders can share a session.
    """
    tables = dict(
        zip(CORE_TABLES, read_tables(spark, data_dir, *CORE_TABLES), strict=True)
    )
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **tables)
