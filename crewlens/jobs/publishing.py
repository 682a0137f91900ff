"""Publish the standard reports as tables and CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from crewlens.errors import require
from crewlens.operators import reports
from crewlens.operators.identity import with_hiring_record
from crewlens.operators.tickets import with_ticket_count
from crewlens.operators.totals import StaffTotals
from crewlens.runtime.frames import create_literal_df, union_by_name, count_parquet_rows
from crewlens.runtime.scratch import materialize_table
from crewlens.runtime.session import run_concurrently
from crewlens.schemas import LONG, STRING, build_schema
from crewlens.sinks.releases import OutputFolder, Release
from crewlens.sinks.views import create_or_replace_views
from crewlens.sources.tables import CORE_TABLES, read_tables

_TOTALS_SCHEMA = build_schema(
    report=STRING, row_count=LONG, people=LONG, missing_people=LONG
)
_HEADCOUNT_COLUMNS = {
    "total_employees",
    "headcount",
    "hires",
    "total_hires",
    "employees",
}


def publish_sql_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the ten standard reports as tables and CSV, and return their validated totals.

    If `database` is given, each report is also registered there as a view.
    """
    output = OutputFolder(spark, output_dir)
    totals_df = publish_reports(*read_tables(spark, data_dir, *CORE_TABLES), output)
    if database:
        create_or_replace_views(
            output.latest(), (row.report for row in totals_df.collect()), database
        )
    return totals_df


def publish_reports(
    employees: DataFrame,
    bridge: DataFrame,
    ats: DataFrame,
    cases: DataFrame,
    output: OutputFolder,
) -> DataFrame:
    """Publish all ten reports in one release, provided each matches its expected headcount.

    The two hiring reports cover employees with a hiring record; the others cover all employees.
    """
    hires_df = materialize_table(
        with_hiring_record(employees, bridge, ats, "inner").select(
            "department", "attrition", "hire_source", "time_to_hire_days"
        )
    )
    employee_tickets_df = with_ticket_count(
        employees, bridge, cases, measure="ticket_rows"
    )
    staff_totals = StaffTotals.of(employees)
    workforce_reports = {
        "ticket_vs_attrition": reports.ticket_attrition(
            employee_tickets_df, zero_band=False
        ),
        "turnover_overall": reports.overall_turnover(staff_totals),
        "turnover_by_dept": reports.department_turnover(staff_totals),
        "turnover_by_tenure": reports.tenure_turnover(staff_totals),
        "comp_analysis": reports.compensation(staff_totals),
        "engagement_by_dept": reports.engagement(staff_totals),
        "overtime_by_dept": reports.overtime(staff_totals),
        "promotion_gap": reports.promotion_gaps(employees),
    }
    hiring_reports = {
        "time_to_hire": reports.hiring_speed(hires_df),
        "hire_source_effectiveness": reports.source_attrition(hires_df),
    }
    total_headcount = workforce_reports["turnover_overall"].first().total_employees
    hire_count = count_parquet_rows(output.spark, {"hires": hires_df})["hires"]
    with output.publish() as release:
        all_reports = workforce_reports | hiring_reports
        write_tasks = [
            partial(_write_report, release, *report) for report in all_reports.items()
        ]
        totals = _read_report_totals(
            dict(
                zip(
                    all_reports,
                    run_concurrently(output.spark, write_tasks),
                    strict=True,
                )
            )
        )
        for name, _, headcount in totals:
            expected = hire_count if name in hiring_reports else total_headcount
            require(
                headcount == expected,
                f"{name} covers {headcount} people instead of {expected}",
            )
    summary = (
        (name, row_count, headcount, total_headcount - headcount)
        for name, row_count, headcount in totals
    )
    return create_literal_df(output.spark, summary, _TOTALS_SCHEMA)


def department_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the department metrics in wide format, as a table and as CSV."""
    employees = with_hiring_record(
        *read_tables(spark, data_dir, "hris", "id_bridge", "ats")
    )
    with OutputFolder(spark, output_dir).publish() as release:
        return release.write_with_csv(
            "department_summary", reports.department_overview(employees)
        )


def _write_report(release: Release, name: str, report: DataFrame) -> DataFrame:
    """Write a report and return a marker per table row (`in_table`, `people`) and CSV row (`in_csv`)."""
    (headcount_column,) = _HEADCOUNT_COLUMNS.intersection(report.columns)
    release.write_with_csv(name, report)
    table_df = (
        release.read(name).select(headcount_column, lit(1)).toDF("people", "in_table")
    )
    csv_df = release.read_csv(name).select(lit(1).alias("in_csv"))
    return union_by_name([table_df, csv_df])


def _read_report_totals(
    written_reports: dict[str, DataFrame],
) -> list[tuple[str, int, int]]:
    """Return each written report's name, row count and headcount, computed in a single query."""
    combined_df = union_by_name(
        df.withColumn("report", lit(name)) for name, df in written_reports.items()
    )
    agg_exprs = count("in_table"), count("in_csv"), zeroifnull(F.sum("people"))
    counts_by_report = {
        name: counts
        for name, *counts in combined_df.groupBy("report").agg(*agg_exprs).collect()
    }
    totals = []
    for name in written_reports:
        row_count, csv_row_count, headcount = counts_by_report.get(name, (0, 0, 0))
        require(
            csv_row_count == row_count,
            f"the table and the CSV of {name} differ in length",
        )
        totals.append((name, row_count, headcount))
    return totals
