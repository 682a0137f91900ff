"""Integration of HR records, hiring data and tickets into one row per employee."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide, zeroifnull

from crewlens.functions.names import match_status
from crewlens.operators.identity import link_candidates, with_name_score
from crewlens.operators.joins import lookup_join
from crewlens.operators.tickets import aggregate_tickets
from crewlens.schemas import HRIS

LINKED_COLUMNS = (
    "candidate_id",
    "hire_source",
    "time_to_hire_days",
    "hire_date",
    "name_match_score",
    "match_status",
    "ticket_count",
    "escalated_tickets",
    "avg_resolve_days",
)
ANALYTICS_READY_COLUMNS = (*HRIS.names, *LINKED_COLUMNS)
NAME_COLUMNS = ("true_name", "candidate_name")


def integrate(
    employees: DataFrame, bridge: DataFrame, ats: DataFrame, cases: DataFrame
) -> DataFrame:
    """Enrich employees with the `LINKED_COLUMNS`, both names, `has_candidate` and `ticket_rows`.

    Unmatched employees are flagged rather than dropped, since long-serving staff predate the hiring
    system. Hiring and ticket columns are joined to the narrow crosswalk first, so the wide employee
    rows are shuffled only once.
    """
    enriched = with_links(employees, build_employee_links(bridge, ats, cases))
    detail_columns = (*NAME_COLUMNS, "has_candidate", "ticket_rows")
    return enriched.select(*employees.columns, *LINKED_COLUMNS, *detail_columns)


def build_employee_links(
    bridge: DataFrame, ats: DataFrame, cases: DataFrame
) -> DataFrame:
    """Enrich the crosswalk with hiring records, name scores and ticket aggregates."""
    scored = with_name_score(link_candidates(bridge, ats))
    return lookup_join(
        scored, aggregate_tickets(cases), "email", keys_like=bridge
    ).drop("email")


def with_links(employees: DataFrame, links: DataFrame) -> DataFrame:
    """Left join any version of the employee records to the output of `build_employee_links`."""
    return (
        employees.join(links, "employee_id", "left")
        .fillna(0, ["name_match_score", "ticket_count", "ticket_rows"])
        .fillna(False, ["has_candidate"])
        .withColumns(
            {
                "match_status": match_status(),
                "escalated_tickets": zeroifnull("escalated_count"),
                "avg_resolve_days": zeroifnull(
                    try_divide("resolve_days", "resolved_tickets")
                ),
            }
        )
    )


def analytics_ready(integrated: DataFrame) -> DataFrame:
    """Return the base table for all downstream analysis, excluding names and emails."""
    return integrated.select(*ANALYTICS_READY_COLUMNS)
