"""Queries on HR tickets and their requesters."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators import sketches, tickets
from crewlens.sources.tables import read_table, read_tables


def case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket count, escalation count and mean resolution time per requester."""
    return tickets.summarize_requesters(read_table(spark, data_dir, "case_log"))


def case_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by category."""
    return tickets.count_by_category(read_table(spark, data_dir, "case_log"))


def case_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tickets, distinct requesters and tickets per employee."""
    return tickets.summarize_coverage(
        *read_tables(spark, data_dir, "hris", "id_bridge", "case_log")
    )


def employee_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per employee by exact and normalized email to show what exact joins miss."""
    return tickets.count_exact_and_normalized_matches(
        *read_tables(spark, data_dir, "id_bridge", "case_log")
    )


def email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails shared by multiple employees and the resulting ticket overcount."""
    return tickets.find_shared_addresses(
        *read_tables(spark, data_dir, "id_bridge", "case_log")
    )


def ticket_rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's ticket count with the count expected from their HRIS attributes."""
    return tickets.compare_to_expected_tickets(
        *read_tables(spark, data_dir, "hris", "id_bridge", "case_log")
    )


def approx_distinct_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct requesters per month, per year and overall."""
    return sketches.estimate_distinct_requesters(
        read_table(spark, data_dir, "case_log")
    )


def approx_frequent_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails with at least 0.5% of all tickets, usually shared mailboxes that skew counts."""
    return sketches.find_frequent_requesters(
        *read_tables(spark, data_dir, "case_log", "id_bridge")
    )
