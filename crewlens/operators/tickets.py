"""HR ticket metrics per requester and per employee.

Email is the only join key between tickets and employees, and duplicate names and shared mailboxes
make it non-unique and skewed. Tickets are therefore always aggregated by email before joining to
the crosswalk; employees who share an email each get the same totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide, zeroifnull

from crewlens.functions.names import normalize_email
from crewlens.functions.rounding import rounded_ratio
from crewlens.functions.rules import expected_ticket_tenths
from crewlens.operators.joins import lookup_join


def aggregate_tickets(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute additive ticket totals per non-null email.

    `ticket_rows` counts every row, while `ticket_count` counts only those with a category.
    """
    return (
        cases.where(col("email").isNotNull())
        .groupBy(*by, "email")
        .agg(
            count("*").alias("ticket_rows"),
            count("ticket_category").alias("ticket_count"),
            zeroifnull(F.sum("escalated")).alias("escalated_count"),
            zeroifnull(F.sum("days_to_resolve")).alias("resolve_days"),
            count("days_to_resolve").alias("resolved_tickets"),
        )
    )


def with_ticket_count(
    employees: DataFrame,
    bridge: DataFrame,
    cases: DataFrame,
    measure: str = "ticket_count",
    how: str = "left",
) -> DataFrame:
    """Add one `aggregate_tickets` measure to employees, defaulting to 0 if they have no tickets.

    `how='inner'` keeps only employees present in the crosswalk.
    """
    counts = lookup_join(
        bridge, aggregate_tickets(cases).select("email", measure), "email"
    )
    joined = employees.join(counts.select("employee_id", measure), "employee_id", how)
    return joined.fillna(0, [measure])


def summarize_requesters(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return tickets, escalations and mean days to resolve (2 decimals, ties to even) per email."""
    mean_days = rounded_ratio(
        col("resolve_days"), col("resolved_tickets"), 2, half_even=True
    )
    return aggregate_tickets(cases, by).select(
        *by,
        "email",
        "ticket_count",
        "escalated_count",
        mean_days.cast("double").alias("avg_resolve_days"),
    )


def count_by_category(cases: DataFrame) -> DataFrame:
    """Count tickets per non-null category, most frequent first."""
    return (
        cases.where(col("ticket_category").isNotNull())
        .groupBy("ticket_category")
        .agg(count("*").alias("tickets"))
        .orderBy(desc("tickets"), "ticket_category")
    )


def summarize_coverage(
    employees: DataFrame, bridge: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return one row with total tickets, distinct requesters and tickets per crosswalk employee."""
    matched_count = (
        employees.join(bridge, "employee_id", "left_semi").select(count("*")).scalar()
    )
    return (
        cases.groupBy("email")
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("total_tickets"),
            count("email").alias("distinct_requesters"),
        )
        .withColumn("employees", matched_count)
        .withColumn("tickets_per_employee", try_divide("total_tickets", "employees"))
    )


def count_exact_and_normalized_matches(
    bridge: DataFrame, cases: DataFrame
) -> DataFrame:
    """Count tickets per crosswalk row by exact email and by trimmed, case-insensitive email."""
    normalized_key = normalize_email("email").alias("loose_email")
    # The normalized join implies this filter. Applying it up front lets both counts share one scan.
    totals = aggregate_tickets(cases.where(normalized_key.isNotNull()))
    exact_counts = totals.select("email", col("ticket_rows").alias("exact_tickets"))
    normalized_counts = exact_counts.groupBy(normalized_key).agg(
        F.sum("exact_tickets").alias("loose_tickets")
    )
    emails = bridge.select("employee_id", "email", normalized_key)
    joined = lookup_join(
        lookup_join(emails, exact_counts, "email"),
        normalized_counts,
        "loose_email",
        keys_like=emails,
    )
    return joined.select("employee_id", "exact_tickets", "loose_tickets").fillna(0)


def find_shared_addresses(bridge: DataFrame, cases: DataFrame) -> DataFrame:
    """Find emails shared by multiple employees and count the duplicate ticket attributions."""
    ticket_count = zeroifnull("ticket_rows")
    shared_emails = (
        bridge.where(col("email").isNotNull())
        .groupBy("email")
        .agg(
            count("*").alias("holders"),
            F.min("employee_id").alias("first_employee_id"),
            F.max("employee_id").alias("last_employee_id"),
        )
        .where(col("holders") > 1)
    )
    return shared_emails.join(aggregate_tickets(cases), "email", "left").select(
        *shared_emails.columns,
        ticket_count.alias("tickets"),
        (ticket_count * (col("holders") - 1)).alias("extra_credits"),
    )


def compare_to_expected_tickets(
    employees: DataFrame, bridge: DataFrame, cases: DataFrame
) -> DataFrame:
    """Compare each crosswalk employee's ticket count with that expected from work conditions."""
    expected_tenths = expected_ticket_tenths()
    return with_ticket_count(employees, bridge, cases, how="inner").select(
        "employee_id",
        (expected_tenths / 10).alias("expected_tickets"),
        "ticket_count",
        ((col("ticket_count") * 10 - expected_tenths) / 10).alias("gap"),
    )
