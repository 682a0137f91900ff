"""Identity resolution and match validation across systems using the crosswalk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    struct,
    to_json,
    try_divide,
    when,
)

from crewlens.functions.names import (
    EMAIL_DOMAIN,
    email_key,
    first_token,
    is_match,
    last_token,
    match_status,
)
from crewlens.functions.reuse import evaluate_once
from crewlens.functions.similarity import similarity_ratio
from crewlens.operators.components import connected_components
from crewlens.operators.joins import lookup_join
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table

QUALITY_REPORT_COLUMNS = (
    "employee_id",
    "true_name",
    "candidate_name",
    "name_match_score",
)


def link_candidates(bridge: DataFrame, ats: DataFrame, how: str = "left") -> DataFrame:
    """Join the crosswalk to hiring records, setting `has_candidate` to true on matched rows.

    The department at hire is dropped because reports use the current department.
    """
    candidates = ats.drop("department").withColumn("has_candidate", lit(True))
    return lookup_join(bridge, candidates, "candidate_id", how)


def with_hiring_record(
    employees: DataFrame, bridge: DataFrame, ats: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `hire_source` and `time_to_hire_days`; an 'inner' join keeps only linked employees."""
    hiring_records = link_candidates(bridge, ats, "inner")
    return employees.join(
        hiring_records.select("employee_id", "hire_source", "time_to_hire_days"),
        "employee_id",
        how,
    )


def with_name_score(links: DataFrame) -> DataFrame:
    """Add `name_match_score`, the similarity between the employee and candidate first names."""
    tokens = {
        "_known": first_token("true_name"),
        "_typed": first_token("candidate_name"),
    }
    score = evaluate_once(similarity_ratio("_known", "_typed"))
    return links.withColumns(tokens).withColumn("name_match_score", score).drop(*tokens)


def validate_identities(
    employees: DataFrame, bridge: DataFrame, ats: DataFrame
) -> DataFrame:
    """Add both names and their match score to every employee row. Unlinked employees score 0."""
    scored = with_name_score(link_candidates(bridge, ats))
    links = scored.select(*QUALITY_REPORT_COLUMNS, "has_candidate")
    unlinked_defaults = {"name_match_score": 0.0, "has_candidate": False}
    return employees.join(links, "employee_id", "left").fillna(unlinked_defaults)


def get_flagged_matches(validated: DataFrame) -> DataFrame:
    """Return the employees whose match needs manual review, with both names unchanged."""
    return validated.where(~is_match()).select(*QUALITY_REPORT_COLUMNS)


def match_summary(validated: DataFrame) -> DataFrame:
    """Return a one-row summary of how many employees passed validation or were flagged."""
    passed = count_if(is_match())
    total = count("*")
    return validated.agg(
        total.alias("total"),
        passed.alias("passed"),
        (total - passed).alias("flagged"),
        count_if(~col("has_candidate")).alias("flagged_without_candidate"),
        try_divide(passed, total).alias("pass_rate"),
    )


def resolve_nicknames(
    employees: DataFrame, bridge: DataFrame, ats: DataFrame, nicknames: DataFrame
) -> DataFrame:
    """Return each employee's name score and the best score after expanding candidate nicknames."""
    nickname_lookup = nicknames.select(
        lower("short_name").alias("typed"), lower("full_name").alias("spelled_out")
    )
    employee_first_name = first_token("true_name")
    candidate_first_name = first_token("candidate_name").alias("typed")
    names = link_candidates(bridge, ats, "inner").select(
        "employee_id", employee_first_name.alias("known"), candidate_first_name
    )
    names_differ = col("known") != col("typed")
    best_scores = (
        lookup_join(names, nickname_lookup.dropna().distinct(), "typed")
        .select(
            "employee_id",
            similarity_ratio("known", "typed").alias("as_typed"),
            when(names_differ, similarity_ratio("known", "spelled_out")).alias(
                "as_spelled_out"
            ),
        )
        .groupBy("employee_id")
        .agg(
            F.max("as_typed").alias("name_match_score"),
            F.max(greatest("as_typed", "as_spelled_out")).alias("resolved_score"),
        )
    )
    return (
        employees.select("employee_id")
        .join(best_scores, "employee_id", "left")
        .fillna(0.0, ["name_match_score", "resolved_score"])
        .withColumn("resolved_status", match_status("resolved_score"))
    )


def check_email_keys(bridge: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Derive the expected email from each name and flag whether it equals the stored email."""
    matches_stored = coalesce(col("derived_email") == col("email"), lit(False))
    return bridge.withColumn("derived_email", email_key("true_name", domain)).select(
        "employee_id", "derived_email", matches_stored.alias("matches_stored")
    )


def find_duplicate_hires(ats: DataFrame) -> DataFrame:
    """Find hiring records with the same first name, last name, hire date, department and role.

    Each row includes the smallest `candidate_id` in its group and the group size as `records`.
    """
    first_name = first_token("candidate_name")
    last_name = last_token("candidate_name")
    dedup_key = struct(
        first_name, last_name, "hire_date", "department", "role_hired_for"
    )
    keyed = ats.where(first_name.isNotNull() & col("hire_date").isNotNull()).select(
        "candidate_id", to_json(dedup_key).alias("hire")
    )
    duplicates = _link_by_shared_key(materialize_table(keyed), "hire", "candidate_id")
    return duplicates.toDF("candidate_id", "first_candidate_id", "records")


def cluster_identities(bridge: DataFrame) -> DataFrame:
    """Cluster crosswalk rows that are transitively linked by a shared candidate id or email."""
    links = union_by_name(
        _link_by_shared_key(bridge, key, "employee_id")
        for key in ("candidate_id", "email")
    )
    members = connected_components(links.drop("holders")).toDF(
        "employee_id", "cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = lookup_join(members, cluster_sizes, "cluster_id").unionByName(
        cluster_sizes.withColumn("employee_id", col("cluster_id"))
    )
    return bridge.join(clustered, "employee_id", "left").select(
        "employee_id",
        coalesce("cluster_id", "employee_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _link_by_shared_key(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Link rows that share a key to the group's smallest id: n links instead of all pairs."""
    duplicate_keys = (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(id_column).alias("first_holder"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    linked = lookup_join(df, duplicate_keys, key, "inner", spread_by=id_column)
    return linked.select(id_column, "first_holder", "holders")
