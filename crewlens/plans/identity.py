"""Identity resolution queries across the HRIS, ATS and case log."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.functions.names import EMAIL_DOMAIN
from crewlens.operators import identity
from crewlens.operators.audits import audit_keys
from crewlens.operators.linking import suggest_links
from crewlens.sources.tables import CORE_TABLES, read_table, read_tables


def match_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees who pass or are flagged by the cross-system first-name check."""
    tables = read_tables(spark, data_dir, "hris", "id_bridge", "ats")
    return identity.match_summary(identity.validate_identities(*tables))


def nickname_resolved_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore identity matches with known nicknames expanded to avoid unnecessary reviews."""
    tables = read_tables(spark, data_dir, "hris", "id_bridge", "ats", "nicknames")
    return identity.resolve_nicknames(*tables)


def missing_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ATS records for unlinked crosswalk rows using name matching."""
    return suggest_links(*read_tables(spark, data_dir, "id_bridge", "ats"))


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate hires with different candidate IDs, which inflate hiring counts."""
    return identity.find_duplicate_hires(read_table(spark, data_dir, "ats"))


def email_key_check(
    spark: SparkSession, data_dir: str, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Compare each stored email with the standard address derived from the employee's name."""
    return identity.check_email_keys(read_table(spark, data_dir, "id_bridge"), domain)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with join key integrity issues across the three systems."""
    return audit_keys(*read_tables(spark, data_dir, *CORE_TABLES))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crosswalk rows by shared candidate ID or email so they can be resolved together."""
    return identity.cluster_identities(read_table(spark, data_dir, "id_bridge"))
