"""End-to-end pipeline from raw CSV exports to reports, model scores, alerts and executive sheets.

This is the nightly pipeline with a different first stage, so it resumes and publishes the same way.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from crewlens.errors import require
from crewlens.jobs import modelling, nightly
from crewlens.model.boosting import DEFAULT_TREE_SETTINGS, TreeSettings
from crewlens.operators.joins import group_key, lookup_join
from crewlens.runtime.frames import count_rows, union_by_name
from crewlens.runtime.scratch import materialize_table
from crewlens.runtime.session import run_concurrently
from crewlens.schemas import EXPORT_LINES, TABLES
from crewlens.sinks.outbox import Notifier
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.exports import bad_lines, is_data_line, parse_export_rows
from crewlens.sources.tables import CORE_TABLES, read_table

QUARANTINE = "quarantine"
# Exports with one record per ID. The ticket log is not deduplicated.
KEYED_EXPORTS = ("hris", "id_bridge", "ats")


def refresh_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    notify: Notifier | None = None,
) -> DataFrame:
    """Load the four CSV exports and publish all outputs that depend only on them.

    Returns each loaded employee's match status, ticket count and model score, with their
    department's turnover rate and anomaly flag.
    """
    run = nightly.start_run(
        data_dir, OutputFolder(spark, output_dir), run_id, settings, notify
    )
    stages = {name: stage for name, stage in nightly.STAGES.items() if name != "pulls"}
    nightly.complete_run(run, stages | {"sources": (_load_exports, None)})
    return _build_overview(run)


def _load_exports(run: nightly.RunContext, folder: OutputFolder) -> nightly.RowCounts:
    """Publish the typed tables, quarantining malformed lines and duplicates in keyed exports."""
    lines = read_table(folder.spark, run.data_dir, "export_lines")
    tables = {"case_log": parse_export_rows(lines, "case_log")}
    rejected = [bad_lines(lines)]
    splits = run_concurrently(
        folder.spark, [partial(_split_duplicates, lines, n) for n in KEYED_EXPORTS]
    )
    for name, (deduplicated, duplicates) in zip(KEYED_EXPORTS, splits, strict=True):
        tables[name] = deduplicated
        rejected.append(
            duplicates.select(*EXPORT_LINES.names, lit("repeated_id").alias("reason"))
        )
    typed_tables = {name: df.to(TABLES[name]) for name, df in tables.items()}
    with folder.publish() as release:
        counts = count_rows(
            release.write_all({**typed_tables, QUARANTINE: union_by_name(rejected)})
        )
        input_count = lines.where(
            col("export_name").isin(*CORE_TABLES) & is_data_line()
        ).count()
        require(sum(counts.values()) == input_count, "export lines are unaccounted for")
    return counts


def _split_duplicates(lines: DataFrame, export: str) -> tuple[DataFrame, DataFrame]:
    """Split an export's valid rows into the first occurrence of each ID and its duplicates.

    Only duplicate IDs are joined back, which avoids shuffling the rows when duplicates are few.
    """
    df = materialize_table(parse_export_rows(lines, export, EXPORT_LINES.names))
    key = TABLES[export].names[0]
    id_stats = df.groupBy(key).agg(
        F.min("line_id").alias("first_line"), count("*").alias("lines")
    )
    duplicate_ids = materialize_table(id_stats.where(col("lines") > 1).drop("lines"))
    df = lookup_join(df, duplicate_ids, key, spread_by="line_id")
    is_first = col("line_id") == coalesce("first_line", "line_id")
    return df.where(is_first), df.where(~is_first)


def _build_overview(run: nightly.RunContext) -> DataFrame:
    model_folder = run.folder("model")
    join_key = group_key("department")
    scored = model_folder.read(modelling.SCORED).select(
        *("employee_id", "department", "hire_source", "match_status", "ticket_count"),
        *("label", "is_train", "risk_score", "risk_segment"),
        join_key,
    )
    turnover = run.folder("reports").read("turnover_by_dept")
    turnover = turnover.select(
        join_key, col("turnover_rate_pct").alias("dept_turnover_pct")
    )
    flags = model_folder.read(modelling.FLAGS)
    flags = flags.select(join_key, col("anomaly_flag").alias("dept_anomaly_flag"))
    department_metrics = materialize_table(turnover.join(flags, "group_key", "left"))
    return lookup_join(scored, department_metrics, "group_key").drop("group_key")
