"""Orchestrate the nightly pipeline from source tables to published reports.

Each stage writes to `runs/<run id>/<stage>` and logs its final status. Restarting a run skips its
finished stages. Consumers read through `get_published_run_folder`, which switches to a run only
after all its stages have finished.

A stage starts once its upstream stage is logged as finished, so independent stages run concurrently.
"""

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, zeroifnull
from pyspark.sql.types import MapType

from crewlens.jobs import executive, integration, modelling, publishing, pulls, snapshot
from crewlens.model.boosting import DEFAULT_TREE_SETTINGS, TreeSettings
from crewlens.operators.tickets import aggregate_tickets
from crewlens.runtime.frames import create_literal_df, count_parquet_rows
from crewlens.runtime.session import side_by_side
from crewlens.schemas import TIMESTAMP, LONG, STRING, build_schema
from crewlens.sinks.outbox import Notifier
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import CORE_TABLES, read_optional_table

log = logging.getLogger(__name__)

RowCounts = dict[str, int]

_STAGE_LOG_TABLE = "stage_log"
_STAGE_LOG_SCHEMA = build_schema(
    stage=STRING,
    status=STRING,
    logged_at=TIMESTAMP,
    row_counts=MapType(STRING, LONG),
    error=STRING,
)
_RUN_START_SCHEMA = build_schema(run_id=STRING, started_at=TIMESTAMP)
_NOTIFICATION_SCHEMA = build_schema(
    run_id=STRING, completed_at=TIMESTAMP, message=STRING
)


@dataclass(frozen=True)
class RunContext:
    """Configuration and resources shared by all stages of a run."""

    data_dir: str
    output: OutputFolder
    run_id: str
    settings: TreeSettings
    notify: Notifier | None
    cleanup: ExitStack = field(default_factory=ExitStack)

    def folder(self, name: str) -> OutputFolder:
        """Return this run's subfolder for a stage or for the stage log."""
        return get_run_folder(self.output, self.run_id).subfolder(name)

    def loaded_sources(self) -> list[DataFrame]:
        """Read the four source tables from this run's snapshot."""
        source_release = self.folder("sources").latest()
        return [source_release.read(name) for name in CORE_TABLES]

    def share(self, df: DataFrame) -> None:
        """Persist a DataFrame so Spark computes it once for all stages whose plans contain it.

        It stays cached on executor disks until the stages end. Lost partitions are recomputed.
        """
        if not df.storageLevel.useDisk:
            self.cleanup.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)


# A stage's function and the name of its upstream stage, if any.
Stage = tuple[Callable[[RunContext, OutputFolder], RowCounts], str | None]


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    notify: Notifier | None = None,
) -> DataFrame:
    """Run or resume the nightly pipeline, publish it, and return each output's row count.

    If `run_id` is omitted, resumes the latest run if it is incomplete, regardless of its start date,
    and otherwise starts a new one. API payloads are optional and are staged only if present.
    """
    run = start_run(data_dir, OutputFolder(spark, output_dir), run_id, settings, notify)
    complete_run(run, STAGES)
    stage_log_df = read_stage_log(run.output, run.run_id)
    return stage_log_df.select(explode("row_counts").alias("output_name", "row_count"))


def start_run(
    data_dir: str,
    output: OutputFolder,
    run_id: str | None,
    settings: TreeSettings,
    notify: Notifier | None,
) -> RunContext:
    """Register and return the given run, defaulting to the latest if incomplete, or a new one."""
    started_runs = output.subfolder("started")
    if not run_id:
        is_incomplete = started_runs.releases and not output.find(
            started_runs.latest().key
        )
        run_id = started_runs.latest().key if is_incomplete else modelling.new_run_id()
    entry = (run_id, datetime.now(UTC))
    started_runs.append_once(
        "runs", create_literal_df(output.spark, [entry], _RUN_START_SCHEMA), key=run_id
    )
    return RunContext(data_dir, output, run_id, settings, notify)


def complete_run(run: RunContext, stages: Mapping[str, Stage]) -> None:
    """Run the pending stages, then publish the run with a completion notification.

    A failed stage blocks its downstream stages. Independent stages still run, and all failures are
    then raised as an `ExceptionGroup`.
    """
    with run.cleanup:
        _run_stages(run, stages)
    notification = [
        (run.run_id, datetime.now(UTC), "The nightly refresh has completed.")
    ]
    run.output.append_once(
        "notice",
        create_literal_df(run.output.spark, notification, _NOTIFICATION_SCHEMA),
        run.run_id,
    )


def get_published_run_folder(spark: SparkSession, output_dir: str) -> OutputFolder:
    """Return the folder of the latest completed run, which has a subfolder named for each stage."""
    output = OutputFolder(spark, output_dir)
    return get_run_folder(output, output.latest().key)


def get_run_folder(output: OutputFolder, run_id: str) -> OutputFolder:
    """Return a run's folder, whether or not the run has completed."""
    return output.subfolder("runs", quote(run_id, safe=""))


def read_stage_log(output: OutputFolder, run_id: str) -> DataFrame:
    """Read all stage attempts for a run: 'finished' (with row counts), 'failed' or 'blocked'."""
    return (
        get_run_folder(output, run_id).subfolder(_STAGE_LOG_TABLE).read_all("entries")
    )


def _run_stages(run: RunContext, stages: Mapping[str, Stage]) -> None:
    stage_log = run.folder(_STAGE_LOG_TABLE)
    failures = []

    def is_finished(stage: str) -> bool:
        return stage_log.find(f"{stage}.finished") is not None

    def log_status(
        stage: str,
        status: str,
        row_counts: RowCounts | None = None,
        error: str | None = None,
    ) -> None:
        log.info(
            "run %s: %s %s %s", run.run_id, stage, status, row_counts or error or ""
        )
        entry = (stage, status, datetime.now(UTC), row_counts, error)
        with stage_log.publish(f"{stage}.{status}") as release:
            release.write(
                "entries",
                create_literal_df(stage_log.spark, [entry], _STAGE_LOG_SCHEMA),
            )

    pending_stages = {
        name: stage for name, stage in stages.items() if not is_finished(name)
    }
    futures = {}
    with side_by_side(stage_log.spark) as submit:
        for stage in pending_stages:
            for name, (stage_fn, upstream) in pending_stages.items():
                if name not in futures and (not upstream or is_finished(upstream)):
                    futures[name] = submit(stage_fn, run, run.folder(name))
            if stage not in futures:
                log_status(stage, "blocked")
                continue
            try:
                row_counts = futures[stage].result()
            except Exception as exc:
                failures.append(exc)
                log_status(stage, "failed", error=repr(exc))
            else:
                log_status(stage, "finished", row_counts)
    if failures:
        raise ExceptionGroup(
            f"run {run.run_id} is incomplete and was not published", failures
        )


def _load_sources(run: RunContext, folder: OutputFolder) -> RowCounts:
    return snapshot.publish_snapshot(run.data_dir, folder)


def _stage_pulls(run: RunContext, folder: OutputFolder) -> RowCounts:
    payloads = read_optional_table(folder.spark, run.data_dir, "api_payloads")
    counts_df = pulls.stage_pulls(payloads, folder)
    return {"staged_records": _sum_column(counts_df, "staged_records")}


def _publish_reports(run: RunContext, folder: OutputFolder) -> RowCounts:
    employees, bridge, ats, cases = run.loaded_sources()
    run.share(aggregate_tickets(cases))
    totals_df = publishing.publish_reports(employees, bridge, ats, cases, folder)
    return {"sql_reports": _sum_column(totals_df, "row_count")}


def _integrate(run: RunContext, folder: OutputFolder) -> RowCounts:
    employees, bridge, ats, cases = run.loaded_sources()
    run.share(aggregate_tickets(cases))
    integration.publish_integration(employees, bridge, ats, cases, folder)
    return _count_table_rows(
        folder, integration.ANALYTICS_READY, integration.QUALITY_REPORT
    )


def _train_model(run: RunContext, folder: OutputFolder) -> RowCounts:
    analytics_df = run.folder("integration").read(integration.ANALYTICS_READY)
    if not folder.releases:
        modelling.publish_model(analytics_df, folder, run.run_id, run.settings)
    modelling.announce_model(folder.latest(), run.output, run.notify)
    table_names = (
        modelling.SCORED,
        modelling.IMPORTANCE,
        modelling.FLAGS,
        modelling.ALERTS,
    )
    return _count_table_rows(folder, *table_names)


def _publish_sheets(run: RunContext, folder: OutputFolder) -> RowCounts:
    model_folder = run.folder("model")
    executive.publish_sheets(
        model_folder.read(modelling.SCORED), folder, model_folder.read(modelling.FLAGS)
    )
    return _count_table_rows(folder, executive.SUMMARY, executive.BREAKDOWN)


def _count_table_rows(folder: OutputFolder, *table_names: str) -> RowCounts:
    written_tables = {
        name.rpartition("/")[2]: folder.read(name) for name in table_names
    }
    return count_parquet_rows(folder.spark, written_tables)


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(zeroifnull(F.sum(column))).first()[0]


# Listed in logging order. Each stage must follow its upstream stage.
STAGES: dict[str, Stage] = {
    "sources": (_load_sources, None),
    "pulls": (_stage_pulls, None),
    "reports": (_publish_reports, "sources"),
    "integration": (_integrate, "sources"),
    "model": (_train_model, "integration"),
    "executive": (_publish_sheets, "model"),
}
