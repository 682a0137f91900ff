"""Run a workforce job by name, or query the source tables with SQL."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewlens import catalog
from crewlens.errors import AccessViolation, CheckFailed, NothingPublished
from crewlens.runtime.session import build_session
from crewlens.sinks.releases import CSV_OPTIONS
from crewlens.sources.tables import register_views

# Type converter and help text for each job parameter exposed as a command-line option.
_OPTIONS = {
    "data_dir": (str, "the folder with the input"),
    "output_dir": (str, "the folder in which this job publishes its tables"),
    "statement": (str, "the SQL text"),
    "model_dir": (
        str,
        "use the model that model_and_anomalies published in this folder",
    ),
    "database": (str, "also name the tables as views in this database of the catalog"),
    "run_number": (int, "record only this run, over the current staff"),
    "run_id": (str, "names the run, so that a repeat resumes or returns it"),
    "report_name": (str, "the name under which the answer is published"),
    "top": (int, "how many drivers to name for each group"),
    "since": (date.fromisoformat, "the day from which all separations are recorded"),
    "pull_date": (date.fromisoformat, "stage only this UTC date"),
    "as_of": (date.fromisoformat, "the reporting date"),
    "cutoff": (date.fromisoformat, "the day from which to predict"),
    "horizon": (date.fromisoformat, "the last day on which a resignation counts"),
    "department": (str, "keep this department; empty for all"),
    "attrition": (str, "keep this attrition value; empty for all"),
    "domain": (str, "the company's email domain"),
    "threshold": (float, "the z-score that both signals must exceed"),
    "files_per_batch": (int, "the most files that one batch of the stream reads"),
}
_REQUIRED_OPTIONS = ("data_dir", "output_dir", "statement")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by `argv`, which defaults to `sys.argv[1:]`."""
    args = vars(build_parser().parse_args(argv))
    if "job" not in args:
        print(describe_jobs())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crewlens").setLevel(logging.INFO)
    job = args.pop("job")
    num_rows = args.pop("show")
    csv_dir = args.pop("csv")
    try:
        result = job(build_session(), **args)
    except (AccessViolation, CheckFailed, NothingPublished) as exc:
        raise SystemExit(f"{job.__name__} stopped: {exc}") from exc
    if csv_dir:
        result.write.options(**CSV_OPTIONS).csv(csv_dir)
    elif num_rows:
        result.show(num_rows, truncate=False)


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register each source table as a view of the same name and run a Spark SQL statement."""
    register_views(spark, data_dir)
    return spark.sql(statement)


def describe_jobs() -> str:
    """Format all job names and summaries, grouped by topic."""
    width, lines = max(map(len, catalog.JOBS)), []
    for topic, jobs in catalog.JOBS_BY_TOPIC.items():
        lines += [
            topic,
            *(
                f"  {job.__name__:{width}}  {catalog.get_job_summary(job)}"
                for job in jobs
            ),
            "",
        ]
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="crewlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="{list,sql,<job>}")
    subparsers.add_parser("list", help="Show all jobs and what they do.")
    _add_options(subparsers.add_parser("sql", help=catalog.get_job_summary(sql)), sql)
    for name, job in catalog.JOBS.items():
        _add_options(subparsers.add_parser(name, description=job.__doc__), job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: catalog.Job) -> None:
    subparser.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    for name in filter(_OPTIONS.get, parameters):
        converter, help_text = _OPTIONS[name]
        flag = f"--{name.replace('_', '-')}"
        default = parameters[name].default
        if name in _REQUIRED_OPTIONS:
            subparser.add_argument(flag, required=True, help=help_text)
        else:
            suffix = " (default: %(default)s)" if default else ""
            subparser.add_argument(
                flag, type=converter, default=default, help=help_text + suffix
            )
    if "settings" in parameters:
        settings = parameters["settings"].default
        subparser.add_argument(
            "--trees",
            dest="settings",
            metavar="N",
            type=lambda num_trees: replace(settings, trees=int(num_trees)),
            default=settings,
            help=f"how many trees to boost (default: {settings.trees})",
        )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    subparser.add_argument(
        "--csv", metavar="DIR", help="write the result to a new folder instead"
    )
