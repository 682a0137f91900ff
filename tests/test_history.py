"""Tests for SCD Type 2 employee history and retention metrics."""

from datetime import date, timedelta
from random import Random

import pytest

from crewlens.jobs.merge import update_history
from crewlens.jobs.results_sql import EMPLOYEE_HISTORY
from crewlens.operators import periods
from crewlens.operators.history import select_versions, with_versions
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    utc_timestamp,
    read_rows,
    recorded_stages,
    table,
    write_tables,
)


def test_late_and_overlapping_batches_match_full_recompute(spark, tmp_path, output_dir):
    rng = Random(1)
    start = utc_timestamp("2026-01-01")
    updates = [
        {
            "update_id": update_id,
            "changed_at": start + timedelta(minutes=10 * rng.randrange(60)),
            "employee_id": rng.choice([1, 1, 1, 2, 3]),
            "age": rng.choice([30, 30, 30, None]),
        }
        for update_id in range(150)
    ]
    data_dir = write_tables(
        tmp_path / "data", hris=[(1, 30), (2,), (4,)], hris_updates=updates
    )
    employees, updates_df = read_tables(spark, data_dir, "hris", "hris_updates")
    for batch_filter in ("update_id % 3 = 0", "update_id % 3 != 0 OR update_id < 40"):
        history = update_history(
            employees, updates_df.where(batch_filter), OutputFolder(spark, output_dir)
        )
    assert_matches_sql(history, data_dir, EMPLOYEE_HISTORY)


@pytest.mark.parametrize("hot", [[], [1], [1, 2, 3]])
def test_edge_case_records_get_same_versions_regardless_of_hot_keys(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(
        "crewlens.operators.history.hot_keys", lambda *_: hot, raising=False
    )
    times = ("08:00", "09:00", "09:30", "11:00")
    t1, t2, t3, t4 = (utc_timestamp(f"2026-01-01T{time}") for time in times)
    employees = table(spark, "hris", [(1, 30), (1, 30), (2, 40), (None, 50)])
    updates = [
        (1, t1, None, 1, 99),
        *[(2, t1, None, 1, None)] * 2,
        (3, t2, None, 1, None),
        (4, t3, None, 1, 30),
        (5, t4, None, 1, 30),
        (6, None, None, 2, 41),
        (7, t2, None, 3, None),
        (8, t2, None, None, 51),
    ]
    history = update_history(
        employees, table(spark, "hris_updates", updates), OutputFolder(spark)
    )
    assert_rows(
        history.select(
            "employee_id", "version", "age", "update_id", "valid_from", "valid_to"
        ),
        [
            (1, 1, 30, None, None, t1),
            (1, 2, None, 2, t1, t3),
            (1, 3, 30, 4, t3, None),
            (2, 1, 41, 6, None, None),
            (3, 1, None, 7, t2, None),
        ],
    )


def test_records_are_shuffled_only_for_versioning_and_writing(spark, odd_data):
    with recorded_stages(spark) as stages:
        update_history(
            *read_tables(spark, odd_data, "hris", "hris_updates"), OutputFolder(spark)
        )
    employee_count = len(read_rows(odd_data, "hris"))
    assert sum(stage.shuffleWriteRecords() >= employee_count for stage in stages) == 2


@pytest.mark.parametrize("seconds_apart", [0, 20])
def test_hot_key_updates_are_distributed_across_tasks(
    spark, tmp_path, configure, seconds_apart
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(2)
    start = utc_timestamp("2026-01-01")
    step = timedelta(seconds=seconds_apart)
    updates = [
        (n, start + n * step, None, 1 if n % 3 else n, rng.choice([30, 30, None]))
        for n in range(12_000)
    ]
    data_dir = write_tables(tmp_path, hris_updates=updates)
    (updates_df,) = read_tables(spark, data_dir, "hris_updates")
    with recorded_stages(spark) as stages:
        history = select_versions(
            with_versions(updates_df.withColumnRenamed("changed_at", "valid_from"))
        )
        assert_matches_sql(history, data_dir, EMPLOYEE_HISTORY)
    status_store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = [
        status_store.taskList(stage.stageId(), 0, stage.numTasks()) for stage in stages
    ]
    task_metrics = [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    assert (
        max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
        < 4000
    )


def test_first_year_retention_is_grouped_by_hire_year(spark):
    spells = [
        (1, 1, None, date(2010, 5, 1)),
        (2, 2, None, date(2024, 5, 1), date(2025, 5, 1)),
        (3, 3, None, date(2024, 5, 1), date(2025, 5, 2)),
        (4, 2, None, date(2025, 6, 1)),
        (5, 4, None, date(2025, 1, 1)),
    ]
    hires = spark.range(1, 5).selectExpr("id AS employee_id", "'Agency' AS hire_source")
    spells = table(spark, "employment_spells", spells)
    actual = periods.retention_by_source(spells, hires, date(2025, 12, 31))
    assert_rows(actual, [("Agency", 2010, 1, 1, 1.0), ("Agency", 2024, 2, 1, 0.5)])


def test_retention_curve_counts_only_days_in_observation_window(spark):
    since, as_of = date(2024, 1, 1), date(2024, 1, 31)
    offsets = [(0, 0), (0, 10), (25, None), (-10, 10), (-9, -1), (0, 20), (28, 40)]
    dates = [
        [day if day is None else since + timedelta(day) for day in span]
        for span in offsets
    ]
    spells = table(
        spark,
        "employment_spells",
        [(n, n, None, *span) for n, span in enumerate(dates)],
    )
    assert_rows(
        periods.retention_by_tenure(spells, table(spark, "hris"), since, as_of),
        [
            (None, 0, 5, 1, 4 / 5),
            (None, 10, 3, 1, 4 / 5 * 2 / 3),
            (None, 20, 2, 2, 0.0),
        ],
    )
