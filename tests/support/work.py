"""Spark task metric collection and synthetic report files large enough for scalability tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from gridsheaf.plans.partitioning import TASK_BYTES_SETTING
from tests.support.files import make_report_lines

# Lets small test data simulate an input far too large for the session's shuffle partitions.
SMALL_TASK_CONF = {TASK_BYTES_SETTING: "400000", "spark.sql.shuffle.partitions": "1"}


@dataclass
class TaskMetrics:
    """Total shuffle rows written, and per-task maximums of shuffle rows read and peak memory."""

    shuffled_rows: int = 0
    most_rows: int = 0
    most_bytes: int = 0


@contextmanager
def watched_work(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Collect task metrics for the jobs run in the block. The metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = TaskMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for task in (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ):
            metrics.shuffled_rows += task.shuffleWriteMetrics().recordsWritten()
            metrics.most_rows = max(
                metrics.most_rows, task.shuffleReadMetrics().recordsRead()
            )
            metrics.most_bytes = max(metrics.most_bytes, task.peakExecutionMemory())


def make_unit_file(unit_ids: range) -> list[str]:
    """Build a one-day report in which each unit's output is constant and equals its numeric ID."""
    timestamps = [
        f"2025/03/01 {slot // 2:02}:{slot % 2 * 30:02}:00" for slot in range(48)
    ]
    rows = (
        f'D,TRADING,UNIT_SOLUTION,2,"{ts}",U{n},{n}'
        for n in unit_ids
        for ts in timestamps
    )
    return make_report_lines(
        "I,TRADING,UNIT_SOLUTION,2,SETTLEMENTDATE,DUID,TOTALCLEARED", *rows
    )


def make_line_rows(path: str, lines: list[str]) -> list[tuple[str, int, str]]:
    """Convert a file to (path, line number, line) rows with non-consecutive line numbers."""
    return [(path, 8 * index, line) for index, line in enumerate(lines)]
