"""Collect task metrics for a Spark action from the session's status store."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class CostMetrics(NamedTuple):
    """``task_rows`` is the maximum number of rows read by any task that sorts or aggregates.

    ``task_bytes`` is the highest peak execution memory of any task.
    """

    shuffled_bytes: int
    task_rows: int
    task_bytes: int


def measure_costs(spark: SparkSession, action: Callable[[], object]) -> CostMetrics:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, store, tasks = sc.statusTracker(), sc._jsc.sc().statusStore(), []
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        stage_tasks = store.taskList(stage, 0, 1 << 20)
        metrics = (
            stage_tasks.apply(i).taskMetrics() for i in range(stage_tasks.size())
        )
        tasks += [option.get() for option in metrics if option.isDefined()]
    tasks_using_memory = (task for task in tasks if task.peakExecutionMemory())
    return CostMetrics(
        sum(task.shuffleWriteMetrics().bytesWritten() for task in tasks),
        max(
            task.inputMetrics().recordsRead() + task.shuffleReadMetrics().recordsRead()
            for task in tasks_using_memory
        ),
        max(task.peakExecutionMemory() for task in tasks),
    )
