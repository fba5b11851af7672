"""Collect stage metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_fetched: int


@contextmanager
def record_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of each stage the block ran."""
    context, stages = spark.sparkContext._jsc.sc(), []
    start_marker_id = _run_marker_job(spark)
    yield stages
    end_marker_id = _run_marker_job(spark)
    for stage_id in range(start_marker_id + 1, end_marker_id):
        stages.append(_counters(context.statusStore().lastStageAttempt(stage_id)))


def _run_marker_job(spark: SparkSession) -> int:
    """Run a single-stage job, wait for the listener bus to drain, and return the stage ID."""
    context = spark.sparkContext._jsc.sc()
    spark.range(1, numPartitions=1).collect()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().jobsList(None).head().stageIds().head()


def _counters(stage: JavaObject) -> StageMetrics:
    return StageMetrics(
        stage.numCompleteTasks(), stage.inputRecords(), stage.shuffleReadRecords()
    )
