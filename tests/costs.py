"""Collect input, shuffle and per-task metrics for the Spark jobs run by a block of code."""

from contextlib import contextmanager
from types import SimpleNamespace

from pyspark import TaskContext


@contextmanager
def measured(spark):
    """Yield an object whose ``read_rows``, ``shuffled_bytes``, ``shuffled_rows`` and ``stages`` are set on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    start_stage_id = _run_marker_stage(spark)
    yield metrics
    end_stage_id = _run_marker_stage(spark)
    # Long-running sessions evict skipped stages immediately. These do no work, so they can be ignored.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id + 1, end_stage_id),
    )
    metrics.stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
    metrics.read_rows = sum(stage.inputRecords() for stage in metrics.stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in metrics.stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in metrics.stages)


def max_rows_per_task(spark, stages):
    """Return the maximum number of rows (input plus shuffle) read by any task in ``stages``."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in stages:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        for metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            max_rows = max(
                max_rows,
                metrics.inputMetrics().recordsRead()
                + metrics.shuffleReadMetrics().recordsRead(),
            )
    return max_rows


def _run_marker_stage(spark):
    """Run a trivial stage and return its ID, draining the listener bus so all earlier stages are reported."""
    (stage_id,) = (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().stageId())
        .collect()
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return stage_id
