"""Helpers for creating a local SparkSession and tuning an existing one."""

import math
import os
import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TASK_ROWS_SETTING = "spark.quotemill.taskRows"

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SMALL_TASK_BYTES = 16 << 20
_DEFAULT_TASK_ROWS = 1 << 20
_FILE_ROWS_SETTING = "spark.sql.files.maxRecordsPerFile"
_TASK_COUNT_SETTINGS = ("spark.sql.files.minPartitionNum", SHUFFLE_PARTITIONS)
_LOCAL_MODE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Quotes compress about 10x, so even a file of a few megabytes is worth splitting into several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every column expression takes longer than a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs rerun the same few plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on ``cores`` local threads; ``settings`` override the defaults."""
    conf = {**_LOCAL_MODE_SETTINGS, SHUFFLE_PARTITIONS: str(cores), **(settings or {})}
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("quotemill")
        .config(map=conf)
        .getOrCreate()
    )


def get_cli_session() -> SparkSession:
    """Return the session configured by spark-submit, falling back to a local session on all cores."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName("quotemill").getOrCreate()
    return create_local_session(os.cpu_count() or 1)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's memory and disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE cannot coalesce. Local mode needs at most one per core."""
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else configured
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``settings``, isolated from jobs in other threads."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the target partition size at 16 MiB, keeping any smaller configured value.

    Spark sizes partitions by compressed bytes. A quote takes under 10 bytes in a file but over 100 in a hash
    table or a sort, so a default-sized task would need gigabytes of memory.
    """
    with ExitStack() as stack:
        for name in _TASK_SIZE_SETTINGS:
            size = spark.conf.get(name, None)
            if size is None or _parse_byte_size(size) > _SMALL_TASK_BYTES:
                stack.enter_context(setting(spark, name, str(_SMALL_TASK_BYTES)))
        yield


@contextmanager
def tasks_for_rows(spark: SparkSession, row_count: int) -> Iterator[None]:
    """A block of :func:`small_tasks`, with at least one for each ``spark.quotemill.taskRows`` of ``row_count`` rows.

    A task's memory follows its rows, however well they compress, so the number of tasks in a scan or a shuffle must
    grow with those. Written files get no more rows either, as a Parquet row group cannot be split between tasks.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    task_count = math.ceil(row_count / rows_per_task)
    with small_tasks(spark), ExitStack() as stack:
        if (
            task_count > 1
            and not 0 < int(spark.conf.get(_FILE_ROWS_SETTING)) <= rows_per_task
        ):
            stack.enter_context(setting(spark, _FILE_ROWS_SETTING, str(rows_per_task)))
        for name in _TASK_COUNT_SETTINGS:
            if task_count > int(
                spark.conf.get(name) or spark.sparkContext.defaultParallelism
            ):
                stack.enter_context(setting(spark, name, str(task_count)))
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)(.?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
