"""Materialize intermediate results so they survive executor loss.

Results are stored as Parquet tables under ``spark.checkpoint.dir``. Unlike an RDD checkpoint, a Parquet
table supports column pruning and gives the planner accurate size statistics, which keeps estimation
errors from compounding in iterative jobs.
"""

import tempfile
import weakref
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quotemill import files
from quotemill.session import is_local_mode, setting

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_folders: weakref.WeakKeyDictionary[SparkContext, files.TemporaryFolder] = (
    weakref.WeakKeyDictionary()
)
_scratch_tables: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared folder, valid until the application exits."""
    sc = spark.sparkContext
    if sc not in _scratch_folders:
        _scratch_folders.setdefault(
            sc, files.TemporaryFolder(spark, get_shared_folder(spark), "quotemill")
        )
    return _scratch_folders[sc].new_path(purpose)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads it.

    If ``path`` is omitted, write a scratch table. An existing ``path`` raises an error and is never overwritten.
    """
    spark = rows.sparkSession
    output_path = path or new_scratch_path(spark, "table")
    rows.write.parquet(output_path)
    materialized_df = spark.read.schema(rows.schema).parquet(output_path)
    if not path:
        _scratch_tables[materialized_df] = output_path
    return materialized_df


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute global aggregate ``metrics`` during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def release(*dfs: DataFrame) -> None:
    """Discard scratch tables from :func:`materialize` that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _scratch_tables:
            spark = df.sparkSession
            _scratch_folders[spark.sparkContext].discard(spark, _scratch_tables.pop(df))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that makes Spark delete shuffle files after each query instead of waiting for GC.

    The files are no longer needed when every step of a job is materialized.
    """
    return setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Lost cache blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
