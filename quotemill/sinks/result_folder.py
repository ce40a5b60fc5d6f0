"""File-based sink for result tables, for teams without a SQL database."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill.sinks.stored_table import WriteId, StoredTable


@dataclass(frozen=True)
class ResultFolder:
    """A directory with one stored table per result. Interchangeable with ``Database`` in batch runs."""

    path: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all rows of ``table``."""
        return self._open(spark, table).read()

    def holds_run(self, spark: SparkSession, table: str, run_id: str) -> bool:
        """Return whether the run has committed its rows to ``table``."""
        return self._open(spark, table).holds(WriteId(run_id))

    def append_once(self, df: DataFrame, table: str, run_id: str) -> None:
        """Atomically append ``df`` to ``table`` and record the run. Idempotent per ``run_id``."""
        self._open(df.sparkSession, table).append(df, WriteId(run_id))

    def _open(self, spark: SparkSession, table: str) -> StoredTable:
        return StoredTable(spark, posixpath.join(self.path, table))
