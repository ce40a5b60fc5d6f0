"""JDBC sink for result tables in a SQL database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.session import is_local_mode
from quotemill.workspace import materialize_and_measure

RUN_LOG_TABLE = "quotemill_runs"

_RUN_LOG_COLUMNS = "run_id VARCHAR(255), result_table VARCHAR(255)"
_WRITE_DEFAULTS = {"numPartitions": "8", "batchsize": "5000"}


@dataclass(frozen=True)
class Database:
    """A database defined by its URL, credentials and any extra options for Spark's JDBC source.

    Writes use at most eight connections unless the ``numPartitions`` option overrides this. A failed
    connection or insert always raises.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory Derby database for experiments and tests. Requires local mode."""
        if not is_local_mode(spark):
            raise ValueError(
                "executors in other processes cannot see an in-process database; give a JDBC URL"
            )
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:quotemill_{uuid.uuid4().hex};create=true")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all rows of ``table``."""
        return spark.read.jdbc(self.url, table, properties=self._properties())

    def append(self, df: DataFrame, table: str, **options: str) -> None:
        """Append ``df`` to ``table`` by column name, creating the table if it does not exist."""
        df.write.jdbc(
            self.url, table, "append", _WRITE_DEFAULTS | self._properties() | options
        )

    def holds_run(self, spark: SparkSession, table: str, run_id: str) -> bool:
        """Return whether the run has committed its rows to ``table`` through :meth:`append_once`."""
        empty_log = spark.range(0).select(
            F.lit("").alias("run_id"), F.lit("").alias("result_table")
        )
        self.append(empty_log, RUN_LOG_TABLE, createTableColumnTypes=_RUN_LOG_COLUMNS)
        run_log = self.read(spark, RUN_LOG_TABLE)
        return not run_log.filter(
            (F.col("run_id") == run_id) & (F.col("result_table") == table)
        ).isEmpty()

    def append_once(self, df: DataFrame, table: str, run_id: str) -> None:
        """Atomically append ``df`` to ``table`` and record the run. Idempotent per ``run_id``.

        Spark commits each partition separately, so the rows are written to a staging table first. A single
        transaction then copies them to ``table`` and inserts the run log entry.
        """
        spark = df.sparkSession
        if self.holds_run(spark, table, run_id):
            return
        df, metrics = materialize_and_measure(df, count=F.count("*"))
        staging_table = f"quotemill_stage_{uuid.uuid4().hex[:12]}"
        self.append(df.limit(0), table)
        self.append(df.limit(0), staging_table)
        try:
            self.append(df, staging_table)
            target_names = {
                name.lower(): name for name in self.read(spark, table).columns
            }
            columns = [target_names.get(name.lower(), name) for name in df.columns]
            with self._transaction(spark) as connection:
                copied_count = _copy_rows(connection, staging_table, table, columns)
                if copied_count != metrics["count"]:
                    raise RuntimeError(
                        f"a retried task staged rows for {table} twice; start the run again"
                    )
                _execute(
                    connection,
                    f"INSERT INTO {RUN_LOG_TABLE} VALUES (?, ?)",
                    run_id,
                    table,
                )
        finally:
            self.execute(spark, f"DROP TABLE {staging_table}")

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Run one statement that returns no rows, such as ``CREATE TABLE``."""
        with self._transaction(spark) as connection:
            _execute(connection, statement)

    def _properties(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {
            name: value for name, value in credentials.items() if value is not None
        } | dict(self.options)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        for name, value in self._properties().items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _copy_rows(
    connection: JavaObject, source: str, target: str, target_columns: list[str]
) -> int:
    quote = connection.getMetaData().getIdentifierQuoteString()
    columns = ", ".join(f"{quote}{column}{quote}" for column in target_columns)
    return _execute(
        connection, f"INSERT INTO {target} ({columns}) SELECT * FROM {source}"
    )


def _execute(connection: JavaObject, sql: str, *values: str) -> int:
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(values, start=1):
        statement.setString(position, value)
    return statement.executeUpdate()
