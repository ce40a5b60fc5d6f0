"""Skew-tolerant joins between a large DataFrame and a smaller lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quotemill.session import get_fixed_partition_count
from quotemill.workspace import materialize_and_measure

BROADCAST_LIMIT_SETTING = "spark.quotemill.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 64 << 20
_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
_BYTES_PER_FIELD = 16


def split_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that splits hot keys of ``rows`` across tasks, replicating only their part of ``lookup``.

    Adaptive query execution (AQE) detects and splits skewed partitions, even those of identical rows. It skips this
    if an aggregation shares either side's partitioning, so an extra join key forces dedicated shuffles.
    Falls back to :func:`salted_join` if AQE skew handling is disabled. See that function for the values of ``how``.
    """
    if any(
        rows.sparkSession.conf.get(name).lower() != "true"
        for name in _SKEW_JOIN_SETTINGS
    ):
        return salted_join(rows, lookup, on, how)
    key_hash = F.hash(
        *(F.col(name).try_cast(lookup.schema[name].dataType) for name in on)
    )
    keyed_lookup = lookup.withColumn("_key", key_hash).hint("merge")
    return (
        rows.withColumn("_key", key_hash)
        .join(keyed_lookup, [*on, "_key"], how)
        .drop("_key")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int = 16,
) -> DataFrame:
    """Run a shuffle join that spreads each key of ``rows`` over ``salts`` tasks by replicating ``lookup``.

    Use this for fan-out joins, whose cost cannot be estimated from their input size.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The salt is a hash of the row, so
    partitioning is deterministic across task retries. Both sides get a dedicated shuffle, which
    lets AQE split any partition that is still too large, such as one with many identical rows.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), F.lit(salts)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    # Force a sort-merge join: the planner's size estimate ignores the replication, so it might broadcast the lookup.
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def repartition_by_key(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``rows`` across all shuffle partitions by a unique key, ahead of a fan-out step.

    Spark sizes tasks by their input, so a small table with a large fan-out would otherwise run in a single task.
    """
    # Hash the key, or the planner would eliminate this shuffle after an aggregation on the same key.
    return rows.repartition(
        get_fixed_partition_count(rows.sparkSession), F.xxhash64(*key_cols)
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table that chooses its join strategy from its known size.

    Tables up to ``spark.quotemill.broadcastLimitBytes`` (default 64 MiB) are broadcast, which avoids
    shuffling the other side. Larger tables use :func:`split_join`.
    """

    table: DataFrame
    on: list[str]
    row_count: int
    byte_count: int

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> "Lookup":
        """Build a lookup by materializing ``rows`` and recording the row count and estimated size."""
        table, metrics = materialize_and_measure(
            rows, rows_seen=F.count("*"), bytes_seen=F.sum(_estimate_row_bytes(rows))
        )
        return cls(table, list(on), metrics["rows_seen"], metrics["bytes_seen"] or 0)

    def with_values(self, rows: DataFrame) -> "Lookup":
        """Return a lookup of new numeric values for the same keys, deriving its size instead of measuring it."""
        num_value_cols = len(rows.columns) - len(self.on)
        return replace(
            self,
            table=rows,
            byte_count=self.byte_count
            + self.row_count * num_value_cols * _BYTES_PER_FIELD,
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.row_count == 0

    def is_broadcast(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        limit = self.table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        return self.byte_count <= int(limit)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table. See :func:`salted_join` for the values of ``how``."""
        if self.is_broadcast():
            return rows.join(F.broadcast(self.table), self.on, how)
        return split_join(rows, self.table, self.on, how)

    def multiply(self, rows: DataFrame, *key_cols: str) -> DataFrame:
        """Run a fan-out inner join: repartition ``rows`` by ``key_cols`` if broadcasting, otherwise salt the join."""
        if self.is_broadcast():
            return self.join(repartition_by_key(rows, *key_cols))
        return salted_join(rows, self.table, self.on)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of a row. File sizes would underestimate it, as names compress very well."""
    string_cols = [
        F.col(field.name).cast("string")
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_FIELD * len(
        rows.columns
    )
