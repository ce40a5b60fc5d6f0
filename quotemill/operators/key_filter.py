"""A Bloom filter that isolates the few rows that need a shuffle, so that the rest can skip it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.session import small_tasks, tasks_for_rows
from quotemill.workspace import materialize_and_measure, release

_NUM_SLOTS = 1 << 20


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter on the ``key`` columns. ``table`` has at most a million rows, or is None if empty.

    The false positive rate is about 1% at four million keys and 15% at sixteen million.
    """

    table: DataFrame | None
    key: list[str]

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str]) -> "KeyFilter":
        """Build a filter containing every key in ``df``."""
        return cls._of_hashes(df.select(F.xxhash64(*key_cols).alias("hash")), key_cols)

    @classmethod
    def of_frequent(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        above: int = 1,
        row_count: int | None = None,
    ) -> "KeyFilter":
        """Build a filter of the keys that occur more than ``above`` times. Only hashes are shuffled to count them.

        Tasks are sized by the number of rows in ``df``. Pass ``row_count``, if known, to avoid an extra scan.
        """
        counts = df.groupBy(F.xxhash64(*key_cols).alias("hash")).count()
        with tasks_for_rows(
            df.sparkSession, df.count() if row_count is None else row_count
        ):
            return cls._of_hashes(counts.filter(F.col("count") > above), key_cols)

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, key_cols: Sequence[str]) -> "KeyFilter":
        slot, mask = _get_slot_and_mask(F.col("hash"))
        slots = hashes.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
        with small_tasks(hashes.sparkSession):
            table, metrics = materialize_and_measure(slots, count=F.count("*"))
        return cls(table if metrics["count"] else None, list(key_cols))

    def split(
        self, df: DataFrame, also: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and possible matches, without a shuffle.

        Rows with equal keys, including null keys, go to the same side. Key types must match those used to build the
        filter. As an exception, rows where ``also`` is true are always possible matches, regardless of their key.
        """
        probed = df
        might_match = F.lit(False) if also is None else also.eqNullSafe(True)
        if self.table is not None:
            slot, mask = _get_slot_and_mask(F.xxhash64(*self.key))
            probed = df.withColumn("_slot", slot).join(
                F.broadcast(self.table), "_slot", "left"
            )
            might_match |= F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(~might_match).select(df.columns), probed.filter(
            might_match
        ).select(df.columns)

    def release(self) -> None:
        """Release the materialized table. Call this only when the results of :meth:`split` are no longer needed."""
        if self.table is not None:
            release(self.table)


def _get_slot_and_mask(key_hash: Column) -> tuple[Column, Column]:
    bit_positions = (
        F.pmod(F.shiftright(key_hash, shift), F.lit(64)).cast("int")
        for shift in (32, 38, 44)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    return F.pmod(key_hash, F.lit(_NUM_SLOTS)), first.bitwiseOR(second).bitwiseOR(third)
