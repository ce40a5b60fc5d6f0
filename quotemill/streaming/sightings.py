"""Occurrence counts and first-seen detection for streaming rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_occurrences(stream: DataFrame) -> DataFrame:
    """Return each distinct row with a running ``times_seen`` count and an ``is_new`` flag, for update mode.

    ``is_new`` is true only in the batch where the row first appears. A streaming ``dropDuplicates``
    would also identify new rows, but it shuffles every duplicate of a row to one task, whereas an
    aggregation combines duplicates before the shuffle. Batches are identified by their timestamp,
    which Spark checkpoints with the offsets and reuses when it retries a batch.
    """
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(
            F.count("*").alias("times_seen"),
            (F.min("_batch") == F.max("_batch")).alias("is_new"),
        )
    )
