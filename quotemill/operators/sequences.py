"""Per-key time series operators.

A window partitioned only by key would send a key's entire history to one task. These operators partition
by key and minute, then combine the minutes using one or two summary rows each. That limits the summary
rows to about a million per key per year, regardless of how many input rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.times import minute_number


def collapse_equal_value_runs(
    points: DataFrame, key: Sequence[str], time: str, value: str
) -> DataFrame:
    """Collapse consecutive points with an equal ``value`` into runs. Expects at most one point per key and ``time``.

    Returns ``key``, ``valid_from``, ``valid_to`` (the start of the next run, or null), ``value`` and
    ``length``, the number of points in the run.
    """
    segments = _collapse_runs_per_minute(points, key, time, value)
    at_minute_boundary = F.col("_opens_minute") | F.col("valid_to").isNull()
    # A segment in the interior of a minute is already a complete run, so it gets its own window partition.
    keyed_segments = segments.withColumn(
        "_inner_start", F.when(~at_minute_boundary, F.col("valid_from"))
    )
    segment_window = Window.partitionBy(*key, "_inner_start").orderBy("valid_from")
    cumulative_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_as_next = F.lead(value).over(segment_window).eqNullSafe(F.col(value))
    flagged = keyed_segments.withColumns(
        {
            "_ends_run": ~(
                F.lead("_opens_minute", default=False).over(segment_window)
                & same_as_next
            ),
            "_first_start": F.min("valid_from").over(cumulative_window),
            "_next_start": F.lead("valid_from").over(segment_window),
            "_points": F.sum("length").over(cumulative_window),
        }
    )
    # Derive each run from its last segment and that of the previous run, which avoids a hash aggregation.
    return flagged.filter("_ends_run").select(
        *key,
        F.coalesce(F.lag("_next_start").over(segment_window), "_first_start").alias(
            "valid_from"
        ),
        F.coalesce("valid_to", "_next_start").alias("valid_to"),
        value,
        (F.col("_points") - F.lag("_points", default=0).over(segment_window)).alias(
            "length"
        ),
    )


def _collapse_runs_per_minute(
    points: DataFrame, key: Sequence[str], time: str, value: str
) -> DataFrame:
    """Collapse runs within each minute independently. The last run of a minute has a null ``valid_to``."""
    minute_window = Window.partitionBy(*key, "_minute").orderBy(time)
    full_minute_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = points.withColumn("_minute", minute_number(F.col(time))).withColumns(
        {
            "_position": F.row_number().over(minute_window),
            "_end": F.count("*").over(full_minute_window) + 1,
            "_starts_run": ~F.lag(value).over(minute_window).eqNullSafe(F.col(value)),
        }
    )
    return flagged.filter("_starts_run").select(
        *key,
        value,
        F.col(time).alias("valid_from"),
        F.lead(time).over(minute_window).alias("valid_to"),
        (
            F.coalesce(F.lead("_position").over(minute_window), "_end")
            - F.col("_position")
        ).alias("length"),
        (F.col("_position") == 1).alias("_opens_minute"),
    )


def with_previous_max(
    df: DataFrame,
    key: Sequence[str],
    *,
    time: str,
    tie_break: str,
    score: str,
    payload: str
) -> DataFrame:
    """Add ``record``, a struct of the maximum ``score`` among the key's preceding rows and that row's ``payload``.

    Rows are ordered by ``time``, which must not be null, and then by ``tie_break``. Scores must be unique
    within a key. ``record`` is null for the first row of each key.
    """
    record = F.struct(score, payload)
    by_minute = df.withColumns(
        {"_minute": minute_number(F.col(time)), "record": record}
    )
    preceding_minutes_window = (
        Window.partitionBy(*key)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_rows = (
        by_minute.groupBy(*key, "_minute")
        .agg(F.max(score).alias(score), F.max_by(payload, score).alias(payload))
        .select(
            *key,
            "_minute",
            F.max(record).over(preceding_minutes_window).alias("record"),
        )
    )
    # Carry-forward rows have a null time, so each sorts first within its minute.
    preceding_rows_window = (
        Window.partitionBy(*key, "_minute")
        .orderBy(F.asc_nulls_first(time), tie_break)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_minute.unionByName(carry_forward_rows, allowMissingColumns=True)
        .withColumn("record", F.max("record").over(preceding_rows_window))
        .filter(F.col(time).isNotNull())
        .drop("_minute")
    )
