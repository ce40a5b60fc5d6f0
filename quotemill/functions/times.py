"""Date and time arithmetic on local timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit(datetime)`` would depend on a time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 in local wall-clock time."""
    return F.call_function(
        "div",
        timestamp - timestamp_ntz_literal("1970-01-01"),
        F.expr("INTERVAL '0.000001' SECOND"),
    )


def minute_number(timestamp: Column) -> Column:
    """Return whole minutes since 0001-01-01 in local wall-clock time."""
    return F.call_function(
        "div",
        timestamp - timestamp_ntz_literal("0001-01-01"),
        F.expr("INTERVAL '1' MINUTE"),
    )


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(timestamp.cast("date"), "week")


def time_id_sort_key(timestamp: Column, row_id: Column) -> Column:
    """Pack ``(timestamp, row_id)`` into a single order-preserving numeric sort key.

    Using it as the ``max_by`` ordering allows hash aggregation, whereas a struct would force
    Spark to sort every input partition.
    """
    return (
        epoch_micros(timestamp).cast("decimal(19,0)")
        * F.lit(str(2**64)).cast("decimal(20,0)")
        + row_id
    )
