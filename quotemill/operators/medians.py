"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.key_filter import KeyFilter

_BUCKETS_PER_DOUBLING = 32
_SMALL_GROUP_ROWS = 1 << 16


def build_histogram(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, with its row count as ``weight``."""
    return df.groupBy(*group, value_col).agg(F.count("*").alias("weight"))


def compute_lower_median(
    histogram: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``count`` and ``median`` from a :func:`build_histogram` result without nulls.

    For an even count, the median is the lower of the two middle values. It is found in two steps so that
    no task sorts a whole group: first use per-bucket counts to locate the bucket containing the median
    rank, then find the value within that bucket.
    """
    bucketed = histogram.withColumn("_band", _bucketize(F.col(value_col)))
    group_window = Window.partitionBy(*group).orderBy("_band")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_buckets = (
        bucketed.groupBy(*group, "_band")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "count": F.sum("weight").over(full_group_window),
                "_below": _sum_preceding_weights(group_window),
            }
        )
        .withColumn("_rank", F.shiftright(F.col("count") + 1, 1) - F.col("_below"))
        .filter(F.col("_rank").between(1, F.col("weight")))
        .select(*group, "_band", "count", "_rank")
    )
    bucket_window = Window.partitionBy(*group, "_band").orderBy(value_col)
    return (
        bucketed.join(median_buckets, [*group, "_band"])
        .withColumn("_rank", F.col("_rank") - _sum_preceding_weights(bucket_window))
        .filter(F.col("_rank").between(1, F.col("weight")))
        .select(*group, "count", F.col(value_col).alias("median"))
    )


def compute_counts_and_medians(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    small_group_rows: int = _SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute each group's row ``count`` and the lower ``median`` of its non-null values.

    A group of up to ``small_group_rows`` rows is sorted as one array, which takes one shuffle instead of several.
    """
    small_groups, large_groups = KeyFilter.of_frequent(
        df, group, small_group_rows
    ).split(df)
    collected = small_groups.groupBy(*group).agg(
        F.count("*").alias("count"), F.collect_list(value_col).alias("_values")
    )
    array_median = F.get(
        F.sort_array("_values"), F.shiftright(F.size("_values") - 1, 1)
    )
    histogram = build_histogram(large_groups, group, value_col)
    medians = compute_lower_median(
        histogram.filter(F.isnotnull(value_col)), group, value_col
    ).select(*group, "median")
    return (
        histogram.select(*group, "weight")
        .unionByName(medians, allowMissingColumns=True)
        .groupBy(*group)
        .agg(F.sum("weight").alias("count"), F.max("median").alias("median"))
        .union(collected.select(*group, "count", array_median))
    )


def _bucketize(value: Column) -> Column:
    """Map ``value`` to a monotonically non-decreasing bucket ID. About 65,000 buckets cover all finite doubles."""
    bucket = F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)
    # A nullable join key would gain a null filter on one side only, and the input would be read twice.
    return F.coalesce(bucket, F.lit(0))


def _sum_preceding_weights(window: WindowSpec) -> Column:
    return F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("weight")
