"""Ranking operators that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.joins import split_join

_TIE_BUCKETS = 256


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``place``. Ties never add extra rows.

    Spark limits each group to ``n`` rows per partition before the shuffle, so a large group costs
    no more than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Return an aggregate expression for the ``value`` with the highest ``count_col``, taking the smallest on ties."""
    return F.min_by(value, F.struct(-F.col(count_col), value))


def build_rank_table(
    df: DataFrame, score_cols: Sequence[str], rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Map each distinct value of ``score_cols`` to its ``rank_col``: 1 plus the number of higher-scoring rows.

    The window runs over distinct scores rather than rows. This is efficient when the scores are counts,
    because counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    score_counts = df.groupBy(*within, *score_cols).agg(F.count("*").alias("_tied"))
    rank_window = Window.partitionBy(*within).orderBy(*map(F.desc, score_cols))
    return score_counts.select(
        *within,
        *score_cols,
        (F.sum("_tied").over(rank_window) - F.col("_tied") + 1).alias(rank_col)
    )


def with_row_number(df: DataFrame, count_col: str, key_col: str) -> DataFrame:
    """Add a 1-based ``position`` by descending ``count_col``, breaking ties arbitrarily but deterministically."""
    bucketed = df.withColumn("_bucket", F.pmod(F.hash(key_col), F.lit(_TIE_BUCKETS)))
    score_cols = [count_col, "_bucket"]
    offset = F.row_number().over(Window.partitionBy(*score_cols).orderBy(key_col)) - 1
    ranked = split_join(
        bucketed, build_rank_table(bucketed, score_cols, "_first"), score_cols
    )
    return ranked.select(*df.columns, (F.col("_first") + offset).alias("position"))
