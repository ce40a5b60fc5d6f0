"""Test medians for small and large groups."""

from quotemill.operators.medians import compute_counts_and_medians
from tests.support import assert_rows


def test_computes_lower_median_for_small_and_large_groups(spark):
    groups = {
        "a": [4.0, 1.0, None],
        "b": [None],
        "c": [9.0, 2.0, 3.0, 5.0, None],
        "d": [None] * 4,
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    expected = [("a", 3, 1.0), ("b", 1, None), ("c", 5, 3.0), ("d", 4, None)]
    assert_rows(
        compute_counts_and_medians(df, ["key"], "value", small_group_rows=3), expected
    )
