"""Test KeyFilter, which separates rows that need a shuffle from those that do not."""

from pyspark.sql import functions as F

from quotemill.operators.key_filter import KeyFilter
from quotemill.session import setting, small_tasks
from tests.support import assert_rows


def test_split_separates_all_rows_with_duplicate_keys(spark):
    unique_rows = [(key, "a") for key in range(100)]
    duplicate_rows = [(key, value) for key in (None, -1, 1 << 62) for value in "ab"]
    df = spark.createDataFrame(unique_rows + duplicate_rows, "key long, value string")
    unique_df, duplicate_df = KeyFilter.of_frequent(df, ["key"]).split(df)
    assert_rows(unique_df, unique_rows)
    assert_rows(duplicate_df, duplicate_rows)
    assert [
        split_df.count()
        for split_df in KeyFilter.of_frequent(df, ["key"], above=2).split(df)
    ] == [106, 0]


def test_split_applies_extra_condition_with_empty_or_nonempty_filter(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None), (4, "a")], "key long, value string"
    )
    for predicate, unmatched_keys, matched_keys in [
        ("key = 4", [1, 3], [2, 4]),
        ("key = 5", [1, 3, 4], [2]),
    ]:
        splits = KeyFilter.of(df.filter(predicate), ["key"]).split(
            df, also=F.col("value") == "b"
        )
        assert [
            sorted(row.key for row in split_df.collect()) for split_df in splits
        ] == [unmatched_keys, matched_keys]


def test_small_tasks_only_lowers_max_partition_bytes(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    for configured, expected in [
        ("1GB", "16777216"),
        ("134217728", "16777216"),
        ("512k", "512k"),
    ]:
        with setting(spark, config_key, configured):
            with small_tasks(spark):
                assert spark.conf.get(config_key) == expected
            assert spark.conf.get(config_key) == configured
