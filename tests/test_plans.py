"""Tests for the physical plan properties that determine job performance on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from quotemill.catalog import JOBS
from quotemill.operators.joins import salted_join, split_join, repartition_by_key
from quotemill.plans.upkeep.history import build_price_history
from quotemill.session import setting
from quotemill.sources.tables import PRICE_QUOTES

# Jobs with branching plans, where a misplaced filter or projection would cause a second scan of the input.
BRANCHING_JOBS = [
    "common_products_of_top_provinces",
    "resent_files",
    "file_quality_report",
    "name_spelling_variants",
    "region_rollup",
    "market_directory",
    "product_coverage_by_province",
    "trimmed_means_all_provinces",
    "province_price_spread",
    "monthly_price_movers",
]


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_feed_scans(plan):
    return len(re.findall(r"FileScan parquet \[[^\]]*(?:line|product)#", plan))


@pytest.mark.parametrize("name", BRANCHING_JOBS)
def test_scans_feed_once_without_cross_joins_or_python_udfs(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert count_feed_scans(plan) == 1
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


def test_price_history_scans_once_and_partitions_by_time_bucket(spark, sample_dir):
    plan = get_executed_plan(build_price_history(PRICE_QUOTES.read(spark, sample_dir)))
    assert count_feed_scans(plan) == 1
    assert re.search(
        r"hashpartitioning\(province#\d+, market#\d+, product#\d+, _minute#", plan
    )


def test_price_history_merges_intervals_without_aggregate_or_extra_sort(
    spark, sample_dir
):
    plan = get_executed_plan(build_price_history(PRICE_QUOTES.read(spark, sample_dir)))
    assert "Aggregate" not in plan.rpartition("Window")[0]
    assert plan.count("Sort [") == 2


def test_pushes_down_province_filter_and_splits_lines_once(spark, sample_dir):
    plan = get_executed_plan(JOBS["mean_price_by_product"](spark, sample_dir))
    assert plan.count("split(") == 1
    assert "StringContains(line,山西)" in plan


@pytest.mark.parametrize(
    "name",
    ["top_provinces_by_variety", "top_priced_quotes", "top_products_by_max_price"],
)
def test_top_n_avoids_global_sort(spark, sample_dir, name):
    assert "TakeOrderedAndProject" in get_executed_plan(JOBS[name](spark, sample_dir))


def test_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = get_executed_plan(JOBS["approx_price_percentiles"](spark, sample_dir))
    assert "GreaterThan(price,0.0)" in plan
    assert "ReadSchema: struct<product:string,price:double>" in plan


def test_salted_join_distributes_hot_key_across_all_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr("id", "id div 50000 AS key")
    lookup_df = spark.range(3).toDF("key")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = (
            salted_join(skewed_df, lookup_df, ["key"], salts=64)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(row["count"] for row in partition_sizes) < 10_000


def test_split_join_uses_aqe_skew_join_without_exploding_rows(spark):
    session = spark.newSession()
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "1k")
    df = session.range(400_000).selectExpr("if(id % 1000 = 0, id, 0) AS key")
    plan = get_executed_plan(
        split_join(df, df.groupBy("key").count(), ["key"]).groupBy("key").max("count")
    )
    assert "SortMergeJoin(skew=true)" in plan and "Generate" not in plan


def test_file_quality_report_avoids_sort_aggregate(spark, sample_dir):
    assert "SortAggregate" not in get_executed_plan(
        JOBS["file_quality_report"](spark, sample_dir)
    )


def test_repartition_by_key_distributes_small_aggregate_across_all_partitions(spark):
    keys_df = spark.range(1000).selectExpr("id div 2 AS key").distinct()
    partition_ids = (
        repartition_by_key(keys_df, "key").select(F.spark_partition_id()).collect()
    )
    assert len(set(partition_ids)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
