"""Test the shuffle and memory costs of full-feed jobs on quotes with few duplicates."""

import hashlib
import random

import pytest

from quotemill.catalog import JOBS
from tests.costs import measured, max_rows_per_task
from tests.support import day, make_quote, write_data_folder

NUM_QUOTES = 30_000
TASK_ROWS = 1000
# The synthetic market names are long and hard to compress, so shuffling them shows up in the metrics.
NAME_BYTES = 256


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    rng = random.Random(1)
    names = [hashlib.sha512(bytes(i)).hexdigest() for i in range(1000)]
    listings = [{"market": name + name[::-1], "product": name[0]} for name in names]
    quotes = [
        make_quote(
            i,
            price=rng.uniform(2, 3),
            quoted_at=day(0, minutes=i),
            **rng.choice(listings),
        )
        for i in range(NUM_QUOTES)
    ]
    data_dir = tmp_path_factory.mktemp("feed")
    provinces = [{"line_no": 1, "line": "p"}]
    return write_data_folder(
        data_dir, price_quotes=quotes + quotes[:9], province_lines=provinces
    )


@pytest.fixture
def spark_with_tiny_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.quotemill.taskRows", TASK_ROWS)
    return session


def measure_job_cost(job_name, spark, data_dir):
    with measured(spark) as cost:
        JOBS[job_name](spark, data_dir).write.format("noop").mode("append").save()
    return cost


def test_publish_does_not_shuffle_market_names_of_valid_quotes(spark, feed_dir):
    assert (
        measure_job_cost("publish_clean_quotes", spark, feed_dir).shuffled_bytes
        < NUM_QUOTES * NAME_BYTES
    )


def test_publish_quarantine_stage_reads_only_rejected_quotes(spark, tmp_path):
    quotes = [make_quote(i, quoted_at=day(0, minutes=i)) for i in range(NUM_QUOTES)]
    quotes += [
        make_quote(NUM_QUOTES),
        make_quote(NUM_QUOTES + 1, price=100.0),
        make_quote(NUM_QUOTES + 2, price=None),
    ]
    data_dir = write_data_folder(
        tmp_path,
        price_quotes=quotes + quotes[:9],
        province_lines=[{"line_no": 1, "line": "p"}],
    )
    cost = measure_job_cost("publish_clean_quotes", spark, data_dir)
    quarantine_stage = [stage for stage in cost.stages if stage.outputRecords()][-1]
    assert (
        quarantine_stage.outputRecords() == 3 and quarantine_stage.inputRecords() < 100
    )
    assert cost.read_rows < 12.5 * NUM_QUOTES


def test_alerts_shuffle_each_quote_once(spark, feed_dir):
    assert (
        measure_job_cost("stream_price_jumps", spark, feed_dir).shuffled_rows
        < 1.5 * NUM_QUOTES
    )


def test_daily_means_find_revisions_without_rescanning_quotes(spark, feed_dir):
    # Two scans stage the replay; four find late quotes, new quotes, totals and IDs. Other reads are dates and known IDs.
    assert (
        measure_job_cost("stream_daily_trimmed_mean", spark, feed_dir).read_rows
        < 7.6 * NUM_QUOTES
    )


def test_reconciliation_shuffles_ids_and_prices_but_few_names(spark, feed_dir):
    assert (
        measure_job_cost("reconcile_feeds", spark, feed_dir).shuffled_bytes
        < NUM_QUOTES * NAME_BYTES / 4
    )


def test_unique_claims_are_shuffled_as_hashes(spark, feed_dir):
    assert (
        measure_job_cost("mirror_market_groups", spark, feed_dir).shuffled_bytes
        < 20 * NUM_QUOTES
    )


@pytest.mark.parametrize(
    "name", ["stream_daily_trimmed_mean", "stream_top_markets", "stream_latest_prices"]
)
def test_replay_stages_batches_without_sorting(spark, feed_dir, name):
    (write_stage,) = (
        stage
        for stage in measure_job_cost(name, spark, feed_dir).stages
        if stage.outputRecords() >= NUM_QUOTES
    )
    assert write_stage.peakExecutionMemory() == 0


def test_replay_aggregation_limits_rows_per_task(spark_with_tiny_tasks, feed_dir):
    stages = measure_job_cost(
        "stream_top_markets", spark_with_tiny_tasks, feed_dir
    ).stages
    scan_stages = [
        stage
        for stage in stages
        if stage.inputRecords() and stage.peakExecutionMemory()
    ]
    assert 0 < max_rows_per_task(spark_with_tiny_tasks, scan_stages) <= 2 * TASK_ROWS


def test_matched_market_claim_count_limits_rows_per_task(
    spark_with_tiny_tasks, tmp_path
):
    quotes = [make_quote(i, quoted_at=day(0, minutes=i)) for i in range(NUM_QUOTES)]
    data_dir = write_data_folder(tmp_path, price_quotes=quotes)
    stages = measure_job_cost(
        "independent_markets_per_province", spark_with_tiny_tasks, data_dir
    ).stages
    count_stages = [
        stage for stage in stages if stage.shuffleWriteRecords() >= NUM_QUOTES
    ]
    assert 0 < max_rows_per_task(spark_with_tiny_tasks, count_stages) <= 2 * TASK_ROWS


def test_latest_prices_are_merged_on_write_in_bounded_tasks(
    spark_with_tiny_tasks, feed_dir
):
    with measured(spark_with_tiny_tasks) as replay_cost:
        prices_df = JOBS["stream_latest_prices"](spark_with_tiny_tasks, feed_dir)
    scan_stages = [
        stage
        for stage in replay_cost.stages
        if stage.inputRecords() and stage.peakExecutionMemory()
    ]
    assert 0 < max_rows_per_task(spark_with_tiny_tasks, scan_stages) <= 2 * TASK_ROWS
    with measured(spark_with_tiny_tasks) as read_cost:
        assert len(prices_df.collect()) == 1000
    assert read_cost.shuffled_rows == 0


def test_price_history_limits_rows_per_task(spark_with_tiny_tasks, feed_dir):
    # AQE would otherwise coalesce the partitions of such a small table.
    spark_with_tiny_tasks.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    stages = measure_job_cost(
        "price_history_spells", spark_with_tiny_tasks, feed_dir
    ).stages
    shuffle_read_stages = [stage for stage in stages if stage.shuffleReadRecords()]
    assert (
        0 < max_rows_per_task(spark_with_tiny_tasks, shuffle_read_stages) <= TASK_ROWS
    )
