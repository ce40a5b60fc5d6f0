"""Tests for streaming jobs across micro-batches, crashes and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from quotemill import files
from quotemill.catalog import JOBS
from quotemill.definitions import sql_definition
from quotemill.session import SHUFFLE_PARTITIONS, setting
from quotemill.sinks.stored_table import StoredTable
from quotemill.sources.tables import PRICE_QUOTES, QUOTE_LINES
from quotemill.streaming import alerts, boards, daily_means, line_feeds
from tests.awkward_feed import make_edge_case_tables
from tests.support import assert_rows, day, write_inbox_file, query, make_quote

# Maps each reference SQL definition to its streaming job, source table and arrival order columns.
STREAMS = {
    "stream_ingest_quotes": (line_feeds.follow_quotes, QUOTE_LINES, ["line"]),
    "incremental_listing_load": (line_feeds.follow_listings, QUOTE_LINES, ["line_id"]),
    "stream_province_counts": (
        line_feeds.follow_province_counts,
        QUOTE_LINES,
        ["line_id"],
    ),
    "stream_top_markets": (boards.follow_top_markets, PRICE_QUOTES, ["quote_id"]),
    "stream_latest_prices": (boards.follow_latest_prices, PRICE_QUOTES, ["quote_id"]),
    "stream_daily_trimmed_mean": (
        daily_means.follow_daily_means,
        PRICE_QUOTES,
        ["quote_id"],
    ),
    "stream_price_jumps": (
        alerts.follow_price_jumps,
        PRICE_QUOTES,
        ["received_at", "quote_id"],
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.mark.parametrize("name", STREAMS)
def test_crash_after_commit_preserves_exactly_once_output(
    spark, awkward_dir, inbox, store, monkeypatch, name
):
    run_stream, table, sort_columns = STREAMS[name]
    rows = sorted(
        make_edge_case_tables()[table.name],
        key=lambda row: [row[column] for column in sort_columns],
    )
    batch_size = len(rows) // 3
    original_publish = files.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("power cut")

    write_inbox_file(inbox, rows[:batch_size], table)
    run_stream(spark, inbox, store=store)
    write_inbox_file(inbox, rows[batch_size:-batch_size], table)
    if run_stream is not line_feeds.follow_quotes:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(files, "publish_text", publish_then_fail)
            run_stream(spark, inbox, store=store)
    write_inbox_file(inbox, rows[-batch_size:], table)
    run_stream(spark, inbox, store=store)

    assert_rows(
        run_stream(spark, inbox, store=store),
        query(awkward_dir, sql_definition(name)).fetchall(),
    )
    assert spark.streams.active == []


def test_batch_retry_does_not_append_duplicate_quotes(spark, tmp_path, inbox, store):
    (tmp_path / "inbox" / "monday.txt").write_text(
        "pear 2 x m p c\npear 2 x m p c\nnot a quote\n"
    )
    line_feeds.follow_quotes(spark, inbox, store=store, text_files=True)
    for commit_file in (
        tmp_path / "store" / "_checkpoints" / "quotes" / "commits"
    ).iterdir():
        commit_file.unlink()
    (tmp_path / "inbox" / "tuesday.txt").write_text("fig n/a x m p c\n")
    quotes_df = line_feeds.follow_quotes(spark, inbox, store=store, text_files=True)
    assert_rows(
        quotes_df.select("product", "price"),
        [("pear", 2.0), ("pear", 2.0), ("fig", None)],
    )


@pytest.mark.parametrize("name", STREAMS)
def test_empty_inbox_returns_empty_table(spark, awkward_dir, inbox, store, name):
    result_df = STREAMS[name][0](spark, inbox, store=store)
    assert result_df.columns == [
        column[0] for column in query(awkward_dir, sql_definition(name)).description
    ]
    assert result_df.isEmpty()


def test_loads_new_file_with_old_modification_time(spark, tmp_path, inbox, store):
    (tmp_path / "inbox" / "today.txt").write_text("pear 2 x m p c\n")
    line_feeds.follow_listings(spark, inbox, store=store, text_files=True)
    backdated_file = tmp_path / "inbox" / "last-year.txt"
    backdated_file.write_text("pear 2 x m p c\n")
    os.utime(backdated_file, (day(0).timestamp(),) * 2)
    assert (
        line_feeds.follow_listings(spark, inbox, store=store, text_files=True)
        .first()
        .quote_count
        == 2
    )


def test_local_mode_caps_state_stores_at_core_count(spark, tmp_path, inbox, store):
    write_inbox_file(inbox, [make_quote(1)])
    with setting(spark, SHUFFLE_PARTITIONS, "200"):
        boards.follow_top_markets(spark, inbox, store=store)
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "200"
    state_stores = list(tmp_path.glob("store/_checkpoints/board/state/0/[0-9]*"))
    assert len(state_stores) == spark.sparkContext.defaultParallelism
    assert "RocksDB" in (tmp_path / "store/_checkpoints/board/offsets/0").read_text()


def test_processes_backlog_in_batches_of_configured_size(spark, inbox, store):
    for quote_id in range(3):
        write_inbox_file(inbox, [make_quote(quote_id)])
    assert (
        boards.follow_latest_prices(spark, inbox, store=store, batch_bytes=1)
        .first()
        .quote_id
        == 2
    )
    assert StoredTable(spark, f"{store}/latest_prices").version == 3


def test_removes_outranked_market_from_top_n(spark, inbox, store):
    write_inbox_file(
        inbox, [make_quote(1, market="early"), make_quote(2, market="late")]
    )
    assert_rows(
        boards.follow_top_markets(spark, inbox, store=store, n=1),
        [("p", 1, "early", 1)],
    )
    write_inbox_file(
        inbox,
        [make_quote(3, market="early"), make_quote(4, market="late", product="fig")],
    )
    assert_rows(
        boards.follow_top_markets(spark, inbox, store=store, n=1), [("p", 1, "late", 2)]
    )


def test_routes_late_quotes_to_side_table_and_deduplicates_redeliveries(
    spark, inbox, store
):
    on_time_quote = make_quote(1, price=2.0)
    write_inbox_file(
        inbox,
        [
            on_time_quote,
            make_quote(2, quoted_at=None),
            make_quote(3, quoted_at=day(1), received_at=day(0)),
        ],
    )
    daily_means.follow_daily_means(spark, inbox, store=store)
    write_inbox_file(
        inbox,
        [
            on_time_quote,
            make_quote(4, price=3.0, received_at=day(3)),
            make_quote(5, received_at=day(3, seconds=1)),
        ],
    )
    daily_means.follow_daily_means(spark, inbox, store=store)
    write_inbox_file(inbox, [make_quote(6, quoted_at=day(30))])
    daily_means.follow_daily_means(spark, inbox, store=store)
    # These rows are a month out of order: one redelivery and one new on-time quote.
    write_inbox_file(inbox, [on_time_quote, make_quote(7, price=9.0)])
    means_df = daily_means.follow_daily_means(spark, inbox, store=store)
    assert_rows(
        means_df,
        [("p", "pear", day(0).date(), 3, 3.0), ("p", "pear", day(30).date(), 1, 1.0)],
    )
    assert_rows(
        spark.read.parquet(f"{store}/late_quotes").select("quote_id"),
        [(2,), (3,), (5,)],
    )


def test_daily_means_include_all_totals_after_compaction(spark, inbox, store):
    edge_cases = [
        make_quote(100, product=None),
        make_quote(101, price=None),
        make_quote(102, province=""),
        make_quote(103, quoted_at=day(1)),
    ]
    prices = [1e30, 0.1, 0.2, -5e-9, 3e7, 0.35, 4e7, -1e30, 2.0]
    quotes = [
        make_quote(quote_id, price=price) for quote_id, price in enumerate(prices)
    ]
    for quote_id, row in enumerate(quotes):
        write_inbox_file(
            inbox, [row, row, quotes[0], *(edge_cases if quote_id < 2 else [])]
        )
    means_df = daily_means.follow_daily_means(spark, inbox, store=store, batch_bytes=1)
    assert StoredTable(spark, f"{store}/daily_totals").unused_folders()
    # Excluding the minimum and maximum, the remaining seven prices sum to 70,000,002.649999995.
    assert sorted(means_df.collect()) == [
        ("", "pear", day(0).date(), 1, 1.0),
        ("p", "pear", day(0).date(), 9, 10000000.38),
        ("p", "pear", day(1).date(), 1, 1.0),
    ]


def test_processing_time_trigger_ingests_files_until_stopped(spark, inbox, store):
    def wait_for_version(version):
        deadline = time.monotonic() + 60
        while StoredTable(spark, f"{store}/latest_prices").version < version:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            boards.follow_latest_prices,
            spark,
            inbox,
            store=store,
            every="200 milliseconds",
        )
        try:
            for version, price in enumerate([2.0, 3.0], start=1):
                write_inbox_file(inbox, [make_quote(version, price=price)])
                wait_for_version(version)
        finally:
            for stream in spark.streams.active:
                stream.processAllAvailable()
                stream.stop()
        assert future.result().first().price == 3.0


@pytest.mark.parametrize("name", STREAMS)
def test_replay_resumes_from_each_failure_point(
    spark, awkward_dir, store, monkeypatch, name
):
    original_rename = files.rename
    # Inject failures during staging, between two deliveries, and at a commit in the second batch.
    failure_points = ["/_waiting", "/replayed-1", "000002.json"][
        : 2 if name == "stream_ingest_quotes" else None
    ]
    for failure_point in failure_points:

        def fail_or_rename(session, path, new_path, failure_point=failure_point):
            if new_path.endswith(failure_point):
                raise OSError("power cut")
            original_rename(session, path, new_path)

        with monkeypatch.context() as patch, pytest.raises(
            (OSError, StreamingQueryException), match="power cut"
        ):
            patch.setattr(files, "rename", fail_or_rename)
            JOBS[name](spark, awkward_dir, store=store)

    expected = query(awkward_dir, sql_definition(name)).fetchall()
    assert_rows(JOBS[name](spark, awkward_dir, store=store), expected)
    written_files = set(Path(store).rglob("*.parquet"))
    assert_rows(JOBS[name](spark, awkward_dir, store=store), expected)
    assert set(Path(store).rglob("*.parquet")) == written_files


def test_replay_with_twenty_deliveries_preserves_alerts_and_prunes_columns(
    spark, awkward_dir, store
):
    alerts_df = alerts.stream_price_jumps(
        spark, awkward_dir, store=store, deliveries=20
    )
    assert_rows(
        alerts_df, query(awkward_dir, sql_definition("stream_price_jumps")).fetchall()
    )
    delivery_dirs = sorted(
        Path(store, "inbox").iterdir(),
        key=lambda path: int(path.name.partition("-")[2]),
    )
    deliveries = [pd.read_parquet(path) for path in delivery_dirs]
    assert len(deliveries) > 10 and "extra" not in deliveries[0]
    assert all(
        previous.received_at.max() < current.received_at.min()
        for previous, current in pairwise(deliveries)
    )


def test_replay_rejects_store_from_different_source_table(
    spark, empty_dir, awkward_dir, store
):
    boards.stream_latest_prices(spark, empty_dir, store=store)
    with pytest.raises(FileExistsError):
        boards.stream_latest_prices(spark, awkward_dir, store=store)


def test_replay_rejects_store_used_by_another_stream(spark, empty_dir, inbox, store):
    write_inbox_file(inbox, [make_quote(1)])
    boards.follow_latest_prices(spark, inbox, store=store)
    with pytest.raises(FileExistsError):
        boards.stream_latest_prices(spark, empty_dir, store=store)
