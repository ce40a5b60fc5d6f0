"""Small test cases with hand-calculated expected results, independent of the SQL definitions."""

import math
import os
from datetime import date, datetime

from quotemill.catalog import JOBS
from quotemill.session import setting
from quotemill.sources.lines import read_quote_lines
from tests.support import (
    assert_rows,
    day,
    make_line_rows,
    make_quote,
    write_data_folder,
)


def check(spark, data_dir, job_name, quotes, expected, **tables):
    """Build quotes with sequential IDs from field overrides, run the job and assert that it returns the expected rows."""
    rows = [
        make_quote(**{"quote_id": quote_id} | fields)
        for quote_id, fields in enumerate(quotes)
    ]
    assert_rows(
        JOBS[job_name](spark, write_data_folder(data_dir, price_quotes=rows, **tables)),
        expected,
    )


def on(day_or_timestamp, price=1.0, **fields):
    return {
        "quoted_at": (
            day(day_or_timestamp)
            if isinstance(day_or_timestamp, int)
            else day_or_timestamp
        ),
        "price": price,
        **fields,
    }


def date_in_month(month):
    return datetime(2024, month, 10)


def test_price_history_spells(spark, tmp_path):
    quotes = [
        on(0, 2.0),
        on(20, 9.0),
        on(20, 2.0),
        on(21, 0.0),
        on(30, 3.0),
        on(40, 2.0),
    ]
    intervals = [
        (day(0), day(30), 2.0, 2),
        (day(30), day(40), 3.0, 1),
        (day(40), None, 2.0, 1),
    ]
    check(
        spark,
        tmp_path,
        "price_history_spells",
        quotes,
        [("p", "m", "pear", *interval) for interval in intervals],
    )


def test_weekly_price_board(spark, tmp_path):
    # The first quote is exactly 28 days old on the fifth Monday; the last quote falls after that Monday.
    quotes = [
        on(0, 2.0),
        on(8, 9.0, market="n"),
        on(9, 5.0, market="n"),
        on(29, 7.0, market="n"),
    ]
    snapshots = {
        0: (1, 2.0, 2.0, 2.0),
        7: (1, 2.0, 2.0, 2.0),
        14: (2, 2.0, 3.5, 5.0),
        21: (2, 2.0, 3.5, 5.0),
    }
    snapshots[28] = (1, 5.0, 5.0, 5.0)
    check(
        spark,
        tmp_path,
        "weekly_price_board",
        quotes,
        [("pear", day(n).date(), *row) for n, row in snapshots.items()],
    )


def test_province_price_index(spark, tmp_path):
    # From January to February, pear prices double and fig prices rise eightfold. March has no quotes.
    pear_quotes = [
        on(date_in_month(1), 1.0),
        on(date_in_month(1), 3.0),
        on(date_in_month(2), 4.0),
        on(date_in_month(4), 6.0),
        on(date_in_month(5), 3.0),
    ]
    other_quotes = [
        on(date_in_month(1), 1.0, product="fig"),
        on(date_in_month(2), 8.0, product="fig"),
        on(date_in_month(2), 99.0, product="yam"),
    ]
    index_by_month = {
        1: (0, None, 100.0),
        2: (2, 4.0, 400.0),
        4: (0, None, 400.0),
        5: (1, 0.5, 200.0),
    }
    expected = [
        ("p", date(2024, month, 1), *row) for month, row in index_by_month.items()
    ]
    check(spark, tmp_path, "province_price_index", pear_quotes + other_quotes, expected)


def test_price_volatility(spark, tmp_path):
    quotes = [on(0, 7.0), on(day(0, hours=9), 1.0), on(1, 2.0), on(4, 2.0)]
    quotes += [on(0, 50.0, market="n"), on(0, product="fig")]
    check(
        spark, tmp_path, "price_volatility", quotes, [("pear", 2, 1, math.log(2) / 2)]
    )


def test_daily_price_trend(spark, tmp_path):
    quotes = [
        on(0, 1.0),
        on(0, 2.0),
        on(0, 9.0),
        on(1, 2.0),
        on(1, 4.0),
        on(7, 5.0),
        on(7, -1.0),
    ]
    trend_by_day = {
        0: (3, 2.0, 2.0, None),
        1: (2, 3.0, 2.5, 1.5),
        7: (1, 5.0, 4.0, None),
    }
    check(
        spark,
        tmp_path,
        "daily_price_trend",
        quotes,
        [("pear", day(n).date(), *row) for n, row in trend_by_day.items()],
    )


def test_market_reporting_gaps(spark, tmp_path):
    quotes = [on(0), on(14), on(29), on(43, market="n")]
    gaps = [
        ("p", "m", day(15).date(), day(28).date(), 14, False),
        ("p", "m", day(30).date(), day(43).date(), 14, True),
    ]
    check(spark, tmp_path, "market_reporting_gaps", quotes, gaps)


def test_monthly_assortment_changes(spark, tmp_path):
    products_by_month = {1: "abcd", 2: "aaef", 4: "a"}
    quotes = [
        on(date_in_month(month), product=name)
        for month, names in products_by_month.items()
        for name in names
    ]
    check(
        spark,
        tmp_path,
        "monthly_assortment_changes",
        quotes,
        [("p", "m", date(2024, 2, 1), 2, 1, 3)],
    )


def test_region_rollup(spark, tmp_path):
    quotes = [
        {},
        {},
        {"city": None, "product": "fig"},
        {"province": "q"},
        {"market": None},
    ]
    cities = [
        ("city", "p", "c", 1, 1, 1, 2),
        ("city", "p", None, 1, 1, 1, 1),
        ("city", "q", "c", 1, 1, 1, 1),
    ]
    totals = [
        ("province", "p", None, 1, 2, 2, 3),
        ("province", "q", None, 1, 1, 1, 1),
        ("all", None, None, 2, 2, 3, 4),
    ]
    check(spark, tmp_path, "region_rollup", quotes, cities + totals)


# Market a's basket totals 0.1 + 0.2, which would exceed market b's 0.15 + 0.15 in floating-point arithmetic.
OFFERS = [
    ("a", "x", 0.1),
    ("a", "y", 0.2),
    ("b", "x", 0.15),
    ("b", "y", 0.15),
    ("c", "x", 0.01),
]
OFFER_QUOTES = [
    on(1, price, market=market, product=product) for market, product, price in OFFERS
]
OFFER_QUOTES += [on(0, 0.01, market="b", product="y"), on(1, province="q", product="x")]
WATCHLISTS = [
    {"watch_id": 1, "provinces": ["p", "p", None], "products": ["x", "y", "x"]},
    {"watch_id": 2, "provinces": ["p", "q"], "products": ["x", "unsold"]},
    {"watch_id": 3, "provinces": None, "products": ["x"]},
]


def test_watchlist_market_counts(spark, tmp_path):
    check(
        spark,
        tmp_path,
        "watchlist_market_counts",
        OFFER_QUOTES,
        [(1, 3, 2), (2, 4, 0), (3, 0, 0)],
        watchlists=WATCHLISTS,
    )


def test_watchlist_cheapest_markets(spark, tmp_path):
    expected = [(1, 1, "p", "a", 0.3), (1, 2, "p", "b", 0.3)]
    check(
        spark,
        tmp_path,
        "watchlist_cheapest_markets",
        OFFER_QUOTES,
        expected,
        watchlists=WATCHLISTS,
    )


def test_market_punctuality(spark, tmp_path):
    quotes = [
        on(None),
        on(1, received_at=day(0)),
        on(0, received_at=day(3)),
        on(0, received_at=day(3, minutes=30)),
    ]
    quotes += [on(0, quote_id=9)] * 3
    check(
        spark,
        tmp_path,
        "market_punctuality",
        quotes,
        [("p", "m", 5, 1, 1, 2, 1, 72.5, 2)],
    )


def test_seasonal_price_profile(spark, tmp_path):
    prices = dict(enumerate([1.0, 4.0, 2.0, 2.0, 2.0, 2.0], start=1))
    quotes = [on(date_in_month(month), price) for month, price in prices.items()] + [
        on(date_in_month(1), 50.0, market="n")
    ]
    check(
        spark,
        tmp_path,
        "seasonal_price_profile",
        quotes,
        [("pear", month, 1, price / 2) for month, price in prices.items()],
    )


def test_file_quality_report(spark, tmp_path):
    valid_line = "pear 2 x m p c"
    bad_price_line = "pear n/a x m p c"
    lines = make_line_rows(
        [valid_line, valid_line, "", bad_price_line], "a"
    ) + make_line_rows([valid_line, "", "new"], "b", first_id=10)
    lines += make_line_rows([bad_price_line], "c", first_id=20)
    expected = [("a", 4, 3, 1, 1, 1), ("b", 3, 1, 2, 0, 2), ("c", 1, 1, 0, 1, 1)]
    check(spark, tmp_path, "file_quality_report", [], expected, quote_lines=lines)


def test_line_ids_follow_file_modification_time_regardless_of_size_or_splits(
    spark, tmp_path
):
    lines_by_file = {"z-early": ["line 7"], "a-late": [f"line {i}" for i in range(300)]}
    for i, (name, lines) in enumerate(lines_by_file.items()):
        (tmp_path / name).write_text("\n".join(lines))
        os.utime(tmp_path / name, (day(i).timestamp(),) * 2)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        numbered_df = read_quote_lines(spark, str(tmp_path), numbered=True)
    assert_rows(
        numbered_df.select("line_id", "line"),
        enumerate(sum(lines_by_file.values(), []), start=1),
    )
    report_df = JOBS["file_quality_report"](spark, str(tmp_path))
    assert_rows(report_df.select("line_count", "repeat_count"), [(1, 0), (300, 1)])
