"""Tests comparing the time-series operators with plain Python reference implementations."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pyarrow as pa
import pytest

from quotemill.operators.sequences import collapse_equal_value_runs, with_previous_max
from tests.support import assert_rows

# Start just before the Unix epoch and just before a daylight saving time gap.
START_TIMES = [datetime(1969, 12, 31, 23, 55), datetime(2024, 3, 10, 1, 55)]


@pytest.fixture
def series():
    """Return time-ordered (time, id, value, score) tuples per key, ranging from many to few points per minute."""
    rng = random.Random(3)
    spans = [
        (start, seconds) for start in START_TIMES for seconds in (100, 600, 6000, 10**7)
    ]
    return {
        key: [
            (
                start + timedelta(seconds=offset),
                point_id,
                rng.choice([1, 1, 1, 2]),
                point_id + 20 * rng.random(),
            )
            for point_id, offset in enumerate(sorted(rng.sample(range(seconds), 80)))
        ]
        for key, (start, seconds) in enumerate(spans)
    }


def make_series_df(spark, series):
    rows = [(key, *point) for key, points in series.items() for point in points]
    table = pa.table(
        list(map(list, zip(*rows))), ["key", "time", "id", "value", "score"]
    )
    return spark.createDataFrame(
        table, "key long, time timestamp_ntz, id long, value long, score double"
    )


def test_merges_equal_value_runs_across_minute_buckets(spark, series):
    expected = []
    for key, points in series.items():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[2])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][0], end, run[0][2], len(run))
            for run, end in zip(runs, end_times)
        ]
    assert_rows(
        collapse_equal_value_runs(
            make_series_df(spark, series), ["key"], "time", "value"
        ),
        expected,
    )


def test_propagates_previous_max_across_minute_buckets(spark, series):
    expected = [
        (
            key,
            point_id,
            max(points[:point_id], key=lambda point: point[3])[1] if point_id else None,
        )
        for key, points in series.items()
        for point_id in range(len(points))
    ]
    series_df = make_series_df(spark, series)
    result_df = with_previous_max(
        series_df, ["key"], time="time", tie_break="id", score="score", payload="id"
    )
    assert_rows(result_df.selectExpr("key", "id", "record.id AS record_id"), expected)
