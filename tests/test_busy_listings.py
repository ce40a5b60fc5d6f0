"""Test that a skewed listing, with too many quotes for one task, produces the same alerts as any other."""

from quotemill.definitions import sql_definition
from quotemill.streaming import alerts
from tests.support import assert_rows, day, query, make_quote, write_data_folder


def test_alerts_match_reference_sql_for_skewed_and_normal_listings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(alerts, "_BUSY_LISTING_QUOTES", 15)
    quotes = [
        make_quote(
            n,
            market="busy" if n % 4 else "calm",
            price=1 + n % 7,
            quoted_at=day(n - n % 5 * 2),
            received_at=day(n),
        )
        for n in range(120)
    ]
    data_dir = write_data_folder(tmp_path, price_quotes=quotes + quotes[::11])
    expected = query(data_dir, sql_definition("stream_price_jumps")).fetchall()
    assert {row[2] for row in expected} == {"busy", "calm"}
    assert_rows(alerts.stream_price_jumps(spark, data_dir), expected)
