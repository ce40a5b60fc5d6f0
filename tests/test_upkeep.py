"""Tests for maintaining stored quotes and mean prices across multiple runs."""

from quotemill.plans.upkeep.changes import merge_quote_changes, refresh_trimmed_means
from quotemill.plans.upkeep.history import price_history_spells
from quotemill.plans.upkeep.publishing import publish_clean_quotes, with_status
from quotemill.sinks.stored_table import StoredTable
from tests.support import assert_rows, day, make_df, make_quote, write_data_folder

QUOTES = [
    make_quote(1, price=1.0),
    make_quote(1, price=1.0),
    make_quote(2, price=2.0),
    make_quote(3, product="fig", price=5.0),
]


def make_change(change_id, quote_id, kind, change_day, **fields):
    return make_quote(quote_id, **fields) | {
        "change_id": change_id,
        "kind": kind,
        "changed_at": day(change_day),
    }


FIRST_CHANGES = [
    make_change(1, 2, "upsert", 5, price=4.0),
    make_change(2, 3, "delete", 5),
    make_change(3, 4, "upsert", 5, product="lime", price=7.0),
    make_change(4, 1, "DELETE", 5),
    make_change(5, 1, None, 5),
]
# One change is older than the change already applied to its quote, and the other is newer.
LATER_CHANGES = [
    make_change(6, 2, "upsert", 4, price=9.0),
    make_change(7, 4, "delete", 6),
]


def test_merge_quarantines_unknown_kinds_and_orders_by_change_time(spark, tmp_path):
    store = str(tmp_path / "store")
    initial_dir = write_data_folder(
        tmp_path / "first", price_quotes=QUOTES, quote_changes=FIRST_CHANGES
    )
    for _ in range(2):
        merged_df = merge_quote_changes(spark, initial_dir, store=store)
        assert_rows(
            merged_df.select("quote_id", "price"), [(1, 1.0), (2, 4.0), (4, 7.0)]
        )
    assert_rows(
        StoredTable(spark, f"{store}/unknown_changes").read().select("change_id"),
        [(4,), (5,)],
    )

    updated_dir = write_data_folder(
        tmp_path / "later",
        price_quotes=QUOTES,
        quote_changes=FIRST_CHANGES + LATER_CHANGES,
    )
    assert_rows(
        merge_quote_changes(spark, updated_dir, store=store).select(
            "quote_id", "price"
        ),
        [(1, 1.0), (2, 4.0)],
    )
    assert merged_df.count() == 3


def test_refresh_applies_updates_inserts_and_deletes_idempotently(spark, tmp_path):
    store = str(tmp_path / "means")
    initial_dir = write_data_folder(
        tmp_path / "first", price_quotes=QUOTES, quote_changes=FIRST_CHANGES
    )
    changed_df = refresh_trimmed_means(spark, initial_dir, store=store)
    assert_rows(
        changed_df,
        [("p", "pear", 1.5, 2.5), ("p", "fig", 5.0, None), ("p", "lime", None, 7.0)],
    )
    assert_rows(
        StoredTable(spark, store).read(), [("p", "pear", 2.5), ("p", "lime", 7.0)]
    )

    version = StoredTable(spark, store).version
    assert refresh_trimmed_means(spark, initial_dir, store=store).isEmpty()
    assert StoredTable(spark, store).version == version

    updated_dir = write_data_folder(
        tmp_path / "later",
        price_quotes=QUOTES,
        quote_changes=FIRST_CHANGES + LATER_CHANGES,
    )
    assert_rows(
        refresh_trimmed_means(spark, updated_dir, store=store),
        [("p", "lime", 7.0, None)],
    )


def test_refresh_treats_equal_decimal_means_as_unchanged(spark, tmp_path):
    quotes = [make_quote(1, price=0.1), make_quote(2, price=0.2)]
    changes = [
        make_change(1, 1, "upsert", 1, price=0.15),
        make_change(2, 2, "delete", 1),
    ]
    data_dir = write_data_folder(tmp_path, price_quotes=quotes, quote_changes=changes)
    assert refresh_trimmed_means(spark, data_dir).isEmpty()


def test_publish_routes_null_empty_and_duplicate_quotes_to_exactly_one_table(
    spark, tmp_path
):
    clean = [make_quote(i, quoted_at=day(i)) for i in range(5)] + [
        make_quote(None, market="other")
    ]
    quarantined = [
        (make_quote(5), "duplicate"),
        (make_quote(6, price=50.0), "outlier"),
        (make_quote(6, price=None), "bad_price"),
        (make_quote(7, price=50.0), "duplicate"),
        (make_quote(8, market=None), "incomplete"),
        (make_quote(9, market=None), "incomplete"),
        (make_quote(10, product=" "), "incomplete"),
        (make_quote(11, province=""), "incomplete"),
        (make_quote(12, quoted_at=None), "incomplete"),
        (make_quote(13, province="q"), "unlisted_province"),
    ]
    quotes = clean + [row for row, _ in quarantined]
    provinces = [{"line_no": 1, "line": "p"}]
    data_dir = write_data_folder(
        tmp_path / "data", price_quotes=quotes + quotes[::2], province_lines=provinces
    )
    store = str(tmp_path / "store")
    publish_clean_quotes(spark, data_dir, store=store)
    for table, expected in [
        ("clean_quotes", [(row, "clean") for row in clean]),
        ("quarantine", quarantined),
    ]:
        stored_df = StoredTable(spark, f"{store}/{table}").read()
        assert_rows(
            stored_df.select("quote_id", "status"),
            [(row["quote_id"], status) for row, status in expected],
        )


def test_price_history_skips_null_superseded_and_duplicate_quotes(spark, tmp_path):
    prices = {0: 1.0, 10: 2.0, 20: 2.0, 30: 1.0, 60: 1.0, 600: 1.0, 610: 3.0}
    quotes = [
        make_quote(offset, price=price, quoted_at=day(0, seconds=offset))
        for offset, price in prices.items()
    ]
    quotes += [
        make_quote(-1, price=9.0),
        make_quote(1, price=None),
        make_quote(2, market=None),
        make_quote(3, quoted_at=None),
    ]
    quotes += [make_quote(4, market=""), make_quote(5, price=0.0)]
    history_df = price_history_spells(
        spark, write_data_folder(tmp_path, price_quotes=quotes + quotes[::2])
    )
    expected = [
        ("m", day(0), day(0, seconds=10), 1.0, 1),
        ("m", day(0, seconds=10), day(0, seconds=30), 2.0, 2),
        ("m", day(0, seconds=30), day(0, seconds=610), 1.0, 3),
        ("m", day(0, seconds=610), None, 3.0, 1),
        ("", day(0), None, 1.0, 1),
    ]
    assert_rows(history_df.drop("province", "product"), expected)


def test_only_null_or_blank_names_are_incomplete(spark):
    missing_names = [None, "", " \t\N{IDEOGRAPHIC SPACE}"]
    valid_names = [" a", "a ", "\N{NO-BREAK SPACE} 梨", "\N{PEAR}"]
    cases = [
        (field, name)
        for field in ("product", "market")
        for name in missing_names + valid_names
    ]
    quotes_df = make_df(
        spark,
        [
            make_quote(quote_id, **{field: name})
            for quote_id, (field, name) in enumerate(cases)
        ],
    )
    validated_df = with_status(quotes_df, spark.sql("SELECT 'p' AS province"))
    expected = [
        (quote_id, "incomplete" if name in missing_names else "clean")
        for quote_id, (_, name) in enumerate(cases)
    ]
    assert_rows(validated_df.select("quote_id", "status"), expected)
