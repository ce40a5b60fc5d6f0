"""Test line tokenization, price parsing and ingestion into typed tables."""

import gzip
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from quotemill.plans.ingest.loaders import (
    ingest_provinces,
    ingest_quotes,
    ingest_quotes_tab,
)
from quotemill.plans.quality.lines import quarantine_bad_lines
from quotemill.sources.parsing import (
    BadPriceError,
    parse_provinces,
    parse_quotes,
    parse_tab_quotes,
    with_tokens,
)
from quotemill.sources.tables import QUOTE_LINES
from tests.support import assert_rows, make_df, make_line_rows


def make_lines_df(spark, lines):
    return make_df(spark, make_line_rows(lines), QUOTE_LINES)


@pytest.mark.parametrize(
    ("line", "by_white_space", "by_tabs"),
    [
        ("a 1 d m p c", ("a", 1.0, "d", "m", "p", "c"), None),
        (
            "a\t1\td\tm\tp\tc\t",
            ("a", 1.0, "d", "m", "p", "c"),
            ("a", 1.0, "d", "m", "p", "c"),
        ),
        ("a\t1\td\tm\tp\t", None, None),
        (" a 1 d m p c", None, None),
        (" 1 d m p c", ("", 1.0, "d", "m", "p", "c"), None),
        ("a\t\td\tm\tp\tc", None, ("a", None, "d", "m", "p", "c")),
        ("a\t 1 \td\tm x\tp\tc", None, ("a", 1.0, "d", "m x", "p", "c")),
        ("a\t1\td\tm x\tp\t", ("a", 1.0, "d", "m", "x", "p"), None),
        (
            '"a\v1"\fd m\u3000x p\xa0 c',
            ('"a', None, "d", "m\u3000x", "p\xa0", "c"),
            None,
        ),
    ],
)
def test_parses_whitespace_and_tab_delimited_lines(
    spark, line, by_white_space, by_tabs
):
    assert parse_quotes(make_lines_df(spark, [line])).first() == by_white_space
    assert parse_tab_quotes(make_lines_df(spark, [line])).first() == by_tabs


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab \t\v\f\x1c\x85\xa0\u3000\U00020bb7", max_size=12),
        min_size=30,
        max_size=60,
    )
)
def test_splits_lines_on_ascii_whitespace_only(spark, lines):
    expected = [
        (line, re.split(r"[ \t\v\f]+", line.rstrip(" \t\v\f"))) for line in lines
    ]
    assert_rows(
        with_tokens(make_lines_df(spark, lines)).select("line", "tokens"), expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("0159+-.eEdf,", min_size=1, max_size=6), min_size=50, max_size=80)
)
def test_parses_only_finite_decimal_prices(spark, tokens):
    def parse_expected_price(token):
        try:
            return (
                float(token)
                if token.isascii() and math.isfinite(float(token))
                else None
            )
        except ValueError:
            return None

    tokens = [
        *tokens,
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "0x1p2",
        "３",
        "+3.50",
        ".800",
        "5.",
        "1.2e+01",
    ]
    quotes_df = parse_quotes(
        make_lines_df(spark, [f"a {token} {token} m p c" for token in tokens])
    )
    assert_rows(
        quotes_df.select("extra", "price"),
        [(token, parse_expected_price(token)) for token in tokens],
    )


def test_blank_and_indented_lines_parse_as_empty_province(spark):
    provinces_df = parse_provinces(
        make_lines_df(spark, ["", " \t", " p", "p q", "p\u3000q"])
    )
    assert_rows(provinces_df, [("",), ("",), ("",), ("p",), ("p\u3000q",)])


def test_loaders_write_typed_tables_and_strip_bom(
    spark, quote_file, province_file, tmp_path
):
    for loader in (ingest_quotes, ingest_quotes_tab):
        target = str(tmp_path / loader.__name__)
        loader(spark, quote_file, target=target)
        df = spark.read.parquet(target)
        assert [dtype for _, dtype in df.dtypes] == [
            "string",
            "double",
            "string",
            "string",
            "string",
            "string",
        ]
        assert df.count() == 27
        assert (
            df.filter("market = '鲁A'").select("product", "city").distinct().count()
            == 2
        )
    assert ingest_provinces(spark, province_file).first().province == "山东"


def test_glob_matches_plain_and_compressed_files(spark, tmp_path):
    (tmp_path / "feed-1.txt").write_text("pear 1 x m p c")
    (tmp_path / "feed-2.txt.gz").write_bytes(gzip.compress(b"plum 1 x m p c"))
    (tmp_path / "notes.txt").write_text("fig 1 x m p c")
    assert_rows(
        ingest_quotes(spark, str(tmp_path / "feed-*")).select("product"),
        [("pear",), ("plum",)],
    )


def test_loader_fails_if_target_exists(spark, quote_file, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        ingest_quotes(spark, quote_file, target=str(tmp_path))


def test_strict_load_writes_nothing_on_invalid_price(spark, tmp_path):
    source = tmp_path / "quotes.txt"
    target = tmp_path / "table"
    source.write_text("a 1 x m p c\na 3,50 x m p c\n")
    with pytest.raises(BadPriceError):
        ingest_quotes(spark, str(source), target=str(target), strict=True)
    assert not target.exists()


def test_quarantined_text_lines_include_source_file_name(spark, quote_file):
    rows = quarantine_bad_lines(spark, quote_file).orderBy("line_id").collect()
    assert [row.reason for row in rows] == [
        "blank",
        "too_few",
        "too_few",
        "too_many",
        "too_many",
    ]
    assert all(row.file_name.endswith(quote_file) for row in rows)
