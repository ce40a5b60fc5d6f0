"""Test entity resolution on synthetic market names."""

import pytest

from quotemill.plans.quality.independent_markets import count_independent_markets
from quotemill.plans.quality.market_matching import match_market_names, match_names
from tests.support import assert_rows, make_df, query, make_quote

FRUIT = ["pear", "plum", "fig", "lime"]
FISH = ["cod", "eel", "ray", "pear"]
# (province, market) -> (city, products, quotes per product, expected match type against the first entry)
MARKETS = {
    ("North", "Riverside Market"): ("Alton", FRUIT, 9, "self"),
    ("North", "ＲＩＶＥＲＳＩＤＥ\xa0market"): ("Alton", FRUIT, 1, "spelling"),
    ("North省", '"Riverside" Market'): (None, [None], 1, "spelling"),
    ("North", "Riverside Market Ltd"): ("Alton", FRUIT[:3], 1, "wording"),
    ("North", "The Old Riverside Market Ltd Office"): ("", FRUIT, 1, "wording"),
    ("North", "Riverside Market Ltd Office"): ("Alton", FRUIT, 1, "wording"),
    ("North", "Riverside Farm Market"): ("Alton", FRUIT, 1, "wording"),
    ("North", "Riverside Market Quay"): ("Alton", FISH, 1, None),
    ("North", "New Riverside Market"): ("Bury", FRUIT, 1, None),
    ("North", "Riverside Market Hall 2"): ("Alton", FRUIT, 1, None),
    ("North", "Rivertide Market"): ("Alton", FRUIT, 1, None),
    ("North", "Market"): ("Alton", FRUIT, 1, None),
    ("North", "Long" * 1000): ("Alton", FRUIT, 1, None),
    ("North", ""): ("Alton", FRUIT, 1, None),
    ("South", "Riverside Market"): ("Alton", FRUIT, 1, None),
}


@pytest.fixture(scope="module")
def matches(spark):
    rows = [
        make_quote(0, province=province, market=market, city=city, product=product)
        for (province, market), (
            city,
            products,
            quotes_per_product,
            _,
        ) in MARKETS.items()
        for product in products * quotes_per_product
    ]
    return {row[:2]: row[2:5] for row in match_names(make_df(spark, rows)).collect()}


@pytest.mark.parametrize("market", MARKETS)
def test_resolves_canonical_market_and_match_type(matches, market):
    match_type = MARKETS[market][-1]
    assert matches[market] == (
        ("North", "Riverside Market", match_type) if match_type else (*market, "self")
    )


def test_matches_chinese_names(spark):
    should_match = {
        ("白山批发市场", "白山农副产品综合批发市场"): True,
        ("白山金桥市场", "白山市金桥农贸市场"): True,
        ("白山金桥市场", "白云山市金石桥农贸市集场"): True,
        ("金桥市场", "金桥市场股份有限公司"): True,
        ("东1-2号市场", "东１－２号市场"): True,
        ("青河批发市场", "青河第二批发市场"): False,
        ("青河批发市场", "青河第2批发市场"): False,
        ("青河第二市场", "青河第十二市场"): False,
        ("东1-2号市场", "东12号市场"): False,
        ("长" * 50_000 + "市场", "长" * 50_000 + "批发市场"): True,
    }
    rows = [
        make_quote(0, province=str(i), market=name)
        for i, pair in enumerate(should_match)
        for name in pair
    ]
    matched_ids = {
        int(row.province)
        for row in match_names(make_df(spark, rows)).filter("match <> 'self'").collect()
    }
    assert [i in matched_ids for i in range(len(should_match))] == list(
        should_match.values()
    )


def test_ambiguous_name_does_not_merge_distinct_markets(spark):
    rows = [
        make_quote(0, market=name)
        for name in ["Riverside Market", "Hilltop Market"] * 3 + ["Market"]
    ]
    assert_rows(match_names(make_df(spark, rows)).select("match"), [("self",)] * 3)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_every_market_maps_to_exactly_one_canonical_market(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = match_market_names(spark, data_dir).collect()
    sql = "SELECT DISTINCT province, market FROM price_quotes WHERE province IS NOT NULL AND market IS NOT NULL"
    assert sorted(row[:2] for row in rows) == sorted(query(data_dir, sql).fetchall())
    assert {row[2:4] for row in rows} == {
        row[:2] for row in rows if row.match == "self"
    }
    assert any(row.match != "self" for row in rows)


def test_independent_market_count_matches_names_before_grouping_mirrors(spark):
    # The mirror market shares three quotes with each spelling of its source, so it is only detected after name matching.
    listings = [
        ("north", "Riverside", "abc", 2.0),
        ("north省", "river side", "def", 2.0),
        ("north", "Copycat", "abcdef", 2.0),
        ("south", "Echo", "abcdef", 2.0),
        ("north", "Hilltop", "abcdef", 3.0),
        ("north", "Unpriced", "a", None),
        (None, "Nowhere", "abcdef", 2.0),
    ]
    rows = [
        make_quote(0, province=province, market=market, product=product, price=price)
        for province, market, products, price in listings
        for product in products
    ]
    assert_rows(
        count_independent_markets(make_df(spark, rows)),
        [("north", 5, 4, 3), ("south", 1, 1, 1)],
    )
