"""Test the census jobs on text files against hand-computed results."""

import numpy as np
import pytest

from quotemill.catalog import JOBS
from quotemill.plans.census import prices, products
from quotemill.plans.census.batch import ANALYSES
from quotemill.plans.census.delivery import OutputOptions
from quotemill.sources.parsing import BadPriceError
from tests.support import assert_rows


def test_rankings_are_printed_and_saved_in_order(spark, quote_file, database, capsys):
    products.top_provinces_by_variety(
        spark, quote_file, delivery=OutputOptions(echo=True)
    )
    assert capsys.readouterr().out.split() == ["山东", "北京", "山西", "黑龙江", "吉林"]

    prices.top_priced_quotes(
        spark,
        quote_file,
        k=3,
        delivery=OutputOptions(database=database, table="dearest"),
    )
    saved_df = database.read(spark, "dearest")
    assert saved_df.columns == ["province", "species", "price"]
    assert saved_df.collect() == [
        ("辽宁", "樱桃", 60),
        ("辽宁", "樱桃", 55),
        ("吉林", "粳米", 5),
    ]


def test_top_products_by_max_price_are_distinct(spark, quote_file):
    top_products_df = prices.top_products_by_max_price(spark, quote_file, k=3)
    assert top_products_df.collect() == [("樱桃", 60), ("粳米", 5), ("玉米", 2)]


def test_no_common_products_when_k_exceeds_province_count(spark, quote_file):
    assert products.common_products_of_top_provinces(spark, quote_file, k=7).isEmpty()


@pytest.mark.parametrize(
    "job", [products.product_listing_share, products.product_market_share]
)
def test_share_is_null_for_province_without_quotes(spark, quote_file, job):
    assert_rows(job(spark, quote_file, province="西藏"), [(0, 0, None)])


@pytest.mark.parametrize(
    "job", [prices.mean_price_by_product, prices.top_priced_quotes]
)
def test_strict_mode_raises_on_invalid_price_in_any_province(
    spark, tmp_path, capsys, job
):
    source = tmp_path / "quotes.txt"
    source.write_text(
        "a 1 x m 山西 c\na 1 x m 吉林 c\na n/a x m 海南 c\n", encoding="utf-8"
    )
    assert job(spark, str(source)).count() == 1
    with pytest.raises(BadPriceError, match="海南"):
        job(spark, str(source), strict=True, delivery=OutputOptions(echo=True))
    assert capsys.readouterr().out == ""
