"""Test that the census batch resumes after a failed run and writes results idempotently."""

import pytest

from quotemill.plans.census import batch
from quotemill.sinks.result_folder import ResultFolder
from tests.support import assert_rows


@pytest.fixture(params=["folder", "database"])
def target(request, tmp_path, database):
    return (
        {"folder": str(tmp_path / "results")}
        if request.param == "folder"
        else {"database": database}
    )


def test_restarted_run_matches_uninterrupted_run(
    spark, quote_file, province_file, target, monkeypatch
):
    def fail_on_write(quotes):
        return quotes.selectExpr(
            "province", "CAST(raise_error('executor lost') AS BIGINT) AS product_count"
        )

    with monkeypatch.context() as patch:
        patch.setitem(batch.ANALYSES, "products_per_province", fail_on_write)
        with pytest.raises(Exception, match="executor lost"):
            batch.run_all_analyses(
                spark,
                quote_file,
                province_list=province_file,
                run_id="monday",
                **target
            )

    restarted_df = batch.run_all_analyses(
        spark, quote_file, province_list=province_file, run_id="monday", **target
    )
    expected = batch.run_all_analyses(
        spark, quote_file, province_list=province_file
    ).collect()
    assert {row.analysis for row in expected} == set(batch.ANALYSES)
    assert_rows(restarted_df, expected)


def test_writes_each_analysis_to_its_own_table(spark, quote_file, tmp_path):
    batch.run_all_analyses(
        spark,
        quote_file,
        analyses=["mean_price_by_product"],
        folder=str(tmp_path),
        run_id="1",
    )
    assert ResultFolder(str(tmp_path)).read(spark, "mean_price_by_product").columns == [
        "species",
        "average",
    ]


def test_writes_results_to_existing_tables(spark, quote_file, database):
    database.execute(
        spark, "CREATE TABLE old_means (species VARCHAR(20), average DOUBLE)"
    )
    options = {
        "analyses": ["mean_price_by_product"],
        "tables": ["old_means"],
        "database": database,
        "run_id": "1",
    }
    summary_df = batch.run_all_analyses(spark, quote_file, **options)
    assert_rows(
        summary_df.select("product", "avg_price"),
        [("香菜", 1.8), ("土豆", 1.13), ("生姜", 7.0)],
    )


def test_saving_results_requires_run_id(spark, quote_file, target):
    with pytest.raises(ValueError, match="run_id"):
        batch.run_all_analyses(spark, quote_file, **target)


def test_rejects_unknown_analysis(spark, quote_file):
    with pytest.raises(ValueError, match="choose"):
        batch.run_all_analyses(spark, quote_file, analyses=["markets"])
