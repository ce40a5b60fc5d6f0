"""Tests for the database, text report and stored table sinks."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from quotemill.plans.reports.text_reports import describe_mean_prices, report_lines
from quotemill.sinks.database import Database
from quotemill.sinks.stored_table import WriteId, StoredTable
from tests.support import assert_rows, make_df, make_quote


def make_pairs_df(spark, *rows):
    values = ", ".join(f"('{name}', {amount}L)" for name, amount in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS pairs(name, amount)")


class TestDatabase:

    def test_append_once_is_atomic_and_idempotent(self, spark, database):
        database.execute(
            spark,
            "CREATE TABLE small (amount BIGINT CHECK (amount < 5), name VARCHAR(9))",
        )
        with pytest.raises(Py4JJavaError, match="check constraint"):
            database.append_once(
                make_pairs_df(spark, ("a", 1), ("b", 7)), "small", "run"
            )
        assert database.read(spark, "small").isEmpty()
        assert not database.holds_run(spark, "small", "run")

        for _ in range(2):
            database.append_once(
                make_pairs_df(spark, ("a", 1), ("b", 2)), "small", "run"
            )
        assert_rows(database.read(spark, "small"), [(1, "a"), (2, "b")])
        tables_df = (
            database.read(spark, "SYS.SYSTABLES")
            .filter("TABLETYPE = 'T'")
            .select("TABLENAME")
        )
        assert_rows(tables_df, [("SMALL",), ("QUOTEMILL_RUNS",)])

    def test_repr_omits_password(self):
        # Dummy credentials.
        assert "open-sesame" not in repr(
            Database("jdbc:derby:memory:x", "clerk", "open-sesame")
        )


class TestReports:
    def test_written_report_matches_returned_lines(self, spark, quote_file, tmp_path):
        report_dir = tmp_path / "report"
        lines_df = report_lines(
            spark,
            quote_file,
            folder=str(report_dir),
            template="100% {{of}} {province}: {market_count}",
        )
        written_lines = [
            line
            for part in report_dir.glob("part-*")
            for line in part.read_text(encoding="utf-8").splitlines()
        ]
        assert "100% {of} 山东: 4" in written_lines
        assert_rows(lines_df, [(line,) for line in written_lines])

    def test_prices_have_two_decimals_in_any_locale(self, spark):
        prices = [0.5, 12345678.0, -0.004, -0.005, 1.005]
        quotes_df = make_df(
            spark,
            [
                make_quote(n, product=str(n), price=price)
                for n, price in enumerate(prices)
            ],
        )
        locale = spark._jvm.java.util.Locale
        original_locale = locale.getDefault()
        locale.setDefault(locale.GERMANY)
        try:
            lines = (
                describe_mean_prices(quotes_df, "{avg_price:.2f}")
                .orderBy("product")
                .collect()
            )
        finally:
            locale.setDefault(original_locale)
        assert [row.line for row in lines] == [
            "0.50",
            "12345678.00",
            "0.00",
            "-0.01",
            "1.01",
        ]


class TestStoredTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: StoredTable(spark, str(tmp_path / "table"))

    def test_failed_write_preserves_previous_version(self, spark, open_table):
        open_table().replace(make_pairs_df(spark, ("a", 1)))
        failing_df = spark.range(9).selectExpr(
            "'b' AS name", "if(id < 8, id, raise_error('disk full')) AS amount"
        )
        with pytest.raises(Exception, match="disk full"):
            open_table().replace(failing_df)
        assert_rows(open_table().read(), [("a", 1)])

    def test_read_snapshot_is_isolated_from_later_writes(self, spark, open_table):
        table = open_table()
        table.replace(make_pairs_df(spark, ("a", 1)))
        snapshot_df = table.read()
        table.replace(make_pairs_df(spark, ("b", 2)))
        assert_rows(snapshot_df, [("a", 1)])
        assert_rows(table.read(), [("b", 2)])
        assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True]

    def test_ignores_duplicate_write_ids(self, spark, open_table):
        for batch_id in (0, 1, 1, 0):
            open_table().append(
                make_pairs_df(spark, ("a", batch_id)), WriteId("loader", batch_id)
            )
        assert_rows(open_table().read(), [("a", 0), ("a", 1)])

    def test_upserts_survive_compaction(self, spark, open_table):
        for i in range(10):
            updates_df = make_pairs_df(
                spark, ("all", 20 - i), (f"only {i % 3}", i)
            ).selectExpr("*", "amount AS total")
            open_table().upsert(updates_df, ["name"], {"total": "sum"})
        expected = [
            ("all", 11, 155),
            ("only 0", 9, 18),
            ("only 1", 7, 12),
            ("only 2", 8, 15),
        ]
        assert_rows(open_table().read(), expected)
        assert (
            len({Path(file).parent for file in open_table().read().inputFiles()}) == 3
        )

    def test_rejects_concurrent_writer(self, spark, open_table):
        first_writer = open_table()
        second_writer = open_table()
        first_writer.append(make_pairs_df(spark, ("a", 1)))
        with pytest.raises(FileExistsError):
            second_writer.append(make_pairs_df(spark, ("b", 2)))
        assert_rows(open_table().read(), [("a", 1)])

    def test_rejects_schema_mismatch(self, spark, open_table):
        open_table().append(make_pairs_df(spark, ("a", 1)))
        with pytest.raises(ValueError, match="does not fit"):
            open_table().append(spark.range(1))
