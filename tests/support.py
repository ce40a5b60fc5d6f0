"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from quotemill.sources.tables import INPUT_TABLES, PRICE_QUOTES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

MONDAY = datetime(2024, 1, 1)


def day(num_days, **offset):
    """Return midnight ``num_days`` after the first Monday of 2024, plus an optional ``timedelta`` offset."""
    return MONDAY + timedelta(days=num_days, **offset)


def make_quote(quote_id, **overrides):
    """Build a price_quotes row. ``received_at`` defaults to ``quoted_at``, or ``MONDAY`` if that is null."""
    row = {
        "product": "pear",
        "price": 1.0,
        "extra": "x",
        "market": "m",
        "province": "p",
        "city": "c",
    }
    row |= {"quote_id": quote_id, "quoted_at": MONDAY} | overrides
    return {"received_at": row["quoted_at"] or MONDAY} | row


def make_line_rows(lines, file_name="feed.txt", landed_at=MONDAY, first_id=1):
    """Build the quote_lines rows for one file."""
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "landed_at": landed_at,
            "line": line,
        }
        for line_id, line in enumerate(lines, start=first_id)
    ]


def make_arrow_table(table, rows):
    columns = (column.split(" ") for column in table.schema.split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark, rows, table=PRICE_QUOTES):
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_data_folder(folder, **rows_by_table):
    """Write all input tables to ``folder``; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            table.path(str(folder)),
        )
    return str(folder)


def write_inbox_file(inbox_dir, rows, table=PRICE_QUOTES):
    """Atomically add a Parquet file to ``inbox_dir``. The file stays hidden until it is fully written."""
    file_name = f"{uuid.uuid4().hex}.parquet"
    temp_path = Path(inbox_dir) / f".{file_name}"
    pq.write_table(make_arrow_table(table, rows), temp_path)
    temp_path.rename(Path(inbox_dir) / file_name)


def query(data_dir, sql):
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{table.path(data_dir)}'"
        )
    return connection.execute(sql)


def assert_rows(actual, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(actual.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that two row collections are equal as multisets, within floating-point tolerance."""
    actual_rows = sorted(map(tuple, actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows, strict=True)
        if not all(_values_match(*values) for values in zip(left, right, strict=True))
    ]
    assert mismatches[:3] == []


def _row_sort_key(row):
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
