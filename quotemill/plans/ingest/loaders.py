"""Parse raw files once and store the result, so that downstream jobs read columns instead of reparsing lines.

``target`` is the path of the new Parquet table. If omitted, the table lasts only for the session.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.lines import read_quote_lines
from quotemill.sources.parsing import parse_tab_quotes, read_provinces, read_quotes
from quotemill.workspace import materialize


def ingest_quotes(
    spark: SparkSession, source: str, *, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load whitespace-separated quote files into a typed table, keeping duplicates.

    An unparseable price becomes null, or in ``strict`` mode fails the job before anything is written.
    """
    return materialize(read_quotes(spark, source, strict=strict), target)


def ingest_quotes_tab(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Load tab-separated quote files into a typed table, dropping duplicate lines."""
    return materialize(parse_tab_quotes(read_quote_lines(spark, source)), target)


def ingest_provinces(spark: SparkSession, source: str) -> DataFrame:
    """Read the province list as is, taking the first token of each line."""
    return read_provinces(spark, source)
