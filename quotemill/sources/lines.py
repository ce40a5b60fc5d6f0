"""Readers for raw lines, from the UTF-8 text files that markets send or from their archive tables.

A *source* is either a data directory containing the archive table, or a file, directory or glob of text
files. Text files may start with a byte order mark and may use CRLF line endings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.joins import Lookup
from quotemill.sources.tables import PROVINCE_LINES, QUOTE_LINES, create_inbox_reader
from quotemill.workspace import materialize


def read_quote_lines(
    spark: SparkSession, source: str, numbered: bool = False
) -> DataFrame:
    """Read quote lines from ``source`` with the schema of the ``quote_lines`` table.

    For text files, ``line_id`` is null unless ``numbered`` is set, which costs an extra pass. IDs then start
    at 1 and are ordered by landing time, file name and position, regardless of how Spark splits the files.
    """
    if QUOTE_LINES.is_in(spark, source):
        return QUOTE_LINES.read(spark, source)
    raw_lines = spark.read.text(source)
    return (
        _with_line_ids(raw_lines)
        if numbered
        else raw_lines.select(*_build_quote_line_columns())
    )


def stream_quote_lines(
    spark: SparkSession,
    inbox: str,
    text_files: bool = False,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream quote lines from Parquet or text files in ``inbox``. For text files, ``line_id`` is null."""
    if text_files:
        return (
            create_inbox_reader(spark, batch_bytes)
            .text(inbox)
            .select(*_build_quote_line_columns())
        )
    return QUOTE_LINES.stream(spark, inbox, batch_bytes)


def read_province_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the province list from ``source`` into a single ``line`` column."""
    if PROVINCE_LINES.is_in(spark, source):
        return PROVINCE_LINES.read(spark, source).select("line")
    return spark.read.text(source).select(F.col("value").alias("line"))


def province_source(spark: SparkSession, source: str, province_list: str | None) -> str:
    """Return ``province_list`` if given, otherwise ``source``, which must then contain the province table."""
    if province_list is not None:
        return province_list
    if not PROVINCE_LINES.is_in(spark, source):
        raise ValueError(
            f"{source} holds no {PROVINCE_LINES.name} table, so give the province list's path"
        )
    return source


def _build_quote_line_columns() -> list[Column]:
    return [
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        F.col("value").alias("line"),
    ]


def _with_line_ids(raw_lines: DataFrame) -> DataFrame:
    """Assign sequential line IDs. Spark's row IDs are consecutive within a file block, so each needs one offset."""
    block_start = F.col("_metadata.file_block_start").alias("block")
    row_id = F.monotonically_increasing_id().alias("row")
    lines = materialize(
        raw_lines.select(*_build_quote_line_columns(), block_start, row_id)
    )
    block_key = ["landed_at", "file_name", "block"]
    block_stats = lines.groupBy(*block_key).agg(
        F.count("*").alias("lines"), F.max("row").alias("last_row")
    )
    offset = F.sum("lines").over(Window.orderBy(*block_key)) - F.col("last_row")
    with_offsets = Lookup.of(
        block_stats.select(*block_key, offset.alias("offset")), block_key
    ).join(lines)
    return with_offsets.select(
        (F.col("row") + F.col("offset")).alias("line_id"),
        "file_name",
        "landed_at",
        "line",
    )
