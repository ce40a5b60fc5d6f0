"""File-level data quality checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import parse_price
from quotemill.operators.joins import split_join
from quotemill.sources.lines import read_quote_lines
from quotemill.sources.parsing import has_all_fields, get_token, with_tokens

_DIGEST_COLUMNS = ("digest_1", "digest_2")


def summarise_files(lines: DataFrame) -> DataFrame:
    """Count the lines, quotes, rejected lines, invalid prices and duplicate lines in each file.

    A line is a duplicate if its text, identified by two 64-bit hashes, appeared earlier in any file. Duplicates are
    counted as total lines minus first occurrences. A single pass aggregates by file and by hash, so the line text
    is never shuffled.
    """
    line_metadata = with_tokens(lines).select(
        "line_id",
        "file_name",
        F.xxhash64("file_name").alias("file_key"),
        *(F.xxhash64(F.lit(name), "line").alias(name) for name in _DIGEST_COLUMNS),
        has_all_fields().alias("is_quote"),
        (has_all_fields() & parse_price(get_token("price")).isNull()).alias(
            "is_unpriced"
        ),
    )
    file_and_digest_stats = line_metadata.groupingSets(
        [["file_name"], list(_DIGEST_COLUMNS)], "file_name", *_DIGEST_COLUMNS
    ).agg(
        F.min_by("file_key", "line_id").alias("first_file"),
        F.count("*").alias("line_count"),
        F.count_if("is_quote").alias("quote_count"),
        F.count_if("is_unpriced").alias("bad_price_count"),
    )
    # Each file gets up to two rows: its totals, and a row with a null file_name that counts its first occurrences.
    count_cols = [
        F.sum(name).alias(name)
        for name in ("line_count", "quote_count", "bad_price_count")
    ]
    file_stats = file_and_digest_stats.groupBy("first_file", "file_name").agg(
        *count_cols, F.count(_DIGEST_COLUMNS[0]).alias("new_count")
    )
    return (
        file_stats.withColumn(
            "new_count", F.sum("new_count").over(Window.partitionBy("first_file"))
        )
        .filter(F.col("file_name").isNotNull())
        .select(
            "file_name",
            "line_count",
            "quote_count",
            (F.col("line_count") - F.col("quote_count")).alias("rejected_count"),
            "bad_price_count",
            (F.col("line_count") - F.col("new_count")).alias("repeat_count"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files that contain the same multiset of lines as an earlier file.

    Each file is fingerprinted by its line count and two sums of 64-bit line hashes. Sums are order-independent
    and support partial aggregation, so a file's lines never need to be shuffled to a single partition.
    """
    digests = [
        F.sum(F.xxhash64(F.lit(name), "line").cast("decimal(19,0)")).alias(name)
        for name in _DIGEST_COLUMNS
    ]
    files = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.struct(F.count("*").alias("line_count"), *digests).alias("content"),
    )
    arrival_key = F.struct("landed_at", "file_name")
    originals = files.groupBy("content").agg(F.min(arrival_key).alias("original"))
    duplicates = split_join(files, originals, ["content"]).filter(
        ~arrival_key.eqNullSafe(F.col("original"))
    )
    return duplicates.select(
        "file_name",
        F.col("original.file_name").alias("original_file"),
        "content.line_count",
    )


def file_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report data quality metrics for each delivered file, so that its sender can be told what to fix."""
    return summarise_files(read_quote_lines(spark, source, numbered=True))


def resent_files(spark: SparkSession, source: str) -> DataFrame:
    """Detect files redelivered under a different name, whose prices would otherwise be double-counted."""
    return find_duplicate_files(read_quote_lines(spark, source))
