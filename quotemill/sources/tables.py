"""Input table definitions. Each is stored in the data directory as a ``<name>.parquet`` file or directory."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quotemill import files


def create_inbox_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that loads new files recursively, oldest first, about ``batch_bytes`` per batch.

    Overrides ``maxFileAge``, as Spark skips files over a week old by default. Without ``batch_bytes``, all
    pending files are processed in one batch.
    """
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.options(
        maxFileAge="36500d", recursiveFileLookup=True, **rate_limit
    )


@dataclass(frozen=True)
class InputTable:
    """An input table with an explicit schema, which avoids schema inference."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def is_in(self, spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` is a data directory that contains the table."""
        return files.is_folder(spark, path) and files.exists(spark, self.path(path))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, inbox: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Read the Parquet files that land in ``inbox`` as a stream."""
        return (
            create_inbox_reader(spark, batch_bytes).schema(self.schema).parquet(inbox)
        )


_QUOTE_SCHEMA = "product string, price double, extra string, market string, province string, city string"

QUOTE_LINES = InputTable(
    "quote_lines",
    "line_id bigint, file_name string, landed_at timestamp_ntz, line string",
)
PROVINCE_LINES = InputTable("province_lines", "line_no bigint, line string")
PRICE_QUOTES = InputTable(
    "price_quotes",
    f"quote_id bigint, {_QUOTE_SCHEMA}, quoted_at timestamp_ntz, received_at timestamp_ntz",
)
QUOTE_CHANGES = InputTable(
    "quote_changes",
    f"change_id bigint, quote_id bigint, kind string, changed_at timestamp_ntz, {_QUOTE_SCHEMA}, "
    "quoted_at timestamp_ntz",
)
WATCHLISTS = InputTable(
    "watchlists", "watch_id bigint, provinces array<string>, products array<string>"
)

INPUT_TABLES = (QUOTE_LINES, PROVINCE_LINES, PRICE_QUOTES, QUOTE_CHANGES, WATCHLISTS)
