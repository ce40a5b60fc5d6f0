"""Plain-text output."""

from pyspark.sql import DataFrame

from quotemill.functions.sentences import format_sentence
from quotemill.workspace import materialize, new_scratch_path


def write_report(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the ``line`` column to a new directory as UTF-8 text, and return the rows that were written."""
    report = materialize(df)
    report.select("line").write.text(
        output_dir or new_scratch_path(df.sparkSession, "report")
    )
    return report


def print_rows(df: DataFrame, template: str | None = None) -> None:
    """Print every row in order, formatted with ``template`` or as tab-separated values by default."""
    template = template or "\t".join(f"{{{column}}}" for column in df.columns)
    for (line,) in df.select(format_sentence(template)).toLocalIterator():
        print(line)
