"""Split raw lines into fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field delimiters: exactly the characters that ``\s`` matches in Spark.
WHITE_SPACE = "\t\n\v\f\r "


def split_on_white_space(line: Column) -> Column:
    """Split on runs of whitespace. Trailing whitespace is ignored; leading whitespace yields an empty first token."""
    return F.split(F.rtrim(line, F.lit(WHITE_SPACE)), r"\s+")


def split_on_tabs(line: Column) -> Column:
    """Strip trailing tabs and split on each remaining tab. Fields may be empty or contain spaces."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t")


def first_token(line: Column) -> Column:
    """Return the text before the first whitespace, or an empty string for a blank or indented line."""
    return F.regexp_extract(line, r"\A\S*", 0)
