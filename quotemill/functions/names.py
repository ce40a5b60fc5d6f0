"""Name normalization for matching across differences in character width, case, spacing and punctuation."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.tokens import WHITE_SPACE

# Chinese for "province", which some senders append to the province's short name.
PROVINCE_SUFFIX = "省"

# Matches a digit in any script, or a Chinese numeral in its standard or financial form.
_NUMERAL = r"[\p{N}零一二两三四五六七八九十百千万壹贰叁肆伍陆柒捌玖拾]"
_FULL_WIDTH_OFFSET = 0xFEE0
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH_ASCII = "".join(
    chr(ord(character) + _FULL_WIDTH_OFFSET) for character in _VISIBLE_ASCII
)
_SPACES = WHITE_SPACE + "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"


def normalize_name(name: Column) -> Column:
    """Convert full-width ASCII to half-width, lowercase A-Z and remove whitespace."""
    return F.translate(
        name,
        _FULL_WIDTH_ASCII + string.ascii_uppercase + _SPACES,
        _VISIBLE_ASCII.lower() + string.ascii_lowercase,
    )


def normalize_province(name: Column) -> Column:
    """Normalize a province name and strip one trailing ``PROVINCE_SUFFIX``."""
    return F.regexp_replace(normalize_name(name), PROVINCE_SUFFIX + r"\z", "")


def bare_form(name: Column) -> Column:
    """Normalize a name and strip punctuation."""
    return F.regexp_replace(normalize_name(name), r"\p{P}", "")


def normalize_with_numeral_separators(name: Column) -> Column:
    """Normalize like :func:`bare_form`, but replace punctuation or whitespace between two numerals with a tilde."""
    return bare_form(
        F.regexp_replace(
            name, rf"(?<={_NUMERAL})[\p{{P}}\p{{Z}}\s]+(?={_NUMERAL})", "~"
        )
    )


def extract_numerals(name: Column) -> Column:
    """Extract each run of consecutive numerals from a name, in order."""
    return F.regexp_extract_all(name, F.lit(f"{_NUMERAL}+"), 0)
