"""Text normalisation: fold case and accents, strip punctuation and collapse whitespace."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import lengths_to_offsets
from quotemill.llm.texts import NEWLINE, SPACE, Texts

_BMP_SIZE = 0x10000
# The last code point of the Latin, Greek and Cyrillic letters, and the range of the full-width ASCII forms.
_LAST_ACCENTED = 0x04FF
_FULL_WIDTH = range(0xFF01, 0xFF5F)


def code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``texts`` into code points and per-text offsets. Invalid UTF-8 is replaced with U+FFFD."""
    codepoints = np.frombuffer(
        texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4"
    )
    return codepoints, _realign_offsets(codepoints, texts)


@cache
def letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.where(
        np.strings.isalpha(codepoints.view("<U1")), codepoints, SPACE
    ).astype("<u4")
    uppercase = np.flatnonzero(np.strings.isupper(table.view("<U1")))
    table[uppercase] = [ord(chr(codepoint).lower()[0]) for codepoint in uppercase]
    return table


def normalise_texts(column: pa.Array, keep_accents: bool = False) -> Texts:
    """Normalise texts to lowercase alphanumeric words separated by single spaces, preserving line breaks."""
    texts = Texts.of(column)
    folded = (
        _folding_table(keep_accents)
        .take(code_points(texts)[0])
        .tobytes()
        .decode("utf-32-le")
    )
    data = np.frombuffer(folded.encode(), np.uint8)
    follows_word = np.concatenate([[False], data > SPACE])[:-1]
    data = data[(data != SPACE) | follows_word]
    data = np.frombuffer(data.tobytes().replace(b" \n", b"\n"), np.uint8)
    return Texts(data, _realign_offsets(data, texts))


def _realign_offsets(transformed: np.ndarray, texts: Texts) -> np.ndarray:
    """Recompute the offsets of ``texts`` in a transformed buffer, which must preserve every line break."""
    line_starts = np.concatenate([[0], np.flatnonzero(transformed == NEWLINE) + 1])
    return line_starts[lengths_to_offsets(texts.lines().counts())]


@cache
def _folding_table(keep_accents: bool) -> np.ndarray:
    table = letter_table().copy()
    for codepoint in range(_BMP_SIZE):
        if unicodedata.category(chr(codepoint))[0] in "MN":
            table[codepoint] = codepoint
    for codepoint in [*range(_LAST_ACCENTED + 1), *_FULL_WIDTH]:
        table[codepoint] = ord(
            unicodedata.normalize(
                "NFKC" if keep_accents else "NFKD", chr(table[codepoint])
            )[0]
        )
    table[NEWLINE] = NEWLINE
    return table
