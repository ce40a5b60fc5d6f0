"""Test the vectorised text helpers against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import batches
from quotemill.llm.arrays import count_values
from quotemill.llm.normalise import normalise_texts
from quotemill.llm.texts import Texts
from tests.llm.support import ascii_lower, split_words

TEXTS = st.lists(
    st.none() | st.text("aAb \n\t\r\x00\x1c\xa0Éé字😀", max_size=40),
    min_size=1,
    max_size=6,
)


def decode_spans(spans):
    return [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_and_line_splits_match_python_and_hashes_preserve_equality(texts):
    batch = Texts.of(
        pa.array(["not part of the slice", *texts], pa.string())[1:]
    ).ascii_lower()
    words, lines = batch.words(), batch.lines()
    assert decode_spans(words) == [
        word for text in texts for word in split_words(ascii_lower(text))
    ]
    assert words.counts().tolist() == [len(split_words(text)) for text in texts]
    assert decode_spans(lines) == [
        line for text in texts for line in ascii_lower(text).split("\n")
    ]
    line_hash_pairs = set(zip(decode_spans(lines), lines.hashes().tolist()))
    assert (
        len(line_hash_pairs)
        == len(set(decode_spans(lines)))
        == len(set(lines.hashes().tolist()))
    )


def test_normalises_case_accents_width_and_punctuation():
    texts = normalise_texts(pa.array(["  Déjà-VU,  ｘ２!\r\n\n---\n价格。", None, "Ω"]))
    assert texts.data.tobytes().decode() == "deja vu x2\n\n\n价格\n\nω\n"
    assert texts.lines().counts().tolist() == [4, 1, 1]


def test_invalid_utf8_is_treated_as_separator():
    # Synthetic input with deliberately corrupted bytes.
    invalid_utf8 = pa.array([b"one\xff\xe4two\xe4", b"three"]).view(pa.string())
    assert normalise_texts(invalid_utf8).data.tobytes() == b"one two\nthree\n"


def test_slice_batches_preserves_rows_and_respects_size_limits():
    texts = ["x" * 100_000] * 20 + ["y" * 2_000_000] + [None] * 100_000
    slices = list(batches.slice_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(len(batch) < 2**16 for batch in slices)
    assert all(
        sum(len(text or "") for text in batch["text"].to_pylist()[:-1])
        <= batches.SLICE_BYTES
        for batch in slices
    )


def test_preaggregated_counts_are_correct_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(batches, "_PENDING_COUNTS", 50)
    values = np.random.default_rng(0).zipf(1.5, (40, 30))
    total = Counter()
    for distinct, counts in batches.preaggregate_counts(map(count_values, values)):
        total.update(dict(zip(distinct.tolist(), counts.tolist())))
    assert total == Counter(values.ravel().tolist())
