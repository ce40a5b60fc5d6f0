"""Test batched alignment of line pairs against exact edit distances. All texts and edits are synthetic."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.banded_distance import filter_similar_pairs
from quotemill.llm.edit_distance import edit_distance
from quotemill.llm.pieces import prefilter_pairs


def make_pair_near_limit(rng, length, changed):
    """Return two lines whose edit distance is near the threshold, longer first. Some edits shift the whole text."""
    alphabet = rng.choice(["ab", "abc é字😀\0", "abcdefghijklmnopqrstuvwxyz "])
    line = "".join(rng.choices(alphabet, k=length))
    num_edits = min(
        int(length * changed * rng.uniform(0.9, 1.4)) + rng.randrange(2), length - 1
    )
    shift = rng.randint(0, num_edits // 2)
    chars = list(line[shift:] + line[:shift])
    for i in rng.sample(range(length), num_edits - 2 * shift):
        chars[i] = rng.choice(["", "#", "#" + chars[i]])
    return sorted((line, "".join(chars)), key=len, reverse=True)


@pytest.mark.parametrize("percent", [0, 1, 5, 15, 30, 50, 80])
def test_keeps_exactly_the_pairs_within_edit_distance_threshold(rng, percent):
    max_edit_ratio = Fraction(percent, 100)
    lines = [
        line
        for length in [*range(1, 150), 300, 700, 1400] * 5
        for line in make_pair_near_limit(rng, length, max_edit_ratio)
    ]
    lines += ["a" * 50, "a"]
    pairs = np.arange(len(lines)).reshape(-1, 2)
    expected = [
        [a, b]
        for a, b in pairs.tolist()
        if edit_distance(lines[a], lines[b]) <= len(lines[a]) * max_edit_ratio
    ]
    assert 0 < len(expected) < len(pairs)
    for candidates in (pairs, prefilter_pairs(pa.array(lines), pairs, max_edit_ratio)):
        assert (
            filter_similar_pairs(pa.array(lines), candidates, max_edit_ratio).tolist()
            == expected
        )


def test_empty_candidates_return_no_pairs():
    assert filter_similar_pairs(
        pa.array(["line"]), np.empty((0, 2), np.int64), Fraction(15, 100)
    ).shape == (0, 2)
