"""Test batch prefiltering of line pairs against exact edit distances. All texts and edits are synthetic."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.edit_distance import edit_distance
from quotemill.llm.pieces import prefilter_pairs

LETTERS = "abcdefghijklmnopqrstuvwxyz 字😀"


@pytest.mark.parametrize("percent", [0, 5, 15, 19, 30, 50, 90])
def test_prefilter_has_no_false_negatives_when_edits_shift_text(rng, percent):
    max_edit_ratio, lines = Fraction(percent, 100), []
    for length in [*range(1, 200), 1000, 3000] * 5:
        line = "".join(rng.choices(LETTERS, k=length))
        num_edits = int(length * max_edit_ratio)
        chars, num_prefix_edits, edit_templates = (
            list(line),
            rng.randint(0, num_edits),
            rng.choices(["", "#", "#{}"], k=2),
        )
        step = rng.randint(1, min(length // max(num_edits, 1), 6))
        for i in range(num_edits):
            pos = i * step if i < num_prefix_edits else length - (num_edits - i) * step
            chars[pos] = edit_templates[i < num_prefix_edits].format(chars[pos])
        lines += sorted((line, "".join(chars)), key=len, reverse=True)
        assert edit_distance(*lines[-2:]) <= len(lines[-2]) * max_edit_ratio
    pairs = np.arange(len(lines)).reshape(-1, 2)
    assert (
        prefilter_pairs(pa.array(lines), pairs, max_edit_ratio).tolist()
        == pairs.tolist()
    )


def test_prefilter_rejects_unrelated_lines_and_swapped_halves(rng):
    first, second, third = ("".join(rng.choices(LETTERS, k=300)) for _ in range(3))
    lines = pa.array([first + second, second + first, third * 2, first + second[:-9]])
    assert prefilter_pairs(
        lines, np.array([[0, 1], [0, 2], [0, 3]]), Fraction(15, 100)
    ).tolist() == [[0, 3]]
