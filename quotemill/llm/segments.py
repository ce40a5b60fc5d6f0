"""Join keys for an edit-distance similarity join on short lines, based on Li et al., "Pass-Join" (VLDB 2012).

A line is split into more segments than the maximum number of edits, so any similar line contains one unchanged.
Some unchanged segment is always preceded by exactly as many edits as segments, leaving only a few positions to probe.
``changed`` is the maximum edit distance as a fraction of the longer line's length.
"""

import math
from fractions import Fraction
from functools import cache
from itertools import pairwise

SHORT_LINE_CHARS = 40

# A segment's key prefix, and its start and end offsets in a line.
_Window = tuple[str, int, int]


def max_keyed_length(changed: Fraction) -> float:
    """Return the maximum line length for which join keys are generated."""
    return math.inf if needs_all_pairs(changed) else SHORT_LINE_CHARS // (1 - changed)


def needs_all_pairs(changed: Fraction) -> bool:
    """Return whether the edit limit can reach the shorter line's length, leaving too few segments to filter on."""
    return 2 * changed >= 1


def segment_keys(line: str, changed: Fraction) -> tuple[list[str], int]:
    """Return the probe keys for ``line`` and the number of leading keys that are its own segments (index keys).

    The keys include a segment of every similar short line that is no longer than ``line``.
    """
    if needs_all_pairs(changed):
        return [""], 1
    index_windows, probe_windows = _index_and_probe_windows(len(line), changed)
    return list(
        dict.fromkeys(
            prefix + line[start:end]
            for prefix, start, end in index_windows + probe_windows
        )
    ), len(index_windows)


@cache
def _index_and_probe_windows(
    length: int, changed: Fraction
) -> tuple[list[_Window], list[_Window]]:
    """Return the segments of a line of this length, and the windows to probe for other lines' segments."""
    max_edits = int(length * changed)
    probe_windows = []
    for shorter_length in range(length - max_edits, length + 1):
        for edits_before, (prefix, start, end) in enumerate(
            _partition_into_segments(shorter_length, changed)
        ):
            length_diff = length - shorter_length
            edits_after = max_edits - edits_before
            shifts = range(
                max(-edits_before, length_diff - edits_after, -start),
                min(edits_before, length_diff + edits_after, length - end) + 1,
            )
            probe_windows += [(prefix, start + shift, end + shift) for shift in shifts]
    return _partition_into_segments(length, changed), probe_windows


def _partition_into_segments(length: int, changed: Fraction) -> list[_Window]:
    """Return k + 1 segments, where k is the edit limit of the longest similar line. Long lines get no segments."""
    if length > SHORT_LINE_CHARS:
        return []
    num_segments = length // (1 - changed) - length + 1
    bounds = pairwise(length * i // num_segments for i in range(num_segments + 1))
    return [(f"{length}:{i}:", start, end) for i, (start, end) in enumerate(bounds)]
