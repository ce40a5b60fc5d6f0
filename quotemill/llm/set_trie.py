"""Set similarity search using a compressed trie.

Elements are globally ordered by descending frequency, so similar sets share long prefixes.
Each set is a Python integer bitset whose highest bit is the first element in that order. Non-branching paths are
compressed into one edge, whose overlap with a probe is computed once for all sets in the subtree.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import from_list_array
from quotemill.llm.linking import UnionFind, EdgeCollector


@dataclass(slots=True)
class _Node:
    """Trie node. ``edge`` holds the elements on the incoming edge; ``later`` masks those that may occur below it.

    ``member``, if set, is the index of a set known to be connected to the whole subtree. In a leaf it is the leaf's set.
    """

    edge: int
    later: int
    longest_rest: int
    smallest_size: int
    children: tuple["_Node", ...]
    member: int | None


class SetTrie:
    """Trie over the ``bitsets`` at the ``stored`` indices. ``sizes`` may also count elements unique to one set."""

    def __init__(
        self,
        bitsets: list[int],
        sizes: list[int],
        stored: list[int],
        threshold: Fraction,
    ):
        self._sets, self._sizes = bitsets, sizes
        self._numerator, self._denominator = threshold.as_integer_ratio()
        self._root = self._build(
            sorted(stored, key=bitsets.__getitem__),
            (1 << max(bitsets).bit_length()) - 1,
        )

    def link(self, probe: int, links: UnionFind | EdgeCollector) -> None:
        """Link ``probe`` to the stored sets of equal or smaller size that meet the Jaccard similarity threshold."""
        self._descend(self._root, 0, probe, links)

    def _descend(
        self, node: _Node, overlap: int, probe: int, links: UnionFind | EdgeCollector
    ) -> None:
        probe_bits = self._sets[probe]
        probe_size = self._sizes[probe]
        if node.smallest_size > probe_size or (
            node.member is not None and links.connected(node.member, probe)
        ):
            return
        overlap += (probe_bits & node.edge).bit_count()
        max_overlap = overlap + min(
            (probe_bits & node.later).bit_count(), node.longest_rest
        )
        if max_overlap * self._denominator < self._numerator * (
            probe_size + node.smallest_size - max_overlap
        ):
            return
        if not node.children:
            links.link(node.member, probe)
            return
        for child in node.children:
            self._descend(child, overlap, probe, links)
        left, right = node.children
        if (
            left.member is not None
            and right.member is not None
            and links.connected(left.member, right.member)
        ):
            node.member = left.member

    def _build(self, members: list[int], remaining_mask: int) -> _Node:
        """Build the subtree for ``members``, which must be sorted by bitset and differ only within ``remaining_mask``."""
        lowest = self._sets[members[0]]
        highest = self._sets[members[-1]]
        if len(members) == 1:
            return _Node(
                lowest & remaining_mask, 0, 0, self._sizes[members[0]], (), members[0]
            )
        suffix_length = (lowest ^ highest).bit_length()
        suffix_mask = (1 << suffix_length) - 1
        pivot = highest & ~(suffix_mask >> 1)
        split = (
            sum(self._sets[member] < pivot for member in members) or len(members) // 2
        )
        children = self._build(members[split:], suffix_mask), self._build(
            members[:split], suffix_mask
        )
        max_remaining = max(
            child.edge.bit_count() + child.longest_rest for child in children
        )
        min_size = min(child.smallest_size for child in children)
        return _Node(
            lowest & remaining_mask & ~suffix_mask,
            suffix_mask,
            max_remaining,
            min_size,
            children,
            None,
        )


def link_similar_sets(
    tile: pa.RecordBatch, links: UnionFind | EdgeCollector, threshold: Fraction
) -> None:
    """Link similar sets in a tile, using its ``size``, ``shingles`` and corpus-wide ``frequencies`` columns."""
    stored, probes = (
        np.flatnonzero(tile[role].to_numpy(False)).tolist()
        for role in ("stored", "probing")
    )
    if stored and probes:
        trie = SetTrie(_encode_sets(tile), tile["size"].to_pylist(), stored, threshold)
        for probe in probes:
            trie.link(probe, links)


def _encode_sets(tile: pa.RecordBatch) -> list[int]:
    """Encode the sets as bitsets in corpus-wide frequency order, omitting elements unique to one row of the tile."""
    shingles, offsets = from_list_array(tile["shingles"])
    _, shingle_indices, tile_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    frequencies = np.empty(len(tile_counts), np.int64)
    frequencies[shingle_indices] = from_list_array(tile["frequencies"])[0]
    shared = np.flatnonzero(tile_counts > 1)
    bit_positions = np.full(len(tile_counts), len(shared))
    bit_positions[shared[np.argsort(frequencies[shared], kind="stable")]] = np.arange(
        len(shared)
    )
    bitsets = []
    for start, end in pairwise(offsets):
        is_present = np.zeros(len(shared) + 1, bool)
        is_present[bit_positions[shingle_indices[start:end]]] = True
        bitsets.append(
            int.from_bytes(
                np.packbits(is_present[:-1], bitorder="little").tobytes(), "little"
            )
        )
    return bitsets
