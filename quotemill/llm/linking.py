"""Connected components of similar items, where only items that share a blocking key (a *cell*) can match.

A skewed cell may hold much of the corpus, so it is split into *tiles* of bounded size, and each task
emits only enough edges to connect its matches. The first pass compares items within each tile. A few
items are assigned to two tiles, so a large cluster of near-duplicates becomes one component in linear time.
The second pass compares across the tiles of a cell, skipping the redundant pairs within its largest
component. The result is therefore the same as an all-pairs comparison within every cell.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import run_offsets
from quotemill.llm.batches import Columns, map_batches
from quotemill.operators.components import connected_components
from quotemill.operators.joins import Lookup, split_join, repartition_by_key
from quotemill.workspace import materialize, release

TILE_ITEMS = 256
TILE_SIZE = 1 << 20

_BRIDGE_INTERVAL = 8
_BANDS_PER_DOUBLING = 2


class EdgeCollector:
    """Collects all edges between the members of a tile. Members are row indices into ``nodes``."""

    def __init__(self, nodes: list[int]):
        self._nodes = nodes
        self._pairs: set[tuple[int, int]] = set()

    def connected(self, left: int, right: int) -> bool:
        """Return whether two members map to the same node, making an edge redundant."""
        return self._nodes[left] == self._nodes[right]

    def link(self, left: int, right: int) -> None:
        """Add an edge between two similar members."""
        endpoints = self._nodes[left], self._nodes[right]
        self._pairs.add((max(endpoints), min(endpoints)))

    def edges(self) -> list[tuple[int, int]]:
        """Return the edges as (larger node, smaller node) pairs."""
        return list(self._pairs)


class UnionFind:
    """A disjoint-set alternative to :class:`EdgeCollector` that tracks only connectivity."""

    def __init__(self, nodes: list[int]):
        self._nodes = nodes
        self._member_of = {node: member for member, node in enumerate(nodes)}
        self._parents = [self._member_of[node] for node in nodes]

    def connected(self, left: int, right: int) -> bool:
        """Return whether two members are already in the same component."""
        return self._root(left) == self._root(right)

    def link(self, left: int, right: int) -> None:
        """Merge the components of two similar members."""
        smaller, larger = sorted(
            (self._root(left), self._root(right)), key=self._nodes.__getitem__
        )
        self._parents[larger] = smaller

    def edges(self) -> list[tuple[int, int]]:
        """Return an edge from each non-root node to the smallest node in its component."""
        pairs = (
            (node, self._nodes[self._root(member)])
            for node, member in self._member_of.items()
        )
        return [(node, root) for node, root in pairs if node != root]

    def roots(self) -> list[int]:
        """Return each member's root index, which identifies its component."""
        return [self._root(member) for member in range(len(self._nodes))]

    def _root(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member


# Callback that links each ``probing`` member of a tile to every similar ``stored`` member.
Matcher = Callable[[pa.RecordBatch, UnionFind | EdgeCollector], None]


def find_connected_components(
    items: DataFrame,
    matcher: Matcher,
    tile_items: int = TILE_ITEMS,
    known_links: DataFrame | None = None,
    size_at_once: int | None = None,
    in_bulk: bool = False,
    least_size_share: Fraction | None = None,
    trimmed: dict[str, Column] | None = None,
) -> DataFrame:
    """Return the ``component`` (smallest reachable node) of each ``node`` that has an edge.

    ``items`` must be materialized, with ``node``, ``size``, the array ``cells`` and any columns ``matcher`` reads. An
    item probes all its cells, and is indexed in the first ``stored_in`` of them. ``known_links`` holds additional
    edges between distinct nodes.

    ``size_at_once`` processes the tiles in chunks of roughly that total ``size``, so the replicas of an item with many
    cells are not all on disk at once. ``in_bulk`` passes many complete tiles to each matcher call, which must
    distinguish them by the ``tile`` column. ``least_size_share`` is a lower bound on the smaller-to-larger size ratio
    of similar items. If set, skewed cells are first split into size bands, whose ids differ from the cell's only in
    the low byte. ``trimmed`` maps columns to expressions that prune each replica to what the matcher needs in that
    ``cell``.
    """
    find_edges = partial(
        _find_edges, matcher=matcher, record=UnionFind, in_bulk=in_bulk
    )
    members = _explode_cell_members(items, tile_items).withColumns(trimmed or {})
    skewed_cells = _find_skewed_cells(members, tile_items)
    if least_size_share is not None and not skewed_cells.is_empty():
        banded = _assign_size_bands(
            skewed_cells.join(members, "left"), least_size_share
        )
        members = banded.drop("tiles")
        skewed_cells = _find_skewed_cells(
            banded.filter(F.isnotnull("tiles")), tile_items
        )
    edges = _find_edges_in_chunks(
        _assign_initial_tiles(skewed_cells.join(members, "left")),
        find_edges,
        size_at_once,
    )
    components = materialize(
        connected_components(edges if known_links is None else edges.union(known_links))
    )
    if skewed_cells.is_empty():
        return components

    skewed_members = skewed_cells.join(members, "left_semi").join(
        components, "node", "left"
    )
    skewed_members = materialize(
        skewed_members.withColumn("node", F.coalesce("component", "node")).drop(
            "component"
        )
    )
    unresolved_cells = Lookup.of(_plan_grids(skewed_members, tile_items), ["cell"])
    if not unresolved_cells.is_empty():
        edges = _find_edges_in_chunks(
            _assign_grid_tiles(unresolved_cells.join(skewed_members)),
            find_edges,
            size_at_once,
        )
        merges = materialize(connected_components(edges))
        component_map = merges.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        remapped = split_join(components, component_map, ["component"], "left").select(
            "node", F.coalesce("merged", "component")
        )
        components = materialize(merges.union(remapped).distinct())
    release(skewed_members)
    return components


def find_all_edges(
    items: DataFrame, matcher: Matcher, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return every edge from a ``node`` to a ``smaller`` one. See :func:`find_connected_components` for ``items``."""
    members = _explode_cell_members(items, tile_items)
    tiled = _assign_grid_tiles(
        Lookup.of(_plan_grids(members, tile_items), ["cell"]).join(members)
    )
    return _find_edges(tiled, matcher, EdgeCollector).distinct()


def _explode_cell_members(items: DataFrame, tile_items: int) -> DataFrame:
    """Explode items to one row per ``cell`` and add ``load``, which counts a large item as several."""
    members = items.select(
        "*", F.posexplode("cells").alias("place", "cell")
    ).withColumns(
        {
            "stored": F.col("place") < F.col("stored_in"),
            "load": F.greatest(
                F.ceil(F.col("size") * tile_items / TILE_SIZE), F.lit(1)
            ),
            "draw": F.xxhash64("node", "size", "cell"),
        }
    )
    return members.drop("cells", "place", "stored_in")


def _find_skewed_cells(members: DataFrame, tile_items: int) -> Lookup:
    """Return a lookup of the number of ``tiles`` for each ``cell`` that needs more than one."""
    cells = members.groupBy("cell").agg(
        F.ceil(F.sum("load") / tile_items).alias("tiles")
    )
    return Lookup.of(cells.filter(F.col("tiles") > 1), ["cell"])


def _assign_size_bands(members: DataFrame, min_size_ratio: Fraction) -> DataFrame:
    """Split skewed cells (non-null ``tiles``) into size bands.

    Each member is stored in its own band and also probes the bands that could hold a smaller match.
    """
    min_size = F.expr(
        f"size * {min_size_ratio.numerator} div {min_size_ratio.denominator}"
    )
    min_band, own_band = (
        F.when(F.isnull("tiles"), 0).otherwise(
            F.floor(F.log2(size + 1) * _BANDS_PER_DOUBLING)
        )
        for size in (min_size, F.col("size"))
    )
    banded = members.withColumn("band", F.explode(F.sequence(min_band, own_band)))
    band = F.col("band")
    updated_columns = {
        "cell": F.col("cell").bitwiseXOR(band),
        "stored": F.col("stored") & (band == own_band),
    }
    return banded.withColumns(updated_columns).drop("band")


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one of its cell's ``tiles``, and replicate a sample of members to a second tile."""
    salt = F.col("draw")
    tile_count = F.coalesce("tiles", F.lit(1))
    bridge_salt = F.when(
        F.pmod(F.hash(salt), _BRIDGE_INTERVAL) == 0, F.xxhash64(salt)
    ).otherwise(salt)
    tile_indices = F.array(F.pmod(salt, tile_count), F.pmod(bridge_salt, tile_count))
    tiled = members.withColumn("tile", F.explode(F.array_distinct(tile_indices)))
    return tiled.withColumns(
        {"tile": F.xxhash64("cell", "tile"), "probing": F.lit(True)}
    ).drop("tiles")


def _plan_grids(members: DataFrame, tile_items: int) -> DataFrame:
    """Return the largest (``major``) component and the strip counts per side for each cell with several components."""
    stored_load = F.sum(F.col("load") * F.col("stored").cast("int"))
    components = members.groupBy("cell", "node").agg(
        F.sum("load").alias("probing"), stored_load.alias("stored")
    )
    cells = components.groupBy("cell").agg(
        F.max(F.struct("probing", "stored", "node")).alias("major"),
        *(F.sum(side).alias(side) for side in ("probing", "stored")),
    )
    strip_counts = [
        F.ceil(load / tile_items).alias(f"{part}_{side}")
        for side in ("probing", "stored")
        for part, load in (
            ("major", F.col(f"major.{side}")),
            ("minor", F.col(side) - F.col(f"major.{side}")),
        )
    ]
    unresolved_cells = cells.filter(
        (F.col("probing") > F.col("major.probing")) & (F.col("stored") > 0)
    )
    return unresolved_cells.select(
        "cell",
        F.struct(F.col("major.node").alias("major"), *strip_counts).alias("grid"),
    )


def _assign_grid_tiles(members: DataFrame) -> DataFrame:
    """Create a tile for each (stored strip, probing strip) pair, unless both belong to the major component.

    Strips of the major component are numbered from -1 down, and the others from 0 up.
    """
    grid = F.col("grid")
    is_major = F.col("node") == grid["major"]

    def assign_strip(side: str) -> Column:
        major, minor = (
            F.pmod("draw", grid[f"{part}_{side}"]) for part in ("major", "minor")
        )
        return F.when(is_major, -1 - major).otherwise(minor)

    def explode_target_strips(side: str) -> Column:
        first = F.when(is_major, 0).otherwise(-grid[f"major_{side}"])
        last = grid[f"minor_{side}"] - 1
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    members = repartition_by_key(members, "draw")
    stored = members.filter("stored").withColumn(
        "strip", explode_target_strips("probing")
    )
    probing = members.withColumn("strip", explode_target_strips("stored"))
    stored = stored.withColumns(
        {
            "tile": F.xxhash64("cell", assign_strip("stored"), "strip"),
            "probing": F.lit(False),
        }
    )
    probing = probing.withColumns(
        {
            "tile": F.xxhash64("cell", "strip", assign_strip("probing")),
            "probing": F.lit(True),
            "stored": F.lit(False),
        }
    )
    return stored.unionByName(probing).drop("grid", "strip")


def _find_edges_in_chunks(
    members: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    size_at_once: int | None,
) -> DataFrame:
    chunk_count = (
        (members.agg(F.sum("size")).first()[0] or 0) // size_at_once + 1
        if size_at_once
        else 1
    )
    if chunk_count == 1:
        return find_edges(members)
    chunks = (
        members.filter(F.pmod("tile", F.lit(chunk_count)) == index)
        for index in range(chunk_count)
    )
    return reduce(DataFrame.union, [materialize(find_edges(chunk)) for chunk in chunks])


def _find_edges(
    members: DataFrame,
    matcher: Matcher,
    record: type[UnionFind | EdgeCollector],
    in_bulk: bool = False,
) -> DataFrame:
    sorted_members = repartition_by_key(
        members.drop("load", "draw"), "tile"
    ).sortWithinPartitions("tile")
    match = partial(_match_tiles, matcher=matcher, record=record, in_bulk=in_bulk)
    return map_batches(sorted_members, match, "node long, smaller long")


def _match_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Matcher, record: type, in_bulk: bool
) -> Iterator[Columns]:
    for tiles in _rebatch_by_tile(batches):
        edges = set()
        for start, end in pairwise(
            (0, len(tiles)) if in_bulk else run_offsets(tiles["tile"].to_numpy())
        ):
            if end - start > 1:
                members = tiles.slice(start, end - start)
                collector = record(members["node"].to_numpy().tolist())
                matcher(members, collector)
                edges.update(collector.edges())
        yield [[node for node, _ in edges], [smaller for _, smaller in edges]]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches to tile boundaries. Each batch's last tile is buffered, as it may continue in the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tiles = pa.concat_batches([*buffered, batch])
        last_start = run_offsets(tiles["tile"].to_numpy())[-2]
        buffered = [tiles.slice(last_start)]
        yield tiles.slice(0, last_start)
    yield from buffered
