"""Recommend new products for each market by collaborative filtering over similar markets.

Markets are assigned to multiple cohorts by applying MinHash to their product sets, as in Das et al., "Google
News Personalization" (WWW 2007). The more similar two markets are, the more cohorts they share. Each
cohort votes for products by their frequency within it, which avoids pairwise market comparisons.

A market can receive votes for most products, so per-market votes are never shuffled. They are summed in *tiles*,
blocks of the market-by-product matrix, and each tile emits only the top few products per market.
"""

from datetime import date
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import timestamp_ntz_literal
from quotemill.operators.joins import Lookup, split_join, repartition_by_key
from quotemill.operators.ranking import with_row_number, top_n_per_group
from quotemill.sources.selections import LISTING_KEY, MARKET_KEY, get_distinct_listings
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workers import ship_package
from quotemill.workspace import materialize

_COHORTS_PER_MARKET = 24
_HASHES_PER_COHORT = 2
# Pseudo-count added to the cohort size to downweight votes from small cohorts.
_COHORT_SHRINKAGE = 2
_TILE_MARKETS = 1 << 14
_TILE_PRODUCTS = 1 << 10
_NO_VOTES_SCORE = -1


def suggest_products(quotes: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products that each market does not already quote; fewer only if no more exist.

    Products are ranked by their cohort votes, and then by the number of markets that sell them.
    """
    listings = materialize(get_distinct_listings(quotes))
    cohort_hashes = [
        F.xxhash64(
            *(
                F.min(F.xxhash64("product", F.lit(band), F.lit(hash_index)))
                for hash_index in range(_HASHES_PER_COHORT)
            )
        )
        for band in range(_COHORTS_PER_MARKET)
    ]
    markets = listings.groupBy(*MARKET_KEY).agg(
        F.count("*").alias("size"), F.array(*cohort_hashes).alias("cohorts")
    )
    markets = materialize(
        markets.withColumn("market_id", F.monotonically_increasing_id())
    )
    popularity_lookup = Lookup.of(
        with_row_number(listings.groupBy("product").count(), "count", "product").drop(
            "count"
        ),
        ["product"],
    )
    market_lookup = Lookup.of(
        markets.select(*MARKET_KEY, "market_id", "size"), MARKET_KEY
    )
    assortments = materialize(
        popularity_lookup.join(market_lookup.join(listings)).select(
            "market_id", "position"
        )
    )
    candidates = _select_candidates(
        market_lookup,
        popularity_lookup,
        assortments,
        _build_shared_cohort_lookup(markets),
        n,
    )
    sort_order = [F.desc("votes"), F.asc_nulls_last("position"), "product"]
    top_products = top_n_per_group(candidates, ["market_id"], sort_order, n)
    return top_products.join(market_lookup.table, "market_id").select(
        *MARKET_KEY, "place", "product"
    )


def _compute_cohort_votes(
    memberships: Lookup, ranges: DataFrame, salts: int
) -> DataFrame:
    """Compute the ``vote`` of each ``cohort`` for each product, identified by its popularity rank (``position``)."""
    # Store votes as integer millionths so that their sum does not depend on summation order.
    vote = F.floor(1e6 * F.col("count") / (F.col("members") + _COHORT_SHRINKAGE))
    # Partition by product and salt so that partial aggregation combines most votes before the next shuffle.
    salted_listings = repartition_by_key(
        ranges.withColumn("salt", F.pmod(F.hash("market_id"), salts)),
        "position",
        "salt",
    )
    return (
        memberships.join(salted_listings)
        .select("position", F.inline("cohorts"))
        .groupBy("cohort", "members", "position")
        .count()
        # Skip products that every member already sells, as they cannot be recommended to any of them.
        .where(F.col("count") < F.col("members"))
        .select("cohort", "position", vote.cast("int").alias("vote"))
    )


def _build_shared_cohort_lookup(markets: DataFrame) -> Lookup:
    """Build a lookup of each market's ``cohorts`` and their sizes, excluding single-member cohorts."""
    members = markets.select("market_id", F.explode("cohorts").alias("cohort"))
    cohort_sizes = (
        members.groupBy("cohort")
        .agg(F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    cohorts_by_market = split_join(members, cohort_sizes, ["cohort"]).groupBy(
        "market_id"
    )
    return Lookup.of(
        cohorts_by_market.agg(
            F.collect_list(F.struct("cohort", "members")).alias("cohorts")
        ),
        ["market_id"],
    )


def _select_candidates(
    market_lookup: Lookup,
    popularity_lookup: Lookup,
    ranges: DataFrame,
    memberships: Lookup,
    n: int,
) -> DataFrame:
    """Select each market's top ``n`` new products per tile. A cohort's votes go only to tiles containing its members."""
    ship_package(ranges.sparkSession)
    num_tile_rows = market_lookup.row_count // _TILE_MARKETS + 1
    num_tile_columns = popularity_lookup.row_count // _TILE_PRODUCTS + 1
    tile_row = F.pmod(F.hash("market_id"), num_tile_rows).alias("row")
    tile_column = F.pmod("position", num_tile_columns).alias("column")
    all_tile_rows, all_tile_columns = (
        F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        for count in (num_tile_rows, num_tile_columns)
    )
    members = memberships.table.select(
        "market_id", tile_row, F.explode("cohorts.cohort").alias("cohort")
    )
    cohort_row_lookup = Lookup.of(
        members.select("cohort", "row").distinct(), ["cohort"]
    )
    parts = {
        "markets": market_lookup.table.select("market_id", "size", tile_row).withColumn(
            "column", all_tile_columns
        ),
        "members": members.withColumn("column", all_tile_columns),
        "products": popularity_lookup.table.select("*", tile_column).withColumn(
            "row", all_tile_rows
        ),
        "ballots": cohort_row_lookup.join(
            _compute_cohort_votes(memberships, ranges, num_tile_rows)
        ).select("*", tile_column),
        "ranges": ranges.select("*", tile_row, tile_column),
    }
    tagged_parts = (
        part.withColumn("part", F.lit(name)) for name, part in parts.items()
    )
    tiles = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_parts
    )
    schema = "market_id long, product string, votes int, position long"
    return tiles.groupBy("row", "column").applyInArrow(
        lambda tile: _top_n_in_tile(tile, n), schema
    )


def _top_n_in_tile(tile: pa.Table, n: int) -> pa.Table:
    """Return each market's top ``n`` new products within a tile.

    The ``size + n`` most popular products are candidates even without votes, since at least ``n`` of them
    must be new to the market. ``position`` is null for all other products.
    """
    markets = _extract_tile_part(tile, "markets", "market_id", "size")
    products = _extract_tile_part(tile, "products", "product", "position")
    products = products.sort_values("product")
    market_ids = markets["market_id"].to_numpy()
    positions = products["position"].to_numpy()
    votes, is_sold = _sum_cohort_votes(tile, pd.Index(market_ids), pd.Index(positions))
    rank_cutoffs = markets["size"].to_numpy() + n
    top_indices = []
    for market_votes, sold_mask, cutoff in zip(votes, is_sold, rank_cutoffs):
        candidates = np.flatnonzero(
            ~sold_mask & ((market_votes != _NO_VOTES_SCORE) | (positions <= cutoff))
        )
        top_indices.append(
            candidates[
                np.lexsort(
                    (
                        np.minimum(positions[candidates], cutoff + 1),
                        -market_votes[candidates],
                    )
                )[:n]
            ]
        )
    row_indices = np.repeat(
        np.arange(len(market_ids)), np.fromiter(map(len, top_indices), int)
    )
    column_indices = np.concatenate([np.empty(0, int), *top_indices])
    return pa.table(
        {
            "market_id": market_ids[row_indices],
            "product": pa.array(
                products["product"].to_numpy()[column_indices], pa.string()
            ),
            "votes": votes[row_indices, column_indices],
            "position": pa.array(
                positions[column_indices],
                mask=positions[column_indices] > rank_cutoffs[row_indices],
            ),
        }
    )


def _sum_cohort_votes(
    tile: pa.Table, markets: pd.Index, positions: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return two market-by-product matrices: the summed cohort votes, and whether the market sells the product."""
    members = _extract_tile_part(tile, "members", "cohort", "market_id")
    cohort_votes = _extract_tile_part(tile, "ballots", "cohort", "position", "vote")
    row_indices = markets.get_indexer(members["market_id"])
    column_indices = positions.get_indexer(cohort_votes["position"])
    members_by_cohort = members.groupby("cohort").indices
    vote_values = cohort_votes["vote"].to_numpy()
    votes = np.full((len(markets), len(positions)), _NO_VOTES_SCORE, np.int32)
    for cohort, vote_indices in cohort_votes.groupby("cohort").indices.items():
        cells = np.ix_(
            row_indices[members_by_cohort[cohort]], column_indices[vote_indices]
        )
        votes[cells] = np.maximum(votes[cells], 0) + vote_values[vote_indices]
    assortments = _extract_tile_part(tile, "ranges", "market_id", "position")
    is_sold = np.zeros(votes.shape, bool)
    is_sold[
        markets.get_indexer(assortments["market_id"]),
        positions.get_indexer(assortments["position"]),
    ] = True
    return votes, is_sold


def _extract_tile_part(tile: pa.Table, part_name: str, *columns: str) -> pd.DataFrame:
    return tile.select(columns).filter(pc.equal(tile["part"], part_name)).to_pandas()


def product_suggestions(
    spark: SparkSession, data_dir: str, *, before: date = date(2024, 7, 1), n: int = 5
) -> DataFrame:
    """Recommend new products for every market, using only quotes before the given date."""
    return suggest_products(
        PRICE_QUOTES.read(spark, data_dir).where(
            F.col("quoted_at") < timestamp_ntz_literal(before)
        ),
        n,
    )
