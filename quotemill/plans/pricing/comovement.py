"""Find products with correlated weekly prices.

The overlapping weeks differ for each product pair, so no index can prune candidates and the search is
exhaustive. It runs over one short time series per product, split into blocks: each task compares two
blocks (a tile) and emits only each product's top N partners within that tile.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import week_start
from quotemill.operators.medians import build_histogram, compute_lower_median
from quotemill.operators.ranking import top_n_per_group
from quotemill.session import get_fixed_partition_count
from quotemill.sources.selections import deduplicate_quotes, filter_usable_prices
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workers import ship_package
from quotemill.workspace import materialize_and_measure

_PARTNERS_SCHEMA = (
    "product string, partner string, week_count bigint, correlation double"
)


def find_correlated_products(
    quotes: DataFrame, n: int = 5, min_weeks: int = 26, block_size: int = 400
) -> DataFrame:
    """Return each product's top ``n`` partners by correlation of log weekly medians over their overlapping weeks.

    A pair needs at least ``min_weeks`` overlapping weeks, over which neither price is constant. Ties are broken
    by partner name, ascending.
    """
    group_cols = ["product", "week"]
    quotes_with_week = filter_usable_prices(quotes, "product", "quoted_at").withColumn(
        "week", week_start(F.col("quoted_at"))
    )
    weekly_medians = compute_lower_median(
        build_histogram(
            deduplicate_quotes(quotes_with_week, *group_cols, "price"),
            group_cols,
            "price",
        ),
        group_cols,
        "price",
    )
    points = F.sort_array(
        F.collect_list(F.struct(F.unix_date("week").alias("week"), "median"))
    ).alias("points")
    series, metrics = materialize_and_measure(
        weekly_medians.groupBy("product")
        .agg(points)
        .filter(F.size("points") >= min_weeks),
        products=F.count("*"),
    )

    def find_tile_partners(tile: pa.Table) -> pa.Table:
        return _find_top_partners(tile, n, min_weeks)

    num_blocks = max(math.ceil(metrics["products"] / block_size), 1)
    block_id = F.pmod(F.hash("product"), F.lit(num_blocks))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    queries = series.select(
        "*",
        block_id.alias("row"),
        all_block_ids.alias("column"),
        F.lit(True).alias("asks"),
    )
    candidates = series.select(
        "*",
        all_block_ids.alias("row"),
        block_id.alias("column"),
        F.lit(False).alias("asks"),
    )
    ship_package(quotes.sparkSession)
    tiles = queries.union(candidates).repartition(
        get_fixed_partition_count(quotes.sparkSession), "row", "column"
    )
    partners = tiles.groupBy("row", "column").applyInArrow(
        find_tile_partners, _PARTNERS_SCHEMA
    )
    return top_n_per_group(
        partners, ["product"], [F.desc("correlation"), "partner"], n
    ).drop("place")


def _find_top_partners(tile: pa.Table, n: int, min_weeks: int) -> pa.Table:
    tile = tile.sort_by("product")
    names = tile["product"].to_numpy()
    is_query = tile["asks"].to_numpy()
    points = tile["points"].combine_chunks()
    weeks, week_indices = np.unique(points.flatten().field("week"), return_inverse=True)
    log_prices = np.full((len(tile), len(weeks)), np.nan)
    log_prices[points.value_parent_indices(), week_indices] = np.log(
        points.flatten().field("median")
    )

    candidate_rows, results = np.flatnonzero(~is_query), []
    for row in np.flatnonzero(is_query):
        counts, correlations = _compute_correlations(
            log_prices[row], log_prices[candidate_rows]
        )
        eligible = np.flatnonzero(
            (counts >= min_weeks)
            & ~np.isnan(correlations)
            & (names[candidate_rows] != names[row])
        )
        top_indices = eligible[np.argsort(-correlations[eligible], kind="stable")[:n]]
        results += [
            (
                names[row],
                names[candidate_rows[index]],
                counts[index],
                correlations[index],
            )
            for index in top_indices
        ]
    field_types = {
        "product": pa.string(),
        "partner": pa.string(),
        "week_count": pa.int64(),
        "correlation": pa.float64(),
    }
    return pa.Table.from_pylist(
        [dict(zip(field_types, record)) for record in results], pa.schema(field_types)
    )


def _compute_correlations(
    series: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's overlapping week count and correlation with ``series`` (NaN if either is constant)."""
    overlap_mask = ~np.isnan(candidates + series)
    counts = overlap_mask.sum(axis=1, keepdims=True)
    first_indices = overlap_mask.argmax(axis=1, keepdims=True)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Shift by the first value so that a constant series is exactly zero, with no rounding error.
        shifted = np.where(
            overlap_mask, values - np.take_along_axis(values, first_indices, axis=1), 0
        )
        return (shifted - shifted.sum(axis=1, keepdims=True) / counts) * overlap_mask

    with np.errstate(invalid="ignore"):
        x = subtract_mean(np.broadcast_to(series, candidates.shape))
        y = subtract_mean(candidates)
        denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        return counts.ravel(), np.clip((x * y).sum(axis=1) / denominator, -1, 1)


def comoving_products(
    spark: SparkSession, data_dir: str, *, n: int = 5, min_weeks: int = 26
) -> DataFrame:
    """For each product, find the products whose national prices are most correlated with its own."""
    return find_correlated_products(PRICE_QUOTES.read(spark, data_dir), n, min_weeks)
