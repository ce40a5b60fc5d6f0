"""Run all census analyses as a single batch that can be resumed after a failure."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.plans.census import markets, prices, products
from quotemill.plans.census.delivery import from_saved_columns, to_saved_columns
from quotemill.sinks.database import Database
from quotemill.sinks.result_folder import ResultFolder
from quotemill.sources.lines import province_source
from quotemill.sources.parsing import read_provinces, read_quotes, require_prices
from quotemill.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "markets_per_province": markets.count_markets,
    "provinces_without_markets": markets.find_silent_provinces,
    "top_markets_per_province": markets.rank_markets_by_variety,
    "count_markets_selling": markets.count_sellers,
    "products_per_province": products.count_products,
    "markets_selling": markets.find_sellers,
    "product_listing_share": products.share_of_listings,
    "mean_price_by_product": prices.legacy_mean_prices,
    "common_products_of_top_provinces": products.find_common_products,
    "top_provinces_by_variety": products.rank_provinces_by_variety,
    "top_priced_quotes": prices.find_dearest_quotes,
}

_NEEDS_PROVINCE_LIST = "provinces_without_markets"
_MAX_CONCURRENT_ANALYSES = 4
_OVERVIEW_COLUMNS = {
    "province": "string",
    "city": "string",
    "market": "string",
    "product": "string",
    "market_count": "bigint",
    "product_count": "bigint",
    "total_count": "bigint",
    "match_count": "bigint",
    "proportion": "float",
    "avg_price": "double",
    "price": "double",
}


def run_all_analyses(
    spark: SparkSession,
    source: str,
    *,
    province_list: str | None = None,
    analyses: Sequence[str] = tuple(ANALYSES),
    tables: Sequence[str] = (),
    database: Database | None = None,
    folder: str | None = None,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the census on the raw files, write one result table per analysis, and return the union of those tables.

    Tables are written to ``database`` or ``folder``, and are named after the ``analyses`` unless ``tables``
    provides a name for each. Each analysis is written atomically under ``run_id``. Reuse an ID to
    resume an interrupted run, or pass a new one to append a new set of results. ``run_id`` is optional
    only when the results are not persisted.
    """
    table_by_analysis = _map_table_names(analyses, tables)
    if database and folder:
        raise ValueError("give a database or a folder for the results, not both")
    if (database or folder) and not run_id:
        raise ValueError(
            "results that are kept need a run_id, to tell a restart from a new run"
        )
    run_id = run_id or "only"
    sink = database or ResultFolder(folder or new_scratch_path(spark, "results"))

    pending = {
        name: ANALYSES[name]
        for name, table in table_by_analysis.items()
        if not sink.holds_run(spark, table, run_id)
    }
    logger.info(
        "run %r has %d of %d analyses left to do",
        run_id,
        len(pending),
        len(table_by_analysis),
    )
    if _NEEDS_PROVINCE_LIST in pending:
        provinces = read_provinces(spark, province_source(spark, source, province_list))
        pending[_NEEDS_PROVINCE_LIST] = partial(
            pending[_NEEDS_PROVINCE_LIST], provinces=provinces
        )
    if pending:
        quotes = materialize(read_quotes(spark, source).drop("extra"))
        if strict:
            require_prices(quotes)
        results_by_table = {
            table_by_analysis[name]: to_saved_columns(plan(quotes), name)
            for name, plan in pending.items()
        }
        _save_all(spark, results_by_table, sink, run_id)
    return reduce(
        DataFrame.union,
        (
            _to_overview_rows(sink.read(spark, table_by_analysis[name]), name)
            for name in table_by_analysis
        ),
    )


def _map_table_names(analyses: Sequence[str], tables: Sequence[str]) -> dict[str, str]:
    if not analyses or not set(analyses) <= set(ANALYSES):
        raise ValueError(f"choose one or more analyses from: {', '.join(ANALYSES)}")
    tables = tables or analyses
    if not len(set(tables)) == len(tables) == len(set(analyses)):
        raise ValueError("each analysis needs exactly one table of its own")
    return dict(zip(analyses, tables, strict=True))


def _save_all(
    spark: SparkSession,
    results_by_table: dict[str, DataFrame],
    sink: Database | ResultFolder,
    run_id: str,
) -> None:
    """Write the tables concurrently, since the final stages of each are too small to saturate the cluster."""

    def save_table(table: str) -> None:
        sink.append_once(results_by_table[table], table, run_id)
        logger.info("saved %s", table)

    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ANALYSES) as pool:
        for future in [
            pool.submit(inherit_session(save_table), table)
            for table in results_by_table
        ]:
            future.result()


def _to_overview_rows(saved_result: DataFrame, analysis: str) -> DataFrame:
    result = from_saved_columns(saved_result, analysis)
    existing_columns = {name.lower() for name in result.columns}
    columns = [
        (F.col(name) if name in existing_columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _OVERVIEW_COLUMNS.items()
    ]
    return result.select(F.lit(analysis).alias("analysis"), *columns)
