"""Registry of the jobs exposed by the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quotemill.plans import estimates
from quotemill.plans.assortment import (
    activity,
    coverage,
    likeness,
    provinces,
    watchlists,
)
from quotemill.plans.census import batch, markets, prices, products
from quotemill.plans.ingest import loaders
from quotemill.plans.models import (
    expected_price,
    forecast,
    segments,
    suggestions,
    suspects,
)
from quotemill.plans.pricing import comovement, current, regional, summaries, trends
from quotemill.plans.quality import (
    deliveries,
    independent_markets,
    lines,
    market_matching,
    names,
    punctuality,
    reconciliation,
    repair,
)
from quotemill.plans.reports import database_export, text_reports
from quotemill.plans.upkeep import changes, history, publishing
from quotemill.streaming import alerts, boards, daily_means, line_feeds

Job = Callable[..., DataFrame]


def index_by_name(*jobs: Job) -> dict[str, Job]:
    """Return the jobs keyed by function name."""
    return {job.__name__: job for job in jobs}


JOBS = index_by_name(
    markets.markets_per_province,
    markets.provinces_without_markets,
    markets.top_markets_per_province,
    markets.count_markets_selling,
    markets.markets_selling,
    products.products_per_province,
    products.top_provinces_by_variety,
    products.common_products_of_top_provinces,
    products.product_listing_share,
    products.product_market_share,
    prices.mean_price_by_product,
    prices.trimmed_mean_price,
    prices.top_priced_quotes,
    prices.top_products_by_max_price,
    batch.run_all_analyses,
    loaders.ingest_quotes,
    loaders.ingest_quotes_tab,
    loaders.ingest_provinces,
    database_export.jdbc_roundtrip,
    text_reports.report_lines,
    text_reports.price_report_lines,
    lines.quarantine_bad_lines,
    lines.reader_disagreements,
    lines.unlisted_provinces,
    deliveries.file_quality_report,
    deliveries.resent_files,
    names.market_city_conflicts,
    names.name_spelling_variants,
    repair.repair_broken_lines,
    market_matching.match_market_names,
    independent_markets.independent_markets_per_province,
    punctuality.market_punctuality,
    reconciliation.reconcile_feeds,
    changes.merge_quote_changes,
    changes.refresh_trimmed_means,
    history.price_history_spells,
    publishing.publish_clean_quotes,
    coverage.region_rollup,
    coverage.market_directory,
    coverage.product_coverage_by_province,
    coverage.exclusive_products,
    provinces.province_assortment_gaps,
    provinces.province_overlap,
    watchlists.watchlist_market_counts,
    watchlists.watchlist_cheapest_markets,
    activity.monthly_assortment_changes,
    activity.market_reporting_gaps,
    likeness.similar_markets,
    likeness.mirror_market_groups,
    likeness.frequent_product_sets,
    summaries.trimmed_means_all_provinces,
    summaries.dearest_products_per_province,
    summaries.price_outliers,
    summaries.clipped_mean_price,
    regional.province_price_spread,
    regional.monthly_price_movers,
    regional.province_price_index,
    regional.market_price_levels,
    trends.daily_price_trend,
    trends.price_volatility,
    trends.seasonal_price_profile,
    current.weekly_price_board,
    comovement.comoving_products,
    estimates.approx_variety_counts,
    estimates.approx_price_percentiles,
    estimates.approx_most_quoted_products,
    expected_price.expected_price_model,
    forecast.weekly_price_forecast,
    segments.market_segments,
    suggestions.product_suggestions,
    suspects.suspect_quote_scores,
    line_feeds.incremental_listing_load,
    line_feeds.stream_ingest_quotes,
    line_feeds.stream_province_counts,
    boards.stream_top_markets,
    boards.stream_latest_prices,
    daily_means.stream_daily_trimmed_mean,
    alerts.stream_price_jumps,
)

STREAMING_JOBS = index_by_name(
    line_feeds.follow_listings,
    line_feeds.follow_quotes,
    line_feeds.follow_province_counts,
    boards.follow_top_markets,
    boards.follow_latest_prices,
    daily_means.follow_daily_means,
    alerts.follow_price_jumps,
)
