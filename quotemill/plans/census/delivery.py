"""Print census results and append them to their result tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.sinks.database import Database
from quotemill.sinks.text import print_rows
from quotemill.workspace import cached

# Per-analysis mapping from output column names to the names used in the existing result tables.
SAVED_COLUMN_NAMES = {
    "markets_per_province": {"market_count": "count"},
    "top_markets_per_province": {"product_count": "speciesNumbers"},
    "count_markets_selling": {"market_count": "marketCount"},
    "products_per_province": {"product_count": "speciesCount"},
    "markets_selling": {"product": "species"},
    "product_listing_share": {"total_count": "allMarket", "match_count": "geliMarket"},
    "product_market_share": {"total_count": "allMarket", "match_count": "geliMarket"},
    "mean_price_by_product": {"product": "species", "avg_price": "average"},
    "common_products_of_top_provinces": {"product": "species"},
    "top_priced_quotes": {"product": "species"},
    "trimmed_mean_price": {"avg_price": "avgPrice"},
}


def to_saved_columns(result: DataFrame, analysis: str) -> DataFrame:
    """Rename the columns of ``result`` to match the analysis's result table."""
    return result.withColumnsRenamed(SAVED_COLUMN_NAMES.get(analysis, {}))


def from_saved_columns(saved_result: DataFrame, analysis: str) -> DataFrame:
    """Rename a result table's columns back to the names used by the analysis."""
    column_mapping = SAVED_COLUMN_NAMES.get(analysis, {})
    return saved_result.withColumnsRenamed(
        {saved_name: name for name, saved_name in column_mapping.items()}
    )


@dataclass(frozen=True)
class OutputOptions:
    """Output settings for a result: print it, append it to a database table, both or neither.

    ``table`` defaults to the name of the analysis.
    """

    echo: bool = False
    database: Database | None = None
    table: str | None = None

    def send(
        self, result: DataFrame, analysis: str, template: str | None = None
    ) -> DataFrame:
        """Write ``result`` to the configured outputs and return it. It is computed once and keeps its row order."""
        if self.echo or self.database:
            with cached(result):
                if self.echo:
                    print_rows(result, template)
                if self.database:
                    self.database.append(
                        to_saved_columns(result, analysis), self.table or analysis
                    )
        return result


RETURN_ONLY = OutputOptions()
