"""Exact sums and trimmed means of arbitrary finite prices, computed from mergeable partial aggregates.

Floating-point summation depends on row order. The error is enough to change the rounding of a mean
on a half-cent boundary, and an extreme outlier destroys the precision of the sum even if it is trimmed later.
Prices are therefore summed as decimals, with one row of totals per group and magnitude bucket,
and only the final quotient is cast to double.

Aggregate with :func:`aggregate_price_totals`, then pass the totals to a mean function. Each returns the ``group``
columns, ``quote_count``, ``min_price``, ``max_price``, ``avg_price`` and, for rounded means, the exact ``price_text``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.long_decimals import (
    UNITS_TYPE,
    DEFAULT_EXPONENT,
    sum_to_digits,
    divide_digits,
    term_exponent,
    negate_terms,
    make_term,
    term_units,
)

TOTALS_SCHEMA = f"exponent int, quote_count bigint, units {UNITS_TYPE}, min_price double, max_price double"
TOTALS_MERGE_RULES = {
    "quote_count": "sum",
    "units": "sum",
    "min_price": "min",
    "max_price": "max",
}

_CAN_TRIM_SQL = "quote_count > 2"
_TRIMMED_COUNT_SQL = f"quote_count - if({_CAN_TRIM_SQL}, 2, 0)"
_HALF_CENT_UNITS = 5 * 10 ** (-DEFAULT_EXPONENT - 3)
# Enough extra decimal places to give an unrounded quotient full double precision, however small the sum.
_EXTRA_DECIMALS = 35


def aggregate_price_totals(
    prices: DataFrame, group: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Aggregate finite ``price`` values by ``group`` and ``exponent``, optionally weighted by ``weight_col``."""
    units = F.expr(term_units("price"))
    return prices.groupBy(*group, F.expr(term_exponent("price")).alias("exponent")).agg(
        F.sum(weight_col or F.lit(1)).alias("quote_count"),
        F.sum(units * F.col(weight_col) if weight_col else units).alias("units"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def unrounded_trimmed_means(totals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the mean excluding one highest and one lowest price. Groups of one or two prices are not trimmed."""
    return _merge_and_divide_totals(
        totals, group, _CAN_TRIM_SQL, _TRIMMED_COUNT_SQL, rounded="false"
    )


def rounded_trimmed_means(totals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute :func:`unrounded_trimmed_means` to the nearest cent, rounding half away from zero."""
    return _merge_and_divide_totals(
        totals, group, _CAN_TRIM_SQL, _TRIMMED_COUNT_SQL, rounded="true"
    )


def published_trimmed_means(totals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the trimmed mean stored in the result tables: rounded to the cent unless nothing was trimmed."""
    return _merge_and_divide_totals(
        totals, group, _CAN_TRIM_SQL, _TRIMMED_COUNT_SQL, rounded=_CAN_TRIM_SQL
    )


def legacy_means(totals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Divide the trimmed sum by the *untrimmed* count and round to the cent: 10, 10 and 10 give 3.33."""
    return _merge_and_divide_totals(
        totals, group, _CAN_TRIM_SQL, "quote_count", rounded="true"
    )


def compute_exact_sums(totals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each group's ``quote_count`` and ``total``, the decimal sum of its prices cast to the nearest double."""
    sums = _merge_and_divide_totals(
        totals, group, trimmed="false", divisor="1", rounded="false"
    )
    return sums.select(*group, "quote_count", F.col("avg_price").alias("total"))


def _merge_and_divide_totals(
    totals: DataFrame, group: Sequence[str], trimmed: str, divisor: str, rounded: str
) -> DataFrame:
    """Merge ``totals`` by ``group`` and divide each sum. ``trimmed``, ``divisor`` and ``rounded`` are SQL expressions.

    The sum almost always fits in a single decimal, ``_units``, where one integer division is exact. Only the
    remaining groups retain their array of terms, ``_kept``, and fall back to slower digit-by-digit arithmetic.
    """
    merged = totals.groupBy(*group).agg(
        F.sum("quote_count").alias("quote_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.when(F.every(F.col("exponent") == DEFAULT_EXPONENT), F.sum("units")).alias(
            "_usual_sum"
        ),
        F.collect_list(F.struct("exponent", "units")).alias("_sum"),
    )
    extreme_units = (
        f"if({trimmed}, {term_units('min_price')} + {term_units('max_price')}, 0)"
    )
    negated_extremes = ", ".join(
        make_term(term_exponent(price), term_units(price))
        for price in ("-min_price", "-max_price")
    )
    # Add half a cent per price to the absolute sum so that truncating the quotient rounds it.
    half_cents = f"if({rounded}, {divisor}, 0) * {_HALF_CENT_UNITS}BD"
    abs_sum_terms = f"concat(if(_sign = '-', {negate_terms('_kept')}, _kept), array({make_term(str(DEFAULT_EXPONENT), half_cents)}))"
    abs_units = "greatest(_units, 0 - _units)"
    cents = f"({abs_units} + {half_cents}) div (2 * {half_cents})"
    tenths = f"{abs_units} * (10 div ({divisor}))"
    min_exponent = "array_min(_size.exponent)"
    exponent = f"if({rounded}, -2, coalesce({min_exponent} - {_EXTRA_DECIMALS}, {DEFAULT_EXPONENT - 1}))"
    dividend = f"rpad(_digits, length(_digits) + {min_exponent} - {exponent}, '0')"
    quotient = f"coalesce(concat('00', string(if({rounded}, {cents}, {tenths}))), {divide_digits(dividend, divisor)})"
    sign = "if(_sign = '-' AND _quotient RLIKE '[1-9]', '-', '')"
    return (
        merged.selectExpr(
            "*",
            f"if({rounded} OR {divisor} <= 2, _usual_sum - {extreme_units}, NULL) AS _units",
        )
        .selectExpr(
            "*",
            f"if(_units IS NULL, if({trimmed}, concat(_sum, array({negated_extremes})), _sum), NULL) AS _kept",
        )
        .selectExpr(
            "*",
            f"if(min_price < 0 AND coalesce(_units < 0, {sum_to_digits('_kept')} IS NULL), '-', '') AS _sign",
        )
        .selectExpr("*", f"{abs_sum_terms} AS _size")
        .selectExpr("*", f"{sum_to_digits('_size')} AS _digits")
        .selectExpr("*", f"{quotient} AS _quotient")
        .selectExpr(
            *merged.columns[:-2],
            f"double(concat({sign}, _quotient, 'E', string({exponent}))) AS avg_price",
            f"if({rounded}, concat({sign}, regexp_replace(_quotient, '^0*(.+)(..)$', '$1.$2')), NULL) AS price_text",
        )
    )
