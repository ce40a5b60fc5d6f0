"""Price parsing and validation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "NaN", "inf", "3d" and hexadecimal numbers.
_DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_MAX_LOG_PRICE = 700.0


def is_finite(price: Column) -> Column:
    """Check that ``price`` is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return (price > -math.inf) & (price < math.inf)


def is_valid_price(price: Column) -> Column:
    """Check that ``price`` is finite and positive."""
    return (price > 0) & (price < math.inf)


def parse_price(token: Column) -> Column:
    """Parse a finite decimal number such as ``+3.50``, ``.8`` or ``1.2e+01``. Return null for anything else."""
    value = token.try_cast("double")
    return F.when(token.rlike(_DECIMAL_NUMBER) & (F.abs(value) < math.inf), value)


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to the range ``[-limit, limit]``."""
    return F.when(value < -limit, -limit).when(value > limit, limit).otherwise(value)


def price_from_log(log_price: Column) -> Column:
    """Convert a natural log price back to a price, clamping it so the result is finite and positive."""
    return F.exp(clamp(log_price, _MAX_LOG_PRICE))
