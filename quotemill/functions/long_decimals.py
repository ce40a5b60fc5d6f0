"""Exact decimal arithmetic over the full range of doubles.

A double is interpreted as its printed decimal value. Spark decimals have 38 digits while doubles span
over 600, so a number is stored as an array of *terms*, each equal to ``units * 10**exponent``. Exponents
are spaced six apart, and ``sum`` can add about 10**13 terms with the same exponent without overflow.

These functions take and return Spark SQL expression strings, because building the equivalent Column
objects would take longer than running a small query.
"""

UNITS_TYPE = "decimal(38,0)"
# Exponent for values from 0.01 to 9,999, low enough to preserve every printed digit of a double.
DEFAULT_EXPONENT = -20

_LIMB_DIGITS = 6
_LIMB_BASE = 10**_LIMB_DIGITS
_DIVISION_DIGITS = 18


def term_exponent(value: str) -> str:
    """Return the term exponent for a finite double."""
    limb_index = f"floor((coalesce(log10(abs({value})), 0) + 2) / {_LIMB_DIGITS})"
    return f"int({limb_index} * {_LIMB_DIGITS} + {DEFAULT_EXPONENT})"


def term_units(value: str) -> str:
    """Return the term units for a finite double, parsed from its string form because multiplying would round."""
    text = f"string({value})"
    shift = f"if(contains({text}, 'E'), int(substring_index({text}, 'E', -1)), 0) - {term_exponent(value)}"
    return _cast_to_units(
        f"concat(substring_index({text}, 'E', 1), 'E', string({shift}))"
    )


def make_term(exponent: str, units: str) -> str:
    """Build a term struct from its exponent and units."""
    return f"named_struct('exponent', {exponent}, 'units', {_cast_to_units(units)})"


def negate_terms(terms: str) -> str:
    """Negate each term in the array."""
    return f"transform({terms}, part -> {make_term('part.exponent', '0 - part.units')})"


def sum_to_digits(terms: str) -> str:
    """Sum the terms into a digit string in units of their lowest exponent, or null if the sum is negative.

    The result is left-padded with zeros to include at least one digit before the implied decimal point.
    """
    min_exponent = f"array_min({terms}.exponent)"
    max_exponent = f"array_max({terms}.exponent)"
    return f"""aggregate(
        sequence({min_exponent}, {max_exponent}, {_LIMB_DIGITS}),
        named_struct('carry', {_cast_to_units("0")}, 'digits', ''),
        (below, band) -> aggregate(
            filter({terms}, part -> part.exponent = band),
            below.carry,
            (total, part) -> total + part.units,
            total -> named_struct(
                'carry', {_cast_to_units(f"(total - pmod(total, {_LIMB_BASE})) / {_LIMB_BASE}")},
                'digits', concat(lpad(string(pmod(total, {_LIMB_BASE})), {_LIMB_DIGITS}, '0'), below.digits))),
        added -> if(
            added.carry < 0,
            NULL,
            concat(repeat('0', -{max_exponent} - {_LIMB_DIGITS}), string(added.carry), added.digits)))"""


def divide_digits(digits: str, divisor: str) -> str:
    """Divide a digit string by a positive integer using long division, discarding the remainder."""
    dividend = _cast_to_units("concat(string(above.remainder), chunk)")
    return f"""aggregate(
        regexp_extract_all({digits}, '.{{1,{_DIVISION_DIGITS}}}', 0),
        named_struct('remainder', 0L, 'quotient', ''),
        (above, chunk) -> named_struct(
            'remainder', bigint({dividend} % ({divisor})),
            'quotient', concat(above.quotient, lpad(string({dividend} div ({divisor})), length(chunk), '0')))
    ).quotient"""


def _cast_to_units(value: str) -> str:
    return f"CAST({value} AS {UNITS_TYPE})"
