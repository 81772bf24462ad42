"""Lenient price parsing and strict threshold parsing."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import json_values as J

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# Minimum, maximum and increment of the shop's price list.
LOWEST_PRICE = 1_000
HIGHEST_PRICE = 200_000
PRICE_STEP = 1_000

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_SHORT_DIGITS_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = (
    r"\A\s*+([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))?\s*+\z"
)
_LONG_OVERFLOW_DIGITS = 20


def _parse_decimal_parts(text: Column) -> tuple[Column, Column, Column]:
    """Return a decimal's sign, its digits without leading zeros, and the length of its integer part."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    integer_length = F.length(digits) - F.length(fraction) + shift
    return (
        sign,
        digits,
        F.least(
            F.greatest(integer_length, F.lit(0)), F.lit(_LONG_OVERFLOW_DIGITS)
        ).cast("int"),
    )


def _extract_integer_part(
    sign: Column, digits: Column, integer_length: Column
) -> Column:
    """Return the integer part, or NULL if it overflows 64 bits."""
    return F.concat(sign, F.lit("0"), F.rpad(digits, integer_length, "0")).try_cast(
        "bigint"
    )


def lenient_long(text: Column) -> Column:
    """A text as a 64-bit integer, never failing; NULL only for NULL.

    ASCII white space is trimmed, a sign, fraction and exponent are allowed, the fraction is cut
    off and the result is clamped. Any other text is 0. The digits never pass through a double, so
    ``49999.999999999999999`` stays below 50000.
    """
    sign, digits, integer_length = _parse_decimal_parts(text)
    limit = F.when(sign == "-", LONG_MIN).otherwise(LONG_MAX)
    return F.when(text.rlike(_SHORT_DIGITS_PATTERN), text.try_cast("bigint")).when(
        text.isNotNull(),
        F.coalesce(_extract_integer_part(sign, digits, integer_length), limit),
    )


def price_text(value: Column) -> Column:
    """Convert a JSON price value to the string that ``lenient_long`` parses; ``true`` counts as 1."""
    return F.when(value == "true", "1").otherwise(J.as_text(value))


def price_treatment(value: Column) -> Column:
    """Classify how lenient parsing coerces a JSON value.

    Returns the first label that applies: ``missing``, ``defaulted`` (not a decimal), ``clamped``,
    ``truncated`` (a non-zero fraction is dropped), ``plain`` (a string of digits) or ``converted``.
    """

    def classify(text: Column) -> Column:
        sign, digits, integer_length = _parse_decimal_parts(text)
        return (
            F.when(text.isNull(), "missing")
            .when(~text.rlike(_DECIMAL_PATTERN), "defaulted")
            .when(
                _extract_integer_part(sign, digits, integer_length).isNull(), "clamped"
            )
            .when(F.length(F.rtrim(digits, F.lit("0"))) > integer_length, "truncated")
            .when(value.startswith('"') & text.rlike(r"\A[0-9]+\z"), "plain")
            .otherwise("converted")
        )

    return F.when(value.rlike(r'\A"[0-9]{1,18}"\z'), "plain").otherwise(
        J.bind_once(J.as_text(value), classify)
    )


def price_in_range_or_zero(price: Column) -> Column:
    """Return ``price`` if it is in the price list's range, else 0, so bad values cannot distort or overflow a sum."""
    return F.when(price.between(LOWEST_PRICE, HIGHEST_PRICE), price).otherwise(0)


def parse_threshold(value: str | int | None) -> int:
    """A threshold as a number. Raises ``ValueError`` unless it is a 64-bit integer, untrimmed."""
    if (
        not re.fullmatch(_INTEGER_PATTERN, str(value))
        or not LONG_MIN <= int(value) <= LONG_MAX
    ):
        raise ValueError(f"a price threshold must be a 64-bit integer, got {value!r}")
    return int(value)


def threshold_of(text: Column) -> Column:
    """Parse a threshold column like ``parse_threshold``, returning NULL instead of raising."""
    return F.when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("bigint"))
