"""Price arithmetic with exact rounding, and conversions to the stored decimal types.

Columns are passed by name. Rounding is half away from zero unless stated otherwise, and division by
zero returns null, so that one bad row cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, transform, when

LARGE_DROP_PCT = -5.0


def relative_change(new: str, old: str) -> Column:
    """Compute ``new / old - 1`` as a double.

    Both operands are scaled to integer units of 1e-8, so that equal ratios produce identical doubles.
    """
    return expr(
        f"try_divide(rint(double({new} - {old}) * 1e8), rint(double({old}) * 1e8))"
    )


def percent_change(new: str, old: str) -> Column:
    """Compute the percentage change from ``old`` to ``new``, rounded exactly to two decimal places.

    Decimal division is several times more expensive than the rest of a window query, so it is used only
    when the floating-point estimate is too large, or too close to a tie, to round reliably.
    """
    estimate = f"try_divide(double({new} - {old}) * 1e4, double({old}))"
    scaled = f"(({new} - {old}) * 100000)"
    thousandths = f"try_divide({scaled} - try_mod({scaled}, {old}), {old})"
    return expr(
        f"""CAST(CASE WHEN abs({estimate}) < 1e11 AND abs({estimate} - rint({estimate})) < 0.499
                      THEN bigint(rint({estimate})) * 0.01
                      ELSE round({thousandths} * 0.001, 2) END AS DECIMAL(24, 2))"""
    )


def rounded_mean(total: str, count: str, places: int = 2) -> Column:
    """Compute ``total / count`` for an integer ``count``, rounded exactly to ``places`` decimal places.

    The quotient is first truncated to one extra decimal place, which avoids double rounding errors.
    """
    scale_factor = 10 ** (places + 1)
    scaled = f"CAST({total} AS DECIMAL(32, 8)) * {scale_factor}"
    divisor = f"nullif({count}, 0)"
    truncated = (
        f"coalesce(try_cast({scaled} AS BIGINT) div {divisor}, {scaled} div {divisor})"
    )
    return expr(
        f"CAST(round({truncated} * 1e-{places + 1}BD, {places}) AS DECIMAL(24, {places}))"
    )


def round_binary_magnitude(value: str) -> Column:
    """Round the exact binary magnitude of a double below 1e27 to two decimal places, half to even.

    The JVM pads the digits of large doubles with zeros, so multiples of 2**32 are split off first.
    """
    return expr(
        f"""CAST(floor(abs({value}) / 4294967296) AS DECIMAL(18, 0)) * 4294967296
            + CAST(format_number(abs({value}) % 4294967296, '0.00') AS DECIMAL(12, 2))"""
    )


def decimal_from_double(value: str, decimal_type: str) -> Column:
    """Round a double's shortest decimal representation to ``decimal_type``; return null on overflow.

    Above 2**53 the JVM prints more digits than needed, so the shortest representation is found by search:
    it is the coarsest rounding of the exact value that still round-trips to the same double.
    """
    exact = round_binary_magnitude(value) * expr(f"int(sign({value}))")
    steps = expr("array(10000000, 1000000, 100000, 10000, 1000, 100, 10, 1)")
    candidates = transform(steps, lambda step: F.round(exact / step) * step)
    shortest = F.filter(
        candidates, lambda candidate: candidate.cast("double") == col(value)
    )[0]
    is_large = expr(f"abs({value}) BETWEEN 9007199254740992 AND 1e23")
    direct_cast = col(value).try_cast(decimal_type)
    return when(is_large, shortest.try_cast(decimal_type)).otherwise(direct_cast)


def parse_decimal(text: str, decimal_type: str) -> Column:
    """Parse a numeric string and round it to ``decimal_type``; return null on overflow.

    The magnitude is checked as a double first, so that an extreme exponent is never expanded.
    """
    return expr(
        f"""CASE WHEN abs(double({text})) < 1e-30 THEN CAST(0 AS {decimal_type})
                 WHEN abs(double({text})) < 1e30 THEN try_cast({text} AS {decimal_type}) END"""
    )
