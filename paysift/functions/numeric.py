"""Numeric expressions that safely handle nulls, NaNs, infinities and zero denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional decimal point, optional exponent; may be space-padded.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def all_finite(*columns: str) -> Column:
    """Check that all the columns hold finite numbers. Spark sorts NaN above infinity."""
    return F.expr(" AND ".join(f"abs({column}) < double('inf')" for column in columns))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double; other strings become NaN and nulls stay null.

    A cast alone would also accept Java-specific notation, such as ``1.5f`` and ``0x1p3``.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double")).when(
        text.isNotNull(), float("nan")
    )


def double_sql(value: float) -> str:
    """Return SQL for this exact double; a plain literal such as 0.1 would parse as a decimal."""
    return f"double('{float(value)!r}')"


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the denominator is 0."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0d)")


def round_half_even(value: Column | str, scale: int = 4) -> Column:
    """Round a value for reporting, using half-even (banker's) rounding."""
    return F.bround(value, scale)


def round_aggregate(value: Column | str, scale: int) -> Column:
    """Round a sum or mean, first removing floating-point error that would break an exact tie."""
    return F.bround(F.bround(value, scale + 8), scale)
