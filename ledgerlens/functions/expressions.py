"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money arithmetic: amounts are summed as whole numbers of 1/10000 of
# a currency unit (a 64-bit sum), so totals do not depend on partition order
# as float sums do; ranks, ties and zero-variance tests stay reproducible,
# and the sum runs as fast as a float sum inside generated code. Decimals past
# the fourth, and values from WHOLE_UNITS_BELOW on, are summed as floats beside
# it; for other values that part is exactly 0.
UNITS_PER_MONEY = 10000.0
WHOLE_UNITS_BELOW = 1e8
LOW_BITS = 20

# Texts that the loaders read as a missing value.
NULL_TOKENS = ["N/A", "NA", "NaN", "nan", "null", "NULL", "None", "n/a"]

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"

UP = "↑"
DOWN = "↓"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_units(c: str | Column) -> Column:
    """A sum of units back as a value."""
    return col(c) / F.lit(UNITS_PER_MONEY)


def usum(c: str | Column, times: str | None = None) -> Column:
    """Sum in units of 1/10000, each value so many ``times``; null when there are no values."""
    value = col(c)
    whole = F.when(F.abs(value) < WHOLE_UNITS_BELOW,
                   F.rint(value * F.lit(UNITS_PER_MONEY)).cast("bigint"))
    rest = value - F.coalesce(from_units(whole), F.lit(0.0))
    # High and low bits are summed apart: neither sum overflows below 10**12 rows.
    high, low = F.shiftright(whole, LOW_BITS), whole.bitwiseAND(F.lit((1 << LOW_BITS) - 1))
    if times is not None:
        high, low, rest = (part * F.col(times) for part in (high, low, rest))
    units = F.sum(high).cast("double") * F.lit(float(1 << LOW_BITS)) + F.sum(low)
    return F.coalesce(units, F.lit(0.0)) + F.sum(rest) * F.lit(UNITS_PER_MONEY)


def dsum(c: str | Column) -> Column:
    """Exact sum as a value; null when there are no values."""
    return from_units(usum(c))


def xsum(c: str | Column) -> Column:
    """Exact sum of the non-null values, 0 when there are none."""
    return F.coalesce(dsum(c), F.lit(0.0))


def xmean(c: str | Column) -> Column:
    """Mean of the non-null values derived from the exact sum; null when none."""
    return F.try_divide(usum(c), F.count(col(c))) / F.lit(UNITS_PER_MONEY)


def rnd(c: str | Column, places: int) -> Column:
    """Round half to even at ``places`` decimals, on the binary value."""
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def pct_change(new: str | Column, old: str | Column, strict: bool = True) -> Column:
    """100 * (new - old) / old, or 0 when the baseline fails its guard.

    The guard is ``old > 0`` when ``strict`` is true and ``old != 0`` otherwise.
    Null inputs give null.
    """
    new, old = col(new), col(old)
    guard = old > 0 if strict else old != 0
    change = F.try_divide(new - old, old) * F.lit(100.0)
    return (F.when(new.isNull() | old.isNull(), F.lit(None).cast("double"))
            .when(guard, change).otherwise(F.lit(0.0)))


def direction(change: str | Column) -> Column:
    """Up arrow for a positive change, down arrow otherwise (no change is down)."""
    change = col(change)
    return F.when(change.isNull(), F.lit(None).cast("string")).when(change > 0, F.lit(UP)).otherwise(F.lit(DOWN))


def strip_cr(c: str | Column) -> Column:
    """Drop one trailing carriage return."""
    c = col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def trim_space(c: str | Column) -> Column:
    """The text without surrounding spaces."""
    return F.trim(col(c))


def numeric_text(c: str | Column) -> Column:
    """Parse a plain decimal number from text; anything else is null.

    ``'1,5'``, ``'5.00-'``, ``'3$'``, ``'-'``, ``'N/A'``, ``'NaN'`` and the empty text
    all become null.
    """
    t = trim_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_number_text(c: str | Column) -> Column:
    """Parse a whole number from text; anything else (or an overflow) is null."""
    t = trim_space(c)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def null_token(c: str | Column) -> Column:
    """Null for an empty field or one of the missing-value tokens, else the text."""
    c = col(c)
    return F.when((c == "") | c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def invoice_period(invoice_id: str | Column) -> Column:
    """The billing-period segment of an invoice number: text after the first '-'
    up to the next '-' or the end; null when there is no '-'."""
    c = col(invoice_id)
    return F.when(c.contains("-"), F.regexp_extract(c, r"^[^-]*-([^-]*)", 1))


def file_period_token(file_name: str | Column) -> Column:
    """Second whitespace-separated piece of a file name without its final '.txt'."""
    stem = F.regexp_replace(col(file_name), r"\.txt$", "")
    token = F.regexp_extract(stem, r"^\s*\S+\s+(\S+)", 1)
    return F.when(token != "", token)


def file_period(file_name: str | Column) -> tuple[Column, Column]:
    """(year, month) encoded in an extract file name as ``MMYY``; nulls otherwise.

    The month is not range-checked here.
    """
    token = file_period_token(file_name)
    ok = token.rlike(r"^[0-9]{4}")
    month = F.when(ok, F.substring(token, 1, 2).cast("int"))
    year = F.when(ok, F.lit(2000) + F.substring(token, 3, 2).cast("int"))
    return year, month


def earliest_by(target: str, value: str | Column, largest: bool) -> Column:
    """``target`` of the row with the largest (or smallest) ``value``, ties to the
    smallest ``target``."""
    v = col(value)
    order = F.struct((-v if largest else v).alias("v"), F.col(target).alias("t"))
    return F.min_by(F.col(target), order)
