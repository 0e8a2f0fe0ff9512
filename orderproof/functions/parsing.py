"""Tolerant parsing of delivered text into typed values.

Every feed arrives as text. A value that does not parse becomes NULL and its
row survives, so one bad field never loses a record. All functions here build
JVM-side Column expressions (regex match, then a guarded cast), so they stay
inside whole-stage code generation and behave the same with ANSI mode on or
off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with a four-digit year from 0001 and one- or two-digit month and day,
# optionally followed by a space or 'T' and a clock time (with optional
# fraction and zone offset). Group 1 is the year-month-day part.
DATE_TEXT = (
    r"^((?!0000)\d{4}-\d{1,2}-\d{1,2})"
    r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)

# A plain decimal number: optional sign, digits, optional point and fraction,
# optional exponent. Thousands separators, decimal commas, units and type
# suffixes are rejected.
NUMBER_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

# Doubles hold every cent up to 2**53 cents; this is a round amount below that.
LARGEST_EXACT = 9e13


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Parse date text; NULL unless it names a real calendar date.

    Surrounding spaces are ignored and '/' reads as '-'. One anchored regex
    extracts the year-month-day part (empty when the text does not match),
    and the guarded cast rejects impossible dates such as the 30th of
    February, with ANSI mode on or off. A cast reads this form several times
    as fast as a date pattern.
    """
    text = F.replace(F.trim(_col(c)), F.lit("/"), F.lit("-"))
    return F.regexp_extract(text, DATE_TEXT, 1).try_cast("date")


def parse_double(c: Column | str) -> Column:
    """Parse amount text as a double; NULL unless it is a plain number or NaN."""
    text = F.trim(_col(c))
    ok = text.rlike(NUMBER_TEXT) | (F.lower(text) == F.lit("nan"))
    return F.when(ok, text.try_cast("double"))


def round_whole(c: Column | str) -> Column:
    """Round a double to a whole number, half away from zero.

    ``round`` goes through a decimal object for every value. ``rint`` differs from it
    only for halves, which it takes to the even side. Adding the correction also
    turns -0.0 into 0.0.
    """
    value = _col(c)
    even = F.rint(value)
    off = value - even
    up = (off == F.lit(0.5)) & (value > F.lit(0.0))
    down = (off == F.lit(-0.5)) & (value < F.lit(0.0))
    return even + F.when(up, F.lit(1.0)).when(down, F.lit(-1.0)).otherwise(F.lit(0.0))


def parse_whole_number(c: Column | str) -> Column:
    """Parse a count: the number rounded half away from zero, as an integer.

    '2.5' gives 3 and '1e1' gives 10; values outside the integer range, NaN
    and anything :func:`parse_double` rejects give NULL.
    """
    return round_whole(parse_double(c)).try_cast("int")


def parse_flag(c: Column | str) -> Column:
    """Read 'true' or 'false' in any letter case; anything else is NULL."""
    lowered = F.lower(_col(c))
    return F.when(lowered == F.lit("true"), F.lit(True)).when(
        lowered == F.lit("false"), F.lit(False)
    )


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals by scaling to a whole number.

    The value is multiplied by 10**places, rounded half away from zero and
    divided back. Scaling first keeps binary-fraction artefacts such as
    1.005 (stored as 1.00499...) from rounding up, matching decimal intuition
    for cent amounts.
    """
    scale = float(10**places)
    return round_whole(_col(c) * F.lit(scale)) / F.lit(scale)


def cents(c: Column | str) -> Column:
    """Round an amount to two decimals (see :func:`round_half_away`)."""
    return round_half_away(c, 2)


def sum_cents(c: Column | str) -> Column:
    """Sum amounts of whole cents, with one result however rows are partitioned.

    Cents add up as decimals, so no order of addition changes the total. NaN,
    infinity and amounts too large to hold cents as a double are added as
    doubles. NULL amounts are left out; only NULLs give NULL.
    """
    amount = _col(c)
    exact = F.abs(amount) < F.lit(LARGEST_EXACT)
    whole = F.sum(F.when(exact, F.rint(amount * F.lit(100.0)).cast("decimal(18,0)")))
    rest = F.sum(F.when(~exact, amount))
    total = whole.cast("double") / F.lit(100.0)
    return F.when(rest.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + rest)


def not_true(predicate: Column) -> Column:
    """True when the predicate is false or NULL (three-valued NOT-TRUE)."""
    return ~F.coalesce(predicate, F.lit(False))
