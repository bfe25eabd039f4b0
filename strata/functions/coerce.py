"""Typing of landed text into keys, dates and numbers.

Every function returns NULL for text it cannot read instead of raising, whatever the session's
ANSI setting is, because the ``try_`` forms are used throughout and each cast is guarded by a
pattern that states exactly which texts are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import trim_unicode

# An integer key, optionally written with a zero fraction such as "12.0"; group 1 is the integer.
INTEGER_KEY = r"^([+-]?[0-9]+)(\.0*)?$"
# A calendar date as year-month-day with a four-digit year and one- or two-digit month and day.
YMD_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A plain decimal number with a point, optionally in exponent form; no comma, no suffix letters.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_key(c: Column) -> Column:
    """Integer key within 64 bits; "12.0" reads as 12, "12.5", "N/A" and overflow as NULL."""
    # No match extracts the empty text, which casts to NULL: one regular expression per value.
    return F.regexp_extract(trim_unicode(c), INTEGER_KEY, 1).try_cast("bigint")


def to_date_ymd(c: Column) -> Column:
    """Real calendar date written year-month-day; anything else is NULL."""
    t = trim_unicode(c)
    # Within this shape a plain cast reads the same dates as a yyyy-M-d formatter (and gives NULL
    # for impossible ones such as 2026-02-30) at a fraction of the cost.
    return F.when(t.rlike(YMD_DATE), t.try_cast("date"))


def to_finite_number(c: Column) -> Column:
    """Finite double from decimal text with a point; "1,50", "NaN", "abc" and overflow are NULL."""
    t = trim_unicode(c)
    v = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    # The pattern admits no "NaN" or "Infinity" text; an overflow such as "1e999" reads as
    # infinity and fails the bound (as NaN would).
    return F.when(F.abs(v) < F.lit(float("inf")), v)
