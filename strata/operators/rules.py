"""Validation rules.

A rule is a name and a boolean Column that is true when a row passes.  SQL's three-valued logic
would let a NULL comparison drop a row from both the clean and the rejected side, so every rule is
read through ``coalesce(rule, false)``: a NULL verdict is a failure.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import matches


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column

    def fails(self) -> Column:
        return ~F.coalesce(self.passes, F.lit(False))


def required(name: str, c: Column) -> Rule:
    """The value is present."""
    return Rule(name, c.isNotNull())


def non_empty(name: str, c: Column) -> Rule:
    """Text is present and not empty."""
    return Rule(name, c.isNotNull() & (F.length(c) > 0))


def pattern(name: str, c: Column, regex: str) -> Rule:
    """Text matches a regular expression (Unicode character classes)."""
    return Rule(name, matches(c, regex))


def not_after(name: str, c: Column, as_of: date) -> Rule:
    """A date is present and no later than ``as_of``, fixed once per run."""
    return Rule(name, c.isNotNull() & (c <= F.lit(as_of)))


def in_range(name: str, c: Column, low: float, high: float) -> Rule:
    """low < value <= high.  The upper bound also rejects NaN, which compares above any number."""
    return Rule(name, (c > F.lit(low)) & (c <= F.lit(high)))


def allowed(name: str, c: Column, values: Iterable[str]) -> Rule:
    """The value is one of an allow-list; case matters."""
    return Rule(name, c.isin(list(values)))


def has_parent(name: str, flag: Column) -> Rule:
    """The row found its parent in a lookup; ``flag`` is true on a match and NULL otherwise."""
    return Rule(name, flag)
