"""Quarantine and deduplication.

``judge`` evaluates every rule on every row and records the names of the failed ones in
``reject_reasons``; a row is valid when that list is empty.  Deduplication then works on the
valid rows only, so an invalid first copy never hides a later valid row with the same key.

Deduplication is an aggregation, not a window: the surviving row of a key is the minimum of a
struct that starts with the source-order columns.  Spark sorts rows for such a minimum, and sorting
them before the shuffle would hold every row of a scan or of a large customer in one task's memory,
though most keys occur once and nothing is combined.  Rows are therefore dealt out by key first, and
sorted only where they arrive, in partitions that Spark sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.rules import Rule

REASONS = "reject_reasons"


def judge(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reject_reasons``: the names of the failed rules, in rule order."""
    failed = [F.when(r.fails(), F.lit(r.name)) for r in rules]
    return df.withColumn(REASONS, F.array_compact(F.array(*failed)))


def is_valid() -> Column:
    return F.size(F.col(REASONS)) == 0


def valid_rows(judged: DataFrame) -> DataFrame:
    return judged.filter(is_valid()).drop(REASONS)


def rejected_rows(judged: DataFrame) -> DataFrame:
    return judged.filter(~is_valid())


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first in ``order``.  Column order is kept.

    Ties in ``order`` are broken by the remaining columns, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)]).alias("_row")
    picked = df.select(*keys, packed).repartition(*keys).groupBy(*keys).agg(F.min("_row").alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col("_first." + c).alias(c) for c in df.columns])


def first_valid_per_key(judged: DataFrame, keys: Sequence[str], order: Sequence[str],
                        columns: Sequence[str]) -> DataFrame:
    """``first_per_key`` of the valid rows of ``judged``, restricted to ``columns``.

    Invalid rows are left out before rows are dealt out by key: those without a key would all meet in one task.
    """
    return first_per_key(valid_rows(judged).select(*columns), keys, order)


def versions(df: DataFrame, data_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Distinct rows over ``data_cols`` (NULL equals NULL), each with its first position."""
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    picked = df.groupBy(*data_cols).agg(first, F.count(F.lit(1)).alias("copies"))
    return picked.select(*data_cols, *[F.col("_first." + c).alias(c) for c in order], "copies")


def rule_counts(judged: DataFrame, rules: Sequence[Rule], prefix: str) -> list[Column]:
    """Aggregate columns: rows failing each rule, named ``<prefix>_rejected_<rule>``."""
    return [
        F.count_if(F.array_contains(F.col(REASONS), r.name)).alias(f"{prefix}_rejected_{r.name}")
        for r in rules
    ]
