"""Key lookups against a dimension or parent table.

Parents here are keyed uniquely (silver guarantees it), so each lookup is a many-to-one left
join.  Customers grow with the data, so they are not broadcast: each task holds the customers of its
partition in a hash table, and purchases pass by unsorted.  Sorting them would hold all purchases of a
wholesale customer in one task's memory.

One wholesale customer may hold a large share of all purchases, and rows without a customer share the
NULL key.  Adaptive execution can deal such a partition to several tasks, but only where both sides of
the join are shuffled for it.  Parents come out of an aggregate on their key, already in place, so the
join also asks for equal ``_remainder`` of the key: Spark then shuffles the parents for the join too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED = "_has_parent"
_PARENT_KEY = "_parent_key"


def attach_parent(child: DataFrame, parent: DataFrame, key: str, carry: Sequence[str] = (), prefix: str = "",
                  few: bool = False) -> DataFrame:
    """Left-join the parent's ``carry`` columns, named after ``prefix``, and a match flag (true, or NULL when missing).

    With ``few`` child rows, such as those of one file, Spark chooses the join by the sizes of both sides.

    A NULL child key never matches.  The child's column order is kept, with the new columns last.
    """
    right = parent.select(F.col(key).alias(_PARENT_KEY), *[F.col(c).alias(f"_parent_{c}") for c in carry], F.lit(True).alias(MATCHED))
    right = right if few else right.hint("shuffle_hash")
    same = (child[key] == right[_PARENT_KEY]) & (_remainder(child[key]) == _remainder(right[_PARENT_KEY]))
    joined = child.join(right, same, "left")
    return joined.select(*[child[c] for c in child.columns], *[F.col(f"_parent_{c}").alias(prefix + c) for c in carry], MATCHED)


def _remainder(key: Column) -> Column:
    """A second join key that follows from the first."""
    return F.pmod(key, F.lit(2))


def lookup_small(fact: DataFrame, dim: DataFrame, key: str, carry: Sequence[str]) -> DataFrame:
    """Left-join a dimension whose size is bounded by an allow-list, as a broadcast."""
    right = F.broadcast(dim.select(key, *carry))
    joined = fact.join(right, on=key, how="left")
    return joined.select(*fact.columns, *carry)
