"""Defect injection: dirty stand-in purchase rows made from clean ones, to exercise validation.

Rows are numbered i = 1..N by purchase id.  Every row is written back as text (the form raw files
have); some rows gain an exact copy or a conflicting copy, and rows whose number is divisible by
one of the schedule's moduli receive that modulus' defect.  The schedule is fixed, so the same
clean input always gives the same dirty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import global_row_number

# Every EXACT_EVERY-th row gains an exact copy, every CONFLICT_EVERY-th a copy with amount 1.00.
EXACT_EVERY = 101
CONFLICT_EVERY = 103
CONFLICT_MONTANT = "1.00"

# Defect schedule, applied in this order; a row takes the first modulus dividing its number.
# Each entry: modulus and the column values it sets (None makes the value missing).
DEFECTS = (
    (37, {"id_achat": None}),
    (41, {"id_client": "-1"}),
    (43, {"date_achat": "2099-01-01"}),
    (47, {"montant": "-1.00"}),
    (53, {"montant": None}),
    (59, {"produit": "DragonEgg"}),
    (20, {"id_achat": None, "id_client": None, "produit": None, "date_achat": "2099-01-01",
          "montant": "10000.00"}),
)

TEXT_COLUMNS = ("id_achat", "id_client", "date_achat", "montant", "produit")


def _defect_of(i: Column) -> Column:
    """The modulus of the first schedule entry dividing ``i``, NULL when none does."""
    expr = None
    for m, _ in DEFECTS:
        expr = (F.when(i % m == 0, F.lit(m)) if expr is None else expr.when(i % m == 0, F.lit(m)))
    return expr


def inject_defects(achats_clean: DataFrame) -> DataFrame:
    """Columns i, copy ('base', 'exact' or 'conflict') and the five purchase columns as text."""
    numbered = global_row_number(achats_clean, "id_achat", "i")
    i = F.col("i")
    copies = F.array_compact(F.array(
        F.lit("base"),
        F.when(i % EXACT_EVERY == 0, F.lit("exact")),
        F.when(i % CONFLICT_EVERY == 0, F.lit("conflict")),
    ))
    text = numbered.select(
        i, F.explode(copies).alias("copy"),
        F.col("id_achat").cast("string").alias("id_achat"),
        F.col("id_client").cast("string").alias("id_client"),
        F.date_format("date_achat", "yyyy-MM-dd").alias("date_achat"),
        F.col("montant").cast("decimal(20,2)").cast("string").alias("montant"),
        F.col("produit"),
    ).withColumn("montant", F.when(F.col("copy") == "conflict", F.lit(CONFLICT_MONTANT))
                 .otherwise(F.col("montant")))
    defect = _defect_of(i)
    out = []
    for c in TEXT_COLUMNS:
        value = F.col(c)
        for m, changes in DEFECTS:
            if c in changes:
                value = F.when(defect == m, F.lit(changes[c]).cast("string")).otherwise(value)
        out.append(value.alias(c))
    return text.select("i", "copy", *out)
