"""What differs between two runs, so that a copy kept elsewhere can follow without a reload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.jobs import Run

#: Tables that can be followed: their key, and the columns that are compared.  Product keys are left
#: out, since each run numbers products anew.
FOLLOWED = {
    "dim_clients": ("id_client", ("nom", "email", "date_inscription", "pays")),
    "fact_achats": ("id_achat", ("id_client", "date_achat", "montant", "produit", "pays")),
    "fact_promos": ("promo_id", ("id_client", "promo_name", "promo_value", "pays")),
}


def table_changes(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key that was added, removed or changed, with the values to keep from now on.

    Each table holds a key once.  ``changed_columns`` names the differing columns of a changed row and is
    NULL otherwise; a removed row shows its old values.  NULL equals NULL.
    """
    old = before.select(F.col(key).alias("_old_key"), F.struct(*columns).alias("_old"))
    new = after.select(F.col(key).alias("_new_key"), F.struct(*columns).alias("_new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]))
    change = (F.when(F.col("_old_key").isNull(), "added").when(F.col("_new_key").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    both = old.join(new, F.col("_old_key") == F.col("_new_key"), "full").withColumn("change", change).where("change is not null")
    now = F.when(F.col("change") == "removed", F.col("_old")).otherwise(F.col("_new"))
    rows = both.select(F.coalesce("_new_key", "_old_key").alias(key), "change", F.when(F.col("change") == "changed", differing).alias("changed_columns"),
                       now.alias("_now"))
    return rows.select(key, "change", "changed_columns", *[F.col(f"_now.{c}").alias(c) for c in columns])


def apply_changes(copy: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The copy of a table after taking over its changes."""
    columns = [c for c in changes.columns if c not in ("change", "changed_columns")]
    return copy.select(*columns).join(changes.select(key), key, "left_anti").select(*columns).unionByName(
        changes.where("change != 'removed'").select(*columns))


def changes_between(spark: SparkSession, before: Run, after: Run) -> dict[str, DataFrame]:
    """The changes of customers, purchases and promotions from one stored run to another."""
    return {table: table_changes(before.read(spark, "gold", table), after.read(spark, "gold", table), key, columns)
            for table, (key, columns) in FOLLOWED.items()}
