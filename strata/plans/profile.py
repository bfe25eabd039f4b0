"""How the columns of delivered files are really written: the shapes of their values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.retail import DATASETS, POSITION

SHAPE = ("dataset", "column_name", "shape")


def shape_of(text: Column) -> Column:
    """Each run of letters as 'a' and each run of digits 0-9 as '9'; all else, white space too, stays."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), "[0-9]+", "9")


def profile_sources(bronze: Mapping[str, DataFrame], top: int = 20) -> DataFrame:
    """One row per dataset, column and shape: rows, distinct values, and the most frequent of these.

    Values are taken as delivered; NULL has the shape NULL and no values.  Equal values are counted before
    anything else, so a frequent value is one row per task, and only the ``top`` of a shape are ranked together.
    """
    def cells(dataset: str, name: str) -> DataFrame:
        rows = bronze[name]
        columns = [c for c in rows.columns if c not in POSITION]
        return rows.select([F.col(c).cast("string").alias(c) for c in columns]).unpivot([], columns, "column_name", "value").select(
            F.lit(dataset).alias("dataset"), "column_name", "value")

    values = reduce(DataFrame.unionByName, [cells(d.counter_prefix, d.name) for d in DATASETS])
    values = values.groupBy("dataset", "column_name", "value").agg(F.count("*").alias("n")).withColumn("shape", shape_of(F.col("value")))
    sizes = values.groupBy(*SHAPE).agg(F.sum("n").alias("rows"), F.count("value").alias("distinct_values"))
    rank = F.row_number().over(Window.partitionBy(*SHAPE).orderBy(F.desc("n"), "value"))
    most = values.where("value is not null").withColumn("rank", rank).where(F.col("rank") <= top)
    lists = most.groupBy(*[F.col(c).alias(f"_{c}") for c in SHAPE]).agg(F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("_top"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SHAPE])
    return sizes.join(lists, same, "left").select(*SHAPE, "rows", "distinct_values", F.coalesce(F.col("_top.value"), F.array().cast("array<string>")).alias("top_values"))


PROFILE_SOURCES_SQL = r"""
WITH cells AS (
  SELECT 'clients' AS dataset, c.column_name, c.value FROM (
    SELECT unnest([{'column_name': 'id_client', 'value': id_client}, {'column_name': 'nom', 'value': nom}, {'column_name': 'email', 'value': email},
                   {'column_name': 'date_inscription', 'value': date_inscription}, {'column_name': 'pays', 'value': pays}]) AS c FROM bronze_clients)
  UNION ALL SELECT 'achats', c.column_name, c.value FROM (
    SELECT unnest([{'column_name': 'id_achat', 'value': id_achat}, {'column_name': 'id_client', 'value': id_client}, {'column_name': 'date_achat', 'value': date_achat},
                   {'column_name': 'montant', 'value': montant}, {'column_name': 'produit', 'value': produit}]) AS c FROM bronze_achats)
  UNION ALL SELECT 'promos', c.column_name, c.value FROM (
    SELECT unnest([{'column_name': 'id_client', 'value': id_client}, {'column_name': 'promo_id', 'value': promo_id},
                   {'column_name': 'promo_name', 'value': promo_name}, {'column_name': 'promo_value', 'value': promo_value}]) AS c FROM bronze_promo)),
counted AS (
  SELECT dataset, column_name, value, regexp_replace(regexp_replace(value, '\p{L}+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape, count(*) AS n
  FROM cells GROUP BY ALL)
SELECT dataset, column_name, shape, sum(n)::BIGINT AS "rows", count(value) AS distinct_values,
       coalesce(list(value ORDER BY n DESC, value) FILTER (value IS NOT NULL), [])[1:20] AS top_values
FROM counted GROUP BY dataset, column_name, shape
"""
