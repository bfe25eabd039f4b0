"""Approximate aggregates: heavy buyers, distinct customers and amount quantiles.

Each is a built-in mergeable sketch aggregate, so Spark builds a partial sketch per map task,
ships only the sketches through the shuffle, and merges them; memory per group is fixed by the
sketch's accuracy parameter, not by the number of rows or distinct values.

* ``approx_top_k`` keeps a frequent-items sketch; its estimate of an item's count is an upper
  bound, at most (3.5 / map size) * N above the true count.  The map size is a power of two
  within a factor of two of ``max_tracked``, so the error stays under 7 / max_tracked * N:
  0.0007 * N for 10,000 tracked items.
* ``approx_count_distinct`` is HyperLogLog++ with a relative standard deviation of ``rsd``.
* ``percentile_approx`` returns actual values whose rank error is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import day_text

# Tracked items of the frequent-items sketch; its error bound is under 7 / 10,000 of all rows.
HEAVY_TRACKED = 10_000
# Relative standard deviation of the distinct-count sketch (1%, so 5% is five deviations).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def heavy_hitters(fact: DataFrame, key: str, report_share: float, error_share: float,
                  count_name: str = "count_approx", max_tracked: int = HEAVY_TRACKED) -> DataFrame:
    """Keys holding at least ``report_share`` of all rows, found in one aggregation pass.

    A key with at least ``report_share * N`` rows is always reported, because its estimate is
    an upper bound of its count.  A key is reported only when its estimate reaches
    ``report_share * N``; as estimates exceed counts by at most ``error_share * N`` (checked
    below against the sketch's own bound), no key under ``(report_share - error_share) * N``
    appears.  At most ``1 / (report_share - error_share)`` keys can qualify, which sizes k.
    """
    if not 7.0 / max_tracked <= error_share < report_share:
        raise ValueError("the sketch's error bound must lie below error_share < report_share")
    k = int(1.0 / (report_share - error_share)) + 1
    top = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k({key}, {k}, {max_tracked})").alias("top"),
    )
    items = top.select("n", F.explode("top").alias("it"))
    return (items.filter(F.col("it.count") >= F.lit(report_share) * F.col("n"))
            .select(F.col("it.item").cast("bigint").alias(key),
                    F.col("it.count").cast("bigint").alias(count_name)))


def approx_customers_by_day(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("date_achat").agg(
        F.approx_count_distinct("id_client", DISTINCT_RSD).alias("customers_approx"))
    return per.select(day_text(F.col("date_achat")).alias("day"),
                      F.col("customers_approx").cast("bigint"))


def approx_customers_by_country(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pays").agg(
        F.approx_count_distinct("id_client", DISTINCT_RSD).cast("bigint").alias("customers_approx"))


def amount_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact n and approximate 50th, 90th and 99th percentile montant per product."""
    q = F.percentile_approx("montant", [0.5, 0.9, 0.99], accuracy)
    per = fact.groupBy("produit").agg(F.count("montant").alias("n"), q.alias("q"))
    return per.select("produit", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
