"""Grouped measures behind every KPI and rollup table.

Sales measures: revenue = exact decimal sum of montant rounded half up to 2 places; orders =
distinct purchases; customers = distinct buyers; avg_order_value = unrounded sum / orders.
Promotion measures: promos_count = rows; clients = distinct customers; avg_value = exact mean.

All are partial aggregates: Spark pre-aggregates per map task before the shuffle, so a country
or product holding most rows sends one partial row per task.  When the caller knows purchase ids
are unique (a fact table keyed by id_achat), ``orders`` is a plain count, which avoids the
``Expand`` that two distinct counts in one aggregate would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, money_or_zero, ratio2, round2


def _orders(unique_orders: bool) -> Column:
    if unique_orders:
        return F.count("id_achat")
    return F.count_distinct("id_achat")


def sales_by(fact: DataFrame, keys: Sequence[Column | str], unique_orders: bool = True,
             with_avg: bool = True) -> DataFrame:
    """revenue, orders, customers (and avg_order_value) per group of ``keys``."""
    agg = fact.groupBy(*keys).agg(
        exact_sum(F.col("montant")).alias("_sum"),
        _orders(unique_orders).alias("orders"),
        F.count_distinct("id_client").alias("customers"),
    )
    key_cols = agg.columns[: len(keys)]
    out = [*key_cols, round2(F.col("_sum")).alias("revenue"), "orders", "customers"]
    if with_avg:
        out.append(ratio2(F.col("_sum"), F.col("orders")).alias("avg_order_value"))
    return agg.select(*out)


def sales_total(fact: DataFrame, unique_orders: bool = True) -> DataFrame:
    """One row over all purchases; 0.0, 0, 0, 0.0 when there are none."""
    agg = fact.agg(
        exact_sum(F.col("montant")).alias("_sum"),
        _orders(unique_orders).alias("orders"),
        F.count_distinct("id_client").alias("customers"),
    )
    return agg.select(
        money_or_zero(F.col("_sum")).alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        F.col("customers").alias("unique_customers"),
        ratio2(F.col("_sum"), F.col("orders")).alias("avg_order_value"),
    )


def promo_by(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """promos_count, clients and avg_value per group of ``keys``."""
    agg = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("promos_count"),
        F.count_distinct("id_client").alias("clients"),
        exact_sum(F.col("promo_value")).alias("_sum"),
    )
    return agg.select(*keys, "promos_count", "clients",
                      ratio2(F.col("_sum"), F.col("promos_count")).alias("avg_value"))


def promo_total(fact: DataFrame, unique_ids: bool = True) -> DataFrame:
    """One row over all promotions; avg_promo_value is 0.0 when there are none."""
    ids = F.count("promo_id") if unique_ids else F.count_distinct("promo_id")
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_promos"),
        F.count_distinct("id_client").alias("unique_clients_with_promo"),
        ids.alias("unique_promo_ids"),
        exact_sum(F.col("promo_value")).alias("_sum"),
    )
    return agg.select("total_promos", "unique_clients_with_promo", "unique_promo_ids",
                      ratio2(F.col("_sum"), F.col("total_promos")).alias("avg_promo_value"))
