"""Business reports over the star schema: cohorts, rankings, running totals, growth, gaps.

Every report starts from a partial aggregate (per customer, country, product or day), so the
data that reaches a window or a join is already reduced to one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import day_name, day_text, iso_weekday, month_text
from strata.functions.money import exact_sum, money_or_zero, round2
from strata.operators.measures import sales_by


def country_month_revenue(fact: DataFrame) -> DataFrame:
    return sales_by(fact, ["pays", month_text(F.col("date_achat")).alias("month")])


def product_country_revenue(fact: DataFrame) -> DataFrame:
    """Sales per (country, product) and the product's share of the country's revenue."""
    per = fact.groupBy("pays", "produit").agg(
        exact_sum(F.col("montant")).alias("_sum"), F.count("id_achat").alias("orders"),
        F.count_distinct("id_client").alias("customers"))
    country_total = F.sum("_sum").over(Window.partitionBy("pays"))
    return per.select("pays", "produit", round2(F.col("_sum")).alias("revenue"), "orders", "customers",
                      F.try_divide(F.col("_sum").cast("double"), country_total.cast("double")).alias("share"))


def customer_summary(dim_c: DataFrame, fact_a: DataFrame, fact_p: DataFrame) -> DataFrame:
    """One row per customer with purchase and promotion totals; customers without either keep
    zero counts and NULL dates."""
    buys = fact_a.groupBy("id_client").agg(
        F.count("id_achat").alias("orders"), exact_sum(F.col("montant")).alias("_rev"),
        F.min("date_achat").alias("first_purchase"), F.max("date_achat").alias("last_purchase"))
    promos = fact_p.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("promos"), exact_sum(F.col("promo_value")).alias("_pv"))
    j = dim_c.select("id_client", "pays").join(buys, "id_client", "left").join(promos, "id_client", "left")
    return j.select(
        "id_client", "pays", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        money_or_zero(F.col("_rev")).alias("revenue"), "first_purchase", "last_purchase",
        F.coalesce("promos", F.lit(0)).cast("bigint").alias("promos"),
        money_or_zero(F.col("_pv")).alias("promo_value_total"))


def promo_uptake_by_country(dim_c: DataFrame, fact_p: DataFrame) -> DataFrame:
    """Share of each country's customers holding at least one promotion.

    Both sides are reduced to one row per country before they meet, because a promotion's
    country is its customer's country.
    """
    customers = dim_c.groupBy("pays").agg(F.count(F.lit(1)).alias("customers"))
    reached = fact_p.groupBy("pays").agg(F.count_distinct("id_client").alias("customers_with_promo"))
    j = customers.join(reached, on=customers["pays"].eqNullSafe(reached["pays"]), how="left")
    with_promo = F.coalesce(reached["customers_with_promo"], F.lit(0))
    return j.select(customers["pays"], "customers", with_promo.alias("customers_with_promo"),
                    (with_promo / F.col("customers")).alias("uptake"))


def signup_cohorts(dim_c: DataFrame) -> DataFrame:
    return dim_c.groupBy(month_text(F.col("date_inscription")).alias("cohort"), "pays").agg(
        F.count(F.lit(1)).alias("customers"))


def cohort_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue by sign-up month of the buyer against purchase month."""
    keys = [month_text(F.col("date_inscription")).alias("cohort"), month_text(F.col("date_achat")).alias("month")]
    out = sales_by(enriched, keys, with_avg=False)
    return out.select("cohort", "month", "customers", "orders", "revenue")


def top_customers(fact: DataFrame, dim_c: DataFrame, n: int) -> DataFrame:
    """The ``n`` customers with the highest unrounded revenue, ties by id_client.

    The ranking is a top-k over one row per customer; only the ``n`` winners meet the customer
    dimension, as a broadcast of at most ``n`` rows.
    """
    per = fact.groupBy("id_client").agg(exact_sum(F.col("montant")).alias("_rev"), F.count("id_achat").alias("orders"))
    top = per.orderBy(F.desc("_rev"), F.asc("id_client")).limit(n)
    named = F.broadcast(top).join(dim_c.select("id_client", "nom", "pays"), "id_client")  # every buyer is a customer
    rank = F.row_number().over(Window.orderBy(F.desc("_rev"), F.asc("id_client"))).cast("int")
    return named.select(rank.alias("rank_no"), "id_client", "nom", "pays",
                        round2(F.col("_rev")).alias("revenue"), "orders")


def top_products_by_country(fact: DataFrame, n: int) -> DataFrame:
    per = fact.groupBy("pays", "produit").agg(exact_sum(F.col("montant")).alias("_rev"))
    rank = F.row_number().over(Window.partitionBy("pays").orderBy(F.desc("_rev"), F.asc("produit")))
    ranked = per.withColumn("rank_no", rank.cast("int")).filter(F.col("rank_no") <= n)
    return ranked.select("pays", "rank_no", "produit", round2(F.col("_rev")).alias("revenue"))


def revenue_running_total(fact: DataFrame) -> DataFrame:
    """Daily revenue and the exact cumulative revenue up to each day.

    The running sum is a window over one row per sales day, so its single ordered partition
    holds at most the number of days in the data's span.
    """
    daily = fact.groupBy("date_achat").agg(exact_sum(F.col("montant")).alias("_rev"))
    running = F.sum("_rev").over(Window.orderBy("date_achat").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select(day_text(F.col("date_achat")).alias("day"), round2(F.col("_rev")).alias("revenue"),
                        round2(running).alias("running_revenue"))


def country_month_growth(cmr: DataFrame) -> DataFrame:
    """Revenue against the same country's revenue in the immediately preceding month."""
    w = Window.partitionBy("pays").orderBy("month")
    m = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    prev_m = F.lag(m).over(w)
    prev_rev = F.when(F.add_months(prev_m, 1) == m, F.lag("revenue").over(w))
    out = cmr.select("pays", "month", "revenue", prev_rev.alias("prev_revenue"))
    growth = (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")
    return out.withColumn("growth", F.when(F.col("prev_revenue") != 0, growth))


def revenue_by_weekday(fact: DataFrame) -> DataFrame:
    d = F.col("date_achat")
    per = fact.groupBy(iso_weekday(d).alias("weekday"), day_name(d).alias("day_name")).agg(
        exact_sum(F.col("montant")).alias("_rev"), F.count("id_achat").alias("orders"),
        F.count_distinct("date_achat").alias("sale_days"))
    return per.select("weekday", "day_name", round2(F.col("_rev")).alias("revenue"), "orders", "sale_days")


def revenue_by_quarter(fact: DataFrame) -> DataFrame:
    d = F.col("date_achat")
    return sales_by(fact, [F.year(d).alias("year"), F.quarter(d).alias("quarter")], with_avg=False)


def promo_without_purchase(fact_p: DataFrame, fact_a: DataFrame) -> DataFrame:
    """Customers with promotions and no purchase; an anti join of two one-row-per-customer sets."""
    held = fact_p.groupBy("id_client").agg(
        F.first("pays").alias("pays"), F.count(F.lit(1)).alias("promos"),
        exact_sum(F.col("promo_value")).alias("_pv"))
    buyers = fact_a.select("id_client").distinct()
    idle = held.join(buyers, "id_client", "left_anti")
    return idle.select("id_client", "pays", "promos", round2(F.col("_pv")).alias("promo_value_total"))


def purchase_gaps(fact: DataFrame) -> DataFrame:
    """Smallest, largest and mean spacing between a repeat customer's distinct purchase days.

    Days are made distinct first, so a customer's window holds at most one row per calendar day
    in the data's span, however many purchases they make.
    """
    days = fact.select("id_client", "date_achat").distinct()
    gap = F.datediff(F.col("date_achat"), F.lag("date_achat").over(Window.partitionBy("id_client").orderBy("date_achat")))
    gaps = days.withColumn("gap", gap)
    per = gaps.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.min("gap").alias("min_gap_days"),
        F.max("gap").alias("max_gap_days"), F.min("date_achat").alias("_first"), F.max("date_achat").alias("_last"))
    span = F.datediff(F.col("_last"), F.col("_first")).cast("decimal(20,0)")
    avg = F.round(F.try_divide(span, (F.col("purchase_days") - 1).cast("decimal(20,0)")), 2).cast("double")
    return per.filter(F.col("purchase_days") >= 2).select(
        "id_client", "purchase_days", F.col("min_gap_days").cast("int"), F.col("max_gap_days").cast("int"),
        avg.alias("avg_gap_days"))


def revenue_drift(then: DataFrame, now: DataFrame, key: str) -> DataFrame:
    """Revenue of two snapshots side by side, matched on ``key``; delta takes NULL as 0.

    Both inputs hold one row per product, bounded by the product allow-list.
    """
    a = then.select(key, F.col("revenue").alias("revenue_then"))
    b = now.select(key, F.col("revenue").alias("revenue_now"))
    j = a.join(b, key, "full")
    dec = "decimal(20,2)"
    delta = F.coalesce(F.col("revenue_now").cast(dec), F.lit(0).cast(dec)) - \
        F.coalesce(F.col("revenue_then").cast(dec), F.lit(0).cast(dec))
    return j.select(key, "revenue_then", "revenue_now", round2(delta).alias("delta"))

