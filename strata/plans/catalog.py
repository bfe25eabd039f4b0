"""Runnable tables: each function takes a SparkSession and the folder holding the landed Parquet
tables (``bronze_clients``, ``bronze_achats``, ``bronze_promo``, ``source_listing``,
``run_pointers``) and returns a lazy DataFrame.

Every function rebuilds what it needs from the landed rows; nothing is cached between calls.
Within one function Spark reuses identical shuffles, so a table such as the clean customers is
computed once even when several branches of the plan need it.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.defects import inject_defects as _inject_defects
from strata.plans import analytics, audit, customers, gold, incremental, incremental_gold as kept_kpis, jobs, profile, quality_by_run, repair, runs, sketches
from strata.plans.silver import AS_OF, Silver, build_silver
from strata.sources import export, lake, listing
from strata.sources.bronze import landed_before, read_landed

GENERATED_AT = "2026-06-30T00:00:00"
SNAPSHOT_CUTOFF = "2026-05-15 00:00:00"
SNAPSHOT_AS_OF = date(2026, 5, 14)


def silver_of(spark: SparkSession, folder: str, as_of: date = AS_OF) -> Silver:
    return build_silver(read_landed(spark, folder), as_of)


def _enriched(s: Silver) -> DataFrame:
    """Clean purchases carrying their customer's country, sign-up date and landing time."""
    return s.achats.clean(carry=("pays", "date_inscription", "client_landed_at"))


def _fact_achats(s: Silver) -> DataFrame:
    achats = s.achats.clean(carry=("pays",))
    return gold.fact_achats(achats, gold.dim_produits(achats))


def _sales(s: Silver) -> DataFrame:
    """The purchase fact without its product key, for every report that does not use the key.

    Building the key needs the set of products bought, a second pass over the purchases; the
    reports below group by product name, country, customer or date instead.
    """
    return s.achats.clean(carry=("pays",)).select(*gold.SALES_COLUMNS)


def _fact_promos(s: Silver) -> DataFrame:
    return gold.fact_promos(s.promo.clean(carry=("pays",)))


# ---- silver ---------------------------------------------------------------------------------

def clients_clean(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).clients.clean()


def clients_rejected(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).clients.rejected()


def achats_clean(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).achats.clean()


def achats_rejected(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).achats.rejected()


def promo_clean(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).promo.clean()


def promo_rejected(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).promo.rejected()


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).quality_report()


def achats_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).achats.orphans().select("id_achat", "id_client", "src_file", "src_line")


def promo_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).promo.orphans().select("promo_id", "id_client", "src_file", "src_line")


def achats_rejected_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rejected_distinct(silver_of(spark, folder).achats)


def promo_rejected_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rejected_distinct(silver_of(spark, folder).promo)


def fk_sole_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.fk_sole_reason_counts(silver_of(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_keys(silver_of(spark, folder))


def reject_reason_mix(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reject_reason_mix(silver_of(spark, folder))


def reject_rate_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reject_rate_by_source_file(silver_of(spark, folder))


def late_parent_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_parent_purchases(_enriched(silver_of(spark, folder)))


def landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    return audit.landing_lag(read_landed(spark, folder)["achats"])


# ---- gold -----------------------------------------------------------------------------------

def dim_clients(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_clients(silver_of(spark, folder).clients.clean())


def dim_produits(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_produits(silver_of(spark, folder).achats.clean())


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_date(silver_of(spark, folder).achats.clean(), dense=True)


def dim_date_sparse(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_date(silver_of(spark, folder).achats.clean(), dense=False)


def dim_promos(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_promos(silver_of(spark, folder).promo.clean())


def fact_achats(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_achats(silver_of(spark, folder))


def fact_promos(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_promos(silver_of(spark, folder))


def purchase_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return gold.purchase_date_bounds(silver_of(spark, folder).achats.clean())


def kpi_global(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_global(_sales(silver_of(spark, folder)), GENERATED_AT)


def kpi_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_by_country(_sales(silver_of(spark, folder)))


def kpi_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_by_product_of_sales(_sales(silver_of(spark, folder)))


def kpi_preview(spark: SparkSession, folder: str) -> DataFrame:
    kpis = gold.kpi_by_country(_sales(silver_of(spark, folder)))
    return gold.head_rows(kpis, 5, [F.desc("revenue"), F.asc("pays")])


def promo_kpi_global(spark: SparkSession, folder: str) -> DataFrame:
    return gold.promo_kpi_global(_fact_promos(silver_of(spark, folder)), GENERATED_AT)


def promo_kpi_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return gold.promo_kpi_by_name(_fact_promos(silver_of(spark, folder)))


def promo_kpi_by_name_only(spark: SparkSession, folder: str) -> DataFrame:
    return gold.promo_kpi_by_name(_fact_promos(silver_of(spark, folder)), keys=("promo_name",))


def promo_kpi_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return gold.promo_kpi_by_country(_fact_promos(silver_of(spark, folder)))


def agg_day(spark: SparkSession, folder: str) -> DataFrame:
    return gold.agg_day(_sales(silver_of(spark, folder)))


def agg_week(spark: SparkSession, folder: str) -> DataFrame:
    return gold.agg_week(_sales(silver_of(spark, folder)))


def agg_month(spark: SparkSession, folder: str) -> DataFrame:
    return gold.agg_month(_sales(silver_of(spark, folder)))


def revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    return gold.revenue_series(gold.agg_day(_sales(silver_of(spark, folder))))


def run_stats(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_of(spark, folder)
    return gold.run_stats(gold.dim_clients(s.clients.clean()), _sales(s), _fact_promos(s))


def _snapshot(spark: SparkSession, folder: str) -> Silver:
    return build_silver(landed_before(read_landed(spark, folder), SNAPSHOT_CUTOFF), SNAPSHOT_AS_OF)


def kpi_global_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_global(_sales(_snapshot(spark, folder)), GENERATED_AT)


def product_revenue_drift(spark: SparkSession, folder: str) -> DataFrame:
    then = gold.kpi_by_product_of_sales(_sales(_snapshot(spark, folder)))
    now = gold.kpi_by_product_of_sales(_sales(silver_of(spark, folder)))
    return analytics.revenue_drift(then, now, "produit")


# ---- analytics over the star schema ---------------------------------------------------------

def country_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_month_revenue(_sales(silver_of(spark, folder)))


def product_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_country_revenue(_sales(silver_of(spark, folder)))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_of(spark, folder)
    return analytics.customer_summary(gold.dim_clients(s.clients.clean()), _sales(s), _fact_promos(s))


def promo_uptake_by_country(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_of(spark, folder)
    return analytics.promo_uptake_by_country(gold.dim_clients(s.clients.clean()), _fact_promos(s))


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.signup_cohorts(gold.dim_clients(silver_of(spark, folder).clients.clean()))


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_revenue(_enriched(silver_of(spark, folder)))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_of(spark, folder)
    return analytics.top_customers(_sales(s), gold.dim_clients(s.clients.clean()), 20)


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_by_country(_sales(silver_of(spark, folder)), 3)


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_running_total(_sales(silver_of(spark, folder)))


def country_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_month_growth(analytics.country_month_revenue(_sales(silver_of(spark, folder))))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_weekday(_sales(silver_of(spark, folder)))


def revenue_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_quarter(_sales(silver_of(spark, folder)))


def promo_without_purchase(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_of(spark, folder)
    return analytics.promo_without_purchase(_fact_promos(s), _sales(s))


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.purchase_gaps(_sales(silver_of(spark, folder)))


def clients_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.clients_history(silver_of(spark, folder).clients.valid())


def active_customers_30d(spark: SparkSession, folder: str) -> DataFrame:
    sales = _sales(silver_of(spark, folder))
    return customers.active_customers(sales, gold.dim_date(sales), 30)


def spend_by_promo_code(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_of(spark, folder)
    return customers.spend_by_promo_code(gold.dim_clients(s.clients.clean()), _sales(s), _fact_promos(s))


# ---- approximate aggregates -----------------------------------------------------------------

def heavy_buyers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(_sales(silver_of(spark, folder)), "id_client", 0.01, 0.005,
                                  count_name="orders_approx")


def approx_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_customers_by_day(_sales(silver_of(spark, folder)))


def approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_customers_by_country(_sales(silver_of(spark, folder)))


def montant_quantiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.amount_quantiles(_sales(silver_of(spark, folder)))


# ---- jobs: each call writes a new run under the lake root of the session --------------------

def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    run = jobs.new_run(spark, lake.lake_root(spark))
    jobs.land_bronze(spark, run, read_landed(spark, folder))
    return jobs.landed_counts(jobs.read_run_bronze(spark, run))


def silver_job(spark: SparkSession, folder: str) -> DataFrame:
    run = jobs.new_run(spark, lake.lake_root(spark))
    jobs.land_bronze(spark, run, read_landed(spark, folder))
    jobs.run_silver(spark, run)
    return run.read(spark, "silver", "quality_report")


def gold_job(spark: SparkSession, folder: str) -> DataFrame:
    run = jobs.new_run(spark, lake.lake_root(spark))
    jobs.land_bronze(spark, run, read_landed(spark, folder))
    jobs.run_silver(spark, run)
    jobs.run_gold(spark, run, GENERATED_AT)
    return jobs.table_counts(spark, run, ("gold",)).select("table_name", "rows")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    run = jobs.full_refresh(spark, lake.lake_root(spark), read_landed(spark, folder), AS_OF, GENERATED_AT)
    return jobs.table_counts(spark, run)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    path = lake.lake_root(spark) + "/exports/kpi_by_country"
    export.write_csv(kpi_by_country(spark, folder), path)
    return export.read_csv_text(spark, path)


# ---- runs and landing folders ---------------------------------------------------------------

def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.latest_run(spark.read.parquet(f"{folder}/run_pointers.parquet"))


def run_pointer_audit(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_pointer_audit(spark.read.parquet(f"{folder}/run_pointers.parquet"))


def expire_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.expire_runs(spark.read.parquet(f"{folder}/run_pointers.parquet"))


def source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return listing.source_inventory(spark.read.parquet(f"{folder}/source_listing.parquet"))


def changed_sources(spark: SparkSession, folder: str) -> DataFrame:
    return listing.changed_sources(spark.read.parquet(f"{folder}/source_listing.parquet"))


def inject_defects(spark: SparkSession, folder: str) -> DataFrame:
    return _inject_defects(silver_of(spark, folder).achats.clean())


def incremental_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean purchases after merging every landed file one at a time into a new silver state."""
    state_dir = f"{lake.lake_root(spark)}/incremental/{uuid.uuid4().hex}"
    state = incremental.merge_files(spark, state_dir, read_landed(spark, folder), AS_OF)
    return state.table("achats_clean")


def incremental_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Country and product KPIs kept current while every landed file is merged into a new silver state."""
    state_dir = f"{lake.lake_root(spark)}/incremental/{uuid.uuid4().hex}"
    bronze = {name: rows for name, rows in read_landed(spark, folder).items() if name != "promo"}
    return kept_kpis.kpi_rows(kept_kpis.merge_and_keep(spark, state_dir, bronze, AS_OF))


def quality_report_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return quality_by_run.quality_report_by_run(spark, read_landed(spark, folder), spark.read.parquet(f"{folder}/run_pointers.parquet"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how much they bought."""
    return customers.customer_segments(_sales(silver_of(spark, folder)), AS_OF)


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The shapes of the delivered values of every column."""
    return profile.profile_sources(read_landed(spark, folder))


def repair_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined purchases that return after repairing how they, or their customers, were written."""
    return repair.returned_purchases(read_landed(spark, folder), AS_OF)
