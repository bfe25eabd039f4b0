import pytest

from helpers import assert_same_rows, duck
from strata.plans import catalog, gold_sql

BRONZE = ["bronze_clients", "bronze_achats", "bronze_promo"]
CASES = {
    "dim_clients": gold_sql.DIM_CLIENTS_SQL,
    "dim_produits": gold_sql.DIM_PRODUITS_SQL,
    "dim_promos": gold_sql.DIM_PROMOS_SQL,
    "dim_date": gold_sql.DIM_DATE_SQL,
    "dim_date_sparse": gold_sql.DIM_DATE_SPARSE_SQL,
    "fact_achats": gold_sql.FACT_ACHATS_SQL,
    "fact_promos": gold_sql.FACT_PROMOS_SQL,
    "purchase_date_bounds": gold_sql.PURCHASE_DATE_BOUNDS_SQL,
    "run_stats": gold_sql.RUN_STATS_SQL,
    "kpi_global": gold_sql.KPI_GLOBAL_SQL,
    "kpi_by_country": gold_sql.KPI_BY_COUNTRY_SQL,
    "kpi_by_product": gold_sql.KPI_BY_PRODUCT_SQL,
    "country_month_revenue": gold_sql.COUNTRY_MONTH_REVENUE_SQL,
    "agg_day": gold_sql.AGG_DAY_SQL,
    "agg_week": gold_sql.AGG_WEEK_SQL,
    "agg_month": gold_sql.AGG_MONTH_SQL,
    "revenue_by_quarter": gold_sql.REVENUE_BY_QUARTER_SQL,
    "revenue_series": gold_sql.REVENUE_SERIES_SQL,
    "promo_kpi_global": gold_sql.PROMO_KPI_GLOBAL_SQL,
    "promo_kpi_by_name": gold_sql.PROMO_KPI_BY_NAME_SQL,
    "promo_kpi_by_name_only": gold_sql.PROMO_KPI_BY_NAME_ONLY_SQL,
    "promo_kpi_by_country": gold_sql.PROMO_KPI_BY_COUNTRY_SQL,
}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_gold_matches_sql(spark, data_dir, sf, name):
    folder = f"{data_dir}/{sf}"
    expected = duck(folder, BRONZE).execute(CASES[name]).df()
    assert_same_rows(getattr(catalog, name)(spark, folder), expected)
