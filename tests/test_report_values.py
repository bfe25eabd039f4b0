"""Every report over one small made-up delivery, with rows worked out by hand."""

import datetime
import os

import pytest

from strata.plans import catalog
from strata.sources import listing

D, AT = datetime.date, datetime.datetime
APRIL, JUNE = AT(2026, 4, 2), AT(2026, 6, 2)
CLIENTS = [("1", "Ana", "a@example.com", "2024-01-10", "France", "c1", 1, AT(2026, 4, 1)), ("2", "Bo", "b@example.com", "2024-01-20", "France", "c1", 2, AT(2026, 4, 1)),
           ("4", "Di", "no address", "2024-02-05", "Italy", "c1", 3, AT(2026, 4, 1)), ("5", "Ed", "e@example.com", "2024-02-06", "Spain", "c1", 4, AT(2026, 4, 1)),
           ("3", "Cy", "c@example.com", "2024-02-05", "Spain", "c2", 1, AT(2026, 6, 1))]               # lands after its purchase
ACHATS = [("10", "1", "2026-01-05", "100", "Laptop", "a1", 1, APRIL), ("11", "1", "2026-01-15", "50.5", "Tablet", "a1", 2, APRIL),
          ("12", "2", "2026-02-02", "30", "Laptop", "a1", 3, APRIL), ("13", "3", "2026-02-02", "200", "Camera", "a1", 4, APRIL),
          ("13", "3", "2026-02-03", "1", "Camera", "a1", 5, APRIL), ("14", "4", "2026-02-04", "10", "Laptop", "a1", 6, APRIL),
          ("14", "4", "2026-02-04", "10", "Laptop", "a1", 7, APRIL), ("15", "9", "2026-02-04", "-5", "Laptop", "a1", 8, APRIL),
          ("16", "1", "2026-03-05", "9.5", "Laptop", "a2", 1, JUNE), ("17", "2", "2026-05-20", "20", "Monitor", "a2", 2, JUNE)]
PROMO = [("1", "1", "VIP25", "5", "p1", 1, APRIL), ("5", "2", "VIP25", "2.5", "p1", 2, APRIL), ("5", "3", "FLASH5", "1", "p1", 3, APRIL),
         ("4", "4", "VIP25", "5", "p1", 4, APRIL), ("4", "4", "VIP25", "5", "p1", 5, APRIL)]
SOURCE = "src_file string, src_line long, landed_at timestamp_ntz"

EXPECTED = {
    "kpi_preview": ("pays revenue orders customers avg_order_value", [("France", 210.0, 5, 2, 42.0), ("Spain", 200.0, 1, 1, 200.0)]),
    "kpi_global_as_of": ("total_revenue total_orders unique_customers avg_order_value", [(180.5, 3, 2, 60.17)]),
    "product_revenue_drift": ("produit revenue_then revenue_now delta", [
        ("Laptop", 130.0, 139.5, 9.5), ("Tablet", 50.5, 50.5, 0.0), ("Camera", None, 200.0, 200.0), ("Monitor", None, 20.0, 20.0)]),
    "customer_summary": ("id_client pays orders revenue first_purchase last_purchase promos promo_value_total", [
        (1, "France", 3, 160.0, D(2026, 1, 5), D(2026, 3, 5), 1, 5.0), (2, "France", 2, 50.0, D(2026, 2, 2), D(2026, 5, 20), 0, 0.0),
        (3, "Spain", 1, 200.0, D(2026, 2, 2), D(2026, 2, 2), 0, 0.0), (5, "Spain", 0, 0.0, None, None, 2, 3.5)]),
    "promo_uptake_by_country": ("pays customers customers_with_promo uptake", [("France", 2, 1, 0.5), ("Spain", 2, 1, 0.5)]),
    "signup_cohorts": ("cohort pays customers", [("2024-01", "France", 2), ("2024-02", "Spain", 2)]),
    "cohort_revenue": ("cohort month customers orders revenue", [
        ("2024-01", "2026-01", 1, 2, 150.5), ("2024-01", "2026-02", 1, 1, 30.0), ("2024-01", "2026-03", 1, 1, 9.5),
        ("2024-01", "2026-05", 1, 1, 20.0), ("2024-02", "2026-02", 1, 1, 200.0)]),
    "top_customers": ("rank_no id_client nom pays revenue orders", [(1, 3, "Cy", "Spain", 200.0, 1), (2, 1, "Ana", "France", 160.0, 3), (3, 2, "Bo", "France", 50.0, 2)]),
    "top_products_by_country": ("pays rank_no produit revenue", [
        ("France", 1, "Laptop", 139.5), ("France", 2, "Tablet", 50.5), ("France", 3, "Monitor", 20.0), ("Spain", 1, "Camera", 200.0)]),
    "revenue_running_total": ("day revenue running_revenue", [
        ("2026-01-05", 100.0, 100.0), ("2026-01-15", 50.5, 150.5), ("2026-02-02", 230.0, 380.5), ("2026-03-05", 9.5, 390.0), ("2026-05-20", 20.0, 410.0)]),
    "country_month_growth": ("pays month revenue prev_revenue growth", [
        ("France", "2026-01", 150.5, None, None), ("France", "2026-02", 30.0, 150.5, -120.5 / 150.5), ("France", "2026-03", 9.5, 30.0, -20.5 / 30),
        ("France", "2026-05", 20.0, None, None), ("Spain", "2026-02", 200.0, None, None)]),
    "revenue_by_weekday": ("weekday day_name revenue orders sale_days", [(1, "Monday", 330.0, 3, 2), (3, "Wednesday", 20.0, 1, 1), (4, "Thursday", 60.0, 2, 2)]),
    "promo_without_purchase": ("id_client pays promos promo_value_total", [(5, "Spain", 2, 3.5)]),
    "purchase_gaps": ("id_client purchase_days min_gap_days max_gap_days avg_gap_days", [(1, 3, 10, 49, 29.5), (2, 2, 107, 107, 107.0)]),
    "achats_rejected_distinct": ("id_achat src_line reject_reasons", [(14, 6, ["fk"]), (15, 8, ["bad_montant", "fk"])]),
    "promo_rejected_distinct": ("promo_id src_line reject_reasons", [(4, 4, ["fk"])]),
    "fk_sole_reason_counts": ("table_name rows", [("achats", 2), ("promos", 2)]),
    "duplicate_keys": ("key_value valid_rows versions kept_src_file kept_src_line", [(13, 2, 2, "a1", 4)]),
    "reject_reason_mix": ("reject_reasons rows", [(["bad_email"], 1), (["fk"], 2), (["bad_montant", "fk"], 1), (["fk"], 2)]),
    "reject_rate_by_source_file": ("src_file rows clean_rows rejected_rows dropped_rows reject_share", [
        ("a1", 8, 4, 3, 1, 0.375), ("a2", 2, 2, 0, 0, 0.0), ("c1", 4, 3, 1, 0, 0.25), ("c2", 1, 1, 0, 0, 0.0), ("p1", 5, 3, 2, 0, 0.4)]),
    "late_parent_purchases": ("id_achat id_client wait_hours", [(13, 3, 1440.0)]),
    "landing_lag": ("src_file dated_rows late_rows max_lag_days", [("a1", 8, 8, 87), ("a2", 2, 1, 89)]),
    "heavy_buyers_approx": ("id_client orders_approx", [(1, 3), (2, 2), (3, 1)]),
    "approx_customers_by_day": ("day customers_approx", [("2026-01-05", 1), ("2026-01-15", 1), ("2026-02-02", 2), ("2026-03-05", 1), ("2026-05-20", 1)]),
    "approx_customers_by_country": ("pays customers_approx", [("France", 2), ("Spain", 1)]),
    "montant_quantiles_by_product": ("produit n p50 p90 p99", [
        ("Laptop", 3, 30.0, 100.0, 100.0), ("Tablet", 1, 50.5, 50.5, 50.5), ("Camera", 1, 200.0, 200.0, 200.0), ("Monitor", 1, 20.0, 20.0, 20.0)]),
    "csv_export": ("pays revenue orders", [("France", "210", "5"), ("Spain", "200", "1")]),
}


@pytest.fixture(scope="module")
def delivery(spark, scratch):
    folder = f"{scratch}/delivery"
    os.makedirs(folder)
    columns = {"clients": "id_client nom email date_inscription pays", "achats": "id_achat id_client date_achat montant produit", "promo": "id_client promo_id promo_name promo_value"}
    for (name, names), rows in zip(columns.items(), (CLIENTS, ACHATS, PROMO)):
        schema = ", ".join(f"{c} string" for c in names.split())
        spark.createDataFrame(rows, f"{schema}, {SOURCE}").write.parquet(f"{folder}/bronze_{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, delivery, name):
    columns, rows = EXPECTED[name]
    got = [tuple(r) for r in getattr(catalog, name)(spark, delivery).select(*columns.split()).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_listings(spark):
    t = [AT(2026, 5, d) for d in range(1, 4)]
    a, b, note = "landing/achats/a.csv", "landing/achats/b.csv", "landing/promo/note.txt"
    rows = [(t[0], a, 5, t[0]), (t[0], note, 1, t[0]), (t[1], a, 5, t[1]), (t[1], b, 7, t[1]), (t[1], note, 2, t[1]), (t[2], b, 7, t[1]), (t[2], note, 2, t[1])]
    scans = spark.createDataFrame(rows, "scan_at timestamp_ntz, path string, length long, modified_at timestamp_ntz")
    assert sorted(map(tuple, listing.changed_sources(scans).collect())) == [(t[0], a, "added"), (t[1], a, "modified"), (t[1], b, "added"), (t[2], a, "deleted")]
    assert sorted(map(tuple, listing.source_inventory(scans).collect())) == [("achats", 1, 7, 0), ("promo", 0, 0, 1)]
