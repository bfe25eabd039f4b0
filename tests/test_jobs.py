"""The batch job writes the same tables the catalog computes lazily."""

from datetime import datetime

from strata.plans import catalog, gold, jobs


def test_silver_job_report_equals_quality_report(spark, data_dir):
    folder = f"{data_dir}/odd"
    written = sorted(tuple(r) for r in catalog.silver_job(spark, folder).collect())
    lazy = sorted(tuple(r) for r in catalog.quality_report(spark, folder).collect())
    assert written == lazy


def test_full_refresh_counts_equal_catalog_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    counts = {(r.layer, r.table_name): r.rows for r in catalog.full_refresh(spark, folder).collect()}
    assert len(counts) == 3 + 7 + 15
    for name in ("clients_clean", "achats_clean", "achats_rejected", "promo_clean", "promo_rejected"):
        assert counts[("silver", name)] == getattr(catalog, name)(spark, folder).count()
    for name in ("fact_achats", "fact_promos", "dim_date", "kpi_by_country", "agg_week", "promo_kpi_by_name"):
        assert counts[("gold", name)] == getattr(catalog, name)(spark, folder).count()


def test_gold_reads_clean_tables_that_were_written_once(spark, scratch):
    # Made-up rows: purchase 10 comes twice, and purchase 11 has no clean customer.
    place = "src_file string, src_line long, landed_at timestamp_ntz"
    at = datetime(2026, 4, 1)
    bronze = {
        "clients": spark.createDataFrame([("7", "Ana Lima", "ana.lima@example.com", "2024-01-02", "France", "c.csv", 2, at)],
                                         f"id_client string, nom string, email string, date_inscription string, pays string, {place}"),
        "achats": spark.createDataFrame([("10", "7", "2026-01-05", "12.50", "Laptop", "a.csv", 2, at), ("10", "7", "2026-01-05", "9", "Laptop", "a.csv", 3, at),
                                         ("11", "8", "2026-01-05", "3", "Tablet", "a.csv", 4, at)],
                                        f"id_achat string, id_client string, date_achat string, montant string, produit string, {place}"),
        "promo": spark.createDataFrame([("7", "1", "VIP25", "25", "p.csv", 2, at)],
                                       f"id_client string, promo_id string, promo_name string, promo_value string, {place}")}
    tables = gold.Gold(*jobs.write_clean(spark, bronze, f"{scratch}/clean-once"), "2026-04-01T00:00:00")
    assert [(r.id_achat, r.montant, r.pays) for r in tables.fact_achats.collect()] == [(10, 12.5, "France")]
    assert [(r.promo_id, r.pays) for r in tables.fact_promos.collect()] == [(1, "France")]
    read = {f.rsplit("/", 2)[-2] for f in tables.fact_achats.inputFiles()}
    assert read == {"achats_clean"}                            # neither landed rows nor customers
