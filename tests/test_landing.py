"""Landing CSV files: positions, missing versus empty values, quoted line breaks, other files."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.plans import analytics, catalog, jobs
from strata.plans.silver import build_silver
from strata.sources import lake
from strata.sources.bronze import read_landing, read_landing_files
from strata.sources.tables import read_table

# Made-up delivery: a quoted comma, a doubled quote, a line break inside a field, an empty text
# ("") next to a missing value, and padding that must be kept.
ACHATS_A = (
    'id_achat,id_client,date_achat,montant,produit\n'
    '1,7,2026-01-05,12.50,"Laptop, 15"""\n'
    '2,,2026-01-06,"",Tablet\n'
    '3,8,2026-01-07, 9.99 ,"Camera\nkit"\n'
)
ACHATS_B = 'id_achat,id_client,date_achat,montant,produit\n4,7,2026-01-08,5,Monitor\n'


def _write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_landing_files_keep_positions_and_values(spark, scratch):
    root = f"{scratch}/landing-area"
    _write(f"{root}/landing/achats/a.csv", ACHATS_A, 1_775_000_000)
    _write(f"{root}/landing/achats/b.csv", ACHATS_B, 1_775_100_000)
    _write(f"{root}/landing/achats/notes.txt", "not a delivery\n", 1_775_100_000)
    _write(f"{root}/landing/achats/old/c.csv", ACHATS_B, 1_775_100_000)
    got = read_landing_files(spark, root, "achats", ["id_achat", "id_client", "date_achat", "montant", "produit"])
    rows = sorted(got.collect(), key=lambda r: (r.src_file, r.src_line))
    assert [(r.src_file, r.src_line, r.id_achat) for r in rows] == [
        ("landing/achats/a.csv", 2, "1"), ("landing/achats/a.csv", 3, "2"), ("landing/achats/a.csv", 4, "3"),
        ("landing/achats/b.csv", 2, "4")]
    assert rows[0].produit == 'Laptop, 15"'
    assert rows[1].id_client is None and rows[1].montant == ""
    assert rows[2].montant == " 9.99 " and rows[2].produit == "Camera\nkit"
    assert len({r.landed_at for r in rows}) == 2


def test_landing_area_runs_through_the_batch_job(spark, scratch, data_dir):
    root = f"{scratch}/landing-job"
    _write(f"{root}/landing/clients/c.csv",
           "id_client,nom,email,date_inscription,pays\n7,Ana Lima,ana.lima@example.com,2024-01-02,France\n",
           1_775_000_000)
    _write(f"{root}/landing/achats/a.csv", ACHATS_B, 1_775_000_000)
    _write(f"{root}/landing/promo/p.csv", "id_client,promo_id,promo_name,promo_value\n7,1,WELCOME10,5\n",
           1_775_000_000)
    lake_root = f"{scratch}/landing-job-lake"
    run = jobs.full_refresh(spark, lake_root, read_landing(spark, root))
    kpis = jobs.read_latest(spark, lake_root, "kpi_by_country").collect()
    assert [(k.pays, k.orders, k.customers) for k in kpis] == [("France", 1, 1)]
    assert lake.path_exists(spark, run.path("gold", "fact_promos"))


def test_read_table_accepts_a_file_or_a_folder_of_parts(spark, scratch, data_dir):
    df = catalog.kpi_by_country(spark, f"{data_dir}/sf0.001")
    folder = f"{scratch}/kpi-parts"
    df.repartition(3).write.option("header", True).csv(folder)
    one = f"{scratch}/kpi-one.json"
    df.coalesce(1).write.json(one)
    part = [p for p in os.listdir(one) if p.startswith("part-")][0]
    assert read_table(spark, folder).count() == df.count()
    assert read_table(spark, f"{one}/{part}", "json").count() == df.count()


# Made-up deliveries of one dataset: columns in another order with one more, a field too many, one too few,
# a line break inside a malformed line, an empty file apart from its header.
PROMO = ["id_client", "promo_id", "promo_name", "promo_value"]
PROMO_FILES = {
    "a.csv": "id_client,promo_id,promo_name,promo_value\n7,1,WELCOME10, 5 \n8,2,VIP25,6,7\n9,3,FLASH5\n10,4,,8\n",
    "b[1].csv": 'promo_value,channel,promo_name,promo_id,id_client\n5,"shop, web",VIP25,5,7\n"x\ny",1\n',
    "c.csv": "id_client,promo_id,promo_name,promo_value\n",
}


def test_files_land_by_their_own_headers(spark, scratch):
    root = f"{scratch}/landing-headers"
    for name, text in PROMO_FILES.items():
        _write(f"{root}/landing/promo/{name}", text, 1_775_000_000)
    got = read_landing_files(spark, root, "promo", PROMO)
    assert got.columns == [*PROMO, "channel", "malformed_line", "src_file", "src_line", "landed_at"]
    rows = sorted((tuple(r)[:8] for r in got.collect()), key=lambda r: (r[6], r[7]))
    a, b = "landing/promo/a.csv", "landing/promo/b[1].csv"
    assert rows == [
        ("7", "1", "WELCOME10", " 5 ", None, None, a, 2),
        (None, None, None, None, None, "8,2,VIP25,6,7", a, 3),
        (None, None, None, None, None, "9,3,FLASH5", a, 4),
        ("10", "4", None, "8", None, None, a, 5),
        ("7", "5", "VIP25", "5", "shop, web", None, b, 2),
        (None, None, None, None, None, '"x\ny",1', b, 3)]


@pytest.mark.parametrize("header", ["id_client,promo_id,promo_name", "id_client,promo_id,promo_name,promo_value,promo_id", ""])
def test_a_header_that_cannot_be_bound_stops_the_read(spark, scratch, header):
    root = f"{scratch}/landing-unbound-{len(header)}"
    _write(f"{root}/landing/promo/p.csv", header + "\n1,7,WELCOME10,5\n", 1_775_000_000)
    with pytest.raises(ValueError, match="header"):
        read_landing_files(spark, root, "promo", PROMO)


def test_extra_columns_keep_their_place_in_silver(spark):
    position = "src_file string, src_line long, landed_at timestamp_ntz"
    at = datetime(2026, 4, 1)
    clients = spark.createDataFrame([("7", "Ana Lima", "web", "ana.lima@example.com", "2024-01-02", "France", "c", 2, at)],
                                    "id_client string, nom string, channel string, email string, date_inscription string, pays string, " + position)
    achats = spark.createDataFrame([("1", "shipped to", "7", "2026-01-05", "12.5", "Laptop", "a", 2, at)],
                                   "id_achat string, pays string, id_client string, date_achat string, montant string, produit string, " + position)
    promo = spark.createDataFrame([], "id_client string, promo_id string, promo_name string, promo_value string, " + position)
    silver = build_silver({"clients": clients, "achats": achats, "promo": promo})
    tables = silver.tables()
    assert tables["clients_clean"].columns == clients.columns
    assert tables["achats_clean"].columns == achats.columns
    assert tables["achats_clean"].first().pays == "shipped to"
    assert silver.achats.clean(carry=("pays",)).first().pays == "France"


def test_runs_started_in_one_second_get_different_ids(spark, scratch):
    now = datetime(2026, 1, 2, 3, 4, 5)
    assert len({lake.new_run_id(spark, f"{scratch}/run-ids", now) for _ in range(3)}) == 3


def test_an_empty_run_id_means_the_unversioned_layout(spark, scratch):
    root = f"{scratch}/unversioned"
    spark.range(3).write.parquet(f"{root}/gold/kpi_global")
    lake.publish(spark, root, "", "2026-01-02T03:04:05")
    assert jobs.read_latest(spark, root, "kpi_global").count() == 3
    assert lake.read_pointers(spark, root).first().gold_prefix == "gold/"


def test_tables_are_read_where_the_pointer_says(spark, scratch):
    root = f"{scratch}/prefixes"
    for k, prefix in enumerate(("gold", "runs/a", "elsewhere/b/gold")):
        spark.range(k + 1).write.parquet(f"{root}/{prefix}/kpi_global")
    assert jobs.read_latest(spark, root, "kpi_global").count() == 1          # nothing is published yet
    for k, prefix in ((2, "runs/a"), (2, "runs/a/"), (3, "/elsewhere/b/gold/"), (1, None), (1, "gold/")):
        assert jobs.read_published(spark, root, prefix, "kpi_global").count() == k
    with pytest.raises(ValueError):
        jobs.read_published(spark, root, "runs/a", "fact_visits")


def test_product_share_is_the_quotient_of_both_sums(spark):
    rows = [("France", "Camera", 1, 1, "20.00"), ("France", "Laptop", 2, 1, "40.01"), ("Spain", "Camera", 3, 2, "9.00")]
    fact = (spark.createDataFrame(rows, "pays string, produit string, id_achat long, id_client long, montant string")
            .withColumn("montant", F.col("montant").cast("double")))
    got = {(r.pays, r.produit): r.share for r in analytics.product_country_revenue(fact).collect()}
    assert got == {("France", "Camera"): 20.0 / 60.01, ("France", "Laptop"): 40.01 / 60.01, ("Spain", "Camera"): 1.0}


def test_a_few_rows_are_read_without_python(spark):
    # Made-up log rows of two merges.
    schema = "version int, landed_at timestamp_ntz, tables array<string>"
    rows = [(1, datetime(2026, 4, 1, 23, 30), ["achats_clean"]), (2, None, [])]
    few = lake.few_rows(spark, rows, schema)
    assert few.schema == spark.createDataFrame([], schema).schema
    assert [tuple(r) for r in few.collect()] == rows
    none = lake.few_rows(spark, [], schema)
    assert none.columns == few.columns and none.isEmpty()
    assert "LocalTableScan" in few._jdf.queryExecution().executedPlan().toString()
