"""Customer reports against SQL over the same clean tables, and against hand-worked rows."""

import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from strata.plans import catalog, customers, customers_sql

DAY = datetime.date


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(spark, data_dir, request):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for name in ("clients_clean", "fact_achats", "fact_promos", "dim_date"):
        rows = getattr(catalog, name)(spark, folder).toArrow()
        con.register(name, rows)
    con.register("valid_clients", catalog.silver_of(spark, folder).clients.valid().toArrow())
    return folder, con


@pytest.mark.parametrize("name, sql", [("clients_history", customers_sql.CLIENTS_HISTORY_SQL),
                                       ("active_customers_30d", customers_sql.ACTIVE_CUSTOMERS_SQL),
                                       ("spend_by_promo_code", customers_sql.SPEND_BY_PROMO_CODE_SQL),
                                       ("customer_segments", customers_sql.CUSTOMER_SEGMENTS_SQL)])
def test_report_matches_sql(spark, tables, name, sql):
    folder, con = tables
    assert_same_rows(getattr(catalog, name)(spark, folder), con.execute(sql).df())


def test_versions_start_where_details_change(spark):
    at = [datetime.datetime(2026, 4, d) for d in range(1, 6)]
    rows = [(1, name, None, None, "France", "f", k, t) for k, (name, t) in enumerate(zip(["Ana", "Ana", "Bo", "bo", "Ana"], at))]
    valid = spark.createDataFrame(rows, "id_client long, nom string, email string, date_inscription date, pays string, src_file string, "
                                        "src_line long, landed_at timestamp_ntz")
    got = sorted((r.version_no, r.nom, r.valid_from, r.valid_to, r.is_current) for r in customers.clients_history(valid).collect())
    assert got == [(1, "Ana", at[0], at[2], False), (2, "Bo", at[2], at[3], False), (3, "bo", at[3], at[4], False), (4, "Ana", at[4], None, True)]


def test_activity_ends_after_the_last_day(spark):
    days = [DAY(2026, 1, 1), DAY(2026, 1, 4), DAY(2026, 1, 8), DAY(2026, 1, 12)]
    sales = spark.createDataFrame([(1, days[0]), (1, days[0]), (1, days[1]), (1, days[2]), (2, days[3])], "id_client long, date_achat date")
    calendar = spark.createDataFrame([(DAY(2026, 1, d),) for d in range(1, 13)], "date date")
    got = [tuple(r)[1:] for r in customers.active_customers(sales, calendar, 3).orderBy("date").collect()]
    assert got == [(1, 1), (1, 0), (1, 0), (1, 0), (1, 0), (1, 0), (0, 0), (1, 0), (1, 0), (1, 0), (0, 0), (1, 1)]


def test_codes_never_multiply_purchases(spark):
    clients = spark.range(1, 7).withColumnRenamed("id", "id_client")
    sales = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 2.0), (4, 1.005)], "id_client long, montant double")
    promos = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B"), (2, "A"), (3, "B")], "id_client long, promo_name string")
    got = {r.promo_name: tuple(r)[1:] for r in customers.spend_by_promo_code(clients, sales, promos).collect()}
    assert got == {"A": (2, 2, 17.0, 8.5, 8.5), "B": (2, 1, 15.0, 7.5, 7.5), None: (3, 1, 1.01, 0.34, 0.0)}


def test_medians_of_wide_groups(spark):
    rows = spark.range(1001).select((F.col("id") % 2).cast("string").alias("g"), (F.pow("id", F.lit(2)) / 7).cast("decimal(28,6)").alias("v"))
    got = {r.g: r.median for r in customers.exact_medians(rows, "g", "v").collect()}
    values = {str(k): sorted(round(float(i * i) / 7, 6) for i in range(k, 1001, 2)) for k in (0, 1)}
    assert got == pytest.approx({"0": values["0"][250], "1": (values["1"][249] + values["1"][250]) / 2}, abs=1e-6)


def test_equal_buyers_score_alike(spark):
    day = DAY(2026, 6, 1)
    sales = [(k, "France", day, 10.0) for k in range(1, 5)] + [(5, "Spain", DAY(2026, 6, 30), 10.0), (5, "Spain", day, 0.001)]
    rows = customers.customer_segments(spark.createDataFrame(sales, "id_client long, pays string, date_achat date, montant double"), DAY(2026, 6, 30)).collect()
    got = {r.id_client: tuple(r)[1:] for r in rows}
    assert got == {k: ("France", 29, 1, 10.0, 1, 1, 1) for k in range(1, 5)} | {5: ("Spain", 0, 2, 10.0, 5, 5, 5)}
    nobody = spark.createDataFrame([], "id_client long, pays string, date_achat date, montant double")
    assert customers.customer_segments(nobody, day).count() == 0
