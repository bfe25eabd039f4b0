"""Erasing customers from stored runs, repairing rejected rows, and the changes between runs.

All deliveries are made up for these tests.
"""

import datetime

import pytest
from strata.plans import jobs, repair
from strata.plans.changes import FOLLOWED, apply_changes, changes_between, table_changes
from strata.plans.retail import DATASETS

AT = datetime.datetime(2026, 5, 1)
CLIENTS = [("1", "Ana", "a@example.com", "2024-01-02", "France"), ("97", "Bo", "b@example.com", "2024-01-02", "Spain"),
           ("3", "Cy", "c@example.com", "02/01/2024", "netherlands"), ("4", "Di", "no address", "2024-01-02", "Italy")]
ACHATS = [("1", " 97.0", "2026-01-05", "10", "Laptop"),            # holds id 1 until customer 97 is erased
          ("1", "1", "2026-01-06", "20", "Camera"),
          ("2", "3", "2026-01-05", "7", "Tablet"),                  # lacks only its customer
          ("3", "1", "2026-01-05 10:20:30", "1,50", "lapTOP"),
          ("3", "1", "2026-01-07", "2,50", "Laptop"),               # second row with id 3
          ("1", "1", "05/01/2026", "5", "Laptop"),                  # its id is clean
          ("5", "4", "2026-01-05", "5", "Laptop"),                  # its customer stays rejected
          ("6", "1", "31/02/2026", "5", "Laptop"), ("7", None, "2026-01-05", "5", "Laptop")]
PROMO = [("3", "1", "VIP25", "2,50"), ("97", "2", "VIP25", "5"), ("1", "3", "vip25", "5")]


@pytest.fixture(scope="module")
def bronze(spark):
    out = {}
    for d, rows in zip(DATASETS, (CLIENTS, ACHATS, PROMO)):
        columns = ", ".join(f"{c} string" for c in d.data_columns)
        out[d.name] = spark.createDataFrame([(*r, d.name, n, AT) for n, r in enumerate(rows)], f"{columns}, src_file string, src_line long, landed_at timestamp_ntz")
    return out


def test_repaired_rows_return(spark, bronze):
    got = {r.id_achat: (r.montant, r.produit, r.pays, r.date_achat.day, r.repaired) for r in repair.returned_purchases(bronze).collect()}
    assert got == {2: (7.0, "Tablet", "Netherland", 5, []), 3: (1.5, "Laptop", "France", 5, ["date_achat", "montant", "produit"])}


def test_repaired_run_moves_rows_out_of_the_quarantine(spark, bronze, scratch):
    run = jobs.full_refresh(spark, f"{scratch}/repaired", bronze)
    new = repair.repair_run(spark, run)
    before, after = ({r.table_name: r.rows for r in jobs.table_counts(spark, x).collect()} for x in (run, new))
    moved = {"clients": 1, "achats": 2, "promo": 1}
    assert {k: after[f"{k}_clean"] - before[f"{k}_clean"] for k in moved} == moved
    assert {k: before[f"{k}_rejected"] - after[f"{k}_rejected"] for k in moved} == moved
    assert {r.id_achat for r in new.read(spark, "gold", "fact_achats").collect()} == {1, 2, 3}
    changed = changes_between(spark, run, new)
    assert sorted((r.id_achat, r.change) for r in changed["fact_achats"].collect()) == [(2, "added"), (3, "added")]
    for table, (key, columns) in FOLLOWED.items():
        old, now = (x.read(spark, "gold", table).select(key, *columns) for x in (run, new))
        assert sorted(map(tuple, apply_changes(old, changed[table], key).collect())) == sorted(map(tuple, now.collect()))


def test_changes_name_the_columns_that_differ(spark):
    before = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None), (4, "d", 4.0)], "k long, t string, v double")
    after = spark.createDataFrame([(1, "a", 1.0), (2, "b", 3.0), (3, "c", 0.0), (5, None, None)], "k long, t string, v double")
    assert sorted(map(tuple, table_changes(before, after, "k", ["t", "v"]).collect())) == [
        (2, "changed", ["t", "v"], "b", 3.0), (3, "changed", ["v"], "c", 0.0), (4, "removed", None, "d", 4.0), (5, "added", None, None, None)]
