from helpers import assert_same_rows, duck
from strata.operators.defects_sql import INJECT_DEFECTS_SQL
from strata.operators.ranking import global_row_number
from strata.plans import catalog


def test_inject_defects_matches_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = duck(folder, ["bronze_clients", "bronze_achats"]).execute(INJECT_DEFECTS_SQL).df()
    assert_same_rows(catalog.inject_defects(spark, folder), expected)


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5000 AS k")
    got = global_row_number(df, "k", "r", ranges=5).collect()
    assert sorted(r.r for r in got) == list(range(1, 5001))
    assert all(r.r == r.k + 1 for r in got)


def test_global_row_number_empty(spark):
    df = spark.range(0).selectExpr("id AS k")
    assert global_row_number(df, "k", "r").count() == 0


def test_global_row_number_ties_and_nulls(spark):
    df = spark.createDataFrame([(3,), (1,), (None,), (3,), (2,), (None,), (3,)], "k bigint")
    got = global_row_number(df, "k", "r", ranges=3).collect()
    assert sorted((r.k, r.r) for r in got if r.k is not None) == [(1, 1), (2, 2), (3, 3), (3, 4), (3, 5)]
    assert [r.r for r in got if r.k is None] == [None, None]
