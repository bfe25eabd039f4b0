"""Shapes of delivered values, against SQL and hand-worked rows."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from strata.plans import catalog
from strata.plans.profile import PROFILE_SOURCES_SQL, shape_of


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_profile_matches_sql(spark, data_dir, size):
    con = duck(f"{data_dir}/{size}", ["bronze_clients", "bronze_achats", "bronze_promo"])
    assert_same_rows(catalog.profile_sources(spark, f"{data_dir}/{size}"), con.execute(PROFILE_SOURCES_SQL).df())


def test_shapes(spark):
    texts = {"2025-03-07": "9-9-9", " 12.50": " 9.9", "Élan d'Été 7b": "a a'a 9a", "": "", "٣": "٣", None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", shape_of(F.col("t")).alias("s")).collect()
    assert {r.t: r.s for r in rows} == texts
