"""Deduplication keeps the first row of a key and sorts rows only after dealing them out by key."""

from pyspark.sql import functions as F

from strata.operators.quarantine import REASONS, first_per_key, first_valid_per_key


def test_rows_are_not_sorted_before_they_are_dealt_out(spark):
    rows = spark.createDataFrame(
        [(1, 2, "b", []), (1, 1, "a", ["bad"]), (1, 3, "c", []), (2, 9, None, []), (None, 1, "n", ["missing"]), (3, 1, "x", ["bad"])],
        f"id long, line long, name string, {REASONS} array<string>")
    valid = first_valid_per_key(rows, ["id"], ["line"], ["id", "line", "name"])
    every = first_per_key(rows.select("id", "line", "name"), ["id"], ["line"])
    for clean in (valid, every):
        plan = clean._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan.split("Exchange")[0] and "Sort" not in plan.split("Exchange")[1]
    assert sorted(valid.collect()) == [(1, 2, "b"), (2, 9, None)]
    assert {tuple(r) for r in every.collect()} == {(1, 1, "a"), (2, 9, None), (None, 1, "n"), (3, 1, "x")}


def test_rejected_rows_are_not_dealt_out_by_key(spark):
    # Made-up rows: half of them have no key, and would all meet in one task.
    key = F.when(F.col("id") % 2 == 0, F.col("id"))
    rows = spark.range(100).select(key.alias("key"), F.col("id").alias("line"))
    judged = rows.withColumn(REASONS, F.when(F.col("key").isNull(), F.array(F.lit("missing"))).otherwise(F.array().cast("array<string>")))
    clean = first_valid_per_key(judged, ["key"], ["line"], ["key", "line"])
    assert "Filter" in clean._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert sorted(clean.collect()) == [(n, n) for n in range(0, 100, 2)]
