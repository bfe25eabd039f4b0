"""The customer lookup deals a hot customer to several tasks and returns the same rows."""

from pyspark.sql import functions as F

from strata.operators.lookup import MATCHED, attach_parent
from strata.plans import catalog

#: Broadcast nothing, and call a partition skewed however small it is.
SKEWED = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
          "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
          "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_a_hot_customer_is_split_between_tasks(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = catalog.achats_clean(spark, folder).agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).collect()
    before = {k: spark.conf.get(k, None) for k in SKEWED}
    for k, v in SKEWED.items():
        spark.conf.set(k, v)
    try:
        clean = catalog.achats_clean(spark, folder)
        rows = clean.collect()
        plan = clean._jdf.queryExecution().executedPlan().toString()
        got = catalog.achats_clean(spark, folder).agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "ShuffledHashJoin(skew=true)" in plan
    assert got == expected and len(rows) == expected[0][0]


def test_purchases_pass_the_lookup_unsorted(spark):
    # Made-up rows: customer 1 buys almost everything, and some purchases have an unknown customer or none.
    buyer = F.when(F.col("id") % 10 == 0, F.lit(9)).when(F.col("id") % 10 == 1, F.lit(None)).otherwise(F.lit(1))
    purchases = spark.range(1000).select(F.col("id").alias("id_achat"), buyer.cast("long").alias("id_client"))
    customers = spark.createDataFrame([(1, "France"), (2, "Spain")], "id_client long, pays string")
    found = attach_parent(purchases, customers, "id_client", ["pays"])
    rows = found.groupBy("id_client", "pays", MATCHED).count().collect()
    assert {tuple(r) for r in rows} == {(1, "France", True, 800), (9, None, None, 100), (None, None, None, 100)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
