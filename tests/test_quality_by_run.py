"""Each run's counters equal a quality report over what had landed when it started."""

import datetime

from pyspark.sql import functions as F

from strata.plans import catalog
from strata.plans.silver import build_silver
from strata.sources.bronze import read_landed


def test_counters_of_runs_equal_their_own_reports(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = sorted(catalog.quality_report_by_run(spark, folder).collect(), key=lambda r: r.started_at)
    assert rows and len({r.run_id for r in rows}) == len(rows)
    for row in (rows[0], rows[len(rows) // 2], rows[-1]):
        landed = {k: df.where(F.col("landed_at") <= F.lit(row.started_at)) for k, df in read_landed(spark, folder).items()}
        report = build_silver(landed, row.started_at.date()).quality_report()
        expected = {r.metric: r.value for r in report.collect()}
        assert row.asDict() == {"run_id": row.run_id, "started_at": row.started_at} | expected
    for a, b in zip(rows, rows[1:]):
        assert all(a[c] <= b[c] for c in a.asDict() if c.endswith(("_total", "_clean")))
