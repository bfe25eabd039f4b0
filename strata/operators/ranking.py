"""Global row numbers without funnelling every row through one task.

``row_number()`` over an unpartitioned window moves the whole table into a single partition.
Instead the ordering column is cut into ranges at approximate quantiles (one pass, a few hundred
boundaries back to the driver), each row is numbered inside its range, and each range's offset is
the number of rows in the ranges before it.  The ranges are a pure function of the ordering value,
so the counts and the numbering agree even when a lost task is recomputed.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY = "_rank_key"
_RANGE = "_rank_range"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"


def range_bounds(df: DataFrame, column: str, ranges: int) -> list[float]:
    """Strictly increasing split points cutting ``column`` into about ``ranges`` equal parts."""
    probs = [k / ranges for k in range(1, ranges)]
    qs = sorted(set(df.approxQuantile(column, probs, 1.0 / (4 * ranges)))) if probs else []
    # A split needs at least one inner point; any value does when there is no data to cut.
    return [float("-inf"), *(qs or [0.0]), float("inf")]


def global_row_number(df: DataFrame, order: str, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: 1..N by the numeric column ``order`` ascending over the whole frame.

    Ties take an arbitrary order.  Rows with a NULL ``order`` are not numbered (NULL ``name``).
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn(_KEY, F.col(order).cast("double"))
    splits = range_bounds(keyed.filter(F.col(_KEY).isNotNull()), _KEY, n)
    cut = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_RANGE, handleInvalid="keep").transform(keyed)
    cut = cut.withColumn(_RANGE, F.when(F.col(order).isNotNull(), F.col(_RANGE).cast("int")))
    counts = cut.filter(F.col(_RANGE).isNotNull()).groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: ordering this small table in one partition is cheap.
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_RANGE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.row_number().over(Window.partitionBy(_RANGE).orderBy(F.col(order)))
    numbered = cut.withColumn(_LOCAL, local).join(F.broadcast(offsets), on=_RANGE, how="left")
    value = F.when(F.col(_RANGE).isNotNull(), F.col(_OFFSET) + F.col(_LOCAL))
    return numbered.withColumn(name, value.cast("bigint")).drop(_KEY, _RANGE, _LOCAL, _OFFSET)
