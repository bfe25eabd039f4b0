"""Layout of the data lake a run writes to, and the log of published-run pointers.

::

    <root>/runs/<run_id>/bronze/<dataset>/     landed text rows with their source position
    <root>/runs/<run_id>/silver/<table>/       clean and rejected tables, quality report
    <root>/runs/<run_id>/gold/<table>/         star schema, KPI tables and rollups
    <root>/_pointers/                          append-only log of published runs
    <root>/_replaced/                          append-only log of runs that an erasure replaced
    <root>/exports/<table>/                    CSV exports for spreadsheet users

A run never modifies another run's folder, so earlier runs stay readable while a new one is
written, and a failed run leaves the published pointer as it was.  The root must be a folder every
executor can reach (a shared file system or object store): ``strata.lake.dir`` when the session
sets it, else a ``strata-lake`` folder under the shared folder named by ``spark.checkpoint.dir``,
else under the session's warehouse folder (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAKE_CONF = "strata.lake.dir"
#: Where the gold tables of a lake without run ids lie.
UNVERSIONED = "gold/"
REPLACED_SCHEMA = "run_id string, replaced_by string"

POINTER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("gold_prefix", T.StringType(), False),
    T.StructField("generated_at", T.StringType(), False),
    T.StructField("written_at", T.TimestampNTZType(), False),
])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints, else its warehouse folder."""
    folder = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
              or spark.conf.get("spark.sql.warehouse.dir"))
    return folder.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_CONF, None)
    return (root or shared_dir(spark) + "/strata-lake").rstrip("/")


def run_dir(root: str, run_id: str) -> str:
    return f"{root}/runs/{run_id}"


def table_path(root: str, run_id: str, layer: str, table: str) -> str:
    return f"{run_dir(root, run_id)}/{layer}/{table}"


def published_path(root: str, gold_prefix: str | None, table: str) -> str:
    """Where a gold table lies that a pointer with this prefix publishes; None stands for no pointer.

    The prefix may end in a slash or not; an empty one means the root itself.
    """
    parts = (root.rstrip("/"), (UNVERSIONED if gold_prefix is None else gold_prefix).strip("/"), table)
    return "/".join(part for part in parts if part)


def pointer_path(root: str) -> str:
    return f"{root}/_pointers"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def few_rows(spark: SparkSession, rows: Iterable[tuple], schema: str | T.StructType) -> DataFrame:
    """A table of a few rows, or none.  It is handed to Spark whole, so no Python worker starts to read it."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema.names)
    return spark.createDataFrame(pa.table({name: list(c) for name, c in zip(schema.names, columns)}), schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def new_run_id(spark: SparkSession, root: str, now: datetime | None = None) -> str:
    """A run id ``yyyyMMdd_HHmmss`` that no other run has.

    The run's folder gets a marker file at once.  Of two runs starting in the same second, only one
    can create it; the other takes the next free second.
    """
    t = (now or datetime.now()).replace(microsecond=0)
    while True:
        run_id = t.strftime("%Y%m%d_%H%M%S")
        fs, marker = _fs(spark, f"{run_dir(root, run_id)}/_started")
        if not fs.exists(marker.getParent()) and fs.createNewFile(marker):
            return run_id
        t += timedelta(seconds=1)


def read_pointers(spark: SparkSession, root: str) -> DataFrame:
    """The pointer log; empty when nothing was published yet."""
    path = pointer_path(root)
    if not path_exists(spark, path):
        return spark.createDataFrame([], POINTER_SCHEMA)
    return spark.read.schema(POINTER_SCHEMA).parquet(path)


def publish(spark: SparkSession, root: str, run_id: str, generated_at: str) -> None:
    """Append the pointer of a finished run; readers switch to it from now on.

    ``gold_prefix`` names the folder of its gold tables under the root; without a run id that is ``gold/``.
    """
    publish_all(spark, root, [(run_id, generated_at)])


def publish_all(spark: SparkSession, root: str, runs: list[tuple[str, str]]) -> None:
    """Append the pointers of finished runs, (run_id, generated_at), in one write; readers see the greatest run id."""
    rows = [(run_id, f"runs/{run_id}/gold/" if run_id else UNVERSIONED, generated_at) for run_id, generated_at in runs]
    pointers = spark.createDataFrame(rows, "run_id string, gold_prefix string, generated_at string")
    pointers.withColumn("written_at", F.localtimestamp()).coalesce(1).write.mode("append").parquet(pointer_path(root))


def note_replaced(spark: SparkSession, root: str, runs: list[tuple[str, str]]) -> None:
    """Log runs that must not be used any more, each with the run that took its place."""
    spark.createDataFrame(runs, REPLACED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_replaced")


def read_replaced(spark: SparkSession, root: str) -> DataFrame:
    """The log of replaced runs; empty when there are none."""
    path = f"{root}/_replaced"
    return spark.read.schema(REPLACED_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], REPLACED_SCHEMA)
