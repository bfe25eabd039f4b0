"""Reading landed (bronze) data.

Bronze rows are text exactly as delivered, plus their place of origin: ``src_file``,
``src_line`` (the header is line 1) and ``landed_at`` (when the whole file landed).  Source order,
which decides the surviving copy of a duplicated key, is landed_at, then src_file, then src_line.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.retail import DATASETS, POSITION
from strata.sources import lake

DATASET_NAMES = tuple(d.name for d in DATASETS)


def bronze_table_path(folder: str, dataset: str) -> str:
    return f"{folder.rstrip('/')}/bronze_{dataset}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's cores when it yields fewer partitions than that.

    A dataset held in a few small files scans as a few tasks, and typing and judging every row
    would then run on a few cores.  A large dataset scans as many tasks and is left as it is, so
    it pays no extra shuffle.  The round-robin exchange is retry-safe (Spark sorts rows before
    assigning them), and nothing downstream depends on physical row order: source order is
    carried in columns.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_bronze(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """One landed dataset stored as a Parquet table ``bronze_<dataset>`` in ``folder``."""
    return spread(spark.read.parquet(bronze_table_path(folder, dataset)))


def read_landed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three landed datasets of ``folder``, by dataset name."""
    return {name: read_bronze(spark, folder, name) for name in DATASET_NAMES}


def landed_before(bronze: dict[str, DataFrame], cutoff: str) -> dict[str, DataFrame]:
    """The rows that had landed before ``cutoff`` (a timestamp text): what an earlier run saw."""
    t = F.lit(cutoff).cast("timestamp_ntz")
    return {k: v.filter(F.col("landed_at") < t) for k, v in bronze.items()}


# An unquoted empty field is a missing value and a quoted one ("") an empty text.  Spark's CSV
# reader makes both NULL when its null text is the empty string, so it is given a text that no
# delivered file holds.
NULL_MARK = "\u0000"

# Delivered CSV: header first, every column text, doubled-quote escapes, white space kept.  Multi-line
# parsing keeps quoted line breaks inside their field and reads each file whole in one task, which is
# what keeps a file's rows in order for numbering them.  A line whose number of fields differs from its
# header's is kept as it was written.
MALFORMED = "malformed_line"
LANDING_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": NULL_MARK,
                       "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}
# Headers are read by this many driver threads at once: a few bytes of each file.
HEADER_READERS = 16

LANDING_PATH = "_landing_path"
_SEQ = "_landing_seq"


def landing_glob(root: str, dataset: str) -> str:
    """The files of a dataset: ``*.csv`` directly inside ``<root>/landing/<dataset>/``."""
    return f"{root.rstrip('/')}/landing/{dataset}/*.csv"


def with_file(raw: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Data columns plus the file path and landing time (modification time, session time zone)."""
    return raw.select(*columns, F.col("_metadata.file_path").alias(LANDING_PATH),
                      F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))


def positioned(files: DataFrame, dataset: str, columns: Sequence[str]) -> DataFrame:
    """Rows read by ``with_file`` with src_file, src_line and landed_at.

    The sequence number is taken right after the scan, where each file's rows are contiguous and
    in file order within one task; numbering within a file then follows it.  ``src_line`` counts
    the header as line 1 and ``src_file`` is ``landing/<dataset>/<name>.csv``.
    """
    seq = files.withColumn(_SEQ, F.monotonically_increasing_id())
    line = F.row_number().over(Window.partitionBy(LANDING_PATH).orderBy(_SEQ)) + 1
    name = F.url_decode(F.element_at(F.split(F.col(LANDING_PATH), "/"), -1))
    return seq.select(
        *[F.col(f"`{c}`") for c in columns],
        F.concat(F.lit(f"landing/{dataset}/"), name).alias("src_file"),
        line.cast("bigint").alias("src_line"),
        "landed_at",
    )


def list_landing_files(spark: SparkSession, root: str, dataset: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time in milliseconds) of the current files of one dataset folder."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(landing_glob(root, dataset))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found if f.isFile())


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a file's first line; none for an empty file."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())) if line else ()


def read_delivered_files(spark: SparkSession, paths: Iterable[str], dataset: str, required: Sequence[str]) -> DataFrame:
    """Land delivered files by the names in their own headers, in whatever order these come.

    Columns: those of ``required``, any others that files have (NULL where a file lacks them),
    ``malformed_line``, and the source position.  A line with too many or too few fields is kept whole in
    ``malformed_line`` and its other columns are NULL.  A file without a required column, or with a column
    named twice, stops the read before anything lands.
    """
    paths = list(paths)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda path: read_header(spark, path), paths))
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in zip(paths, headers):
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{path}: required columns missing in the header: {missing}")
        if len({c.lower() for c in header}) < len(header) or MALFORMED in header:
            raise ValueError(f"{path}: a column name in the header is repeated or reserved: {list(header)}")
        groups.setdefault(header, []).append(re.sub(r"([\\*?\[\]{}])", r"\\\1", path))
    landed = with_file(lake.few_rows(spark, [], text_schema([*required, MALFORMED])).select(
        "*", F.struct(F.lit("").alias("file_path"), F.lit(0).cast("timestamp").alias("file_modification_time")).alias("_metadata")),
        [*required, MALFORMED])
    for header, files in groups.items():
        raw = spark.read.schema(text_schema([*header, MALFORMED])).options(**LANDING_CSV_OPTIONS).csv(files)
        fields = [F.when(F.col(MALFORMED).isNull(), F.col(f"`{c}`")).alias(c) for c in header]
        landed = landed.unionByName(with_file(raw, [*fields, F.col(MALFORMED)]), allowMissingColumns=True)
    extras = [c for c in landed.columns if c not in (*required, MALFORMED, LANDING_PATH, "landed_at")]
    return positioned(landed, dataset, [*required, *extras, MALFORMED])


def read_landing_files(spark: SparkSession, root: str, dataset: str, columns: Sequence[str]) -> DataFrame:
    """Land every current file of one dataset folder: see ``read_delivered_files``."""
    return read_delivered_files(spark, [path for path, *_ in list_landing_files(spark, root, dataset)], dataset, columns)


def read_landing(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three datasets of a landing area, by dataset name, as landed rows."""
    return {d.name: read_landing_files(spark, root, d.name, d.data_columns) for d in DATASETS}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
