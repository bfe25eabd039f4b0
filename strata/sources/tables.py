"""Reading a published table that is either one file or a folder of part files.

Spark reads a single file and a folder of parts with the same call, so a table exported as one
CSV file and one written as parts by a cluster job are read alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """A CSV (header first, every column text) or JSON (one record per line, or one indented
    document per file) table at ``path``."""
    if fmt == "csv":
        return (spark.read.option("header", True).option("inferSchema", False)
                .option("escape", '"').csv(path))
    if fmt == "json":
        lines = spark.read.json(path)
        if lines.columns == ["_corrupt_record"]:
            return spark.read.option("multiLine", True).json(path)
        return lines
    raise ValueError(f"unsupported table format: {fmt}")
