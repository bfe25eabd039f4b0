"""CSV export of gold tables for spreadsheet users.

Numbers are written as plain text before Spark's CSV writer sees them: Java's double formatting
switches to exponent notation (1.2E7) for large values, which spreadsheets read inconsistently.
Integers are plain digits; doubles are plain decimals without exponent and without trailing zeros
after the point (12.0 is written 12).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_number(c: Column) -> Column:
    """A double as plain decimal text: shortest exact digits, no exponent, no trailing zeros."""
    text = c.cast("decimal(38,12)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_number(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the export at ``path`` with header-first UTF-8 CSV part files."""
    (as_text(df).write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every part file of an export, every column as text."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
