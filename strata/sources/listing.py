"""Landing-folder listings: which source files a run would read, and how they change over time.

A listing row is one entry (path, length, modified_at) seen at one scan (scan_at).  A source file
is a ``.csv`` entry (exact, lower-case extension) lying directly in a dataset folder
``landing/<dataset>/``; archives in sub-folders, notes, temporary files and upper-case exports are
ignored by a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# landing/<dataset>/<name>.csv, nothing deeper.
SOURCE_FILE = r"^landing/[^/]+/[^/]+\.csv$"


def dataset_of(path: Column) -> Column:
    """The dataset folder of a landing path: its second segment."""
    return F.split(path, "/").getItem(1)


def is_source_file(path: Column) -> Column:
    return path.rlike(SOURCE_FILE)


def latest_listing(listing: DataFrame) -> DataFrame:
    """The entries of the most recent scan."""
    newest = listing.agg(F.max("scan_at").alias("scan_at"))
    return listing.join(newest, on="scan_at", how="left_semi")


def source_inventory(listing: DataFrame) -> DataFrame:
    """Per dataset folder at the latest scan: source files, their bytes, and other entries."""
    latest = latest_listing(listing)
    src = is_source_file(F.col("path"))
    return (latest.groupBy(dataset_of(F.col("path")).alias("dataset"))
            .agg(F.count_if(src).alias("csv_files"),
                 F.coalesce(F.sum(F.when(src, F.col("length"))), F.lit(0)).cast("bigint").alias("csv_bytes"),
                 F.count_if(~src).alias("other_entries")))


def scan_numbers(listing: DataFrame) -> DataFrame:
    """Each distinct scan time with its position 1..N in time order.

    Only the distinct scan times (one per listing run, a few per day at most) pass through the
    single ordered window, never the entries themselves.
    """
    scans = listing.select("scan_at").distinct()
    return scans.withColumn("scan_no", F.row_number().over(Window.orderBy("scan_at")))


def changed_sources(listing: DataFrame) -> DataFrame:
    """Source files added, modified or deleted at each scan, against the previous scan.

    Each scan's entries are matched with the previous scan's entries of the same path by a full
    outer join on (path, scan number); the first scan is compared with an empty listing.
    """
    files = listing.filter(is_source_file(F.col("path")))
    scans = scan_numbers(listing)
    numbered = files.join(scans, on="scan_at").select("path", "scan_no", "length", "modified_at")
    now = numbered.select("path", "scan_no", F.col("length").alias("len_now"),
                          F.col("modified_at").alias("mod_now"))
    before = numbered.select("path", (F.col("scan_no") + 1).alias("scan_no"),
                             F.col("length").alias("len_before"), F.col("modified_at").alias("mod_before"))
    paired = now.join(before, on=["path", "scan_no"], how="full_outer")
    change = (F.when(F.col("len_before").isNull(), F.lit("added"))
              .when(F.col("len_now").isNull(), F.lit("deleted"))
              .when((F.col("len_now") != F.col("len_before")) | (F.col("mod_now") != F.col("mod_before")),
                    F.lit("modified")))
    changes = paired.select("path", "scan_no", change.alias("change")).filter(F.col("change").isNotNull())
    # A file still present at the last scan has a "next scan" that does not exist: the inner
    # join with the scan numbers drops it.
    return changes.join(scans, on="scan_no").select("scan_at", "path", "change")
