"""Audits of one silver run: duplicates, reject reasons, per-file outcomes, late parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.quarantine import REASONS, first_per_key, is_valid
from strata.plans.retail import SOURCE_ORDER
from strata.plans.silver import Judged, Silver


def _judged(s: Silver):
    return (("clients", s.clients), ("achats", s.achats), ("promos", s.promo))


def rejected_distinct(j: Judged) -> DataFrame:
    """Rejected rows with identical typed data collapsed to the first copy in source order."""
    return first_per_key(j.rejected(), list(j.dataset.data_columns), SOURCE_ORDER)


def fk_sole_reason_counts(s: Silver) -> DataFrame:
    """Rejected rows whose only failed rule is the foreign key, for purchases and promotions."""
    def count(label: str, j: Judged) -> DataFrame:
        only_fk = F.col(REASONS) == F.array(F.lit("fk"))
        return j.frame.agg(F.count_if(only_fk).alias("rows")).select(F.lit(label).alias("table_name"), "rows")
    return count("achats", s.achats).unionByName(count("promos", s.promo))


def duplicate_keys(s: Silver) -> DataFrame:
    """Keys held by two or more valid rows: how many rows, how many distinct versions, and the
    position of the surviving row."""
    parts = []
    for label, j in _judged(s):
        key = j.dataset.key
        v = j.versions()
        per_key = v.groupBy(key).agg(
            F.sum("copies").alias("valid_rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min(F.struct(*[F.col(c) for c in SOURCE_ORDER])).alias("_kept"),
        )
        parts.append(per_key.filter(F.col("valid_rows") >= 2).select(
            F.lit(label).alias("dataset"), F.col(key).alias("key_value"),
            F.col("valid_rows").cast("bigint").alias("valid_rows"), "versions",
            F.col("_kept.src_file").alias("kept_src_file"), F.col("_kept.src_line").alias("kept_src_line")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reject_reason_mix(s: Silver) -> DataFrame:
    """Rejected rows per dataset and exact combination of failed rules."""
    parts = [j.rejected().groupBy(REASONS).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(label).alias("dataset"), REASONS, "rows") for label, j in _judged(s)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reject_rate_by_source_file(s: Silver) -> DataFrame:
    """Per delivered file: rows, clean rows, rejected rows and valid rows dropped as duplicates.

    Judged rows and clean rows are unioned and aggregated once by file, so no join is needed.
    """
    parts = []
    for label, j in (("clients", s.clients), ("achats", s.achats), ("promo", s.promo)):
        judged = j.frame.select(
            F.lit(label).alias("dataset"), "src_file", "landed_at", F.lit(1).alias("r"),
            F.when(is_valid(), 0).otherwise(1).alias("rej"), F.when(is_valid(), 1).otherwise(0).alias("val"),
            F.lit(0).alias("cl"))
        clean = j.clean().select(
            F.lit(label).alias("dataset"), "src_file", "landed_at", F.lit(0).alias("r"),
            F.lit(0).alias("rej"), F.lit(0).alias("val"), F.lit(1).alias("cl"))
        parts += [judged, clean]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    per_file = u.groupBy("src_file", "dataset").agg(
        F.min("landed_at").alias("landed_at"), F.sum("r").alias("rows"), F.sum("cl").alias("clean_rows"),
        F.sum("rej").alias("rejected_rows"), F.sum("val").alias("_valid"))
    return per_file.select(
        "src_file", "dataset", "landed_at", F.col("rows").cast("bigint").alias("rows"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        (F.col("_valid") - F.col("clean_rows")).cast("bigint").alias("dropped_rows"),
        (F.col("rejected_rows") / F.col("rows")).alias("reject_share"))


def late_parent_purchases(enriched_achats: DataFrame) -> DataFrame:
    """Clean purchases whose customer's clean row landed after the purchase row."""
    late = enriched_achats.filter(F.col("client_landed_at") > F.col("landed_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("landed_at"), F.col("client_landed_at"))
    return late.select(
        "id_achat", "id_client", F.col("landed_at").alias("purchase_landed_at"), "client_landed_at",
        (micros / F.lit(3_600_000_000.0)).alias("wait_hours"))


def landing_lag(bronze_achats: DataFrame) -> DataFrame:
    """Per purchase file: dated rows, rows landing more than 30 days after their purchase date,
    and the largest lag in days."""
    from strata.functions.coerce import to_date_ymd
    d = to_date_ymd(F.col("date_achat"))
    lag = F.datediff(F.to_date(F.col("landed_at")), d)
    rows = bronze_achats.select("src_file", "landed_at", d.alias("d"), lag.alias("lag"))
    return rows.groupBy("src_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("d").alias("dated_rows"),
        F.count_if(F.col("lag") > 30).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"))
