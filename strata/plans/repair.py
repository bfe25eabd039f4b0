"""Return quarantined rows to the clean tables when only their writing, or a missing customer, was at fault.

Repairs work on the delivered text, and the usual typing and rules judge the repaired rows again.  Customers
come first, so that purchases and promotions held back for want of their customer can return as well.
Clean rows are never replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import trim_unicode
from strata.operators.quarantine import first_per_key
from strata.plans import jobs
from strata.plans.retail import ACHATS, CLIENTS, COUNTRIES, POSITION, PRODUCTS, PROMO, SOURCE_ORDER, Dataset
from strata.plans.silver import AS_OF, build_silver, judge_dataset

#: Other spellings of allowed values, in small letters.
SPELLINGS = {"netherlands": "Netherland"}
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
WITH_TIME = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
DECIMAL_COMMA = r"^([0-9]+),([0-9]{2})$"

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WRITTEN, _REPAIRED = "_written_", "_repaired"


def allowed_spelling(text: Column, allowed: Sequence[str]) -> Column:
    """The allowed value that differs from the text only in the case of A-Z, or has this other spelling."""
    meant = {v.translate(str.maketrans(_CAPITALS, _SMALL)): v for v in allowed}
    meant |= {k: v for k, v in SPELLINGS.items() if v in allowed}
    names = F.create_map(*[F.lit(x) for pair in meant.items() for x in pair])
    return F.coalesce(F.try_element_at(names, F.translate(text, _CAPITALS, _SMALL)), text)


def plain_date(text: Column) -> Column:
    """A day-first date, or a date with a time of day, as year-month-day."""
    return F.regexp_replace(F.regexp_replace(text, DAY_FIRST, "$3-$2-$1"), WITH_TIME, "$1")


def decimal_point(text: Column) -> Column:
    return F.regexp_replace(text, DECIMAL_COMMA, "$1.$2")


REPAIRS = {
    CLIENTS.name: {"date_inscription": plain_date, "pays": lambda c: allowed_spelling(c, COUNTRIES)},
    ACHATS.name: {"date_achat": plain_date, "montant": decimal_point, "produit": lambda c: allowed_spelling(c, PRODUCTS)},
    PROMO.name: {"promo_value": decimal_point},
}


def _with_text(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Landed rows with a second copy of their text, which typing leaves alone."""
    return bronze.select("*", *[F.col(c).alias(_WRITTEN + c) for c in dataset.data_columns])


def repaired_text(rejected: DataFrame, dataset: Dataset) -> DataFrame:
    """The text of rejected rows after all repairs, and the names of the repaired columns."""
    repairs = REPAIRS[dataset.name]
    text = {c: trim_unicode(F.col(_WRITTEN + c)) for c in dataset.data_columns}
    better = {c: repairs[c](text[c]) if c in repairs else text[c] for c in dataset.data_columns}
    names = F.array_compact(F.array(*[F.when(~better[c].eqNullSafe(text[c]), F.lit(c)) for c in repairs]))
    return rejected.select(*[v.alias(c) for c, v in better.items()], names.alias(_REPAIRED), *POSITION)


@dataclass
class Repaired:
    """Clean and rejected rows of one dataset, and the rejected rows that return.

    ``returned`` has the typed data columns, ``repaired`` (names of repaired columns), the source position
    and, for purchases and promotions, the country of the customer.
    """

    clean: DataFrame
    rejected: DataFrame
    returned: DataFrame

    def clean_after(self) -> DataFrame:
        return self.clean.unionByName(self.returned.select(*[c for c in self.returned.columns if c in self.clean.columns]), allowMissingColumns=True)

    def rejected_after(self) -> DataFrame:
        """The quarantine without the returned rows, which are known by their source position."""
        return self.rejected.join(self.returned.select(*POSITION), list(POSITION), "left_anti").select(*self.rejected.columns)


def repair(bronze: Mapping[str, DataFrame], as_of: date = AS_OF) -> dict[str, Repaired]:
    """Judge landed rows, repair what was rejected, and judge that again; by dataset name.

    Of several repaired rows with one key the first in source order returns, and none if the key is clean.
    """
    silver = build_silver({d.name: _with_text(bronze[d.name], d) for d in (CLIENTS, ACHATS, PROMO)}, as_of)
    out, parents = {}, None
    for judged in (silver.clients, silver.achats, silver.promo):
        d = judged.dataset
        written = [_WRITTEN + c for c in d.data_columns]
        clean, rejected = judged.clean().drop(*written), judged.rejected()
        again = judge_dataset(repaired_text(rejected, d), d, as_of, parents, ("pays",) if parents is not None else ())
        valid = again.frame.where(F.size("reject_reasons") == 0)
        country = [F.col("_carried_pays").alias("pays")] if parents is not None else []
        valid = valid.select(*d.data_columns, *country, F.col(_REPAIRED).alias("repaired"), *POSITION)
        returned = first_per_key(valid.join(clean.select(d.key), d.key, "left_anti").select(*valid.columns), [d.key], SOURCE_ORDER)
        out[d.name] = Repaired(clean, rejected.drop(*written), returned)
        if parents is None:
            parents = clean.select("id_client", "pays").unionByName(returned.select("id_client", "pays"))
    return out


def returned_purchases(bronze: Mapping[str, DataFrame], as_of: date = AS_OF) -> DataFrame:
    """The purchases that return, with the columns that had to be repaired."""
    return repair(bronze, as_of)[ACHATS.name].returned.select(*ACHATS.data_columns, "pays", "repaired", "src_file", "src_line")


def repair_run(spark: SparkSession, run: jobs.Run, as_of: date = AS_OF, generated_at: str | None = None) -> jobs.Run:
    """Publish a new run in which repaired rows have moved from the quarantine to the clean tables.

    The given run stays as it is.  The new one takes over its landed rows and its quality report, which
    counts what was delivered.
    """
    new = jobs.new_run(spark, run.root)
    bronze = jobs.read_run_bronze(spark, run)
    jobs.land_bronze(spark, new, bronze)
    tables = {}
    for name, part in repair(bronze, as_of).items():
        tables |= {f"{name}_clean": part.clean_after(), f"{name}_rejected": part.rejected_after()}
    tables["quality_report"] = run.read(spark, "silver", "quality_report")
    jobs.in_parallel([lambda df=df, name=name: df.write.parquet(new.path("silver", name)) for name, df in tables.items()])
    jobs.run_gold(spark, new, generated_at or datetime.now().strftime("%Y-%m-%dT%H:%M:%S"))
    return new
