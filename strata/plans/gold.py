"""Gold layer: star schema, KPI tables and time rollups built from the clean tables.

Purchases and promotions are never joined to each other.  The product dimension is bounded by the
product allow-list, so it is the one side broadcast by hint; customers are looked up with a plain
join that Spark sizes itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import calendar_columns, day_text, iso_week, iso_year, month_text
from strata.operators.lookup import attach_parent, lookup_small
from strata.operators.measures import promo_by, promo_total, sales_by, sales_total

GOLD_TABLES = (
    "dim_clients", "dim_produits", "dim_date", "dim_promos", "fact_achats", "fact_promos",
    "kpi_global", "kpi_by_country", "kpi_by_product", "promo_kpi_global", "promo_kpi_by_name",
    "promo_kpi_by_country", "agg_day", "agg_week", "agg_month",
)


def dim_clients(clients_clean: DataFrame) -> DataFrame:
    """One descriptive row per clean customer, whether or not they bought."""
    return clients_clean.select("id_client", "nom", "email", "pays", "date_inscription")


def dim_produits(achats_clean: DataFrame) -> DataFrame:
    """Products bought in this run, numbered 1..N in code-point order of their names.

    The distinct products are bounded by the product allow-list, so numbering them with one
    unpartitioned window is a handful of rows.
    """
    products = achats_clean.select("produit").dropna().distinct()
    return products.select(
        F.row_number().over(Window.orderBy("produit")).cast("int").alias("id_produit"), "produit")


def purchase_date_bounds(achats_clean: DataFrame) -> DataFrame:
    """Earliest and latest clean purchase date; both NULL with no purchases."""
    return achats_clean.agg(F.min("date_achat").alias("first_date"), F.max("date_achat").alias("last_date"))


def dim_date(achats_clean: DataFrame, dense: bool = True) -> DataFrame:
    """Calendar of purchase dates: every day from the first to the last (dense), or only the days
    with a purchase (sparse).  Empty with no purchases."""
    if dense:
        bounds = purchase_date_bounds(achats_clean).dropna()
        days = bounds.select(F.explode(F.sequence("first_date", "last_date")).alias("d"))
    else:
        days = achats_clean.select(F.col("date_achat").alias("d")).distinct()
    return days.select(*calendar_columns(F.col("d")))


def dim_promos(promo_clean: DataFrame) -> DataFrame:
    return promo_clean.select("promo_id", "promo_name", "promo_value")


def fact_achats(achats_clean: DataFrame, produits: DataFrame, clients_clean: DataFrame | None = None) -> DataFrame:
    """One row per clean purchase with its product key and its customer's country.

    When ``achats_clean`` already carries ``pays`` (from the silver foreign-key join) the customer
    lookup is skipped.
    """
    if "pays" not in achats_clean.columns:
        if clients_clean is None:
            raise ValueError("fact_achats needs clients_clean to look up pays")
        achats_clean = attach_parent(achats_clean, clients_clean, "id_client", ["pays"])
    withkey = lookup_small(achats_clean, produits, "produit", ["id_produit"])
    return withkey.select("id_achat", "id_client", "id_produit", "produit", "date_achat", "montant", "pays")


def fact_promos(promo_clean: DataFrame, clients_clean: DataFrame | None = None) -> DataFrame:
    """One row per clean promotion with its customer's country."""
    if "pays" not in promo_clean.columns:
        if clients_clean is None:
            raise ValueError("fact_promos needs clients_clean to look up pays")
        promo_clean = attach_parent(promo_clean, clients_clean, "id_client", ["pays"])
    return promo_clean.select("promo_id", "id_client", "promo_name", "promo_value", "pays")


def kpi_global(fact: DataFrame, generated_at: str) -> DataFrame:
    return sales_total(fact).withColumn("generated_at", F.lit(generated_at))


def kpi_by_country(fact: DataFrame) -> DataFrame:
    """Sales measures per country, best revenue first, then country name."""
    return sales_by(fact, ["pays"]).orderBy(F.desc("revenue"), F.asc("pays"))


def kpi_by_product(fact: DataFrame) -> DataFrame:
    return sales_by(fact, ["id_produit", "produit"]).orderBy(F.desc("revenue"), F.asc("produit"))


SALES_COLUMNS = ("id_achat", "id_client", "produit", "date_achat", "montant", "pays")


def kpi_by_product_of_sales(sales: DataFrame) -> DataFrame:
    """``kpi_by_product`` from clean purchases that carry no product key.

    Products are numbered after the aggregation, over one row per product (bounded by the product
    allow-list), with the numbering ``dim_produits`` uses: 1..N by name over non-null products.
    A product dimension joined in would need a second pass over the purchases.
    """
    per = sales_by(sales, ["produit"])
    number = F.row_number().over(Window.orderBy(F.col("produit").asc_nulls_last()))
    keyed = per.withColumn("id_produit", F.when(F.col("produit").isNotNull(), number).cast("int"))
    return (keyed.select("id_produit", "produit", "revenue", "orders", "customers", "avg_order_value")
            .orderBy(F.desc("revenue"), F.asc("produit")))


def promo_kpi_global(fact: DataFrame, generated_at: str) -> DataFrame:
    return promo_total(fact).withColumn("generated_at", F.lit(generated_at))


def promo_kpi_by_name(fact: DataFrame, keys: Sequence[str] = ("promo_id", "promo_name")) -> DataFrame:
    """Promotion measures per (promo_id, promo_name) by default; pass ``keys=("promo_name",)``
    to group by the code name alone."""
    return promo_by(fact, list(keys)).orderBy(F.desc("promos_count"), *[F.asc(k) for k in keys])


def promo_kpi_by_country(fact: DataFrame) -> DataFrame:
    return promo_by(fact, ["pays"]).orderBy(F.desc("promos_count"), F.asc("pays"))


def agg_day(fact: DataFrame) -> DataFrame:
    """Sales per purchase day as 'yyyy-MM-dd'; days without sales are absent."""
    out = sales_by(fact, [F.col("date_achat")], with_avg=False)
    return out.select(day_text(F.col("date_achat")).alias("day"), "revenue", "orders", "customers").orderBy("day")


def agg_week(fact: DataFrame) -> DataFrame:
    """Sales per ISO 8601 week-year and week; distinct customers counted over the whole week."""
    keys = [iso_year(F.col("date_achat")).alias("year"), iso_week(F.col("date_achat")).alias("week")]
    return sales_by(fact, keys, with_avg=False).orderBy("year", "week")


def agg_month(fact: DataFrame) -> DataFrame:
    """Sales per calendar month as 'yyyy-MM'."""
    return sales_by(fact, [month_text(F.col("date_achat")).alias("month")], with_avg=False).orderBy("month")


def revenue_series(rollup: DataFrame) -> DataFrame:
    """The time column of a rollup (``day``, else ``month``) with its revenue, in time order."""
    t = "day" if "day" in rollup.columns else "month"
    return rollup.select(t, "revenue").orderBy(t)


def head_rows(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` rows in ``order``: a preview, planned as a top-k."""
    return df.orderBy(*order).limit(n)


def run_stats(dim_c: DataFrame, fact_a: DataFrame, fact_p: DataFrame) -> DataFrame:
    """Row counts of the customer dimension and both facts, as one row."""
    counts = (dim_c.select(F.lit("dim_clients_rows").alias("t"))
              .unionByName(fact_a.select(F.lit("fact_achats_rows").alias("t")))
              .unionByName(fact_p.select(F.lit("fact_promos_rows").alias("t"))))
    names = ("dim_clients_rows", "fact_achats_rows", "fact_promos_rows")
    return counts.agg(*[F.count_if(F.col("t") == n).alias(n) for n in names])


@dataclass
class Gold:
    """The fifteen gold tables of one run, built lazily from its clean tables."""

    clients_clean: DataFrame
    achats_clean: DataFrame
    promo_clean: DataFrame
    generated_at: str

    def __post_init__(self) -> None:
        self.dim_produits = dim_produits(self.achats_clean)
        self.fact_achats = fact_achats(self.achats_clean, self.dim_produits, self.clients_clean)
        self.fact_promos = fact_promos(self.promo_clean, self.clients_clean)

    def tables(self) -> dict[str, DataFrame]:
        fa, fp = self.fact_achats, self.fact_promos
        return {
            "dim_clients": dim_clients(self.clients_clean),
            "dim_produits": self.dim_produits,
            "dim_date": dim_date(self.achats_clean),
            "dim_promos": dim_promos(self.promo_clean),
            "fact_achats": fa,
            "fact_promos": fp,
            "kpi_global": kpi_global(fa, self.generated_at),
            "kpi_by_country": kpi_by_country(fa),
            "kpi_by_product": kpi_by_product(fa),
            "promo_kpi_global": promo_kpi_global(fp, self.generated_at),
            "promo_kpi_by_name": promo_kpi_by_name(fp),
            "promo_kpi_by_country": promo_kpi_by_country(fp),
            "agg_day": agg_day(fa),
            "agg_week": agg_week(fa),
            "agg_month": agg_month(fa),
        }
