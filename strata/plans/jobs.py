"""The batch job: land raw rows (bronze), validate them (silver), build gold, publish the run.

Each layer reads what the previous layer wrote for the same run id and can be run alone, so a
failed layer is re-run without redoing the earlier ones.  Reading the written tables back also
cuts the lineage between layers: a lost executor in gold never forces silver to be recomputed.
The run pointer is appended only after every table of the run is written; until then readers keep
seeing the previous run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import GOLD_TABLES, Gold
from strata.plans.retail import DATASETS, POSITION
from strata.plans.runs import latest_run
from strata.plans.silver import AS_OF, build_silver
from strata.sources import lake

SILVER_TABLES = ("clients_clean", "clients_rejected", "achats_clean", "achats_rejected",
                 "promo_clean", "promo_rejected")
BRONZE_DATASETS = tuple(d.name for d in DATASETS)


@dataclass(frozen=True)
class Run:
    """Where one run lives."""

    root: str
    run_id: str

    def path(self, layer: str, table: str) -> str:
        return lake.table_path(self.root, self.run_id, layer, table)

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, table))


# Independent tables of a layer are written as concurrent Spark jobs from this many driver
# threads, so that small tables do not wait on each other's job start-up while cores are idle.
WRITERS = 4


def in_parallel(tasks: Iterable[Callable[[], object]], workers: int = WRITERS) -> list:
    """Run independent Spark actions from a few driver threads; the first failure is raised."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def _write(df: DataFrame, path: str) -> Callable[[], None]:
    return lambda: df.write.mode("overwrite").parquet(path)


def new_run(spark: SparkSession, root: str, run_id: str | None = None) -> Run:
    return Run(root, run_id or lake.new_run_id(spark, root))


# ---- bronze ---------------------------------------------------------------------------------

def land_bronze(spark: SparkSession, run: Run, bronze: Mapping[str, DataFrame]) -> None:
    """Write each landed dataset unchanged under the run: text columns plus source position.

    Fails before writing anything when a dataset lacks one of its columns.
    """
    for d in DATASETS:
        df = bronze[d.name]
        missing = [c for c in (*d.data_columns, *POSITION) if c not in df.columns]
        if missing:
            raise ValueError(f"bronze {d.name}: required columns missing: {missing}")
    writes = []
    for d in DATASETS:
        df = bronze[d.name]
        extras = [c for c in df.columns if c not in d.data_columns and c not in POSITION]
        text = [F.col(c).cast("string").alias(c) for c in (*d.data_columns, *extras)]
        writes.append(_write(df.select(*text, *POSITION), run.path("bronze", d.name)))
    in_parallel(writes)


def read_run_bronze(spark: SparkSession, run: Run) -> dict[str, DataFrame]:
    return {name: run.read(spark, "bronze", name) for name in BRONZE_DATASETS}


def landed_counts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per dataset: distinct source files and rows."""
    parts = [df.agg(F.lit(name).alias("dataset"), F.count_distinct("src_file").alias("files"),
                    F.count(F.lit(1)).alias("rows"))
             for name, df in bronze.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- silver ---------------------------------------------------------------------------------

def run_silver(spark: SparkSession, run: Run, as_of: date = AS_OF) -> None:
    """Judge the run's landed rows; write the six silver tables and the quality report.

    Customers are written first and read back as the parent of purchases and promotions.  Each
    judged dataset is kept (memory, spilling to disk) while its clean table, its quarantine and its
    counters are derived from it, so the landed rows are typed and judged once.
    """
    bronze = read_run_bronze(spark, run)
    first = build_silver(bronze, as_of)
    clients = first.clients.frame.persist(StorageLevel.MEMORY_AND_DISK)
    *_, client_counters = in_parallel([
        _write(first.clients.clean(), run.path("silver", "clients_clean")),
        _write(first.clients.rejected(), run.path("silver", "clients_rejected")),
        lambda: first.clients.counters().collect(),
    ])
    clients.unpersist()

    s = build_silver(bronze, as_of, clients_clean=run.read(spark, "silver", "clients_clean"))
    judged = (("achats", s.achats), ("promo", s.promo))
    frames = [j.frame.persist(StorageLevel.MEMORY_AND_DISK) for _, j in judged]
    tasks = []
    for name, j in judged:
        tasks += [_write(j.clean(), run.path("silver", f"{name}_clean")),
                  _write(j.rejected(), run.path("silver", f"{name}_rejected")),
                  j.counters().collect]
    results = in_parallel(tasks)
    for f in frames:
        f.unpersist()
    counters = [client_counters, results[2], results[5]]
    rows = [(r["metric"], r["value"]) for part in counters for r in part]
    report = spark.createDataFrame(rows, "metric string, value bigint")
    report.coalesce(1).write.mode("overwrite").parquet(run.path("silver", "quality_report"))


def write_clean(spark: SparkSession, bronze: Mapping[str, DataFrame], folder: str, as_of: date = AS_OF) -> list[DataFrame]:
    """Write only the clean tables of landed rows to a folder; returns customers, purchases and promotions.

    Purchases and promotions keep the country of their customer, so that gold need not look it up again.
    Source positions, which gold does not use, are left out.
    """
    paths = [f"{folder}/{d.name}_clean" for d in DATASETS]
    _write(build_silver(bronze, as_of).clients.clean(), paths[0])()
    s = build_silver(bronze, as_of, clients_clean=spark.read.parquet(paths[0]))
    in_parallel(_write(judged.clean(carry=("pays",)).drop(*POSITION), path) for judged, path in zip((s.achats, s.promo), paths[1:]))
    return [spark.read.parquet(path) for path in paths]


# ---- gold -----------------------------------------------------------------------------------

def write_gold(spark: SparkSession, g: Gold, folder: str) -> None:
    """Write the fifteen gold tables to a folder; the two facts first, so only they join the customers."""
    facts = {"fact_achats": g.fact_achats, "fact_promos": g.fact_promos}
    in_parallel(_write(df, f"{folder}/{name}") for name, df in facts.items())
    g.fact_achats, g.fact_promos = (spark.read.parquet(f"{folder}/{name}") for name in facts)
    in_parallel(_write(df, f"{folder}/{name}") for name, df in g.tables().items() if name not in facts)


def run_gold(spark: SparkSession, run: Run, generated_at: str | None = None, publish: bool = True) -> None:
    """Build the fifteen gold tables from the run's clean tables, then publish the run."""
    generated_at = generated_at or datetime.now().strftime("%Y-%m-%dT%H:%M:%S")
    g = Gold(run.read(spark, "silver", "clients_clean"), run.read(spark, "silver", "achats_clean"),
             run.read(spark, "silver", "promo_clean"), generated_at)
    write_gold(spark, g, f"{lake.run_dir(run.root, run.run_id)}/gold")
    if publish:
        lake.publish(spark, run.root, run.run_id, generated_at)


# ---- the whole job --------------------------------------------------------------------------

def full_refresh(spark: SparkSession, root: str, bronze: Mapping[str, DataFrame], as_of: date = AS_OF,
                 generated_at: str | None = None, run_id: str | None = None) -> Run:
    """Land, validate, build gold and publish one new run; returns where it was written."""
    run = new_run(spark, root, run_id)
    land_bronze(spark, run, bronze)
    run_silver(spark, run, as_of)
    run_gold(spark, run, generated_at)
    return run


def read_published(spark: SparkSession, root: str, gold_prefix: str | None, table: str) -> DataFrame:
    """One of the fifteen gold tables in the folder that a published pointer names."""
    if table not in GOLD_TABLES:
        raise ValueError(f"not a gold table: {table}")
    return spark.read.parquet(lake.published_path(root, gold_prefix, table))


def read_latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A gold table as readers currently see it: that of the newest published pointer.

    With nothing published yet, it is read from ``<root>/gold/<table>``, where a lake without run ids
    keeps it.
    """
    newest = latest_run(lake.read_pointers(spark, root)).select("gold_prefix").collect()
    return read_published(spark, root, newest[0]["gold_prefix"] if newest else None, table)


def table_counts(spark: SparkSession, run: Run, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """(layer, table_name, rows) for every table the run wrote in ``layers``.

    Each count reads one written Parquet table; the per-table counts are a few rows.
    """
    names = {"bronze": BRONZE_DATASETS, "silver": (*SILVER_TABLES, "quality_report"), "gold": GOLD_TABLES}
    tables = [(layer, t) for layer in layers for t in names[layer]]
    counts = in_parallel((lambda lt=lt: run.read(spark, *lt).count()) for lt in tables)
    rows = [(layer, t, n) for (layer, t), n in zip(tables, counts)]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")
