"""Silver layer: typed, validated, quarantined and deduplicated tables, and quality counters.

Customers are judged first, because purchases and promotions are valid only when their customer
is a clean customer.  The foreign-key check is one left join that sets a flag, so a row without a
parent is rejected together with all its other faults (rather than being checked only after the
other rules passed).  The join can also carry the customer's country along, which lets the gold
purchase fact skip a second join on the same key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.lookup import MATCHED, attach_parent
from strata.operators.quarantine import (
    REASONS, first_valid_per_key, is_valid, judge, rejected_rows, rule_counts, valid_rows, versions,
)
from strata.operators.rules import Rule
from strata.plans.retail import ACHATS, CLIENTS, PROMO, SOURCE_ORDER, Dataset

AS_OF = date(2026, 6, 30)

# Customer columns the foreign-key join carries onto purchases and promotions, by new name.
# Columns a query does not use are pruned from the join by the optimizer.
PARENT_CARRY = {"pays": "pays", "date_inscription": "date_inscription", "client_landed_at": "landed_at"}
# What their names begin with in judged rows, where a delivered column may have the same name.
CARRIED = "_carried_"


@dataclass
class Judged:
    """A typed dataset with every rule evaluated on every row."""

    dataset: Dataset
    frame: DataFrame
    rules: list[Rule]
    columns: list[str]
    carried: tuple[str, ...] = field(default=())

    def valid(self) -> DataFrame:
        return valid_rows(self.frame).select(*self.columns)

    def clean(self, carry: Sequence[str] = ()) -> DataFrame:
        """One row per key: the first valid row in source order.

        ``carry`` names columns of its customer to add; they replace delivered columns of the same name.
        """
        own = [c for c in self.columns if c not in carry]
        carried = [CARRIED + c for c in carry]
        rows = first_valid_per_key(self.frame, [self.dataset.key], SOURCE_ORDER, [*own, *carried])
        return rows.select(*own, *[F.col(c).alias(name) for c, name in zip(carried, carry)])

    def rejected(self) -> DataFrame:
        """Every row failing at least one rule, with the failed rules; copies each appear."""
        return rejected_rows(self.frame).select(*self.columns, REASONS)

    def versions(self) -> DataFrame:
        """Distinct valid rows over the typed data columns, with the first position of each."""
        return versions(self.valid(), self.dataset.data_columns, SOURCE_ORDER)

    def orphans(self) -> DataFrame:
        """Rows whose parent key is NULL or not a clean parent, whatever their other faults."""
        return self.frame.filter(F.col(MATCHED).isNull())

    def counters(self) -> DataFrame:
        """The dataset's quality counters as (metric, value) rows.

        One aggregate over one pass of the judged rows: clean rows are the distinct keys among
        valid rows (every rule set requires the key), and for datasets with a parent the exact
        copies are the valid rows minus the distinct valid rows over the data columns.
        """
        p = self.dataset.counter_prefix
        valid = is_valid()
        aggs = [
            F.count(F.lit(1)).alias(f"{p}_total"),
            F.count_if(valid).alias("_valid"),
            F.count_if(~valid).alias(f"{p}_rejected"),
            F.count_distinct(F.when(valid, F.col(self.dataset.key))).alias(f"{p}_clean"),
            *rule_counts(self.frame, self.rules, p),
        ]
        derived = {f"{p}_deduplicated": F.col("_valid") - F.col(f"{p}_clean")}
        if self.dataset.parent_key is not None:
            rows = F.struct(*[F.col(c) for c in self.dataset.data_columns])
            aggs.append(F.count_distinct(F.when(valid, rows)).alias("_distinct"))
            derived = {
                f"{p}_deduplicated_exact": F.col("_valid") - F.col("_distinct"),
                f"{p}_deduplicated_by_id": F.col("_distinct") - F.col(f"{p}_clean"),
            }
        names = [f"{p}_total", f"{p}_clean", f"{p}_rejected", *derived,
                 *[f"{p}_rejected_{r.name}" for r in self.rules]]
        wide = self.frame.agg(*aggs)
        return _long(wide.select(*[(derived[n] if n in derived else F.col(n)).alias(n) for n in names]))


def _long(one_row: DataFrame) -> DataFrame:
    """A one-row aggregate as (metric, value) rows."""
    return one_row.unpivot([], one_row.columns, "metric", "value").select(
        "metric", F.col("value").cast("bigint").alias("value"))


def judge_dataset(bronze: DataFrame, dataset: Dataset, as_of: date = AS_OF,
                  parents: DataFrame | None = None, carry: Sequence[str] = (), few: bool = False) -> Judged:
    """Type a landed dataset, look up its parent if it has one, and evaluate its rules.

    ``few`` says that the rows are few beside the parents.
    """
    typed = dataset.typed(bronze)
    columns = list(typed.columns)
    if dataset.parent_key is not None:
        if parents is None:
            raise ValueError(f"{dataset.name} needs its parent table")
        typed = attach_parent(typed, parents, dataset.parent_key, carry, CARRIED, few)
    rules = dataset.rules(as_of)
    return Judged(dataset, judge(typed, rules), rules, columns, tuple(carry))


@dataclass
class Silver:
    """The three judged datasets of one run."""

    clients: Judged
    achats: Judged
    promo: Judged

    def clients_clean(self) -> DataFrame:
        return self.clients.clean()

    def tables(self) -> dict[str, DataFrame]:
        """The six silver tables by name."""
        return {
            "clients_clean": self.clients.clean(),
            "clients_rejected": self.clients.rejected(),
            "achats_clean": self.achats.clean(),
            "achats_rejected": self.achats.rejected(),
            "promo_clean": self.promo.clean(),
            "promo_rejected": self.promo.rejected(),
        }

    def quality_report(self) -> DataFrame:
        """The 31 counters: totals, clean, rejected, duplicates and one per rule."""
        return (self.clients.counters()
                .unionByName(self.achats.counters())
                .unionByName(self.promo.counters()))


def build_silver(bronze: Mapping[str, DataFrame], as_of: date = AS_OF,
                 clients_clean: DataFrame | None = None) -> Silver:
    """Judge the three landed datasets of one run.

    ``bronze`` maps 'clients', 'achats' and 'promo' to their landed rows.  Purchases carry the
    customer's country from the foreign-key join, for the gold purchase fact.
    """
    clients = judge_dataset(bronze["clients"], CLIENTS, as_of)
    clean = clients_clean if clients_clean is not None else clients.clean()
    parents = clean.select("id_client", *PARENT_CARRY.values())
    carry = tuple(PARENT_CARRY)
    achats = judge_dataset(bronze["achats"], ACHATS, as_of, parents.toDF("id_client", *carry), carry=carry)
    promo = judge_dataset(bronze["promo"], PROMO, as_of, parents.toDF("id_client", *carry), carry=carry)
    return Silver(clients, achats, promo)
