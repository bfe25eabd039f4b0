"""The retail data model: datasets, their typing, their rules and their allow-lists.

Three datasets land as text: customers (``clients``), purchases (``achats``) and promotions
(``promo``).  Column names are part of the published tables and stay as the source delivers them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.coerce import to_date_ymd, to_finite_number, to_key
from strata.functions.text import clean_text
from strata.operators import rules as R
from strata.operators.lookup import MATCHED

# Allowed country names, exactly as accepted (case matters; "Netherland" is the source spelling).
COUNTRIES = ("France", "Germany", "Spain", "Italy", "Belgium", "Netherland", "Switzerland", "Portugal")
# Allowed product names.
PRODUCTS = ("Laptop", "Smartphone", "Tablet", "Headphones", "Smartwatch", "Camera", "Printer", "Monitor")
# Allowed promotion codes.
PROMO_CODES = ("WELCOME10", "SUMMER15", "BLACKFRIDAY20", "FREESHIP", "VIP25", "FLASH5", "STUDENT12")

# Shape of a valid e-mail address.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
# Amount bounds: 0 < montant <= 5000 and 0 < promo_value <= 100.
MONTANT_RANGE = (0.0, 5000.0)
PROMO_VALUE_RANGE = (0.0, 100.0)

# Where a landed row came from; source order is landed_at, then src_file, then src_line.
POSITION = ("src_file", "src_line", "landed_at")
SOURCE_ORDER = ("landed_at", "src_file", "src_line")


@dataclass(frozen=True)
class Dataset:
    """One landed dataset: its data columns with their typing, its key and its rules."""

    name: str                      # dataset name, as in landing/<name>/ and the bronze table
    counter_prefix: str            # prefix of its quality counters
    typing: dict[str, Callable[[Column], Column]]
    key: str
    parent_key: str | None
    rules: Callable[[date], list[R.Rule]]

    @property
    def data_columns(self) -> tuple[str, ...]:
        return tuple(self.typing)

    def typed(self, bronze: DataFrame) -> DataFrame:
        """Typed data columns and any others in the order of the source, then the source position."""
        missing = [c for c in (*self.data_columns, *POSITION) if c not in bronze.columns]
        if missing:
            raise ValueError(f"{self.name}: required columns missing: {missing}")
        columns = [c for c in bronze.columns if c not in POSITION]
        return bronze.select(*[self.typing[c](F.col(c)).alias(c) if c in self.typing else F.col(c) for c in columns], *POSITION)


def _text(c: Column) -> Column:
    return clean_text(c)


def _client_rules(as_of: date) -> list[R.Rule]:
    return [
        R.required("missing_id", F.col("id_client")),
        R.required("missing_nom", F.col("nom")),
        R.pattern("bad_email", F.col("email"), EMAIL_PATTERN),
        R.not_after("bad_date", F.col("date_inscription"), as_of),
        R.allowed("bad_country", F.col("pays"), COUNTRIES),
    ]


def _achat_rules(as_of: date) -> list[R.Rule]:
    return [
        R.required("missing_id_achat", F.col("id_achat")),
        R.required("missing_id_client", F.col("id_client")),
        R.not_after("bad_date", F.col("date_achat"), as_of),
        R.in_range("bad_montant", F.col("montant"), *MONTANT_RANGE),
        R.allowed("bad_produit", F.col("produit"), PRODUCTS),
        R.has_parent("fk", F.col(MATCHED)),
    ]


def _promo_rules(as_of: date) -> list[R.Rule]:
    return [
        R.required("missing_id_client", F.col("id_client")),
        R.required("missing_promo_id", F.col("promo_id")),
        R.required("missing_name", F.col("promo_name")),
        R.allowed("bad_name", F.col("promo_name"), PROMO_CODES),
        R.in_range("bad_value", F.col("promo_value"), *PROMO_VALUE_RANGE),
        R.has_parent("fk", F.col(MATCHED)),
    ]


CLIENTS = Dataset(
    name="clients",
    counter_prefix="clients",
    typing={"id_client": to_key, "nom": _text, "email": _text, "date_inscription": to_date_ymd, "pays": _text},
    key="id_client",
    parent_key=None,
    rules=_client_rules,
)

ACHATS = Dataset(
    name="achats",
    counter_prefix="achats",
    typing={"id_achat": to_key, "id_client": to_key, "date_achat": to_date_ymd,
            "montant": to_finite_number, "produit": _text},
    key="id_achat",
    parent_key="id_client",
    rules=_achat_rules,
)

PROMO = Dataset(
    name="promo",
    counter_prefix="promos",
    typing={"id_client": to_key, "promo_id": to_key, "promo_name": _text, "promo_value": to_finite_number},
    key="promo_id",
    parent_key="id_client",
    rules=_promo_rules,
)

DATASETS: Sequence[Dataset] = (CLIENTS, ACHATS, PROMO)
