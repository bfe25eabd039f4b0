"""Gold tables stated as plain SQL (DuckDB dialect) over the landed tables, for cross-checking.

Each constant is one self-contained query over the views ``bronze_clients``, ``bronze_achats``
and ``bronze_promo``, built on the silver statements of ``strata.plans.silver_sql``.  Money is
summed as exact decimals; a rounded mean is computed on scaled integers, so that half-way values
round half up exactly, not as the nearest double happens to fall.
"""

from strata.plans.silver_sql import SILVER_CTES

# The generation stamp the catalog's gold tables echo.
GENERATED_AT = "2026-06-30T00:00:00"

_SCALE = "10000000000"


def _sum(col: str) -> str:
    return f"sum(CAST({col} AS DECIMAL(38,10)))"


def _money(s: str) -> str:
    return f"CAST(round({s}, 2) AS DOUBLE)"


def _mean2(s: str, n: str) -> str:
    """round half up (s / n, 2) for s >= 0, 0.0 when n is 0."""
    scaled = f"CAST({s} * {_SCALE} AS HUGEINT)"
    return (f"CASE WHEN {n} = 0 THEN 0.0 ELSE "
            f"CAST((200 * {scaled} + {n} * {_SCALE}) // (2 * {n} * {_SCALE}) AS DOUBLE) / 100 END")


def _sales(*keys: str, avg: bool = True) -> str:
    cols = ", ".join(keys)
    s, n = _sum("montant"), "count(DISTINCT id_achat)"
    avg_col = f", {_mean2(s, n)} AS avg_order_value" if avg else ""
    return (f"SELECT {cols}, {_money(s)} AS revenue, {n} AS orders, count(DISTINCT id_client) AS customers"
            f"{avg_col} FROM fact_achats GROUP BY ALL")


def _promos(*keys: str) -> str:
    cols = ", ".join(keys)
    return (f"SELECT {cols}, count(*) AS promos_count, count(DISTINCT id_client) AS clients, "
            f"{_mean2(_sum('promo_value'), 'count(*)')} AS avg_value FROM fact_promos GROUP BY ALL")


_GOLD_CTES = SILVER_CTES + """,
dim_clients AS (SELECT id_client, nom, email, pays, date_inscription FROM clients_clean),
dim_produits AS (
  SELECT CAST(row_number() OVER (ORDER BY produit) AS INTEGER) AS id_produit, produit
  FROM (SELECT DISTINCT produit FROM achats_clean WHERE produit IS NOT NULL)),
fact_achats AS (
  SELECT a.id_achat, a.id_client, p.id_produit, a.produit, a.date_achat, a.montant, c.pays
  FROM achats_clean a
  LEFT JOIN dim_produits p ON p.produit = a.produit
  LEFT JOIN clients_clean c ON c.id_client = a.id_client),
fact_promos AS (
  SELECT p.promo_id, p.id_client, p.promo_name, p.promo_value, c.pays
  FROM promo_clean p LEFT JOIN clients_clean c ON c.id_client = p.id_client)"""


def _with(body: str) -> str:
    return f"WITH {_GOLD_CTES}\n{body}"


def _calendar(days: str) -> str:
    return ("SELECT d AS date, year(d) AS year, month(d) AS month, monthname(d) AS month_name, "
            "week(d) AS week, day(d) AS day, dayname(d) AS day_name, quarter(d) AS quarter "
            f"FROM ({days}) WHERE d IS NOT NULL")


DIM_CLIENTS_SQL = _with("SELECT * FROM dim_clients")
DIM_PRODUITS_SQL = _with("SELECT * FROM dim_produits")
DIM_PROMOS_SQL = _with("SELECT promo_id, promo_name, promo_value FROM promo_clean")
DIM_DATE_SQL = _with(_calendar(
    "SELECT CAST(unnest(generate_series(min(date_achat), max(date_achat), INTERVAL 1 DAY)) AS DATE) AS d "
    "FROM achats_clean"))
DIM_DATE_SPARSE_SQL = _with(_calendar("SELECT DISTINCT date_achat AS d FROM achats_clean"))
FACT_ACHATS_SQL = _with("SELECT * FROM fact_achats")
FACT_PROMOS_SQL = _with("SELECT * FROM fact_promos")
PURCHASE_DATE_BOUNDS_SQL = _with("SELECT min(date_achat) AS first_date, max(date_achat) AS last_date FROM achats_clean")
RUN_STATS_SQL = _with(
    "SELECT (SELECT count(*) FROM dim_clients) AS dim_clients_rows, (SELECT count(*) FROM fact_achats) AS "
    "fact_achats_rows, (SELECT count(*) FROM fact_promos) AS fact_promos_rows")

KPI_GLOBAL_SQL = _with(
    f"SELECT coalesce({_money(_sum('montant'))}, 0.0) AS total_revenue, count(DISTINCT id_achat) AS total_orders, "
    f"count(DISTINCT id_client) AS unique_customers, "
    f"{_mean2('coalesce(' + _sum('montant') + ', 0)', 'count(DISTINCT id_achat)')} AS avg_order_value, "
    f"'{GENERATED_AT}' AS generated_at FROM fact_achats")
KPI_BY_COUNTRY_SQL = _with(_sales("pays"))
KPI_BY_PRODUCT_SQL = _with(_sales("id_produit", "produit"))
COUNTRY_MONTH_REVENUE_SQL = _with(
    _sales("pays", "strftime(date_achat, '%Y-%m') AS month"))
AGG_DAY_SQL = _with(_sales("strftime(date_achat, '%Y-%m-%d') AS day", avg=False))
AGG_WEEK_SQL = _with(_sales("isoyear(date_achat) AS year", "week(date_achat) AS week", avg=False))
AGG_MONTH_SQL = _with(_sales("strftime(date_achat, '%Y-%m') AS month", avg=False))
REVENUE_BY_QUARTER_SQL = _with(_sales("year(date_achat) AS year", "quarter(date_achat) AS quarter", avg=False))
REVENUE_SERIES_SQL = _with(
    f"SELECT strftime(date_achat, '%Y-%m-%d') AS day, {_money(_sum('montant'))} AS revenue FROM fact_achats "
    "GROUP BY ALL ORDER BY day")

PROMO_KPI_GLOBAL_SQL = _with(
    "SELECT count(*) AS total_promos, count(DISTINCT id_client) AS unique_clients_with_promo, "
    f"count(DISTINCT promo_id) AS unique_promo_ids, "
    f"{_mean2('coalesce(' + _sum('promo_value') + ', 0)', 'count(*)')} AS avg_promo_value, "
    f"'{GENERATED_AT}' AS generated_at FROM fact_promos")
PROMO_KPI_BY_NAME_SQL = _with(_promos("promo_id", "promo_name"))
PROMO_KPI_BY_NAME_ONLY_SQL = _with(_promos("promo_name"))
PROMO_KPI_BY_COUNTRY_SQL = _with(_promos("pays"))
