"""Silver tables stated as plain SQL (DuckDB dialect), as an independent statement of the rules.

Tests run these over the same Parquet tables, registered as views under their names, and compare
the result with the DataFrame plans of ``strata.plans.silver``.  Each constant is one
self-contained query.
"""

# Any Unicode white space: ASCII white space, vertical tab, next line and the separator classes.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"
_EMAIL = rf"[^@\s\x{{0B}}\x{{85}}\p{{Z}}]+@[^@\s\x{{0B}}\x{{85}}\p{{Z}}]+\.[^@\s\x{{0B}}\x{{85}}\p{{Z}}]+"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text(col: str) -> str:
    return f"nullif({_trim(col)}, '')"


def _key(col: str) -> str:
    t = _trim(col)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN try_cast(regexp_extract({t}, '^[+-]?[0-9]+') AS BIGINT) END")


def _date(col: str) -> str:
    t = _trim(col)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_cast(printf('%s-%02d-%02d', split_part({t}, '-', 1), "
            f"split_part({t}, '-', 2)::INT, split_part({t}, '-', 3)::INT) AS DATE) END")


def _number(col: str) -> str:
    t = _trim(col)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END")


AS_OF = "DATE '2026-06-30'"
COUNTRY_LIST = "'France','Germany','Spain','Italy','Belgium','Netherland','Switzerland','Portugal'"
PRODUCT_LIST = "'Laptop','Smartphone','Tablet','Headphones','Smartwatch','Camera','Printer','Monitor'"
PROMO_LIST = "'WELCOME10','SUMMER15','BLACKFRIDAY20','FREESHIP','VIP25','FLASH5','STUDENT12'"
POS = "src_file, src_line, landed_at"
ORDER = "landed_at, src_file, src_line"

_CLIENTS_JUDGED = f"""
clients_typed AS (
  SELECT {_key('id_client')} AS id_client, {_text('nom')} AS nom, {_text('email')} AS email,
         {_date('date_inscription')} AS date_inscription, {_text('pays')} AS pays, {POS}
  FROM bronze_clients),
clients_judged AS (
  SELECT *, list_filter([
      CASE WHEN id_client IS NULL THEN 'missing_id' END,
      CASE WHEN nom IS NULL THEN 'missing_nom' END,
      CASE WHEN coalesce(regexp_full_match(email, '{_EMAIL}'), false) THEN NULL ELSE 'bad_email' END,
      CASE WHEN coalesce(date_inscription <= {AS_OF}, false) THEN NULL ELSE 'bad_date' END,
      CASE WHEN coalesce(pays IN ({COUNTRY_LIST}), false) THEN NULL ELSE 'bad_country' END],
    lambda x: x IS NOT NULL) AS reject_reasons
  FROM clients_typed),
clients_clean AS (
  SELECT id_client, nom, email, date_inscription, pays, {POS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id_client ORDER BY {ORDER}) AS rn
    FROM clients_judged WHERE len(reject_reasons) = 0) WHERE rn = 1)"""

_ACHATS_JUDGED = _CLIENTS_JUDGED + f""",
achats_typed AS (
  SELECT {_key('id_achat')} AS id_achat, {_key('id_client')} AS id_client,
         {_date('date_achat')} AS date_achat, {_number('montant')} AS montant,
         {_text('produit')} AS produit, {POS}
  FROM bronze_achats),
achats_judged AS (
  SELECT a.*, list_filter([
      CASE WHEN a.id_achat IS NULL THEN 'missing_id_achat' END,
      CASE WHEN a.id_client IS NULL THEN 'missing_id_client' END,
      CASE WHEN coalesce(a.date_achat <= {AS_OF}, false) THEN NULL ELSE 'bad_date' END,
      CASE WHEN coalesce(a.montant > 0 AND a.montant <= 5000, false) THEN NULL ELSE 'bad_montant' END,
      CASE WHEN coalesce(a.produit IN ({PRODUCT_LIST}), false) THEN NULL ELSE 'bad_produit' END,
      CASE WHEN a.id_client IN (SELECT id_client FROM clients_clean) THEN NULL ELSE 'fk' END],
    lambda x: x IS NOT NULL) AS reject_reasons
  FROM achats_typed a),
achats_clean AS (
  SELECT id_achat, id_client, date_achat, montant, produit, {POS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id_achat ORDER BY {ORDER}) AS rn
    FROM achats_judged WHERE len(reject_reasons) = 0) WHERE rn = 1)"""

_PROMO_ONLY = f""",
promo_typed AS (
  SELECT {_key('id_client')} AS id_client, {_key('promo_id')} AS promo_id,
         {_text('promo_name')} AS promo_name, {_number('promo_value')} AS promo_value, {POS}
  FROM bronze_promo),
promo_judged AS (
  SELECT p.*, list_filter([
      CASE WHEN p.id_client IS NULL THEN 'missing_id_client' END,
      CASE WHEN p.promo_id IS NULL THEN 'missing_promo_id' END,
      CASE WHEN p.promo_name IS NULL THEN 'missing_name' END,
      CASE WHEN coalesce(p.promo_name IN ({PROMO_LIST}), false) THEN NULL ELSE 'bad_name' END,
      CASE WHEN coalesce(p.promo_value > 0 AND p.promo_value <= 100, false) THEN NULL ELSE 'bad_value' END,
      CASE WHEN p.id_client IN (SELECT id_client FROM clients_clean) THEN NULL ELSE 'fk' END],
    lambda x: x IS NOT NULL) AS reject_reasons
  FROM promo_typed p),
promo_clean AS (
  SELECT id_client, promo_id, promo_name, promo_value, {POS} FROM (
    SELECT *, row_number() OVER (PARTITION BY promo_id ORDER BY {ORDER}) AS rn
    FROM promo_judged WHERE len(reject_reasons) = 0) WHERE rn = 1)"""

_PROMO_JUDGED = _CLIENTS_JUDGED + _PROMO_ONLY

# Every silver table as a common table expression, for statements that build on several of them.
SILVER_CTES = _ACHATS_JUDGED + _PROMO_ONLY

CLIENTS_CLEAN_SQL = f"WITH {_CLIENTS_JUDGED}\nSELECT * FROM clients_clean"
CLIENTS_REJECTED_SQL = f"WITH {_CLIENTS_JUDGED}\nSELECT * FROM clients_judged WHERE len(reject_reasons) > 0"
ACHATS_CLEAN_SQL = f"WITH {_ACHATS_JUDGED}\nSELECT * FROM achats_clean"
ACHATS_REJECTED_SQL = f"WITH {_ACHATS_JUDGED}\nSELECT * FROM achats_judged WHERE len(reject_reasons) > 0"
PROMO_CLEAN_SQL = f"WITH {_PROMO_JUDGED}\nSELECT * FROM promo_clean"
PROMO_REJECTED_SQL = f"WITH {_PROMO_JUDGED}\nSELECT * FROM promo_judged WHERE len(reject_reasons) > 0"

# Purchase rows without a clean customer, whatever else is wrong with them.
ACHATS_ORPHANS_SQL = (f"WITH {_ACHATS_JUDGED}\nSELECT id_achat, id_client, src_file, src_line "
                      "FROM achats_judged WHERE list_contains(reject_reasons, 'fk')")
PROMO_ORPHANS_SQL = (f"WITH {_PROMO_JUDGED}\nSELECT promo_id, id_client, src_file, src_line "
                     "FROM promo_judged WHERE list_contains(reject_reasons, 'fk')")
