"""The defect schedule stated as plain SQL (DuckDB dialect) over the landed tables, for tests."""

from strata.plans.silver_sql import ACHATS_CLEAN_SQL

INJECT_DEFECTS_SQL = f"""
WITH clean AS ({ACHATS_CLEAN_SQL}),
numbered AS (SELECT row_number() OVER (ORDER BY id_achat) AS i, * FROM clean),
copies AS (
  SELECT i, 'base' AS copy, id_achat, id_client, date_achat, montant, produit FROM numbered
  UNION ALL SELECT i, 'exact', id_achat, id_client, date_achat, montant, produit FROM numbered WHERE i % 101 = 0
  UNION ALL SELECT i, 'conflict', id_achat, id_client, date_achat, 1.00, produit FROM numbered WHERE i % 103 = 0),
texts AS (
  SELECT i, copy, CAST(id_achat AS VARCHAR) AS id_achat, CAST(id_client AS VARCHAR) AS id_client,
         strftime(date_achat, '%Y-%m-%d') AS date_achat, CAST(CAST(montant AS DECIMAL(20,2)) AS VARCHAR) AS montant,
         produit,
         CASE WHEN i % 37 = 0 THEN 37 WHEN i % 41 = 0 THEN 41 WHEN i % 43 = 0 THEN 43 WHEN i % 47 = 0 THEN 47
              WHEN i % 53 = 0 THEN 53 WHEN i % 59 = 0 THEN 59 WHEN i % 20 = 0 THEN 20 END AS d
  FROM copies)
SELECT i, copy,
  CASE WHEN d IN (37, 20) THEN NULL ELSE id_achat END AS id_achat,
  CASE WHEN d = 41 THEN '-1' WHEN d = 20 THEN NULL ELSE id_client END AS id_client,
  CASE WHEN d IN (43, 20) THEN '2099-01-01' ELSE date_achat END AS date_achat,
  CASE WHEN d = 47 THEN '-1.00' WHEN d = 53 THEN NULL WHEN d = 20 THEN '10000.00' ELSE montant END AS montant,
  CASE WHEN d = 59 THEN 'DragonEgg' WHEN d = 20 THEN NULL ELSE produit END AS produit
FROM texts
"""
