"""Reports on customers over time as DuckDB statements over clean tables, for comparison with the DataFrame plans.

They read views ``clients_clean``, ``valid_clients`` (every valid customer row), ``fact_achats``,
``fact_promos`` and ``dim_date``.
"""

CLIENTS_HISTORY_SQL = """
WITH marked AS (
  SELECT *, row_number() OVER o = 1 OR (nom, email, date_inscription, pays) IS DISTINCT FROM
            lag((nom, email, date_inscription, pays)) OVER o AS starts
  FROM valid_clients WINDOW o AS (PARTITION BY id_client ORDER BY landed_at, src_file, src_line))
SELECT id_client, CAST(row_number() OVER o AS INTEGER) AS version_no, nom, email, date_inscription, pays,
       landed_at AS valid_from, lead(landed_at) OVER o AS valid_to, lead(id_client) OVER o IS NULL AS is_current
FROM marked WHERE starts WINDOW o AS (PARTITION BY id_client ORDER BY landed_at, src_file, src_line)
"""

ACTIVE_CUSTOMERS_SQL = """
WITH firsts AS (SELECT id_client, min(date_achat) AS d FROM fact_achats GROUP BY id_client)
SELECT date, (SELECT count(DISTINCT id_client) FROM fact_achats WHERE date_achat BETWEEN date - 29 AND date) AS active_customers,
       (SELECT count(*) FROM firsts WHERE d = date) AS new_customers
FROM dim_date
"""

SPEND_BY_PROMO_CODE_SQL = """
WITH spent AS (SELECT id_client, sum(CAST(montant AS DECIMAL(28, 6))) AS s FROM fact_achats GROUP BY id_client),
held AS (
  SELECT DISTINCT promo_name, id_client FROM fact_promos
  UNION ALL
  SELECT NULL, id_client FROM clients_clean WHERE id_client NOT IN (SELECT id_client FROM fact_promos)),
rows AS (SELECT promo_name, s IS NOT NULL AS bought, coalesce(s, 0) AS s FROM held LEFT JOIN spent USING (id_client)),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY promo_name ORDER BY s) AS k, count(*) OVER (PARTITION BY promo_name) AS n FROM rows)
SELECT promo_name, count(*) AS customers, count_if(bought) AS buyers, CAST(round(sum(s), 2) AS DOUBLE) AS revenue,
       CAST(round(CAST(sum(s) * 1000000 AS HUGEINT) // count(*) / 1000000.0, 2) AS DOUBLE) AS revenue_per_customer,
       CAST(sum(s) FILTER (k IN ((n + 1) // 2, n // 2 + 1)) AS DOUBLE) / any_value(CASE WHEN n % 2 = 0 THEN 2 ELSE 1 END) AS median_spend
FROM placed GROUP BY promo_name
"""

CUSTOMER_SEGMENTS_SQL = """
WITH buyers AS (
  SELECT id_client, any_value(pays) AS pays, date_diff('day', max(date_achat), DATE '2026-06-30') AS days, count(*) AS orders,
         sum(montant::DECIMAL(18,6)) AS total
  FROM fact_achats GROUP BY id_client)
SELECT id_client, pays, days AS recency_days, orders, round(total, 2)::DOUBLE AS revenue,
       1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS monetary_score
FROM buyers
"""
