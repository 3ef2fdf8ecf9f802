"""DuckDB SQL stating what the breakdown jobs return (see ``spend_sql``)."""

MONEY = "CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE)"

SERVICE_MONTH_COST_SQL = f"""
SELECT invoice.month AS invoice_month, service.description AS service, currency,
       {MONEY} AS cost, count(*) AS lines, count(DISTINCT project.id) AS projects
FROM billing_export GROUP BY 1, 2, 3
"""

REGION_COST_SQL = f"""
SELECT invoice.month AS invoice_month, location.region AS region, currency, {MONEY} AS cost, count(*) AS lines
FROM billing_export GROUP BY 1, 2, 3
"""

LABEL_COST_ALLOCATION_SQL = """
WITH t AS (
  SELECT invoice.month AS invoice_month, currency, list_filter(labels, lambda x: x.key = 'team')[1].value AS team,
         CAST(cost AS DECIMAL(18, 6)) AS c
  FROM billing_export
), g AS (
  SELECT invoice_month, currency, team, sum(c) AS cost, count(*) AS lines FROM t GROUP BY 1, 2, 3
)
SELECT invoice_month, currency, team, CAST(cost AS DOUBLE) AS cost, lines,
       CASE WHEN sum(cost) OVER (PARTITION BY invoice_month, currency) = 0 THEN NULL
            ELSE CAST(cost AS DOUBLE) / CAST(sum(cost) OVER (PARTITION BY invoice_month, currency) AS DOUBLE) END AS share
FROM g
"""

LABEL_INVENTORY_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, labels FROM billing_export),
e AS (SELECT rid, unnest(labels) AS l FROM r)
SELECT l.key AS label_key, count(DISTINCT rid) AS lines, count(*) AS entries,
       count(DISTINCT l.value) AS distinct_values, CAST(max(length(l.value)) AS INTEGER) AS max_value_chars
FROM e GROUP BY 1
"""

TOP_SKUS_PER_PROJECT_SQL = """
WITH g AS (
  SELECT project.id AS project_id, currency, sku.id AS sku_id, sum(CAST(cost AS DECIMAL(18, 6))) AS cost,
         min(sku.description) AS sku_description
  FROM billing_export
  WHERE invoice.month = '202612' AND project.id IS NOT NULL AND project.id <> ''
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY project_id, currency ORDER BY cost DESC, sku_id ASC NULLS FIRST) AS rank FROM g
)
SELECT project_id, currency, CAST(rank AS INTEGER) AS rank, sku_id, sku_description, CAST(cost AS DOUBLE) AS cost
FROM r WHERE rank <= 5
"""

TOP_PROJECTS_BY_MONTH_SQL = """
WITH g AS (
  SELECT invoice.month AS invoice_month, currency, project.id AS project_id, sum(CAST(cost AS DECIMAL(18, 6))) AS cost
  FROM billing_export GROUP BY 1, 2, 3
), t AS (
  SELECT *, sum(cost) OVER (PARTITION BY invoice_month, currency) AS total FROM g
), r AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_month, currency ORDER BY cost DESC, project_id) AS rank
  FROM t WHERE project_id IS NOT NULL AND project_id <> ''
)
SELECT invoice_month, currency, CAST(rank AS INTEGER) AS rank, project_id, CAST(cost AS DOUBLE) AS cost,
       CASE WHEN total = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM r WHERE rank <= 10
"""

MONTH_OVER_MONTH_CHANGE_SQL = """
WITH g AS (
  SELECT project.id AS project_id, currency, invoice.month AS invoice_month, sum(CAST(cost AS DECIMAL(18, 6))) AS cost
  FROM billing_export GROUP BY 1, 2, 3
)
SELECT a.project_id, a.currency, a.invoice_month, CAST(a.cost AS DOUBLE) AS cost,
       CAST(coalesce(b.cost, 0) AS DOUBLE) AS prev_cost, CAST(a.cost - coalesce(b.cost, 0) AS DOUBLE) AS change,
       CASE WHEN coalesce(b.cost, 0) <= 0 THEN NULL ELSE CAST(a.cost AS DOUBLE) / CAST(b.cost AS DOUBLE) END AS ratio
FROM g a LEFT JOIN g b
  ON a.project_id IS NOT DISTINCT FROM b.project_id AND a.currency IS NOT DISTINCT FROM b.currency
 AND b.invoice_month = strftime(strptime(a.invoice_month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m')
"""

COST_SHARE_BY_SERVICE_SQL = """
WITH g AS (
  SELECT project.id AS project_id, currency, invoice.month AS invoice_month, service.description AS service,
         sum(CAST(cost AS DECIMAL(18, 6))) AS cost
  FROM billing_export GROUP BY 1, 2, 3, 4
), t AS (SELECT *, sum(cost) OVER (PARTITION BY project_id, currency, invoice_month) AS total FROM g)
SELECT project_id, currency, invoice_month, service, CAST(cost AS DOUBLE) AS cost,
       CASE WHEN total <= 0 THEN NULL ELSE CAST(cost AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM t
"""

CREDIT_SUMMARY_SQL = """
WITH e AS (SELECT invoice.month AS invoice_month, currency, project.id AS project_id, unnest(credits) AS c FROM billing_export)
SELECT invoice_month, c.type AS credit_type, currency, CAST(sum(CAST(c.amount AS DECIMAL(18, 6))) AS DOUBLE) AS amount,
       count(*) AS entries, count(DISTINCT project_id) AS projects
FROM e GROUP BY 1, 2, 3
"""

INVOICE_MONTH_TOTALS_SQL = """
WITH r AS (
  SELECT billing_account_id, invoice.month AS invoice_month, project.id AS project_id, currency,
         CAST(cost AS DECIMAL(18, 6)) AS c,
         coalesce((SELECT sum(CAST(x.amount AS DECIMAL(18, 6))) FROM unnest(credits) AS t(x)), 0) AS cr
  FROM billing_export
)
SELECT billing_account_id, invoice_month, project_id, currency, CAST(sum(c) AS DOUBLE) AS cost,
       CAST(sum(cr) AS DOUBLE) AS credits, CAST(sum(c) + sum(cr) AS DOUBLE) AS net_cost, count(*) AS lines
FROM r GROUP BY 1, 2, 3, 4
"""

COST_ROLLUP_SQL = """
WITH r AS (
  SELECT invoice.month AS invoice_month, currency, billing_account_id, project.id AS project_id,
         service.description AS service, CAST(cost AS DECIMAL(18, 6)) AS c
  FROM billing_export
)
SELECT invoice_month, currency, 3 AS level, billing_account_id, project_id, service, CAST(sum(c) AS DOUBLE) AS cost, count(*) AS lines
FROM r GROUP BY invoice_month, currency, billing_account_id, project_id, service
UNION ALL
SELECT invoice_month, currency, 2, billing_account_id, project_id, NULL, CAST(sum(c) AS DOUBLE), count(*)
FROM r GROUP BY invoice_month, currency, billing_account_id, project_id
UNION ALL
SELECT invoice_month, currency, 1, billing_account_id, NULL, NULL, CAST(sum(c) AS DOUBLE), count(*)
FROM r GROUP BY invoice_month, currency, billing_account_id
UNION ALL
SELECT invoice_month, currency, 0, NULL, NULL, NULL, CAST(sum(c) AS DOUBLE), count(*)
FROM r GROUP BY invoice_month, currency
"""

UNATTRIBUTED_COST_ALLOCATION_SQL = """
WITH g AS (
  SELECT billing_account_id, invoice.month AS invoice_month, currency,
         CASE WHEN project.id IS NULL OR project.id = '' THEN NULL ELSE project.id END AS project_id,
         sum(CAST(cost AS DECIMAL(18, 6))) AS cost
  FROM billing_export GROUP BY 1, 2, 3, 4
), u AS (
  SELECT billing_account_id, invoice_month, currency, sum(cost) AS u FROM g WHERE project_id IS NULL GROUP BY 1, 2, 3
), p AS (
  SELECT *, sum(cost) OVER (PARTITION BY billing_account_id, invoice_month, currency) AS ptotal
  FROM g WHERE project_id IS NOT NULL AND cost > 0
)
SELECT p.billing_account_id, p.invoice_month, p.currency, p.project_id, CAST(p.cost AS DOUBLE) AS own_cost,
       CAST(p.cost AS DOUBLE) / CAST(p.ptotal AS DOUBLE) AS share,
       CAST(coalesce(u.u, 0) AS DOUBLE) * CAST(p.cost AS DOUBLE) / CAST(p.ptotal AS DOUBLE) AS allocated,
       CAST(p.cost AS DOUBLE) + CAST(coalesce(u.u, 0) AS DOUBLE) * CAST(p.cost AS DOUBLE) / CAST(p.ptotal AS DOUBLE) AS total
FROM p LEFT JOIN u
  ON p.billing_account_id IS NOT DISTINCT FROM u.billing_account_id
 AND p.invoice_month IS NOT DISTINCT FROM u.invoice_month AND p.currency IS NOT DISTINCT FROM u.currency
"""

CURRENCY_MIX_PROJECTS_SQL = """
WITH g AS (
  SELECT project.id AS project_id, invoice.month AS invoice_month, currency, sum(CAST(cost AS DECIMAL(18, 6))) AS cost
  FROM billing_export WHERE project.id IS NOT NULL AND project.id <> '' GROUP BY 1, 2, 3
)
SELECT project_id, invoice_month, list(currency ORDER BY currency) AS currencies,
       map_from_entries(list({'k': currency, 'v': CAST(cost AS DOUBLE)} ORDER BY currency)) AS cost_by_currency
FROM g GROUP BY 1, 2 HAVING count(*) >= 2
"""

USD_NORMALISED_COST_SQL = """
SELECT invoice.month AS invoice_month, project.id AS project_id,
       coalesce(sum(cost / currency_conversion_rate) FILTER (WHERE currency_conversion_rate IS NOT NULL AND currency_conversion_rate <> 0), 0) AS usd_cost,
       count(*) FILTER (WHERE currency_conversion_rate IS NOT NULL AND currency_conversion_rate <> 0) AS lines,
       count(*) FILTER (WHERE currency_conversion_rate IS NULL OR currency_conversion_rate = 0) AS unconverted_lines,
       count(DISTINCT currency) AS currencies
FROM billing_export GROUP BY 1, 2
"""
