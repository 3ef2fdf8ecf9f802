"""DuckDB SQL of all team statements in one pass, which looks for each line's
statement among all months (see ``spend_sql``)."""

from spendlens.operators.spend_sql import TZ

TEAM_STATEMENTS_SQL = f"""
WITH m AS (
  SELECT strftime(d, '%Y%m') AS month, timezone({TZ}, CAST(d AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL 4 DAY) AS issued
  FROM (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2028-01-01', INTERVAL 1 MONTH)) AS DATE) AS d)
), e AS (
  SELECT invoice.month AS invoice_month, currency, list_filter(labels, lambda x: x.key = 'team')[1].value AS team,
         CAST(cost AS DECIMAL(18, 6)) AS cost,
         coalesce((SELECT sum(CAST(x.amount AS DECIMAL(18, 6))) FROM unnest(credits) AS t(x)), 0) AS credit,
         (SELECT min(m.month) FROM m WHERE m.issued > export_time AND m.month >= coalesce(invoice.month, '')) AS statement_month
  FROM billing_export
)
SELECT statement_month, currency, team,
       CAST(coalesce(sum(cost) FILTER (invoice_month = statement_month), 0) AS DOUBLE) AS current_cost,
       CAST(coalesce(sum(cost) FILTER (invoice_month IS DISTINCT FROM statement_month), 0) AS DOUBLE) AS prior_cost,
       CAST(sum(credit) AS DOUBLE) AS credits, count(*) AS lines
FROM e GROUP BY ALL
"""
