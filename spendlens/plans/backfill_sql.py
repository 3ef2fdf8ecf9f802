"""DuckDB SQL stating what the backfill jobs return: the snapshot of every
09:00 local report day from 2026-11-01 to 2026-12-31."""

from spendlens.operators.budgets_sql import LATEST_BUDGETS_SQL
from spendlens.operators.spend_sql import TZ

_DAYS = f"""
  SELECT CAST(r AS DATE) AS report_date,
         timezone({TZ}, CAST(CAST(r AS DATE) AS TIMESTAMP) + INTERVAL 9 HOUR) AS as_of
  FROM unnest(generate_series(DATE '2026-11-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS t(r)"""

REPORT_BACKFILL_SQL = f"""
WITH days AS ({_DAYS}),
m AS (
  SELECT d.report_date, b.project.id AS project_id, b.currency,
         CASE WHEN b.service.description = 'Cloud Storage' THEN 'Storage Cost' ELSE 'Compute Cost' END AS cost_category,
         CAST(b.cost AS DECIMAL(18, 6)) AS c,
         (timezone('UTC', CAST(b.partition_date AS TIMESTAMP)) >= d.as_of - INTERVAL 48 HOUR AND b.export_time > d.as_of - INTERVAL 24 HOUR) AS is_day
  FROM days d JOIN billing_export b
    ON timezone('UTC', CAST(b.partition_date AS TIMESTAMP)) >= d.as_of - INTERVAL 768 HOUR
   AND b.export_time <= d.as_of
   AND b.invoice.month = strftime(timezone({TZ}, d.as_of), '%Y%m')
)
SELECT report_date, project_id, currency, cost_category, CAST(sum(c) AS DOUBLE) AS month_cost,
       CASE WHEN project_id IS NULL OR currency IS NULL THEN NULL
            ELSE CAST(sum(c) FILTER (WHERE is_day) AS DOUBLE) END AS day_cost
FROM m GROUP BY 1, 2, 3, 4 HAVING sum(c) > 0.1
"""

PACE_HISTORY_SQL = f"""
WITH snap AS ({REPORT_BACKFILL_SQL}),
s AS (
  SELECT report_date, coalesce(nullif(project_id, ''), '<none>') AS project_id, currency,
         sum(CAST(month_cost AS DECIMAL(18, 6))) AS month_total
  FROM snap GROUP BY 1, 2, 3
), lb AS ({LATEST_BUDGETS_SQL}),
u AS (
  SELECT s.report_date, s.project_id, s.currency, CAST(s.month_total AS DOUBLE) AS month_total,
         CASE WHEN lb.budget_units IS NULL OR lb.budget_units = 0 OR s.month_total = 0 THEN NULL
              ELSE CAST(s.month_total AS DOUBLE) / lb.budget_units END AS used_ratio,
         CAST(day(s.report_date) AS DOUBLE) / day(last_day(s.report_date)) AS month_progress
  FROM s LEFT JOIN lb ON s.project_id = lb.project_id
)
SELECT *, coalesce(used_ratio >= month_progress, false) AS flagged, coalesce(used_ratio >= 0.8, false) AS highlighted FROM u
"""
