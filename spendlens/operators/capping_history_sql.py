"""DuckDB SQL stating what the jobs on past capping return (see ``spend_sql``)."""

from spendlens.operators.budgets_sql import LATEST_BUDGETS_SQL
from spendlens.operators.notifications_sql import DECODED_NOTIFICATIONS_SQL
from spendlens.operators.spend_sql import AS_OF, TZ

CAP_BACKTEST_SQL = f"""
WITH l AS (
  SELECT e.project.id AS project_id, e.invoice.month AS invoice_month, e.currency, b.budget_units,
         CAST(e.cost AS DECIMAL(18, 6)) AS cost, e.export_time, e.usage_start_time
  FROM billing_export e JOIN ({LATEST_BUDGETS_SQL}) b ON e.project.id = b.project_id AND e.currency = b.budget_currency
  WHERE b.budget_units > 0 AND e.invoice.month IS NOT NULL
), r AS (
  SELECT *, sum(cost) OVER (PARTITION BY project_id, invoice_month ORDER BY export_time) AS total FROM l
), c AS (
  SELECT project_id, invoice_month, min(export_time) AS capped_at FROM r WHERE total > budget_units GROUP BY ALL
)
SELECT l.project_id, l.invoice_month, l.currency, l.budget_units, c.capped_at, CAST(sum(cost) AS DOUBLE) AS month_cost,
       CAST(coalesce(sum(cost) FILTER (usage_start_time >= capped_at), 0) AS DOUBLE) AS avoided_cost,
       count(*) FILTER (usage_start_time >= capped_at) AS avoided_lines
FROM l JOIN c ON l.project_id = c.project_id AND l.invoice_month = c.invoice_month
GROUP BY ALL
"""

CAP_BLIND_SPOTS_SQL = f"""
WITH w AS (
  SELECT DISTINCT l.budget_name, l.project_id AS display_name, l.budget_units, l.budget_currency, p.project
  FROM ({LATEST_BUDGETS_SQL}) l JOIN (SELECT name, unnest(budget_filter.projects) AS project FROM budgets) p ON p.name = l.budget_name
  WHERE l.budget_units > 0
), o AS (
  SELECT w.budget_name, w.display_name, e.project.id AS project_id, e.invoice.month AS invoice_month, e.currency, w.budget_units,
         sum(CAST(e.cost AS DECIMAL(18, 6))) AS cost
  FROM billing_export e JOIN w ON w.project = 'projects/' || e.project.number AND w.budget_currency = e.currency
  WHERE e.project.id IS NOT NULL AND e.invoice.month IS NOT NULL
  GROUP BY ALL HAVING sum(CAST(e.cost AS DECIMAL(18, 6))) > w.budget_units
)
SELECT budget_name, project_id, invoice_month, currency, budget_units, CAST(cost AS DOUBLE) AS cost,
       CASE WHEN display_name <> project_id THEN 'wrong_name' ELSE 'not_notified' END AS reason
FROM o WHERE NOT EXISTS (
  SELECT 1 FROM ({DECODED_NOTIFICATIONS_SQL}) d
  WHERE d.reject_reason IS NULL AND d.cost_amount > d.budget_amount AND d.budget_display_name = o.project_id
    AND strftime(timezone('UTC', d.cost_interval_start), '%Y%m') = o.invoice_month
)
"""

REENABLE_CANDIDATES_SQL = f"""
SELECT s.project_id, s.enable_epoch, l.requested_at AS capped_at, b.budget_units, b.budget_currency,
       CAST(coalesce(sum(CAST(e.cost AS DECIMAL(18, 6))) FILTER (e.currency = b.budget_currency), 0) AS DOUBLE) AS month_cost,
       CASE WHEN b.budget_units <> 0 AND count(*) FILTER (e.cost IS NOT NULL AND e.currency IS DISTINCT FROM b.budget_currency) = 0
            THEN coalesce(sum(CAST(e.cost AS DECIMAL(18, 6))), 0) <= b.budget_units END AS within_budget
FROM billing_status s
LEFT JOIN ({LATEST_BUDGETS_SQL}) b ON b.project_id = s.project_id
LEFT JOIN cap_ledger l ON l.project_id = s.project_id AND l.enable_epoch = s.enable_epoch
LEFT JOIN billing_export e ON e.project.id = s.project_id AND e.export_time <= {AS_OF}
  AND e.invoice.month = strftime(timezone({TZ}, {AS_OF}), '%Y%m')
WHERE s.lookup_ok AND NOT s.billing_enabled
GROUP BY 1, 2, 3, 4, 5
"""

NOTIFICATION_EXPORT_LAG_SQL = f"""
WITH m AS (
  SELECT DISTINCT message_id, publish_time, budget_display_name AS project_id,
         strftime(timezone('UTC', cost_interval_start), '%Y%m') AS month, currency_code, cost_amount AS notified_cost
  FROM ({DECODED_NOTIFICATIONS_SQL})
  WHERE reject_reason IS NULL AND budget_display_name IS NOT NULL AND cost_interval_start IS NOT NULL
), r AS (
  SELECT DISTINCT project.id AS project_id, invoice.month AS month, currency, export_time,
         sum(CAST(cost AS DECIMAL(18, 6))) OVER (PARTITION BY project.id, invoice.month, currency ORDER BY export_time) AS total
  FROM billing_export
), j AS (
  SELECT m.*, r.export_time, r.total
  FROM m LEFT JOIN r ON r.project_id = m.project_id AND r.month = m.month AND r.currency = m.currency_code
), a AS (
  SELECT message_id, publish_time, project_id, month, currency_code, notified_cost,
         CAST(coalesce(arg_max(total, export_time) FILTER (export_time <= publish_time), 0) AS DOUBLE) AS exported_cost,
         min(export_time) FILTER (total >= CAST(notified_cost AS DECIMAL(18, 6))) AS caught_up_at
  FROM j GROUP BY ALL
)
SELECT *, (epoch_us(caught_up_at) - epoch_us(publish_time)) / 3600000000.0 AS lag_hours FROM a
"""
