"""DuckDB SQL stating what the audit jobs return (see ``spend_sql``)."""

from spendlens.operators.budgets_sql import LATEST_BUDGETS_SQL
from spendlens.operators.spend_sql import AS_OF, TZ

LATE_ROWS_AUDIT_SQL = """
SELECT partition_date, count(*) AS lines,
       count(*) FILTER (WHERE export_time > usage_end_time + INTERVAL 24 HOUR) AS late_lines,
       max(epoch_us(export_time) - epoch_us(usage_end_time)) / 3600000000.0 AS max_lag_hours,
       count(*) FILTER (WHERE invoice.month < strftime(partition_date, '%Y%m')) AS prior_month_lines,
       CAST(coalesce(sum(CAST(cost AS DECIMAL(18, 6))) FILTER (WHERE invoice.month < strftime(partition_date, '%Y%m')), 0) AS DOUBLE) AS prior_month_cost
FROM billing_export GROUP BY 1
"""

POST_CLOSE_COST_SQL = f"""
SELECT invoice.month AS invoice_month, currency, cost_type, count(*) AS lines,
       CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost, max(export_time) AS last_export_time
FROM billing_export
WHERE export_time >= timezone({TZ}, CAST(strptime(invoice.month || '01', '%Y%m%d') + INTERVAL 1 MONTH AS TIMESTAMP))
GROUP BY 1, 2, 3
"""

DUPLICATE_LINE_AUDIT_SQL = """
SELECT partition_date, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies,
       CAST(coalesce(sum(CAST(cost AS DECIMAL(18, 6)) * (n - 1)), 0) AS DOUBLE) AS extra_cost
FROM (
  SELECT partition_date, cost, count(*) AS n
  FROM billing_export
  GROUP BY billing_account_id, service, sku, usage_start_time, usage_end_time, project, labels, location,
           export_time, cost, currency, currency_conversion_rate, usage, credits, invoice, cost_type, partition_date
) GROUP BY 1
"""

MISSING_EXPORT_DAYS_SQL = """
WITH d AS (SELECT DISTINCT billing_account_id, partition_date FROM billing_export),
s AS (SELECT billing_account_id, min(partition_date) AS lo, max(partition_date) AS hi FROM d GROUP BY 1),
c AS (
  SELECT billing_account_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM s WHERE hi - lo > 1
)
SELECT c.* FROM c ANTI JOIN d ON c.billing_account_id = d.billing_account_id AND c.missing_date = d.partition_date
"""

EXPORT_FRESHNESS_SQL = f"""
SELECT billing_account_id, max(export_time) AS last_export_time, max(partition_date) AS last_partition_date,
       (epoch_us({AS_OF}) - epoch_us(max(export_time))) / 3600000000.0 AS lag_hours,
       count(*) FILTER (WHERE export_time > {AS_OF} - INTERVAL 24 HOUR) AS lines_24h
FROM billing_export WHERE export_time <= {AS_OF} GROUP BY 1
"""

PROJECT_ACTIVITY_SQL = f"""
SELECT project.id AS project_id, min(usage_start_time) AS first_usage, max(usage_start_time) AS last_usage,
       count(DISTINCT CAST(timezone({TZ}, usage_start_time) AS DATE)) AS active_days, count(*) AS lines,
       count(DISTINCT currency) AS currencies, min(invoice.month) AS first_invoice_month
FROM billing_export WHERE project.id IS NOT NULL AND project.id <> '' GROUP BY 1
"""

DORMANT_BUDGETS_SQL = f"""
WITH lb AS ({LATEST_BUDGETS_SQL})
SELECT lb.project_id, lb.budget_units, lb.budget_currency,
       (SELECT max(b.export_time) FROM billing_export b WHERE b.project.id = lb.project_id AND b.export_time <= {AS_OF}) AS last_export_time
FROM lb
WHERE NOT EXISTS (
  SELECT 1 FROM billing_export b
  WHERE b.project.id = lb.project_id AND b.export_time > {AS_OF} - INTERVAL 768 HOUR AND b.export_time <= {AS_OF}
)
"""

BUDGET_NAME_MISMATCHES_SQL = rf"""
WITH lb AS ({LATEST_BUDGETS_SQL}),
billed AS (SELECT DISTINCT project.id AS p FROM billing_export WHERE project.id IS NOT NULL AND project.id <> '')
SELECT project_id, candidate, CASE WHEN candidate IS NULL THEN 'unknown' ELSE 'case_or_space' END AS reason
FROM (
  SELECT lb.project_id,
         (SELECT min(p) FROM billed WHERE lower(regexp_replace(p, '^\s+|\s+$', '', 'g'))
                                          = lower(regexp_replace(lb.project_id, '^\s+|\s+$', '', 'g'))) AS candidate
  FROM lb WHERE lb.project_id NOT IN (SELECT p FROM billed)
)
"""
