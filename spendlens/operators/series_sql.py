"""DuckDB SQL stating what the series jobs return (see ``spend_sql``)."""

from spendlens.operators.spend_sql import TZ

LOCAL_USAGE_DAY = f"CAST(timezone({TZ}, usage_start_time) AS DATE)"

DAILY_PROJECT_COST_SQL = f"""
SELECT project.id AS project_id, currency, {LOCAL_USAGE_DAY} AS usage_day,
       CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost, count(*) AS lines
FROM billing_export GROUP BY 1, 2, 3
"""

ROLLING_7DAY_COST_SQL = f"""
WITH d AS (
  SELECT project.id AS project_id, currency, {LOCAL_USAGE_DAY} AS usage_day, sum(CAST(cost AS DECIMAL(18, 6))) AS c
  FROM billing_export GROUP BY 1, 2, 3
)
SELECT a.project_id, a.currency, a.usage_day, CAST(a.c AS DOUBLE) AS day_cost, CAST(sum(b.c) AS DOUBLE) AS cost_7d
FROM d a JOIN d b
  ON a.project_id IS NOT DISTINCT FROM b.project_id AND a.currency IS NOT DISTINCT FROM b.currency
 AND b.usage_day BETWEEN a.usage_day - 6 AND a.usage_day
GROUP BY a.project_id, a.currency, a.usage_day, a.c
"""

HOURLY_COST_PROFILE_SQL = f"""
SELECT service.description AS service, currency, CAST(hour(timezone({TZ}, usage_start_time)) AS INTEGER) AS hour,
       CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost, count(*) AS lines,
       count(DISTINCT {LOCAL_USAGE_DAY}) AS days
FROM billing_export GROUP BY 1, 2, 3
"""

SKU_UNIT_COST_SQL = f"""
WITH g AS (
  SELECT sku.id AS sku_id, {LOCAL_USAGE_DAY} AS usage_day, currency, usage.unit AS unit,
         CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost, sum(usage.amount) AS usage
  FROM billing_export GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN usage IS NULL OR usage = 0 THEN NULL ELSE cost / usage END AS unit_cost FROM g
"""

DISTINCT_SKUS_PER_PROJECT_SQL = """
SELECT project.id AS project_id, invoice.month AS invoice_month, count(DISTINCT sku.id) AS skus,
       count(DISTINCT service.description) AS services
FROM billing_export GROUP BY 1, 2
"""

_PROJECT_DAYS = f"""
  SELECT project.id AS project_id, service.description AS service, currency, {LOCAL_USAGE_DAY} AS d,
         CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost
  FROM billing_export WHERE project.id IS NOT NULL AND project.id <> '' GROUP BY 1, 2, 3, 4"""

DAILY_COST_PERCENTILES_SQL = f"""
WITH pd AS ({_PROJECT_DAYS}),
r AS (SELECT service, currency, cost, row_number() OVER (PARTITION BY service, currency ORDER BY cost) AS rn,
             count(*) OVER (PARTITION BY service, currency) AS n FROM pd)
SELECT service, currency, any_value(n) AS project_days,
       max(cost) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50,
       max(cost) FILTER (WHERE rn = (n * 90 + 99) // 100) AS p90,
       max(cost) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99
FROM r GROUP BY 1, 2
"""

DAILY_COST_SPIKES_SQL = f"""
WITH d AS (
  SELECT project.id AS project_id, currency, {LOCAL_USAGE_DAY} AS usage_day, sum(CAST(cost AS DECIMAL(18, 6))) AS x
  FROM billing_export WHERE project.id IS NOT NULL AND project.id <> '' GROUP BY 1, 2, 3
), f AS (SELECT *, min(usage_day) OVER (PARTITION BY project_id, currency) AS first_day FROM d),
b AS (
  SELECT a.project_id, a.currency, a.usage_day, a.x, a.first_day,
         coalesce((SELECT sum(p.x) FROM d p WHERE p.project_id = a.project_id AND p.currency = a.currency
                     AND p.usage_day BETWEEN a.usage_day - 7 AND a.usage_day - 1), 0) / 7.0 AS baseline
  FROM f a
)
SELECT project_id, currency, usage_day, CAST(x AS DOUBLE) AS day_cost, CAST(baseline AS DOUBLE) AS baseline,
       CASE WHEN baseline <= 0 THEN NULL ELSE CAST(x AS DOUBLE) / CAST(baseline AS DOUBLE) END AS ratio
FROM b
WHERE usage_day - first_day >= 7 AND x > 3 * baseline AND x >= 1.0
"""

SMOOTHED_DAILY_COST_SQL = f"""
WITH RECURSIVE d AS (
  SELECT project.id AS project_id, currency, {LOCAL_USAGE_DAY} AS usage_day, CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS x
  FROM billing_export WHERE project.id IS NOT NULL AND project.id <> '' GROUP BY 1, 2, 3
), s AS (SELECT project_id, currency, min(usage_day) AS lo, max(usage_day) AS hi FROM d GROUP BY 1, 2),
cal AS (
  SELECT s.project_id, s.currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS usage_day FROM s
), dense AS (
  SELECT c.project_id, c.currency, c.usage_day, coalesce(d.x, 0.0) AS x,
         row_number() OVER (PARTITION BY c.project_id, c.currency ORDER BY c.usage_day) AS i
  FROM cal c LEFT JOIN d USING (project_id, currency, usage_day)
), ema AS (
  SELECT project_id, currency, usage_day, x, i, x AS level FROM dense WHERE i = 1
  UNION ALL
  SELECT n.project_id, n.currency, n.usage_day, n.x, n.i, 0.3 * n.x + 0.7 * e.level
  FROM ema e JOIN dense n ON n.project_id = e.project_id AND n.currency = e.currency AND n.i = e.i + 1
)
SELECT project_id, currency, usage_day, x AS day_cost, level FROM ema
"""

SKU_PRICE_CHANGES_SQL = f"""
WITH u AS ({SKU_UNIT_COST_SQL}),
p AS (
  SELECT sku_id, currency, unit, usage_day, unit_cost,
         lag(usage_day) OVER w AS prev_day, lag(unit_cost) OVER w AS prev_unit_cost
  FROM u WHERE unit_cost IS NOT NULL
  WINDOW w AS (PARTITION BY sku_id, currency, unit ORDER BY usage_day)
)
SELECT *, (unit_cost - prev_unit_cost) / abs(prev_unit_cost) AS change
FROM p
WHERE prev_unit_cost IS NOT NULL AND prev_unit_cost <> 0 AND abs((unit_cost - prev_unit_cost) / abs(prev_unit_cost)) > 0.1
"""
