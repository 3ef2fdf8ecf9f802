"""DuckDB SQL stating what the spend jobs return, over the input tables
registered as views under their own names. Tests compare the Spark jobs
with these; they are written from the job descriptions, not from the
Spark code."""

AS_OF = "TIMESTAMPTZ '2026-12-14 22:00:00+00'"
TZ = "'Australia/Sydney'"


def window_rows(hours: int, as_of: str = AS_OF) -> str:
    """Line items whose partition starts within ``hours`` before as_of and
    that were exported by as_of."""
    return f"""
    SELECT * FROM billing_export
    WHERE timezone('UTC', CAST(partition_date AS TIMESTAMP)) >= {as_of} - INTERVAL {hours} HOUR
      AND export_time <= {as_of}"""


BILLING_WINDOW_SQL = f"""
SELECT project.id AS project_id, service.description AS service, sku.description AS sku,
       invoice.month AS invoice_month, cost, currency, export_time, partition_date
FROM ({window_rows(32 * 24)})
"""


def snapshot_sql(as_of: str = AS_OF, tz: str = TZ) -> str:
    return f"""
WITH m AS (
  SELECT project.id AS project_id, currency,
         CASE WHEN service.description = 'Cloud Storage' THEN 'Storage Cost' ELSE 'Compute Cost' END AS cost_category,
         CAST(cost AS DECIMAL(18, 6)) AS c,
         (timezone('UTC', CAST(partition_date AS TIMESTAMP)) >= {as_of} - INTERVAL 48 HOUR
          AND export_time > {as_of} - INTERVAL 24 HOUR) AS is_day
  FROM ({window_rows(32 * 24, as_of)})
  WHERE invoice.month = strftime(timezone({tz}, {as_of}), '%Y%m')
)
SELECT project_id, currency, cost_category,
       CAST(sum(c) AS DOUBLE) AS month_cost,
       CASE WHEN project_id IS NULL OR currency IS NULL THEN NULL
            ELSE CAST(sum(c) FILTER (WHERE is_day) AS DOUBLE) END AS day_cost
FROM m
GROUP BY project_id, currency, cost_category
HAVING sum(c) > 0.1
"""


SPEND_SNAPSHOT_SQL = snapshot_sql()

PROJECT_SUMMARY_SQL = f"""
WITH snap AS ({SPEND_SNAPSHOT_SQL}),
cat AS (
  SELECT coalesce(nullif(project_id, ''), '<none>') AS project_id, currency, cost_category,
         sum(CAST(month_cost AS DECIMAL(18, 6))) AS month_cost, sum(CAST(day_cost AS DECIMAL(18, 6))) AS day_cost
  FROM snap GROUP BY 1, 2, 3
)
SELECT project_id, currency,
       coalesce(map_from_entries(list({{'k': cost_category, 'v': CAST(day_cost AS DOUBLE)}} ORDER BY cost_category)
                FILTER (WHERE day_cost IS NOT NULL)), MAP {{}}) AS day_costs,
       CAST(coalesce(sum(day_cost), 0) AS DOUBLE) AS day_total,
       CAST(sum(month_cost) AS DOUBLE) AS month_total
FROM cat GROUP BY 1, 2
"""

CURRENCY_TOTALS_SQL = f"""
WITH snap AS ({SPEND_SNAPSHOT_SQL}),
cat AS (
  SELECT currency, cost_category,
         coalesce(sum(CAST(day_cost AS DECIMAL(18, 6))), 0) AS day_cost,
         sum(CAST(month_cost AS DECIMAL(18, 6))) AS month_cost
  FROM snap GROUP BY 1, 2
)
SELECT currency,
       map_from_entries(list({{'k': cost_category, 'v': CAST(day_cost AS DOUBLE)}} ORDER BY cost_category)) AS day_costs,
       CAST(sum(day_cost) AS DOUBLE) AS day_total,
       CAST(sum(month_cost) AS DOUBLE) AS month_total
FROM cat GROUP BY 1
"""


def drilldown_sql(project_filter: bool) -> str:
    where = "AND project.id = 'atlas-core-prod'" if project_filter else ""
    key = "" if project_filter else "project.id AS project_id,"
    group = "1, 2, 3, 4" if project_filter else "1, 2, 3, 4, 5"
    grouped = f"""
  SELECT {key} strftime(timezone({TZ}, export_time), '%Y-%m-%d') AS day,
         service.description AS service, sku.description AS sku, currency,
         round(sum(CAST(cost AS DECIMAL(18, 6))), 2) AS cost
  FROM ({window_rows(8 * 24)}) w
  WHERE TRUE {where}
  GROUP BY {group}"""
    if project_filter:
        return f"""
SELECT day, service, sku, CAST(cost AS DOUBLE) AS cost, currency,
       CAST(row_number() OVER (ORDER BY day DESC, cost DESC, service ASC NULLS FIRST, sku ASC NULLS FIRST,
                                     currency ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({grouped}) g WHERE cost > 0.1
"""
    return f"""
SELECT project_id, day, service, sku, CAST(cost AS DOUBLE) AS cost, currency
FROM ({grouped}) g WHERE cost > 0.1
"""


PROJECT_SKU_DRILLDOWN_SQL = drilldown_sql(True)
ALL_PROJECTS_SKU_DRILLDOWN_SQL = drilldown_sql(False)

NET_SPEND_SNAPSHOT_SQL = f"""
WITH m AS (
  SELECT project.id AS project_id, currency,
         CASE WHEN service.description = 'Cloud Storage' THEN 'Storage Cost' ELSE 'Compute Cost' END AS cost_category,
         CAST(cost AS DECIMAL(18, 6)) AS c,
         coalesce((SELECT sum(CAST(x.amount AS DECIMAL(18, 6))) FROM unnest(credits) AS t(x)), 0) AS cr,
         (timezone('UTC', CAST(partition_date AS TIMESTAMP)) >= {AS_OF} - INTERVAL 48 HOUR
          AND export_time > {AS_OF} - INTERVAL 24 HOUR) AS is_day
  FROM ({window_rows(32 * 24)})
  WHERE invoice.month = strftime(timezone({TZ}, {AS_OF}), '%Y%m')
)
SELECT project_id, currency, cost_category,
       CAST(sum(c) AS DOUBLE) AS month_cost, CAST(sum(cr) AS DOUBLE) AS month_credits,
       CAST(sum(c) + sum(cr) AS DOUBLE) AS month_net,
       CASE WHEN project_id IS NULL OR currency IS NULL THEN NULL
            ELSE CAST(sum(c) FILTER (WHERE is_day) AS DOUBLE) END AS day_cost,
       CASE WHEN project_id IS NULL OR currency IS NULL THEN NULL
            ELSE CAST(sum(c + cr) FILTER (WHERE is_day) AS DOUBLE) END AS day_net
FROM m
GROUP BY project_id, currency, cost_category
HAVING sum(c) > 0.1
"""
