"""DuckDB SQL stating the final results of the spend streams and of the
billing ingest, once every file has been processed."""

HOURLY_SPEND_STREAM_SQL = """
SELECT date_trunc('hour', timezone('UTC', export_time)) AS window_start, project.id AS project_id, currency,
       CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost, count(*) AS lines
FROM billing_export GROUP BY 1, 2, 3
"""

ROLLING_24H_SPEND_STREAM_SQL = """
WITH h AS (
  SELECT date_trunc('hour', timezone('UTC', export_time)) AS h, project.id AS project_id, currency,
         sum(CAST(cost AS DECIMAL(18, 6))) AS c, count(*) AS n
  FROM billing_export GROUP BY 1, 2, 3
), w AS (SELECT h - INTERVAL (k) HOUR AS window_start, project_id, currency, c, n FROM h, range(24) AS t(k))
SELECT window_start, project_id, currency, CAST(sum(c) AS DOUBLE) AS cost, CAST(sum(n) AS BIGINT) AS lines
FROM w GROUP BY 1, 2, 3
"""

MTD_SPEND_STREAM_SQL = """
SELECT invoice.month AS invoice_month, project.id AS project_id, currency,
       CASE WHEN service.description = 'Cloud Storage' THEN 'Storage Cost' ELSE 'Compute Cost' END AS cost_category,
       CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost, count(*) AS lines
FROM billing_export GROUP BY 1, 2, 3, 4
"""

BILLING_STREAM_INGEST_SQL = """
SELECT billing_account_id, project.id AS project_id, service.description AS service, sku.id AS sku_id,
       invoice.month AS invoice_month, usage_start_time, export_time, cost, currency, cost_type, partition_date,
       CAST(coalesce((SELECT sum(CAST(x.amount AS DECIMAL(18, 6))) FROM unnest(credits) AS t(x)), 0) AS DOUBLE) AS credits_total
FROM billing_export
"""

UNIQUE_NOTIFICATIONS_SQL = """
SELECT message_id, any_value(publish_time) AS publish_time, any_value(attributes) AS attributes, any_value(data) AS data,
       count(*) AS deliveries,
       CASE WHEN count(*) FILTER (WHERE delivery_attempt IS NULL) > 0 THEN NULL ELSE min(delivery_attempt) END AS first_attempt
FROM budget_messages GROUP BY 1
"""
