"""DuckDB SQL stating what the cost change jobs return (see ``spend_sql``)."""

COST_CHANGE_DRIVERS_SQL = """
WITH s AS (
  SELECT project.id AS project_id, sku.id AS sku_id, currency, usage.unit AS unit,
         CAST(coalesce(sum(CAST(cost AS DECIMAL(18, 6))) FILTER (invoice.month = '202611'), 0) AS DOUBLE) AS previous_cost,
         CAST(coalesce(sum(CAST(cost AS DECIMAL(18, 6))) FILTER (invoice.month = '202612'), 0) AS DOUBLE) AS cost,
         coalesce(sum(usage.amount) FILTER (invoice.month = '202611'), 0) AS previous_usage,
         coalesce(sum(usage.amount) FILTER (invoice.month = '202612'), 0) AS usage
  FROM billing_export WHERE invoice.month IN ('202611', '202612') GROUP BY ALL
)
SELECT *, CASE WHEN usage > 0 AND previous_usage > 0 THEN (usage - previous_usage) * previous_cost / previous_usage ELSE cost - previous_cost END AS usage_effect,
       CASE WHEN usage > 0 AND previous_usage > 0 THEN cost - usage * previous_cost / previous_usage ELSE 0 END AS price_effect
FROM s
"""
