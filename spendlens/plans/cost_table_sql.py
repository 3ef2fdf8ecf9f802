"""DuckDB SQL of the whole daily cost table in one pass (see ``spend_sql``)."""

from spendlens.operators.series_sql import LOCAL_USAGE_DAY

COST_TABLE_SQL = f"""
SELECT {LOCAL_USAGE_DAY} AS usage_day, project.id AS project_id, service.description AS service, currency,
       CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost,
       CAST(sum(coalesce((SELECT sum(CAST(x.amount AS DECIMAL(18, 6))) FROM unnest(credits) AS t(x)), 0)) AS DOUBLE) AS credits,
       count(*) AS lines, max(export_time) AS last_export_time
FROM billing_export GROUP BY 1, 2, 3, 4
"""
