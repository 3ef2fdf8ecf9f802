"""DuckDB SQL of the commitment plan, which tries every hourly cost as the
commitment (see ``spend_sql``)."""

COMMITMENT_PLAN_SQL = """
WITH s AS (
  SELECT billing_account_id, currency, service.description AS service, date_trunc('hour', timezone('UTC', usage_start_time)) AS hour,
         CAST(sum(CAST(cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost
  FROM billing_export WHERE cost_type = 'regular' GROUP BY ALL
), n AS (
  SELECT date_diff('hour', min(hour), max(hour)) + 1 AS hours FROM s
), c AS (
  SELECT DISTINCT billing_account_id, currency, service, greatest(cost, 0) AS c FROM s
  UNION SELECT DISTINCT billing_account_id, currency, service, 0 FROM s
), t AS (
  SELECT c.billing_account_id, c.currency, c.service, c.c, hours,
         round(c.c * 0.75 * hours + sum(greatest(s.cost - c.c, 0)), 6) AS total
  FROM n, c JOIN s ON (c.billing_account_id, c.currency, c.service) IS NOT DISTINCT FROM (s.billing_account_id, s.currency, s.service)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT billing_account_id, currency, service, hours, arg_min(t.c, (total, t.c)) AS commitment,
       max(total) FILTER (t.c = 0) AS uncommitted_cost, min(total) AS committed_cost
FROM t GROUP BY 1, 2, 3, 4
"""
