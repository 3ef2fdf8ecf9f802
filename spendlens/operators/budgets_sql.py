"""DuckDB SQL stating what the budget jobs return (see ``spend_sql``)."""

from spendlens.operators.spend_sql import AS_OF, PROJECT_SUMMARY_SQL, TZ, window_rows

LATEST_BUDGETS_SQL = r"""
SELECT display_name AS project_id, name AS budget_name,
       CASE WHEN regexp_matches(amount.specified_amount.units, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(amount.specified_amount.units, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS budget_units,
       amount.specified_amount.currency_code AS budget_currency,
       amount.specified_amount IS NOT NULL AS has_specified_amount
FROM (SELECT *, row_number() OVER (PARTITION BY display_name ORDER BY seq DESC) AS rn FROM budgets)
WHERE rn = 1
"""

SUPERSEDED_BUDGETS_SQL = """
WITH cur AS (
  SELECT display_name, name AS superseded_by, amount.specified_amount.units AS current_units, seq AS cur_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY display_name ORDER BY seq DESC) AS rn FROM budgets) WHERE rn = 1
)
SELECT b.name, b.display_name, b.seq, c.superseded_by, b.amount.specified_amount.units AS units, c.current_units
FROM budgets b JOIN cur c ON b.display_name = c.display_name
WHERE b.seq < c.cur_seq
"""

BUDGET_UTILISATION_SQL = f"""
WITH s AS ({PROJECT_SUMMARY_SQL}), lb AS ({LATEST_BUDGETS_SQL}),
u AS (
  SELECT s.project_id, s.currency, s.month_total, s.day_total, lb.budget_units, lb.budget_currency,
         CASE WHEN lb.budget_units IS NULL OR lb.budget_units = 0 OR s.month_total IS NULL OR s.month_total = 0
              THEN NULL ELSE s.month_total / lb.budget_units END AS used_ratio
  FROM s LEFT JOIN lb ON s.project_id = lb.project_id
)
SELECT *, CAST(round_even(used_ratio * 100, 0) AS BIGINT) AS used_pct,
       (used_ratio IS NOT NULL AND (budget_currency IS NULL OR budget_currency IS DISTINCT FROM currency)) AS currency_mismatch
FROM u
"""

BUDGET_GAPS_SQL = f"""
WITH s AS ({PROJECT_SUMMARY_SQL}), lb AS ({LATEST_BUDGETS_SQL})
SELECT * FROM (
  SELECT s.project_id, s.currency, s.month_total,
         CASE WHEN lb.project_id IS NULL THEN 'no_budget'
              WHEN NOT lb.has_specified_amount THEN 'no_specified_amount'
              WHEN lb.budget_units IS NULL OR lb.budget_units = 0 THEN 'unusable_amount' END AS reason
  FROM s LEFT JOIN lb ON s.project_id = lb.project_id
) WHERE reason IS NOT NULL
"""

PACE_FLAGS_SQL = f"""
WITH u AS ({BUDGET_UTILISATION_SQL}),
p AS (
  SELECT CAST(day(timezone({TZ}, {AS_OF})) AS DOUBLE)
         / day(last_day(CAST(timezone({TZ}, {AS_OF}) AS DATE))) AS month_progress
)
SELECT project_id, currency, day_total, month_total, used_ratio, used_pct, currency_mismatch, month_progress,
       coalesce(used_ratio >= month_progress, false) AS flagged,
       coalesce(used_ratio >= 0.8, false) AS highlighted
FROM u, p
"""

BUDGET_BURN_DOWN_SQL = f"""
WITH lb AS ({LATEST_BUDGETS_SQL}),
d AS (
  SELECT b.project.id AS project_id, b.currency, CAST(timezone({TZ}, b.usage_start_time) AS DATE) AS usage_day,
         sum(CAST(b.cost AS DECIMAL(18, 6))) AS day_cost
  FROM billing_export b
  WHERE b.invoice.month = '202612'
    AND b.project.id IN (SELECT project_id FROM lb WHERE budget_units IS NOT NULL AND budget_units <> 0)
  GROUP BY 1, 2, 3
)
SELECT d.project_id, d.currency, d.usage_day, CAST(d.day_cost AS DOUBLE) AS day_cost,
       CAST(sum(d.day_cost) OVER (PARTITION BY d.project_id, d.currency ORDER BY d.usage_day) AS DOUBLE) AS cumulative_cost,
       lb.budget_units,
       CAST(sum(d.day_cost) OVER (PARTITION BY d.project_id, d.currency ORDER BY d.usage_day) AS DOUBLE) / lb.budget_units AS used_ratio
FROM d JOIN lb ON d.project_id = lb.project_id
"""

TEAM_PACE_FLAGS_SQL = f"""
WITH c AS (
  SELECT list_filter(labels, lambda x: x.key = 'team')[1].value AS team, currency, count(DISTINCT nullif(project.id, '')) AS projects,
         sum(CAST(cost AS DECIMAL(18, 6))) AS total
  FROM ({window_rows(32 * 24)}) WHERE invoice.month = strftime(timezone({TZ}, {AS_OF}), '%Y%m')
  GROUP BY ALL
), b AS (
  SELECT team, currency, sum(units) AS units FROM team_budgets GROUP BY ALL
), u AS (
  SELECT team, currency, coalesce(projects, 0) AS projects, CAST(coalesce(total, 0) AS DOUBLE) AS month_total, CAST(units AS BIGINT) AS budget_units,
         CAST(total AS DOUBLE) / nullif(units, 0) AS ratio,
         CAST(day(timezone({TZ}, {AS_OF})) AS DOUBLE) / day(last_day(CAST(timezone({TZ}, {AS_OF}) AS DATE))) AS month_progress
  FROM c FULL JOIN b USING (team, currency)
  WHERE team IN (SELECT team FROM team_budgets)
)
SELECT team, currency, projects, month_total, budget_units, nullif(ratio, 0) AS used_ratio, month_progress,
       coalesce(ratio <> 0 AND ratio >= month_progress, false) AS flagged, coalesce(ratio <> 0 AND ratio >= 0.8, false) AS highlighted
FROM u
"""
