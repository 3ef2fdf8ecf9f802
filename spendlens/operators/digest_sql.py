"""DuckDB SQL stating what the digest jobs return (see ``spend_sql``)."""

from spendlens.operators.budgets_sql import BUDGET_UTILISATION_SQL, PACE_FLAGS_SQL
from spendlens.operators.spend_sql import SPEND_SNAPSHOT_SQL


def _amount(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 0.01 THEN '<0.01' "
            f"WHEN {x} > 100 THEN printf('%.0f', {x}) ELSE printf('%.2f', {x}) END")


_SUFFIX = "CASE WHEN currency IS NULL OR currency = 'AUD' THEN '' ELSE ' ' || currency END"

RENDER_LINES_SQL = f"""
WITH snap AS ({SPEND_SNAPSHOT_SQL}),
pcat AS (
  SELECT coalesce(nullif(project_id, ''), '<none>') AS project_id, currency, cost_category,
         CAST(sum(CAST(day_cost AS DECIMAL(18, 6))) AS DOUBLE) AS d
  FROM snap GROUP BY 1, 2, 3
), pday AS (
  SELECT project_id, currency,
         string_agg(CASE WHEN d IS NOT NULL THEN upper(left(cost_category, 1)) || ': ' || {_amount('d')} END, ' '
                    ORDER BY cost_category) AS day_part
  FROM pcat GROUP BY 1, 2
), flags AS ({PACE_FLAGS_SQL}),
lb AS (SELECT project_id, currency, budget_currency FROM ({BUDGET_UTILISATION_SQL})),
proj AS (
  SELECT 'project' AS kind, f.project_id, f.currency, f.highlighted AS hl, pday.day_part,
         'T: ' || {_amount('f.month_total')} || {_SUFFIX.replace('currency', 'f.currency')}
         || CASE WHEN f.used_pct IS NULL THEN ''
                 WHEN f.currency_mismatch THEN ' (' || f.used_pct || '% (mismatch currency, budget: '
                      || coalesce(lb.budget_currency, 'None') || ' | total: ' || coalesce(f.currency, 'None') || '))'
                 ELSE ' (' || f.used_pct || '%)' END AS month_part,
         f.project_id AS label0
  FROM flags f
  JOIN pday ON f.project_id = pday.project_id AND f.currency IS NOT DISTINCT FROM pday.currency
  JOIN lb ON f.project_id = lb.project_id AND f.currency IS NOT DISTINCT FROM lb.currency
), tcat AS (
  SELECT currency, cost_category, CAST(coalesce(sum(CAST(day_cost AS DECIMAL(18, 6))), 0) AS DOUBLE) AS d,
         sum(CAST(month_cost AS DECIMAL(18, 6))) AS m
  FROM snap GROUP BY 1, 2
), tot AS (
  SELECT 'total' AS kind, CAST(NULL AS VARCHAR) AS project_id, currency, false AS hl,
         string_agg(upper(left(cost_category, 1)) || ': ' || {_amount('d')}, ' ' ORDER BY cost_category) AS day_part,
         'T: ' || {_amount('CAST(sum(m) AS DOUBLE)')} || {_SUFFIX} AS month_part,
         '_All projects:_' AS label0
  FROM tcat GROUP BY currency
), rows AS (
  SELECT kind, project_id, currency, hl, label0,
         CASE WHEN day_part IS NULL OR day_part = '' THEN NULL
              ELSE day_part || {_SUFFIX} END AS day_text,
         month_part
  FROM (SELECT * FROM proj UNION ALL SELECT * FROM tot)
)
SELECT kind, project_id, currency,
       CASE WHEN hl THEN '*' || label0 || '*' ELSE label0 END AS label,
       coalesce(CASE WHEN hl AND day_text IS NOT NULL THEN '*' || day_text || '*' ELSE day_text END, 'No daily cost')
       || ' / ' ||
       CASE WHEN hl THEN '*' || month_part || '*' ELSE month_part END AS text
FROM rows
"""

DIGEST_LINES_SQL = f"""
WITH r AS ({RENDER_LINES_SQL}),
f AS ({PACE_FLAGS_SQL}),
proj AS (
  SELECT CASE WHEN f.flagged THEN 'flagged' ELSE 'projects' END AS section, 1 AS grp,
         CASE WHEN f.flagged THEN f.used_ratio ELSE 0.0 END AS o1, f.day_total AS o2, f.month_total AS o3,
         r.project_id, r.currency, r.label, r.text
  FROM r JOIN f ON r.project_id = f.project_id AND r.currency IS NOT DISTINCT FROM f.currency
  WHERE r.kind = 'project'
), tot AS (
  SELECT 'projects' AS section, 0 AS grp, NULL AS o1, NULL AS o2, NULL AS o3, project_id, currency, label, text
  FROM r WHERE kind = 'total'
), placeholder AS (
  SELECT 'flagged' AS section, 2 AS grp, NULL AS o1, NULL AS o2, NULL AS o3, NULL AS project_id, NULL AS currency,
         'No flagged projects' AS label, '-' AS text
  WHERE (SELECT count(*) FROM r) > 0 AND (SELECT count(*) FROM proj WHERE section = 'flagged') = 0
), lines AS (
  SELECT *, row_number() OVER (PARTITION BY section ORDER BY grp, o1 DESC NULLS LAST, o2 DESC NULLS LAST,
                                o3 DESC NULLS LAST, project_id ASC NULLS FIRST, currency ASC NULLS FIRST) AS line_no,
         sum(length(label) + length(text)) OVER (PARTITION BY section) AS chars,
         count(*) OVER (PARTITION BY section) AS n
  FROM (SELECT * FROM proj UNION ALL SELECT * FROM tot UNION ALL SELECT * FROM placeholder)
)
SELECT section, CAST(line_no AS INTEGER) AS line_no,
       CAST(floor((line_no - 1) / ceil(n / greatest(ceil(chars / 2000.0), 1))) AS INTEGER) AS page_no, label, text
FROM lines
"""
