"""DuckDB SQL stating what the notification jobs return (see ``spend_sql``)."""

_NUMERIC = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'INTEGER', 'UINTEGER')"


def _num(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') IN {_NUMERIC} THEN CAST(json_extract(j, '$.{key}') AS DOUBLE) END"


def _str(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' THEN json_extract_string(j, '$.{key}') END"


DECODED_NOTIFICATIONS_SQL = f"""
WITH s AS (
  SELECT *, coalesce(regexp_full_match(data, '[A-Za-z0-9+/]*={{0,2}}') AND length(data) % 4 = 0, false) AS b64_ok
  FROM budget_messages
), t AS (
  SELECT *, CASE WHEN b64_ok THEN try(decode(from_base64(data))) END AS txt FROM s
), u AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM t
), v AS (
  SELECT *, {_num('costAmount')} AS ca, {_num('budgetAmount')} AS ba FROM u
)
SELECT message_id, publish_time, delivery_attempt,
       {_str('budgetDisplayName')} AS budget_display_name,
       CASE WHEN isfinite(ca) THEN ca END AS cost_amount,
       CASE WHEN isfinite(ba) THEN ba END AS budget_amount,
       {_str('currencyCode')} AS currency_code,
       {_str('budgetAmountType')} AS budget_amount_type,
       {_num('alertThresholdExceeded')} AS alert_threshold_exceeded,
       TRY_CAST({_str('costIntervalStart')} AS TIMESTAMPTZ) AS cost_interval_start,
       CASE WHEN NOT b64_ok THEN 'bad_base64'
            WHEN txt IS NULL THEN 'bad_utf8'
            WHEN j IS NULL THEN 'bad_json'
            WHEN ca IS NULL OR ba IS NULL OR NOT isfinite(ca) OR NOT isfinite(ba) THEN 'bad_amount' END AS reject_reason
FROM v
"""

BUDGET_BREACHES_SQL = f"""
SELECT message_id, publish_time, budget_display_name AS project_id, cost_amount, budget_amount, currency_code
FROM ({DECODED_NOTIFICATIONS_SQL})
WHERE reject_reason IS NULL AND cost_amount > budget_amount AND budget_display_name IS NOT NULL
"""

BILLED_BREACHES_SQL = f"""
SELECT b.*, coalesce(s.enable_epoch, 0) AS enable_epoch,
       (s.project_id IS NULL OR NOT s.lookup_ok) AS status_assumed
FROM ({BUDGET_BREACHES_SQL}) b LEFT JOIN billing_status s ON b.project_id = s.project_id
WHERE s.project_id IS NULL OR NOT s.lookup_ok OR (s.lookup_ok AND s.billing_enabled)
"""

CAP_ACTIONS_BATCH_SQL = f"""
SELECT project_id, enable_epoch, message_id, publish_time, cost_amount, budget_amount, currency_code, status_assumed
FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, enable_epoch ORDER BY publish_time, message_id) AS rn
  FROM ({BILLED_BREACHES_SQL}) b
  WHERE NOT EXISTS (SELECT 1 FROM cap_ledger l WHERE l.project_id = b.project_id AND l.enable_epoch = b.enable_epoch)
) WHERE rn = 1
"""


def _amount(x: str) -> str:
    """Plain decimal with one to six decimals, trailing zeros dropped after the first."""
    six = f"printf('%.6f', {x})"
    trimmed = f"rtrim(rtrim({six}, '0'), '.')"
    return f"CASE WHEN contains({trimmed}, '.') THEN {trimmed} ELSE {trimmed} || '.0' END"


CAP_ALERTS_SQL = f"""
SELECT project_id, enable_epoch,
       '*Warning:* requested billing disable for project ''' || project_id || ''', which is over budget ('
       || {_amount('cost_amount')} || coalesce(' ' || currency_code, '') || ' > '
       || {_amount('budget_amount')} || coalesce(' ' || currency_code, '') || ').' AS message
FROM ({CAP_ACTIONS_BATCH_SQL})
"""

BUDGET_THRESHOLD_CROSSINGS_SQL = f"""
SELECT budget_display_name, cost_interval_start, alert_threshold_exceeded AS threshold,
       publish_time AS first_publish_time, message_id AS first_message_id, cost_amount, budget_amount
FROM (
  SELECT *, row_number() OVER (PARTITION BY budget_display_name, cost_interval_start, alert_threshold_exceeded
                               ORDER BY publish_time, message_id) AS rn
  FROM ({DECODED_NOTIFICATIONS_SQL})
  WHERE reject_reason IS NULL AND budget_display_name IS NOT NULL AND cost_interval_start IS NOT NULL
    AND alert_threshold_exceeded IS NOT NULL
) WHERE rn = 1
"""

BUDGET_STATUS_BOARD_SQL = f"""
WITH d AS (
  SELECT * FROM ({DECODED_NOTIFICATIONS_SQL})
  WHERE reject_reason IS NULL AND budget_display_name IS NOT NULL AND cost_interval_start IS NOT NULL
)
SELECT budget_display_name, cost_interval_start, publish_time AS last_publish_time, cost_amount, budget_amount,
       currency_code, CASE WHEN budget_amount = 0 THEN NULL ELSE cost_amount / budget_amount END AS used_ratio, messages
FROM (
  SELECT *, row_number() OVER (PARTITION BY budget_display_name, cost_interval_start ORDER BY publish_time DESC, message_id DESC) AS rn,
         count(DISTINCT message_id) OVER (PARTITION BY budget_display_name, cost_interval_start) AS messages
  FROM d
) WHERE rn = 1
"""

NOTIFICATION_EXPORT_RECONCILE_SQL = f"""
WITH n AS (
  SELECT budget_display_name AS project_id, strftime(timezone('UTC', cost_interval_start), '%Y%m') AS month, currency_code,
         cost_amount AS notified_cost,
         row_number() OVER (PARTITION BY budget_display_name, strftime(timezone('UTC', cost_interval_start), '%Y%m')
                            ORDER BY last_publish_time DESC) AS rn
  FROM ({BUDGET_STATUS_BOARD_SQL})
), e AS (
  SELECT project.id AS project_id, invoice.month AS month, currency AS currency_code, sum(CAST(cost AS DECIMAL(18, 6))) AS c
  FROM billing_export GROUP BY 1, 2, 3
)
SELECT n.project_id, n.month, n.currency_code, n.notified_cost, CAST(coalesce(e.c, 0) AS DOUBLE) AS exported_cost,
       n.notified_cost - CAST(coalesce(e.c, 0) AS DOUBLE) AS difference
FROM n LEFT JOIN e ON n.project_id = e.project_id AND n.month = e.month AND n.currency_code = e.currency_code
WHERE n.rn = 1
"""

POST_CAP_SPEND_SQL = f"""
SELECT a.project_id, a.enable_epoch, b.currency, CAST(sum(CAST(b.cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost_after,
       count(*) AS lines_after, max(b.usage_start_time) AS last_usage
FROM ({CAP_ACTIONS_BATCH_SQL}) a JOIN billing_export b
  ON b.project.id = a.project_id AND b.usage_start_time >= a.publish_time
GROUP BY 1, 2, 3
"""

DISABLED_PROJECT_SPEND_SQL = """
SELECT s.project_id, b.currency, CAST(sum(CAST(b.cost AS DECIMAL(18, 6))) AS DOUBLE) AS cost_after,
       count(*) AS lines_after, max(b.usage_start_time) AS last_usage
FROM billing_status s JOIN billing_export b ON b.project.id = s.project_id AND b.usage_start_time >= s.checked_at
WHERE s.lookup_ok AND s.billing_enabled = false
GROUP BY 1, 2
"""

CAP_REQUEST_OUTCOMES_SQL = """
WITH a AS (
  SELECT project_id, enable_epoch, message_id, requested_at AS publish_time
  FROM cap_ledger
  WHERE project_id IS NOT NULL AND enable_epoch IS NOT NULL AND requested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project_id, enable_epoch ORDER BY requested_at, message_id NULLS FIRST) = 1
),
sp AS (
  SELECT a.project_id, a.enable_epoch, count(*) AS lines_after, max(b.usage_start_time) AS last_usage
  FROM a JOIN billing_export b ON b.project.id = a.project_id AND b.usage_start_time >= a.publish_time
  GROUP BY 1, 2
)
SELECT a.project_id, a.enable_epoch, a.message_id, a.publish_time AS requested_for,
       CASE WHEN s.lookup_ok IS NULL OR NOT s.lookup_ok THEN 'unknown'
            WHEN s.billing_enabled = false THEN 'disabled'
            WHEN s.billing_enabled AND s.enable_epoch > a.enable_epoch THEN 're_enabled'
            WHEN s.billing_enabled THEN 'still_enabled'
            ELSE 'unknown' END AS outcome,
       s.checked_at, coalesce(sp.lines_after, 0) AS lines_after, sp.last_usage
FROM a LEFT JOIN billing_status s ON a.project_id = s.project_id
LEFT JOIN sp ON a.project_id = sp.project_id AND a.enable_epoch = sp.enable_epoch
"""
