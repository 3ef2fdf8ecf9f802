"""Pairs of (job, DuckDB SQL) that must agree on any input tables."""

from spendlens import jobs
from spendlens.operators import audits_sql, breakdowns_sql, budgets_sql, capping_history_sql, changes_sql, commitments_sql, digest_sql, notifications_sql, series_sql, spend_sql
from spendlens.plans import backfill_sql, cost_table_sql, statements_sql
from spendlens.streaming import streams_sql

CASES = {
    "billing_window": (jobs.billing_window, spend_sql.BILLING_WINDOW_SQL),
    "spend_snapshot": (jobs.spend_snapshot, spend_sql.SPEND_SNAPSHOT_SQL),
    "net_spend_snapshot": (jobs.net_spend_snapshot, spend_sql.NET_SPEND_SNAPSHOT_SQL),
    "project_summary": (jobs.project_summary, spend_sql.PROJECT_SUMMARY_SQL),
    "currency_totals": (jobs.currency_totals, spend_sql.CURRENCY_TOTALS_SQL),
    "project_sku_drilldown": (jobs.project_sku_drilldown, spend_sql.PROJECT_SKU_DRILLDOWN_SQL),
    "all_projects_sku_drilldown": (jobs.all_projects_sku_drilldown, spend_sql.ALL_PROJECTS_SKU_DRILLDOWN_SQL),
    "render_lines": (jobs.render_lines, digest_sql.RENDER_LINES_SQL),
    "digest_lines": (jobs.digest_lines, digest_sql.DIGEST_LINES_SQL),
    "latest_budgets": (jobs.latest_budgets, budgets_sql.LATEST_BUDGETS_SQL),
    "superseded_budgets": (jobs.superseded_budgets, budgets_sql.SUPERSEDED_BUDGETS_SQL),
    "budget_utilisation": (jobs.budget_utilisation, budgets_sql.BUDGET_UTILISATION_SQL),
    "budget_gaps": (jobs.budget_gaps, budgets_sql.BUDGET_GAPS_SQL),
    "pace_flags": (jobs.pace_flags, budgets_sql.PACE_FLAGS_SQL),
    "budget_burn_down": (jobs.budget_burn_down, budgets_sql.BUDGET_BURN_DOWN_SQL),
    "service_month_cost": (jobs.service_month_cost, breakdowns_sql.SERVICE_MONTH_COST_SQL),
    "region_cost": (jobs.region_cost, breakdowns_sql.REGION_COST_SQL),
    "label_cost_allocation": (jobs.label_cost_allocation, breakdowns_sql.LABEL_COST_ALLOCATION_SQL),
    "label_inventory": (jobs.label_inventory, breakdowns_sql.LABEL_INVENTORY_SQL),
    "top_skus_per_project": (jobs.top_skus_per_project, breakdowns_sql.TOP_SKUS_PER_PROJECT_SQL),
    "top_projects_by_month": (jobs.top_projects_by_month, breakdowns_sql.TOP_PROJECTS_BY_MONTH_SQL),
    "month_over_month_change": (jobs.month_over_month_change, breakdowns_sql.MONTH_OVER_MONTH_CHANGE_SQL),
    "cost_share_by_service": (jobs.cost_share_by_service, breakdowns_sql.COST_SHARE_BY_SERVICE_SQL),
    "credit_summary": (jobs.credit_summary, breakdowns_sql.CREDIT_SUMMARY_SQL),
    "invoice_month_totals": (jobs.invoice_month_totals, breakdowns_sql.INVOICE_MONTH_TOTALS_SQL),
    "cost_rollup": (jobs.cost_rollup, breakdowns_sql.COST_ROLLUP_SQL),
    "unattributed_cost_allocation": (jobs.unattributed_cost_allocation, breakdowns_sql.UNATTRIBUTED_COST_ALLOCATION_SQL),
    "currency_mix_projects": (jobs.currency_mix_projects, breakdowns_sql.CURRENCY_MIX_PROJECTS_SQL),
    "usd_normalised_cost": (jobs.usd_normalised_cost, breakdowns_sql.USD_NORMALISED_COST_SQL),
    "late_rows_audit": (jobs.late_rows_audit, audits_sql.LATE_ROWS_AUDIT_SQL),
    "post_close_cost": (jobs.post_close_cost, audits_sql.POST_CLOSE_COST_SQL),
    "duplicate_line_audit": (jobs.duplicate_line_audit, audits_sql.DUPLICATE_LINE_AUDIT_SQL),
    "missing_export_days": (jobs.missing_export_days, audits_sql.MISSING_EXPORT_DAYS_SQL),
    "export_freshness": (jobs.export_freshness, audits_sql.EXPORT_FRESHNESS_SQL),
    "project_activity": (jobs.project_activity, audits_sql.PROJECT_ACTIVITY_SQL),
    "dormant_budgets": (jobs.dormant_budgets, audits_sql.DORMANT_BUDGETS_SQL),
    "budget_name_mismatches": (jobs.budget_name_mismatches, audits_sql.BUDGET_NAME_MISMATCHES_SQL),
    "daily_project_cost": (jobs.daily_project_cost, series_sql.DAILY_PROJECT_COST_SQL),
    "rolling_7day_cost": (jobs.rolling_7day_cost, series_sql.ROLLING_7DAY_COST_SQL),
    "hourly_cost_profile": (jobs.hourly_cost_profile, series_sql.HOURLY_COST_PROFILE_SQL),
    "sku_unit_cost": (jobs.sku_unit_cost, series_sql.SKU_UNIT_COST_SQL),
    "sku_price_changes": (jobs.sku_price_changes, series_sql.SKU_PRICE_CHANGES_SQL),
    "distinct_skus_per_project": (jobs.distinct_skus_per_project, series_sql.DISTINCT_SKUS_PER_PROJECT_SQL),
    "daily_cost_percentiles": (jobs.daily_cost_percentiles, series_sql.DAILY_COST_PERCENTILES_SQL),
    "daily_cost_spikes": (jobs.daily_cost_spikes, series_sql.DAILY_COST_SPIKES_SQL),
    "smoothed_daily_cost": (jobs.smoothed_daily_cost, series_sql.SMOOTHED_DAILY_COST_SQL),
    "report_backfill": (jobs.report_backfill, backfill_sql.REPORT_BACKFILL_SQL),
    "pace_history": (jobs.pace_history, backfill_sql.PACE_HISTORY_SQL),
    "hourly_spend_stream": (jobs.hourly_spend_stream, streams_sql.HOURLY_SPEND_STREAM_SQL),
    "rolling_24h_spend_stream": (jobs.rolling_24h_spend_stream, streams_sql.ROLLING_24H_SPEND_STREAM_SQL),
    "mtd_spend_stream": (jobs.mtd_spend_stream, streams_sql.MTD_SPEND_STREAM_SQL),
    "billing_stream_ingest": (jobs.billing_stream_ingest, streams_sql.BILLING_STREAM_INGEST_SQL),
    "unique_notifications": (jobs.unique_notifications, streams_sql.UNIQUE_NOTIFICATIONS_SQL),
    "decoded_notifications": (jobs.decoded_notifications, notifications_sql.DECODED_NOTIFICATIONS_SQL),
    "budget_breaches": (jobs.budget_breaches, notifications_sql.BUDGET_BREACHES_SQL),
    "billed_breaches": (jobs.billed_breaches, notifications_sql.BILLED_BREACHES_SQL),
    "cap_actions_batch": (jobs.cap_actions_batch, notifications_sql.CAP_ACTIONS_BATCH_SQL),
    "cap_alerts": (jobs.cap_alerts, notifications_sql.CAP_ALERTS_SQL),
    "budget_threshold_crossings": (jobs.budget_threshold_crossings, notifications_sql.BUDGET_THRESHOLD_CROSSINGS_SQL),
    "budget_status_board": (jobs.budget_status_board, notifications_sql.BUDGET_STATUS_BOARD_SQL),
    "notification_export_reconcile": (jobs.notification_export_reconcile, notifications_sql.NOTIFICATION_EXPORT_RECONCILE_SQL),
    "cap_request_outcomes": (jobs.cap_request_outcomes, notifications_sql.CAP_REQUEST_OUTCOMES_SQL),
    "post_cap_spend": (jobs.post_cap_spend, notifications_sql.POST_CAP_SPEND_SQL),
    "disabled_project_spend": (jobs.disabled_project_spend, notifications_sql.DISABLED_PROJECT_SPEND_SQL),
    "cost_table_refresh": (jobs.cost_table_refresh, cost_table_sql.COST_TABLE_SQL),
    "cap_backtest": (jobs.cap_backtest, capping_history_sql.CAP_BACKTEST_SQL),
    "cap_blind_spots": (jobs.cap_blind_spots, capping_history_sql.CAP_BLIND_SPOTS_SQL),
    "notification_export_lag": (jobs.notification_export_lag, capping_history_sql.NOTIFICATION_EXPORT_LAG_SQL),
    "team_pace_flags": (jobs.team_pace_flags, budgets_sql.TEAM_PACE_FLAGS_SQL),
    "team_statements": (jobs.team_statements, statements_sql.TEAM_STATEMENTS_SQL),
    "reenable_candidates": (jobs.reenable_candidates, capping_history_sql.REENABLE_CANDIDATES_SQL),
    "commitment_plan": (jobs.commitment_plan, commitments_sql.COMMITMENT_PLAN_SQL),
    "cost_change_drivers": (jobs.cost_change_drivers, changes_sql.COST_CHANGE_DRIVERS_SQL),
}
