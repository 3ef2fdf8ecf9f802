"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (``{root}/{table}.parquet``) and returns a DataFrame.

Report moments are arguments; no job reads the wall clock. The defaults
below are the report moment, zone and date range the jobs fall back on when
a caller gives none.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import session as S
from spendlens.functions.timeparts import UTC, previous_month
from spendlens.operators import audits as audit_ops
from spendlens.operators import breakdowns as breakdown_ops
from spendlens.operators import budget_plan as planning_ops
from spendlens.operators import budgets as budget_ops
from spendlens.operators import capping_history as history_ops
from spendlens.operators import changes as change_ops
from spendlens.operators import commitments as commitment_ops
from spendlens.operators import digest as digest_ops
from spendlens.operators import models as model_ops
from spendlens.operators import notifications as note_ops
from spendlens.operators import series as series_ops
from spendlens.operators import sketches as sketch_ops
from spendlens.operators import spend as spend_ops
from spendlens.operators import teams as team_ops
from spendlens.operators.joins import checked_broadcast
from spendlens.plans import backfill as backfill_plan
from spendlens.plans import cost_table
from spendlens.plans import daily_report as report_plan
from spendlens.plans import statements
from spendlens.sources import outbox
from spendlens.sources.cap_ledger import CapLedger
from spendlens.sources.tables import (
    billing_window_filter,
    flatten_billing,
    read_billing,
    read_table,
    stream_table,
    table_path,
)
from spendlens.streaming import cap_stream, spend_streams
from spendlens.streaming import notification_streams as note_streams
from spendlens.streaming.partials import run_to_completion

DEFAULT_AS_OF = datetime(2026, 12, 14, 22, 0, tzinfo=UTC)
DEFAULT_TZ = "Australia/Sydney"
DEFAULT_FIRST_REPORT = date(2026, 11, 1)
DEFAULT_LAST_REPORT = date(2026, 12, 31)
DEFAULT_MONTH = "202612"
DEFAULT_PLAN_AS_OF = datetime(2026, 11, 30, 13, 0, tzinfo=UTC)


def _billing(spark: SparkSession, root: str) -> DataFrame:
    S.prepare(spark)
    return read_table(spark, root, "billing_export")


# --- daily report --------------------------------------------------------


def billing_window(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, lookback_days: int = 32) -> DataFrame:
    """Flattened line items of the partitions inside the lookback window."""
    S.prepare(spark)
    return read_billing(spark, root, as_of, lookback_days)


def _frames(spark: SparkSession, root: str, as_of: datetime, tz: str, store: bool = False) -> report_plan.ReportFrames:
    S.prepare(spark)
    items = read_billing(spark, root, as_of, 32)
    return report_plan.report_frames(items, read_table(spark, root, "budgets"), as_of, tz, store=store)


def spend_snapshot(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Month-to-date and last-24-hour cost per project, currency and category."""
    S.prepare(spark)
    items = read_billing(spark, root, as_of, 32)
    return spend_ops.public_snapshot(spend_ops.spend_snapshot(items, as_of, tz))


def net_spend_snapshot(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The spend snapshot with month and day credits and net cost beside gross cost."""
    S.prepare(spark)
    window = billing_window_filter(read_table(spark, root, "billing_export"), as_of, 32)
    credits = breakdown_ops.credits_micros(F.col("credits")).alias("credit_micros")
    items = flatten_billing(window.select("*", credits), "credit_micros")
    return spend_ops.net_spend_snapshot(items, as_of, tz)


def _summary(spark: SparkSession, root: str, as_of: datetime, tz: str) -> DataFrame:
    S.prepare(spark)
    snapshot = spend_ops.spend_snapshot(read_billing(spark, root, as_of, 32), as_of, tz)
    return spend_ops.with_totals_as_doubles(spend_ops.project_summary(snapshot))


def project_summary(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per project and currency: day cost by category, day total, month total."""
    return _summary(spark, root, as_of, tz).select("project_id", "currency", "day_costs", "day_total", "month_total")


def currency_totals(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """All-project totals per currency from the floored snapshot."""
    S.prepare(spark)
    snapshot = spend_ops.spend_snapshot(read_billing(spark, root, as_of, 32), as_of, tz)
    totals = spend_ops.with_totals_as_doubles(spend_ops.currency_totals(snapshot))
    return totals.select("currency", "day_costs", "day_total", "month_total")


def latest_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Current budget per display name."""
    S.prepare(spark)
    return budget_ops.latest_budgets(read_table(spark, root, "budgets"))


def superseded_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Budget rows hidden by a later row with the same display name."""
    S.prepare(spark)
    return budget_ops.superseded_budgets(read_table(spark, root, "budgets"))


def budget_utilisation(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Month totals against the current budget, with the share used."""
    f = _frames(spark, root, as_of, tz)
    return f.usage.select(
        "project_id", "currency", "month_total", "day_total", "budget_units", "budget_currency",
        "used_ratio", "used_pct", "currency_mismatch",
    )


def budget_gaps(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Spending projects whose budget use cannot be measured, with the reason."""
    f = _frames(spark, root, as_of, tz)
    latest = budget_ops.latest_budgets(read_table(spark, root, "budgets"))
    return budget_ops.budget_gaps(f.summary, latest).select("project_id", "currency", "month_total", "reason")


def pace_flags(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Projects at or ahead of the month's pace, and those past 80% of budget."""
    f = _frames(spark, root, as_of, tz)
    return f.flags.select(
        "project_id", "currency", "day_total", "month_total", "used_ratio", "used_pct", "currency_mismatch",
        "month_progress", "flagged", "highlighted",
    )


def team_pace_flags(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ, highlight_at: float = 0.8
) -> DataFrame:
    """Month cost of each budgeted team over all its projects, with pace flags."""
    window = billing_window_filter(_billing(spark, root), as_of, 32)
    return team_ops.team_pace(flatten_billing(window, "labels"), read_table(spark, root, "team_budgets"), as_of, tz, highlight_at)


def render_lines(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Label and text of each project row and each currency-total row."""
    f = _frames(spark, root, as_of, tz, store=True)
    return digest_ops.render_lines(f.flags, f.totals).select("kind", "project_id", "currency", "label", "text")


def digest_lines(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The digest's lines in section order, with line and page numbers."""
    return report_plan.report_lines(_frames(spark, root, as_of, tz, store=True))


PAGE_COLUMNS = ["run_key", "section", "page_no", "n_lines", "labels", "texts", "legend"]


def daily_cost_report(
    spark: SparkSession,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    run_key: str = "daily",
    outbox_path: str | None = None,
) -> DataFrame:
    """Build the digest pages, store them in the outbox under ``run_key``
    (replacing an earlier run with that key) and return the stored pages."""
    S.prepare(spark)
    items = read_billing(spark, root, as_of, 32)
    pages = report_plan.daily_report(items, read_table(spark, root, "budgets"), as_of, tz, run_key)
    path = outbox_path or f"{S.storage_root(spark)}/spendlens/outbox/daily_cost_report"
    outbox.write_outbox(pages.select(*PAGE_COLUMNS), path, run_key)
    stored = outbox.read_runs(spark, path, pages.select(*PAGE_COLUMNS).schema)
    return stored.where(F.col("run_key") == F.lit(run_key)).select(*PAGE_COLUMNS)


def project_sku_drilldown(
    spark: SparkSession,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    project_id: str = "atlas-core-prod",
) -> DataFrame:
    """One project's recent cost by local export day, service, SKU and currency."""
    S.prepare(spark)
    items = read_billing(spark, root, as_of, 8)
    ranked = spend_ops.rank_drilldown(spend_ops.sku_drilldown(items, tz, project_id))
    return ranked.select("day", "service", "sku", "cost", "currency", F.col("rank").cast("int").alias("rank"))


def all_projects_sku_drilldown(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every project's recent cost by local export day, service, SKU and currency."""
    S.prepare(spark)
    return spend_ops.sku_drilldown(read_billing(spark, root, as_of, 8), tz)


def report_backfill(
    spark: SparkSession,
    root: str,
    tz: str = DEFAULT_TZ,
    first: date = DEFAULT_FIRST_REPORT,
    last: date = DEFAULT_LAST_REPORT,
) -> DataFrame:
    """The spend snapshot as each 09:00 local report of a date range saw it."""
    snap = backfill_plan.snapshot_history(_billing(spark, root), tz, first, last)
    return spend_ops.public_snapshot(snap, "report_date")


def pace_history(
    spark: SparkSession,
    root: str,
    tz: str = DEFAULT_TZ,
    first: date = DEFAULT_FIRST_REPORT,
    last: date = DEFAULT_LAST_REPORT,
) -> DataFrame:
    """Budget use and pace flags of each project on each report day."""
    snap = backfill_plan.snapshot_history(_billing(spark, root), tz, first, last)
    summary = spend_ops.with_totals_as_doubles(spend_ops.project_summary(snap, keys=("report_date",)))
    usage = budget_ops.budget_utilisation(summary, budget_ops.latest_budgets(read_table(spark, root, "budgets")))
    flags = budget_ops.pace_flags(usage, budget_ops.progress_of_day(F.col("report_date")))
    return flags.select(
        "report_date", "project_id", "currency", "month_total", "used_ratio", "month_progress", "flagged",
        "highlighted",
    )


# --- budget notifications and capping ------------------------------------


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    S.prepare(spark)
    return note_ops.decode_notifications(read_table(spark, root, "budget_messages"))


def decoded_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Typed notification rows, each bad one marked with its reject reason."""
    return _decoded(spark, root).select(*note_ops.DECODED_COLUMNS)


def budget_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Valid notifications whose cost is strictly over budget."""
    return note_ops.over_budget(_decoded(spark, root))


def billed_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Breaches on projects that are still being billed."""
    return note_ops.still_billed(note_ops.over_budget(_decoded(spark, root)), read_table(spark, root, "billing_status"))


def cap_actions_batch(spark: SparkSession, root: str) -> DataFrame:
    """One disable request per project and enable epoch not yet in the ledger."""
    billed = billed_breaches(spark, root)
    return note_ops.cap_actions(billed, read_table(spark, root, "cap_ledger"))


def cap_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert text for each disable request."""
    return note_ops.cap_alerts(cap_actions_batch(spark, root))


def budget_threshold_crossings(spark: SparkSession, root: str) -> DataFrame:
    """When each budget first crossed each alert threshold in each interval."""
    return note_ops.threshold_crossings(_decoded(spark, root))


def notification_export_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each budget's latest notified month cost against the exported cost."""
    board = note_ops.status_board(note_ops.latest_per_message(_decoded(spark, root)))
    billing = read_table(spark, root, "billing_export")
    return audit_ops.reconcile_notifications(board, billing)


def post_cap_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend that kept accruing on capped projects after the disable request."""
    actions = cap_actions_batch(spark, root)
    return audit_ops.post_cap_spend(read_table(spark, root, "billing_export"), actions).select(
        "project_id", "enable_epoch", "currency", "cost_after", "lines_after", "last_usage"
    )


def cap_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of each disable request in the ledger, per the current
    billing status."""
    S.prepare(spark)
    actions = audit_ops.ledger_requests(read_table(spark, root, "cap_ledger"))
    status = read_table(spark, root, "billing_status")
    after = audit_ops.post_cap_spend(read_table(spark, root, "billing_export"), actions)
    return audit_ops.cap_request_outcomes(actions, status, after)


def disabled_project_spend(spark: SparkSession, root: str) -> DataFrame:
    """Disabled projects that still export usage after their status check."""
    billing = _billing(spark, root)
    return audit_ops.disabled_project_spend(billing, read_table(spark, root, "billing_status")).select(
        "project_id", "currency", "cost_after", "lines_after", "last_usage"
    )


# --- breakdowns, audits and series over the whole export ----------------


def service_month_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost per invoice month, service and currency."""
    return breakdown_ops.service_month_cost(_billing(spark, root))


def label_cost_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Chargeback by the 'team' label per invoice month and currency."""
    return breakdown_ops.label_cost_allocation(_billing(spark, root))


def label_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of resource label keys."""
    return breakdown_ops.label_inventory(_billing(spark, root))


def region_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost per invoice month, region and currency."""
    return breakdown_ops.region_cost(_billing(spark, root))


def top_skus_per_project(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, k: int = 5) -> DataFrame:
    """The k costliest SKUs of each project in an invoice month."""
    return breakdown_ops.top_skus_per_project(_billing(spark, root), month, k)


def top_projects_by_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k costliest projects per invoice month and currency."""
    return breakdown_ops.top_projects_by_month(_billing(spark, root), k)


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Project cost per invoice month against the month before."""
    return breakdown_ops.month_over_month_change(_billing(spark, root))


def rolling_7day_cost(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Trailing seven-day cost per project, currency and local usage day."""
    return series_ops.rolling_7day_cost(_billing(spark, root), tz)


def cost_share_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Each service's share of a project's invoice-month cost."""
    return breakdown_ops.cost_share_by_service(_billing(spark, root))


def credit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Credits per invoice month, credit type and currency."""
    return breakdown_ops.credit_summary(_billing(spark, root))


def late_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    """Late and prior-month lines per ingestion day."""
    return audit_ops.late_rows_audit(_billing(spark, root))


def post_close_cost(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Cost posted to an invoice month after the month closed."""
    return audit_ops.post_close_cost(_billing(spark, root), tz)


def duplicate_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated lines per ingestion day and the cost they double count."""
    return audit_ops.duplicate_line_audit(_billing(spark, root))


def missing_export_days(spark: SparkSession, root: str) -> DataFrame:
    """Days without exported lines inside each account's export span."""
    return audit_ops.missing_export_days(_billing(spark, root))


def sku_unit_cost(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Effective unit cost per SKU, local usage day, currency and unit."""
    return series_ops.sku_unit_cost(_billing(spark, root), tz)


def sku_price_changes(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, min_change: float = 0.1) -> DataFrame:
    """SKU days whose effective unit cost moved by more than 10% from the day before."""
    return series_ops.sku_price_changes(series_ops.sku_unit_cost(_billing(spark, root), tz), min_change)


def currency_mix_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects billed in more than one currency within an invoice month."""
    return breakdown_ops.currency_mix_projects(_billing(spark, root))


def cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Cost subtotals at account, project and service level with a grand total."""
    return breakdown_ops.cost_rollup(_billing(spark, root))


def unattributed_cost_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Project-less cost spread over the account's projects by their own cost."""
    return breakdown_ops.unattributed_cost_allocation(_billing(spark, root))


def project_activity(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """First and last usage, active days and lines of every billed project."""
    return audit_ops.project_activity(_billing(spark, root), tz)


def hourly_cost_profile(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Cost by local hour of usage per service and currency."""
    return series_ops.hourly_cost_profile(_billing(spark, root), tz)


def dormant_budgets(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current budgets whose project exported no cost in the last 32 days."""
    billing = _billing(spark, root)
    return audit_ops.dormant_budgets(billing, budget_ops.latest_budgets(read_table(spark, root, "budgets")), as_of)


def budget_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Budgets naming no billed project exactly, with a case/space candidate."""
    billing = _billing(spark, root)
    return audit_ops.budget_name_mismatches(billing, budget_ops.latest_budgets(read_table(spark, root, "budgets")))


def export_freshness(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per account, how current the export is at as_of."""
    return audit_ops.export_freshness(_billing(spark, root), as_of)


def invoice_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cost, credits and net cost per account, invoice month, project and currency."""
    return breakdown_ops.invoice_month_totals(_billing(spark, root))


def daily_project_cost(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Cost per project, currency and local usage day over the whole export."""
    return series_ops.daily_project_cost(_billing(spark, root), tz)


def distinct_skus_per_project(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct SKUs and services per project and invoice month."""
    return series_ops.distinct_skus_per_project(_billing(spark, root))


def approx_distinct_skus(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct SKUs per project and invoice month."""
    return sketch_ops.approx_distinct_skus(_billing(spark, root))


def daily_cost_percentiles(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Exact percentiles of project-day cost per service and currency."""
    return series_ops.daily_cost_percentiles(_billing(spark, root), tz)


def approx_daily_cost_quantiles(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Approximate percentiles of project-day cost per service and currency."""
    return sketch_ops.approx_daily_cost_quantiles(_billing(spark, root), tz)


def approx_top_skus(spark: SparkSession, root: str) -> DataFrame:
    """The SKUs carrying the most cost per currency."""
    return sketch_ops.approx_top_skus(_billing(spark, root))


def daily_cost_spikes(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Project-days costing over three times the mean of the week before."""
    return series_ops.daily_cost_spikes(_billing(spark, root), tz)


def smoothed_daily_cost(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily cost per project and currency."""
    return series_ops.smoothed_daily_cost(_billing(spark, root), tz, alpha)


def forecast_budget_breaches(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Projects forecast to end the invoice month over their budget."""
    forecast = model_ops.month_end_forecast(_billing(spark, root), as_of, tz)
    return model_ops.forecast_budget_breaches(forecast, budget_ops.latest_budgets(read_table(spark, root, "budgets")))


def month_end_forecast(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Forecast of each project's invoice-month total from the cost so far."""
    return model_ops.month_end_forecast(_billing(spark, root), as_of, tz)


def project_spend_clusters(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Projects grouped into clusters of similar spending profile."""
    return model_ops.project_spend_clusters(_billing(spark, root), tz)


def spend_anomaly_model(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each project-day scored against the project's own recent normal."""
    return model_ops.spend_anomaly_model(_billing(spark, root), tz)


def budget_burn_down(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, tz: str = DEFAULT_TZ) -> DataFrame:
    """Cumulative invoice-month cost per project and usage day against its budget."""
    billing = _billing(spark, root).where(F.col("invoice.month") == F.lit(month))
    latest = budget_ops.latest_budgets(read_table(spark, root, "budgets"))
    usable = checked_broadcast(
        latest.where(F.col("budget_units").isNotNull() & (F.col("budget_units") != 0)).select("project_id"), store=True
    )
    rows = billing.join(usable, billing["project.id"] == usable["project_id"], "left_semi")
    return budget_ops.budget_burn_down(series_ops.daily_micros(rows, tz), latest)


def usd_normalised_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost per invoice month and project in US dollars at each line's rate."""
    return breakdown_ops.usd_normalised_cost(_billing(spark, root))


def cost_change_drivers(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """How much of each SKU's change of cost since the month before came from
    usage, and how much from its unit cost."""
    return change_ops.cost_change_drivers(_billing(spark, root), month, previous_month(month))


def cost_change_points(
    spark: SparkSession, root: str, tz: str = DEFAULT_TZ, min_days: int = 7, strictness: float = 2.0
) -> DataFrame:
    """The levels that each project's daily cost stayed on, and since when."""
    return change_ops.cost_change_points(_billing(spark, root), tz, min_days, strictness)


def budget_plan(spark: SparkSession, root: str, as_of: datetime = DEFAULT_PLAN_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """A budget for the coming month for every billed project."""
    return planning_ops.budget_plan(_billing(spark, root), as_of, tz)


def cap_backtest(spark: SparkSession, root: str) -> DataFrame:
    """When capping would have struck in each past month, and what it would have saved."""
    return history_ops.cap_backtest(_billing(spark, root), latest_budgets(spark, root))


def cap_blind_spots(spark: SparkSession, root: str) -> DataFrame:
    """Overspent projects that capping never heard of."""
    budgets = read_table(spark, root, "budgets")
    return history_ops.cap_blind_spots(_billing(spark, root), budgets, budget_ops.latest_budgets(budgets), _decoded(spark, root))


def reenable_candidates(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Projects whose billing is off, and whether this month's cost is within budget."""
    status, ledger = (read_table(spark, root, name) for name in ("billing_status", "cap_ledger"))
    return history_ops.reenable_candidates(_billing(spark, root), latest_budgets(spark, root), status, ledger, as_of, tz)


def commitment_plan(spark: SparkSession, root: str, discount: float = 0.25) -> DataFrame:
    """The hourly spend per account and service that is worth committing to for a discount."""
    return commitment_ops.commitment_plan(_billing(spark, root), discount)


def notification_export_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each budget notification ran ahead of the exported cost."""
    return history_ops.notification_export_lag(_decoded(spark, root), _billing(spark, root))


def cost_table_refresh(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, table_path: str | None = None) -> DataFrame:
    """Bring the daily cost table at ``table_path`` up to date and return it. A
    new table is filled a month at a time; a later run loads only new ingestion
    days and the last one again, which is also done at the end of this one."""
    path = table_path or S.fresh_folder(spark, "cost_table")
    for _ in range(2):
        cost_table.refresh(_billing(spark, root), path, tz)
    return cost_table.daily_costs(spark, path)


def team_statements(
    spark: SparkSession, root: str, tz: str = DEFAULT_TZ, close_day: int = 5, statements_path: str | None = None
) -> DataFrame:
    """Bring the monthly team statements at ``statements_path`` up to date and return
    them all. Statements that were issued before are left as they are."""
    billing = _billing(spark, root)
    path = statements_path or S.fresh_folder(spark, "statements")
    statements.issue_statements(billing, path, tz, close_day)
    return statements.team_statements(spark, path)


# --- streams: each job runs its stream over the table's files to the end
# (available-now trigger) in a fresh folder and returns the stored result.


def _stream_folder(spark: SparkSession, kind: str) -> str:
    S.prepare(spark)
    return S.fresh_folder(spark, kind)


def _cap_ledger(spark: SparkSession, root: str, ledger_path: str | None) -> CapLedger:
    S.prepare(spark)
    ledger = CapLedger(spark, ledger_path or S.fresh_folder(spark, "cap_ledger"))
    ledger.import_entries(read_table(spark, root, "cap_ledger"))
    return ledger


def budget_cap_stream(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Continuous capping over the notification stream; returns the requests written.

    ``ledger_path`` is the folder of a lasting ledger: a later run with it resumes
    the stream and repeats no request. Without it, a new ledger starts from ``cap_ledger``.
    """
    ledger = _cap_ledger(spark, root, ledger_path)
    stream = stream_table(spark, root, "budget_messages")
    run_to_completion(cap_stream.start_cap_stream(stream, table_path(root, "billing_status"), ledger))
    return ledger.requests().select(*note_ops.ACTION_COLUMNS)


def request_caps(spark: SparkSession, root: str, ledger_path: str | None = None, run_key: str | None = None) -> DataFrame:
    """Batch capping over all notifications; returns the requests that this run
    added to the ledger at ``ledger_path`` (a new one starts from ``cap_ledger``).
    A run that is repeated with its ``run_key`` returns what it had requested."""
    ledger = _cap_ledger(spark, root, ledger_path)
    made = ledger.request(billed_breaches(spark, root), run_key or f"batch-{uuid.uuid4().hex}")
    return made.select(*note_ops.ACTION_COLUMNS)


def shared_cap_ledger(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Bring one ledger up to date from the notification stream, then from all stored
    notifications, and return it: one row per project and enable epoch, with
    ``earlier`` for those that ``cap_ledger`` held."""
    ledger = _cap_ledger(spark, root, ledger_path)
    budget_cap_stream(spark, root, ledger.path)
    request_caps(spark, root, ledger.path)
    before = read_table(spark, root, "cap_ledger").select("project_id", "enable_epoch", F.lit(True).alias("earlier")).distinct()
    entries = ledger.entries().join(checked_broadcast(before), ["project_id", "enable_epoch"], "left")
    return entries.withColumn("earlier", F.coalesce("earlier", F.lit(False)))


def unique_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Streaming de-duplication of redelivered notifications."""
    base = _stream_folder(spark, "unique_notifications")
    stream = stream_table(spark, root, "budget_messages")
    run_to_completion(note_streams.start_unique(stream, f"{base}/partials", f"{base}/checkpoint"))
    return note_streams.unique_notifications(spark, f"{base}/partials")


def budget_status_board(spark: SparkSession, root: str) -> DataFrame:
    """Streaming board of each budget's latest reported cost per interval."""
    base = _stream_folder(spark, "budget_status_board")
    stream = stream_table(spark, root, "budget_messages")
    run_to_completion(note_streams.start_board(stream, f"{base}/partials", f"{base}/checkpoint"))
    return note_streams.status_board(spark, f"{base}/partials")


def hourly_spend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly cost per project and currency on export time."""
    base = _stream_folder(spark, "hourly_spend_stream")
    stream = stream_table(spark, root, "billing_export")
    run_to_completion(spend_streams.start_hourly(stream, f"{base}/partials", f"{base}/checkpoint"))
    return spend_streams.hourly_spend(spark, f"{base}/partials")


def rolling_24h_spend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming rolling 24-hour cost per project and currency, hourly."""
    base = _stream_folder(spark, "rolling_24h_spend_stream")
    stream = stream_table(spark, root, "billing_export")
    run_to_completion(spend_streams.start_hourly(stream, f"{base}/partials", f"{base}/checkpoint"))
    return spend_streams.rolling_24h_spend(spark, f"{base}/partials")


def mtd_spend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming invoice-month cost per project, currency and category."""
    base = _stream_folder(spark, "mtd_spend_stream")
    stream = stream_table(spark, root, "billing_export")
    run_to_completion(spend_streams.start_mtd(stream, f"{base}/partials", f"{base}/checkpoint"))
    return spend_streams.mtd_spend(spark, f"{base}/partials")


def billing_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream export files into a flattened table partitioned by ingestion day."""
    base = _stream_folder(spark, "billing_stream_ingest")
    stream = stream_table(spark, root, "billing_export")
    run_to_completion(spend_streams.start_ingest(stream, f"{base}/table", f"{base}/checkpoint"))
    return spend_streams.read_ingested(spark, f"{base}/table")
