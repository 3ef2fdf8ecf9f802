"""The daily spend report as one lazy plan: snapshot, summaries, budget
use, pace flags, rendered lines, ordered lines and pages.

Only the snapshot aggregate reads line items (one pass over the 32-day
window); every later step handles about one row per project and currency.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.timeparts import month_progress
from spendlens.operators import budgets as B
from spendlens.operators import digest as D
from spendlens.operators import spend as S
from spendlens.operators.joins import stored_dimension


@dataclass
class ReportFrames:
    snapshot: DataFrame
    summary: DataFrame
    totals: DataFrame
    usage: DataFrame
    flags: DataFrame
    progress: float


def report_frames(
    items: DataFrame,
    budgets: DataFrame,
    as_of: datetime,
    tz: str,
    highlight_at: float = 0.8,
    floor: float = 0.1,
    store: bool = False,
) -> ReportFrames:
    """Every intermediate table of the report for one report moment. ``store``
    keeps the snapshot, about two rows a project, in the shared checkpoint
    folder: where both the summary and the totals are read, line items are then
    scanned once."""
    snapshot = S.spend_snapshot(items, as_of, tz, floor=floor)
    snapshot = stored_dimension(snapshot) if store else snapshot
    summary = S.with_totals_as_doubles(S.project_summary(snapshot))
    totals = S.with_totals_as_doubles(S.currency_totals(snapshot))
    usage = B.budget_utilisation(summary, B.latest_budgets(budgets))
    progress = month_progress(as_of, tz)
    flags = B.pace_flags(usage, F.lit(progress), highlight_at)
    return ReportFrames(snapshot, summary, totals, usage, flags, progress)


def report_lines(frames: ReportFrames, home_currency: str = "AUD", max_chars: int = 2000) -> DataFrame:
    rendered = D.render_lines(frames.flags, frames.totals, home_currency)
    return D.digest_lines(rendered, max_chars)


def daily_report(
    items: DataFrame,
    budgets: DataFrame,
    as_of: datetime,
    tz: str,
    run_key: str,
    home_currency: str = "AUD",
    max_chars: int = 2000,
    highlight_at: float = 0.8,
) -> DataFrame:
    """The report's page table for ``run_key``; empty when there is no spend."""
    frames = report_frames(items, budgets, as_of, tz, highlight_at, store=True)
    lines = report_lines(frames, home_currency, max_chars)
    return D.digest_pages(lines, D.legend_text(frames.progress), run_key)
