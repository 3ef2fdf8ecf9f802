"""Export audits: late and re-exported lines, gaps, freshness, activity,
posting after close, and spend that continued on disabled or capped
projects."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import from_micros, sum_micros
from spendlens.functions.timeparts import as_utc, hours_between, local_date, month_start
from spendlens.operators.joins import checked_broadcast, checked_dimension, stored_dimension


def late_rows_audit(billing: DataFrame) -> DataFrame:
    """Per ingestion day: lines, late lines (exported over 24 hours after the
    usage ended), the largest lag, and lines of an earlier invoice month."""
    lag = hours_between(F.col("export_time"), F.col("usage_end_time"))
    prior = F.col("invoice.month") < F.date_format(F.col("partition_date"), "yyyyMM")
    return billing.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > 24).alias("late_lines"),
        F.max(lag).alias("max_lag_hours"),
        F.count_if(prior).alias("prior_month_lines"),
        from_micros(F.coalesce(sum_micros(F.when(prior, F.col("cost"))), F.lit(0))).alias("prior_month_cost"),
    )


def post_close_cost(billing: DataFrame, tz: str) -> DataFrame:
    """Cost exported at or after local midnight starting the month after the
    invoice month, per month, currency and cost type."""
    close = F.to_utc_timestamp(F.add_months(month_start(F.col("invoice.month")), 1).cast("timestamp"), tz)
    late = billing.where(F.col("export_time") >= close)
    return late.groupBy(F.col("invoice.month").alias("invoice_month"), "currency", "cost_type").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_micros(F.col("cost")).alias("micros"),
        F.max("export_time").alias("last_export_time"),
    ).select("invoice_month", "currency", "cost_type", "lines", from_micros(F.col("micros")).alias("cost"), "last_export_time")


def duplicate_line_audit(billing: DataFrame) -> DataFrame:
    """Per ingestion day: lines, distinct lines, extra copies and their cost.

    Exact, without shuffling every full row when copies are rare: a first
    pass counts rows by day and a 64-bit hash of the whole row (16 bytes a
    row through the shuffle). Rows whose hash repeats, which includes every
    true copy, are then grouped by their full value, so a hash collision
    can never merge distinct rows (it only adds a candidate). The repeated
    hashes are broadcast to select those rows only after their number is
    checked; when there are too many, the whole table is grouped by full
    value instead (one shuffle, with map-side merging of local copies),
    which is exact too.
    """
    columns = list(billing.columns)
    hashed = billing.withColumn("_h", F.xxhash64(*columns))
    counts = hashed.groupBy("partition_date", "_h").agg(F.count(F.lit(1)).alias("n"))
    per_day = billing.groupBy("partition_date").agg(F.count(F.lit(1)).alias("lines"))
    repeated, small = checked_dimension(counts.where(F.col("n") > 1).select("partition_date", "_h"), store=True)
    if small:
        candidates = hashed.join(F.broadcast(repeated), ["partition_date", "_h"], "left_semi").drop("_h")
    else:
        candidates = billing
    exact = candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    extra = exact.where(F.col("n") > 1).groupBy("partition_date").agg(
        F.sum(F.col("n") - 1).cast("long").alias("extra_copies"),
        sum_micros(F.col("cost") * (F.col("n") - 1)).alias("extra_micros"),
    )
    out = per_day.join(extra, "partition_date", "left")
    extra_copies = F.coalesce(F.col("extra_copies"), F.lit(0)).cast("long")
    return out.select(
        "partition_date", "lines",
        (F.col("lines") - extra_copies).alias("distinct_lines"),
        extra_copies.alias("extra_copies"),
        from_micros(F.coalesce(F.col("extra_micros"), F.lit(0))).alias("extra_cost"),
    )


def missing_export_days(billing: DataFrame) -> DataFrame:
    """Dates strictly between an account's first and last ingestion day with
    no exported line for that account.

    One pass over the account's distinct ingestion days: each day emits the
    dates up to the next day present (found with ``lead``)."""
    days = billing.groupBy("billing_account_id", "partition_date").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("billing_account_id").orderBy("partition_date")
    gaps = days.withColumn("_next", F.lead("partition_date").over(order)).where(
        F.datediff("_next", "partition_date") > 1
    )
    return gaps.select(
        "billing_account_id",
        F.explode(F.sequence(F.date_add("partition_date", 1), F.date_sub("_next", 1))).alias("missing_date"),
    )


def export_freshness(billing: DataFrame, as_of: datetime) -> DataFrame:
    """Per account: how current the export is at ``as_of``, and lines of the last day."""
    as_of = as_utc(as_of)
    rows = billing.where(F.col("export_time") <= F.lit(as_of))
    agg = rows.groupBy("billing_account_id").agg(
        F.max("export_time").alias("last_export_time"),
        F.max("partition_date").alias("last_partition_date"),
        F.count_if(F.col("export_time") > F.lit(as_of - timedelta(hours=24))).alias("lines_24h"),
    )
    return agg.select(
        "billing_account_id", "last_export_time", "last_partition_date",
        hours_between(F.lit(as_of), F.col("last_export_time")).alias("lag_hours"),
        "lines_24h",
    )


def project_activity(billing: DataFrame, tz: str) -> DataFrame:
    """First and last usage, active local days, lines, currencies and first
    invoice month of every named project.

    Pre-aggregated by (project, local day, currency) so the two distinct
    counts run over small partial rows, not line items."""
    pid = F.col("project.id")
    per_day = billing.where(pid.isNotNull() & (pid != "")).groupBy(
        pid.alias("project_id"), local_date(F.col("usage_start_time"), tz).alias("day"), "currency"
    ).agg(
        F.min("usage_start_time").alias("first_usage"),
        F.max("usage_start_time").alias("last_usage"),
        F.count(F.lit(1)).alias("lines"),
        F.min("invoice.month").alias("first_invoice_month"),
    )
    return per_day.groupBy("project_id").agg(
        F.min("first_usage").alias("first_usage"),
        F.max("last_usage").alias("last_usage"),
        F.count_distinct("day").alias("active_days"),
        F.sum("lines").cast("long").alias("lines"),
        F.count_distinct("currency").alias("currencies"),
        F.min("first_invoice_month").alias("first_invoice_month"),
    )


def spend_after(billing: DataFrame, since: DataFrame, keys: list[str], store: bool = False) -> DataFrame:
    """Cost of each project's lines with usage starting at or after the
    moment in ``since`` (columns ``project_id``, ``since`` and ``keys``),
    per ``keys`` and currency.

    ``since`` holds about one row per project. It is broadcast once its
    size is checked, so line items are never shuffled by project and a hot
    project causes no skew."""
    lines = billing.select(
        F.col("project.id").alias("project_id"), "usage_start_time", "currency", "cost"
    )
    joined = lines.join(checked_broadcast(since, store=store), "project_id").where(F.col("usage_start_time") >= F.col("since"))
    return joined.groupBy(*keys, "currency").agg(
        from_micros(sum_micros(F.col("cost"))).alias("cost_after"),
        F.count(F.lit(1)).alias("lines_after"),
        F.max("usage_start_time").alias("last_usage"),
    )


def disabled_project_spend(billing: DataFrame, status: DataFrame) -> DataFrame:
    """Projects whose status says disabled yet which export usage after the check."""
    disabled = status.where(F.col("lookup_ok") & (F.col("billing_enabled") == F.lit(False))).select(
        "project_id", F.col("checked_at").alias("since")
    )
    return spend_after(billing, disabled, ["project_id"])


def post_cap_spend(billing: DataFrame, actions: DataFrame) -> DataFrame:
    """Spend that kept accruing on capped projects after the disable request."""
    requests = actions.select("project_id", "enable_epoch", F.col("publish_time").alias("since"))
    return spend_after(billing, requests, ["project_id", "enable_epoch"], store=True)


def reconcile_notifications(board: DataFrame, billing: DataFrame) -> DataFrame:
    """Latest notified month cost of each budget against the exported cost of
    the same project, invoice month and currency."""
    notified = board.select(
        F.col("budget_display_name").alias("project_id"),
        F.date_format(F.col("cost_interval_start"), "yyyyMM").alias("month"),
        F.struct("last_publish_time", "cost_amount", "currency_code").alias("n"),
    ).groupBy("project_id", "month").agg(F.max("n").alias("n"))
    exported = billing.groupBy(
        F.col("project.id").alias("project_id"), F.col("invoice.month").alias("month"), F.col("currency").alias("currency_code")
    ).agg(sum_micros(F.col("cost")).alias("micros"))
    joined = notified.select("project_id", "month", F.col("n.currency_code").alias("currency_code"),
                             F.col("n.cost_amount").alias("notified_cost")).join(
        exported, ["project_id", "month", "currency_code"], "left"
    )
    exported_cost = from_micros(F.coalesce(F.col("micros"), F.lit(0)))
    return joined.select(
        "project_id", "month", "currency_code", "notified_cost", exported_cost.alias("exported_cost"),
        (F.col("notified_cost") - exported_cost).alias("difference"),
    )


def dormant_budgets(billing: DataFrame, latest: DataFrame, as_of: datetime, lookback_days: int = 32) -> DataFrame:
    """Current budgets whose project exported nothing in (as_of - lookback, as_of]."""
    as_of = as_utc(as_of)
    since = as_of - timedelta(days=lookback_days)
    budgeted = latest.select(F.col("project_id").alias("_pid"))
    lines = billing.where(F.col("export_time") <= F.lit(as_of)).select(
        F.col("project.id").alias("project_id"), "export_time"
    )
    budgeted = checked_broadcast(budgeted, store=True)
    lines = lines.join(budgeted, lines["project_id"] == budgeted["_pid"], "left_semi")
    seen = lines.groupBy("project_id").agg(
        F.max("export_time").alias("last_export_time"),
        F.count_if(F.col("export_time") > F.lit(since)).alias("recent"),
    )
    return (
        latest.join(seen, "project_id", "left")
        .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
        .select("project_id", "budget_units", "budget_currency", "last_export_time")
    )


def _folded(text):
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def budget_name_mismatches(billing: DataFrame, latest: DataFrame) -> DataFrame:
    """Budgets whose display name equals no billed project, with the billed
    project it equals after trimming and lower-casing (the smallest if
    several)."""
    pid = F.col("project.id")
    billed = stored_dimension(
        billing.where(pid.isNotNull() & (pid != "")).groupBy(pid.alias("billed")).agg(F.count(F.lit(1)).alias("_n"))
    )
    unmatched = latest.select("project_id").join(billed, F.col("project_id") == F.col("billed"), "left_anti")
    folded = billed.select("billed", _folded(F.col("billed")).alias("_key"))
    candidates = unmatched.withColumn("_key", _folded(F.col("project_id"))).join(folded, "_key", "left")
    return candidates.groupBy("project_id").agg(F.min("billed").alias("candidate")).select(
        "project_id", "candidate",
        F.when(F.col("candidate").isNotNull(), F.lit("case_or_space")).otherwise(F.lit("unknown")).alias("reason"),
    )


def ledger_requests(ledger: DataFrame) -> DataFrame:
    """The first request of each project and enable epoch in the cap ledger."""
    first = F.min(F.struct(F.col("requested_at").alias("publish_time"), "message_id")).alias("first")
    requests = ledger.where("project_id IS NOT NULL AND enable_epoch IS NOT NULL AND requested_at IS NOT NULL")
    return requests.groupBy("project_id", "enable_epoch").agg(first).select("project_id", "enable_epoch", "first.*")


def cap_request_outcomes(actions: DataFrame, status: DataFrame, after: DataFrame) -> DataFrame:
    """What became of each disable request, per the current billing status.

    ``outcome``: 'disabled' (a good lookup shows billing off), 're_enabled'
    (billing on under a later enable epoch), 'still_enabled' (on under the
    request's epoch), 'unknown' (no status row or a failed lookup). Spend
    after the request (``after``, from ``post_cap_spend``) is summed over
    currencies as line counts and the latest usage.
    """
    s = status.select(
        "project_id", F.col("billing_enabled").alias("_on"), F.col("lookup_ok").alias("_ok"),
        F.col("enable_epoch").alias("_epoch"), "checked_at",
    )
    spent = after.groupBy("project_id", "enable_epoch").agg(
        F.sum("lines_after").cast("long").alias("lines_after"), F.max("last_usage").alias("last_usage")
    )
    outcome = (
        F.when(F.col("_ok").isNull() | ~F.col("_ok"), F.lit("unknown"))
        .when(F.col("_on") == F.lit(False), F.lit("disabled"))
        .when(F.col("_on") & (F.col("_epoch") > F.col("enable_epoch")), F.lit("re_enabled"))
        .when(F.col("_on"), F.lit("still_enabled"))
        .otherwise(F.lit("unknown"))
    )
    return (
        actions.join(checked_broadcast(s), "project_id", "left")
        .join(spent, ["project_id", "enable_epoch"], "left")
        .select(
            "project_id", "enable_epoch", "message_id", F.col("publish_time").alias("requested_for"),
            outcome.alias("outcome"), "checked_at",
            F.coalesce(F.col("lines_after"), F.lit(0)).cast("long").alias("lines_after"), "last_usage",
        )
    )
