"""Cost breakdowns over the whole billing export: by service, region,
label, credit type, account level, and the top-k and share reports.

Pattern used throughout: aggregate line items once at the finest key the
report needs (a hash aggregate whose partial step runs before the shuffle),
and do distinct counts, shares, ranks and rollups on those small partial
sums instead of on line items. Windows partition by a report group (a
project, or a month and currency) and only ever see aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import from_micros, sum_micros, to_micros
from spendlens.functions.timeparts import shift_month
from spendlens.operators.joins import checked_broadcast, stored_dimension


def _cost_and_lines(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(sum_micros(F.col("cost")).alias("micros"), F.count(F.lit(1)).alias("lines"))


def _named_projects(df: DataFrame) -> DataFrame:
    """Rows whose project id is neither NULL nor empty."""
    return df.where(F.col("project.id").isNotNull() & (F.col("project.id") != ""))


def _with_group_totals(sums: DataFrame, keys: list[str], **totals: Column) -> DataFrame:
    """``sums`` with totals over the rows that agree in ``keys``.

    The sums are stored once, and the totals are aggregated and joined back, so
    the billing export is read once and no task holds a whole group."""
    rows = stored_dimension(sums)
    groups = rows.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(*(c.alias(name) for name, c in totals.items()))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(checked_broadcast(groups, store=True), same).drop(*(f"_{k}" for k in keys))


def service_month_cost(billing: DataFrame) -> DataFrame:
    """Cost, lines and distinct projects per invoice month, service and currency."""
    per_project = _cost_and_lines(
        billing,
        F.col("invoice.month").alias("invoice_month"),
        F.col("service.description").alias("service"),
        "currency",
        F.col("project.id").alias("project_id"),
    )
    return per_project.groupBy("invoice_month", "service", "currency").agg(
        from_micros(F.sum("micros")).alias("cost"),
        F.sum("lines").cast("long").alias("lines"),
        F.count("project_id").alias("projects"),
    )


def region_cost(billing: DataFrame) -> DataFrame:
    """Cost and lines per invoice month, location region and currency."""
    return _cost_and_lines(
        billing, F.col("invoice.month").alias("invoice_month"), F.col("location.region").alias("region"), "currency"
    ).select("invoice_month", "region", "currency", from_micros(F.col("micros")).alias("cost"), "lines")


def team_label(labels: Column, key: str = "team") -> Column:
    """Value of the first label entry whose key is exactly ``key``."""
    return F.get(F.filter(labels, lambda e: e["key"] == F.lit(key)), 0)["value"]


def label_cost_allocation(billing: DataFrame, key: str = "team") -> DataFrame:
    """Chargeback by a resource label per invoice month and currency; the
    NULL value collects unlabelled cost."""
    per_team = _cost_and_lines(
        billing, F.col("invoice.month").alias("invoice_month"), "currency", team_label(F.col("labels"), key).alias("team")
    )
    total = F.col("total")
    return _with_group_totals(per_team, ["invoice_month", "currency"], total=F.sum("micros")).select(
        "invoice_month", "currency", "team",
        from_micros(F.col("micros")).alias("cost"),
        "lines",
        F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col("micros") / total).alias("share"),
    )


def _key_token(key: Column) -> Column:
    """Comparable stand-in for a label key in which NULL is a value of its own."""
    return F.when(key.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), key))


def label_inventory(billing: DataFrame) -> DataFrame:
    """Per label key: rows carrying it, entries, distinct values, longest value.

    One explode of the label list. An entry counts its row when it is the
    row's first entry of that key (its position equals the key's first
    position in the row), which counts rows without a row id or a second
    pass."""
    entries = billing.select(
        F.posexplode("labels").alias("pos", "e"),
        F.transform("labels", lambda x: _key_token(x["key"])).alias("tokens"),
    )
    first_of_key = F.array_position(F.col("tokens"), _key_token(F.col("e.key"))) == F.col("pos") + 1
    per_value = entries.groupBy(F.col("e.key").alias("label_key"), F.col("e.value").alias("value")).agg(
        F.count_if(first_of_key).alias("lines"),
        F.count(F.lit(1)).alias("entries"),
    )
    return per_value.groupBy("label_key").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("entries").cast("long").alias("entries"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_value_chars"),
    )


def top_skus_per_project(billing: DataFrame, month: str, k: int = 5) -> DataFrame:
    """The ``k`` costliest SKUs of each (project, currency) in one invoice month."""
    rows = _named_projects(billing.where(F.col("invoice.month") == F.lit(month)))
    per_sku = rows.groupBy(F.col("project.id").alias("project_id"), "currency", F.col("sku.id").alias("sku_id")).agg(
        sum_micros(F.col("cost")).alias("micros"), F.min("sku.description").alias("sku_description")
    )
    order = Window.partitionBy("project_id", "currency").orderBy(F.col("micros").desc(), F.col("sku_id").asc_nulls_first())
    return (
        per_sku.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("project_id", "currency", F.col("rank").cast("int").alias("rank"), "sku_id", "sku_description",
                from_micros(F.col("micros")).alias("cost"))
    )


def top_projects_by_month(billing: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` costliest named projects per invoice month and currency, with
    their share of all cost of that month and currency.

    Ranked in two steps so no task ranks every project of a month: the top
    ``k`` of each of ``buckets`` hash buckets of projects, then the top
    ``k`` of those survivors. The order (cost descending, project id) is
    total, so the result is exact. Totals come from a per-month aggregate of
    the stored project sums, so the export is read once."""
    per_project = stored_dimension(
        billing.groupBy(
            F.col("invoice.month").alias("invoice_month"), "currency", F.col("project.id").alias("project_id")
        ).agg(sum_micros(F.col("cost")).alias("micros"))
    )
    totals = per_project.groupBy("invoice_month", "currency").agg(F.sum("micros").alias("total"))
    named = per_project.where(F.col("project_id").isNotNull() & (F.col("project_id") != ""))
    ranking = [F.col("micros").desc(), F.col("project_id")]
    bucket = F.pmod(F.xxhash64("project_id"), F.lit(buckets))
    in_bucket = Window.partitionBy("invoice_month", "currency", "_bucket").orderBy(*ranking)
    survivors = (
        named.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(in_bucket))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    order = Window.partitionBy("invoice_month", "currency").orderBy(*ranking)
    top = survivors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    eq = [top["invoice_month"].eqNullSafe(totals["invoice_month"]), top["currency"].eqNullSafe(totals["currency"])]
    return top.join(totals, eq).select(
        top["invoice_month"], top["currency"], F.col("rank").cast("int").alias("rank"), "project_id",
        from_micros(F.col("micros")).alias("cost"),
        F.when(F.col("total") == 0, F.lit(None).cast("double")).otherwise(F.col("micros") / F.col("total")).alias("share"),
    )


def month_over_month_change(billing: DataFrame) -> DataFrame:
    """Each (project, currency, invoice month) against the calendar month before.

    The previous row of the group (``lag``) is the previous calendar month
    only when its month is exactly one before; otherwise the previous cost
    is 0. One aggregate and one window, no self-join."""
    monthly = billing.groupBy(
        F.col("project.id").alias("project_id"), "currency", F.col("invoice.month").alias("invoice_month")
    ).agg(sum_micros(F.col("cost")).alias("micros"))
    order = Window.partitionBy("project_id", "currency").orderBy("invoice_month")
    follows = F.lag("invoice_month").over(order) == shift_month(F.col("invoice_month"), -1)
    prev_micros = F.when(F.coalesce(follows, F.lit(False)), F.lag("micros").over(order)).otherwise(F.lit(0))
    with_prev = monthly.withColumn("prev_micros", prev_micros)
    prev = F.col("prev_micros")
    return with_prev.select(
        "project_id", "currency", "invoice_month",
        from_micros(F.col("micros")).alias("cost"),
        from_micros(prev).alias("prev_cost"),
        from_micros(F.col("micros") - prev).alias("change"),
        F.when(prev <= 0, F.lit(None).cast("double")).otherwise(F.col("micros") / prev).alias("ratio"),
    )


def cost_share_by_service(billing: DataFrame) -> DataFrame:
    """Each service's share of a project's invoice-month cost, per currency."""
    per_service = billing.groupBy(
        F.col("project.id").alias("project_id"), "currency", F.col("invoice.month").alias("invoice_month"),
        F.col("service.description").alias("service"),
    ).agg(sum_micros(F.col("cost")).alias("micros"))
    project_month = Window.partitionBy("project_id", "currency", "invoice_month")
    total = F.sum("micros").over(project_month)
    return per_service.select(
        "project_id", "currency", "invoice_month", "service",
        from_micros(F.col("micros")).alias("cost"),
        F.when(total <= 0, F.lit(None).cast("double")).otherwise(F.col("micros") / total).alias("share"),
    )


def credit_summary(billing: DataFrame) -> DataFrame:
    """Credits per invoice month, credit type and currency."""
    entries = billing.select(
        F.col("invoice.month").alias("invoice_month"), "currency", F.col("project.id").alias("project_id"),
        F.explode("credits").alias("c"),
    )
    per_project = entries.groupBy("invoice_month", F.col("c.type").alias("credit_type"), "currency", "project_id").agg(
        sum_micros(F.col("c.amount")).alias("micros"), F.count(F.lit(1)).alias("entries")
    )
    return per_project.groupBy("invoice_month", "credit_type", "currency").agg(
        from_micros(F.sum("micros")).alias("amount"),
        F.sum("entries").cast("long").alias("entries"),
        F.count("project_id").alias("projects"),
    )


def credits_micros(credits: Column) -> Column:
    """Exact sum of a row's credit amounts in micro-units, 0 for none (or a missing list)."""
    total = F.aggregate(credits, F.lit(0).cast("long"), lambda acc, c: acc + F.coalesce(to_micros(c["amount"]), F.lit(0)))
    return F.coalesce(total, F.lit(0).cast("long"))


def invoice_month_totals(billing: DataFrame) -> DataFrame:
    """Cost, credits and net cost per account, invoice month, project and currency."""
    agg = billing.groupBy(
        "billing_account_id", F.col("invoice.month").alias("invoice_month"), F.col("project.id").alias("project_id"),
        "currency",
    ).agg(
        sum_micros(F.col("cost")).alias("micros"),
        F.sum(credits_micros(F.col("credits"))).alias("credit_micros"),
        F.count(F.lit(1)).alias("lines"),
    )
    credit = F.coalesce(F.col("credit_micros"), F.lit(0))
    return agg.select(
        "billing_account_id", "invoice_month", "project_id", "currency",
        from_micros(F.col("micros")).alias("cost"),
        from_micros(credit).alias("credits"),
        from_micros(F.col("micros") + credit).alias("net_cost"),
        "lines",
    )


def cost_rollup(billing: DataFrame) -> DataFrame:
    """Subtotals per invoice month and currency at four levels: account +
    project + service (3), account + project (2), account (1), all (0).

    The finest level is aggregated from line items once; the rollup's
    grouping sets then expand only those partial sums."""
    finest = billing.groupBy(
        F.col("invoice.month").alias("invoice_month"), "currency", "billing_account_id",
        F.col("project.id").alias("project_id"), F.col("service.description").alias("service"),
    ).agg(sum_micros(F.col("cost")).alias("micros"), F.count(F.lit(1)).alias("lines"))
    rolled = finest.rollup("invoice_month", "currency", "billing_account_id", "project_id", "service").agg(
        F.sum("micros").alias("micros"), F.sum("lines").alias("lines"), F.grouping_id().alias("gid")
    )
    # grouping_id bits, high to low: month, currency, account, project, service.
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).when(F.col("gid") == 7, 0)
    return rolled.where(level.isNotNull()).select(
        "invoice_month", "currency", level.cast("int").alias("level"), "billing_account_id", "project_id", "service",
        from_micros(F.col("micros")).alias("cost"), F.col("lines").cast("long").alias("lines"),
    )


def unattributed_cost_allocation(billing: DataFrame) -> DataFrame:
    """Spread project-less cost over the account's projects of the same month
    and currency, in proportion to their positive own cost."""
    pid = F.col("project.id")
    per_project = billing.groupBy(
        "billing_account_id", F.col("invoice.month").alias("invoice_month"), "currency",
        F.when(pid.isNull() | (pid == ""), F.lit(None)).otherwise(pid).alias("project_id"),
    ).agg(sum_micros(F.col("cost")).alias("micros"))
    with_group = _with_group_totals(
        per_project,
        ["billing_account_id", "invoice_month", "currency"],
        u=F.coalesce(F.sum(F.when(F.col("project_id").isNull(), F.col("micros"))), F.lit(0)),
        p_total=F.sum(F.when(F.col("project_id").isNotNull() & (F.col("micros") > 0), F.col("micros"))),
    )
    share = F.col("micros") / F.col("p_total")
    return with_group.where(F.col("project_id").isNotNull() & (F.col("micros") > 0)).select(
        "billing_account_id", "invoice_month", "currency", "project_id",
        from_micros(F.col("micros")).alias("own_cost"),
        share.alias("share"),
        (from_micros(F.col("u")) * share).alias("allocated"),
        (from_micros(F.col("micros")) + from_micros(F.col("u")) * share).alias("total"),
    )


def currency_mix_projects(billing: DataFrame) -> DataFrame:
    """Named projects billed in two or more currencies within an invoice month."""
    per_currency = _named_projects(billing).groupBy(
        F.col("project.id").alias("project_id"), F.col("invoice.month").alias("invoice_month"), "currency"
    ).agg(sum_micros(F.col("cost")).alias("micros"))
    mixed = per_currency.groupBy("project_id", "invoice_month").agg(
        F.array_sort(F.collect_list(F.struct("currency", from_micros(F.col("micros")).alias("cost")))).alias("pairs"),
        F.count_distinct("currency").alias("n"),
    )
    return mixed.where(F.col("n") >= 2).select(
        "project_id", "invoice_month",
        F.transform("pairs", lambda p: p["currency"]).alias("currencies"),
        F.map_from_entries("pairs").alias("cost_by_currency"),
    )


def usd_normalised_cost(billing: DataFrame) -> DataFrame:
    """Cost per invoice month and project in US dollars, each line at its own rate."""
    rate = F.col("currency_conversion_rate")
    convertible = rate.isNotNull() & (rate != 0)
    per_currency = billing.groupBy(
        F.col("invoice.month").alias("invoice_month"), F.col("project.id").alias("project_id"), "currency"
    ).agg(
        F.sum(F.when(convertible, F.col("cost") / rate)).alias("usd"),
        F.count_if(convertible).alias("lines"),
        F.count_if(~convertible).alias("unconverted"),
    )
    return per_currency.groupBy("invoice_month", "project_id").agg(
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("usd_cost"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("unconverted").cast("long").alias("unconverted_lines"),
        F.count("currency").alias("currencies"),
    )
