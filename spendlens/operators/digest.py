"""The daily digest: rendered lines, section order, pages.

These steps run after aggregation, on one row per project and currency.
Numbering a section is a window over the whole section, i.e. one task per
section: acceptable for a digest meant to be read by people, and never
applied to line items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import digest_amount

TOTALS_LABEL = "_All projects:_"
NO_DAILY_COST = "No daily cost"
NO_FLAGGED = ("No flagged projects", "-")
SECTION_HEADERS = {"flagged": "*Flagged Projects*", "projects": "*Projects*"}
TEXT_HEADER = "*24h cost/Month cost (% used)*"
RULE = "*" + "-" * 20 + "*"


def _currency_suffix(home_currency: str) -> Column:
    cur = F.col("currency")
    return F.when(cur.isNull() | (cur == F.lit(home_currency)), F.lit("")).otherwise(F.concat(F.lit(" "), cur))


def _day_part(home_currency: str) -> Column:
    """'C: a S: a' by category initial, in category-name order; NULL if empty."""
    parts = F.transform(
        F.array_sort(F.map_entries(F.col("day_costs"))),
        lambda e: F.concat(F.upper(F.substring(e["key"], 1, 1)), F.lit(": "), digest_amount(e["value"])),
    )
    joined = F.array_join(parts, " ")
    return F.when(joined == F.lit(""), F.lit(None)).otherwise(F.concat(joined, _currency_suffix(home_currency)))


def _month_part(home_currency: str) -> Column:
    amount = digest_amount(F.col("month_total"))
    return F.when(amount.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("T: "), amount, _currency_suffix(home_currency))
    )


def _percent_note() -> Column:
    pct = F.col("used_pct").cast("string")
    mismatch = F.concat(
        F.lit(" ("), pct, F.lit("% (mismatch currency, budget: "),
        F.coalesce(F.col("budget_currency"), F.lit("None")), F.lit(" | total: "),
        F.coalesce(F.col("currency"), F.lit("None")), F.lit("))"),
    )
    plain = F.concat(F.lit(" ("), pct, F.lit("%)"))
    return F.when(F.col("used_pct").isNull(), F.lit("")).when(F.col("currency_mismatch"), mismatch).otherwise(plain)


def _wrap(text: Column, on: Column) -> Column:
    return F.when(on & text.isNotNull(), F.concat(F.lit("*"), text, F.lit("*"))).otherwise(text)


def render_lines(flags: DataFrame, totals: DataFrame, home_currency: str = "AUD") -> DataFrame:
    """Label and text of every project row (``flags``: pace-flagged budget
    use) and every currency-total row (``totals``).

    Keeps the ranking columns (flagged, used_ratio, day_total, month_total)
    beside kind, project_id, currency, label and text.
    """
    project_rows = flags.select(
        F.lit("project").alias("kind"),
        "project_id", "currency", "day_costs", "day_total", "month_total", "used_ratio", "used_pct",
        "budget_currency", "currency_mismatch", "flagged", "highlighted",
        F.col("project_id").alias("label"),
    )
    total_rows = totals.select(
        F.lit("total").alias("kind"),
        F.lit(None).cast("string").alias("project_id"),
        "currency", "day_costs", "day_total", "month_total",
        F.lit(None).cast("double").alias("used_ratio"),
        F.lit(None).cast("long").alias("used_pct"),
        F.lit(None).cast("string").alias("budget_currency"),
        F.lit(False).alias("currency_mismatch"),
        F.lit(False).alias("flagged"),
        F.lit(False).alias("highlighted"),
        F.lit(TOTALS_LABEL).alias("label"),
    )
    rows = project_rows.unionByName(total_rows)
    hl = F.col("highlighted")
    month = F.concat(_month_part(home_currency), _percent_note())
    day = _day_part(home_currency)
    text = F.concat(
        F.coalesce(_wrap(day, hl), F.lit(NO_DAILY_COST)),
        F.lit(" / "),
        _wrap(month, hl),
    )
    return rows.withColumn("text", text).withColumn("label", _wrap(F.col("label"), hl))


def _rank_order() -> list:
    """Descending (used_ratio if flagged else 0, day total, month total);
    ties by project then currency, ascending."""
    return [
        "grp",
        F.col("o_ratio").desc_nulls_last(), F.col("o_day").desc_nulls_last(), F.col("o_month").desc_nulls_last(),
        F.col("project_id").asc_nulls_first(), F.col("currency").asc_nulls_first(),
    ]


def _project_lines(rendered: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    sort_ratio = F.when(F.col("flagged"), F.col("used_ratio")).otherwise(F.lit(0.0))
    return rendered.where(F.col("kind") == "project").select(
        *keys,
        F.when(F.col("flagged"), F.lit("flagged")).otherwise(F.lit("projects")).alias("section"),
        F.lit(1).alias("grp"),
        sort_ratio.alias("o_ratio"), F.col("day_total").alias("o_day"), F.col("month_total").alias("o_month"),
        "project_id", "currency", "label", "text",
    )


def rank_projects(rendered: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Split project rows into the 'flagged' and 'projects' sections and
    rank each section from 1, best first. No limit."""
    order = Window.partitionBy(*keys, "section").orderBy(*_rank_order())
    return _project_lines(rendered, keys).withColumn("rank", F.row_number().over(order)).drop("grp")


def assemble_digest(rendered: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One ordered line table: 'flagged' holds flagged projects, or the
    placeholder line when there is spend but none is flagged; 'projects'
    holds the currency totals (by currency), then the unflagged projects.
    ``line_no`` counts from 1 per section. No rows give no lines."""
    totals = rendered.where(F.col("kind") == "total").select(
        *keys, F.lit("projects").alias("section"), F.lit(0).alias("grp"),
        F.lit(None).cast("double").alias("o_ratio"), F.lit(None).cast("double").alias("o_day"),
        F.lit(None).cast("double").alias("o_month"),
        "project_id", "currency", "label", "text",
    )
    placeholder = (
        rendered.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if((F.col("kind") == "project") & F.col("flagged")).alias("n_flagged"),
        )
        .where((F.col("n_rows") > 0) & (F.col("n_flagged") == 0))
        .select(
            *keys, F.lit("flagged").alias("section"), F.lit(2).alias("grp"),
            F.lit(None).cast("double").alias("o_ratio"), F.lit(None).cast("double").alias("o_day"),
            F.lit(None).cast("double").alias("o_month"),
            F.lit(None).cast("string").alias("project_id"), F.lit(None).cast("string").alias("currency"),
            F.lit(NO_FLAGGED[0]).alias("label"), F.lit(NO_FLAGGED[1]).alias("text"),
        )
    )
    lines = _project_lines(rendered, keys).unionByName(totals).unionByName(placeholder)
    order = Window.partitionBy(*keys, "section").orderBy(*_rank_order())
    return lines.withColumn("line_no", F.row_number().over(order).cast("int")).select(
        *keys, "section", "line_no", "label", "text"
    )


def paginate(lines: DataFrame, max_chars: int = 2000, keys: tuple[str, ...] = ()) -> DataFrame:
    """Cut each section into pages of equal line counts: with ``chars`` the
    summed length of labels and texts, ``n = max(ceil(chars / max_chars), 1)``
    pages of ``ceil(lines / n)`` lines (the last may be shorter)."""
    whole = Window.partitionBy(*keys, "section")
    sized = lines.withColumn("_chars", F.sum(F.length("label") + F.length("text")).over(whole)).withColumn(
        "_lines", F.count(F.lit(1)).over(whole)
    )
    pages = F.greatest(F.ceil(F.col("_chars") / F.lit(float(max_chars))), F.lit(1))
    step = F.ceil(F.col("_lines") / pages)
    return sized.select(
        *keys, "section", "line_no", F.floor((F.col("line_no") - 1) / step).cast("int").alias("page_no"),
        "label", "text",
    )


def digest_lines(rendered: DataFrame, max_chars: int = 2000, keys: tuple[str, ...] = ()) -> DataFrame:
    """Ordered, numbered and paged digest lines (``assemble_digest`` then ``paginate``)."""
    return paginate(assemble_digest(rendered, keys), max_chars, keys)


def digest_pages(lines: DataFrame, legend: str, run_key: str) -> DataFrame:
    """One row per (section, page): newline-joined labels and texts, each
    framed by a header row and a closing rule; the legend on the first
    flagged page only."""
    header = F.when(F.col("section") == "flagged", F.lit(SECTION_HEADERS["flagged"])).otherwise(
        F.lit(SECTION_HEADERS["projects"])
    )
    pages = lines.groupBy("section", "page_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "label", "text"))).alias("ls")
    )
    return pages.select(
        F.lit(run_key).alias("run_key"),
        "section",
        F.col("page_no").cast("int").alias("page_no"),
        F.size("ls").cast("int").alias("n_lines"),
        F.concat_ws("\n", header, F.transform("ls", lambda x: x["label"]), F.lit(RULE)).alias("labels"),
        F.concat_ws("\n", F.lit(TEXT_HEADER), F.transform("ls", lambda x: x["text"]), F.lit(RULE)).alias("texts"),
        F.when((F.col("section") == "flagged") & (F.col("page_no") == 0), F.lit(legend)).alias("legend"),
    )


def legend_text(progress: float) -> str:
    """The first page's legend, stating the month's progress as a whole percentage."""
    pct = int(round(progress * 100))
    return (
        "C, S and T stand for compute, storage and everything together. Each amount pair gives the last day first, the month second. "
        f"{pct}% of the month has passed: projects that used this share of their budget or more come first, the fullest budget on top."
    )
