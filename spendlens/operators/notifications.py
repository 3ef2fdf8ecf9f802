"""Budget notifications: decoding, breaches, billed breaches, cap requests,
alerts, and the views built on the notification history.

Every step is a per-row expression, a hash aggregate with a partial step,
or a join against a per-project dimension (billing status, the cap ledger),
so the same functions serve a batch table and each micro-batch of a
stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.money import plain_amount
from spendlens.operators.joins import checked_broadcast
from spendlens.sources.schemas import NOTIFICATION_PAYLOAD

# Standard base64 alphabet, '=' padding only at the end; the length check
# below completes the "padded, multiple of 4" rule.
_BASE64_TEXT = r"\A[A-Za-z0-9+/]*={0,2}\z"
_FULL_DATE = r"\A\d{4}-\d{2}-\d{2}"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_LENIENT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.VariantType()) for f in NOTIFICATION_PAYLOAD.fields] + [T.StructField("_corrupt", T.StringType())]
)
_LENIENT_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

DECODED_COLUMNS = [
    "message_id", "publish_time", "delivery_attempt", "budget_display_name", "cost_amount", "budget_amount",
    "currency_code", "budget_amount_type", "alert_threshold_exceeded", "cost_interval_start", "reject_reason",
]


def _payload_field(key: str) -> str:
    """The value of ``key`` as a variant, from whichever parser took the text."""
    return f"coalesce(variant_get(_v, '$.{key}', 'variant'), _j.{key})"


def _payload_string(key: str) -> Column:
    value = _payload_field(key)
    return F.when(F.expr(f"schema_of_variant({value})") == "STRING", F.expr(f"variant_get({value}, '$', 'string')"))


def _payload_number(key: str) -> Column:
    """A finite JSON number, or NaN and infinities as the lenient parser reads them."""
    value = _payload_field(key)
    return F.when(F.expr(f"schema_of_variant({value})").rlike(_NUMBER_TYPES), F.expr(f"variant_get({value}, '$', 'double')"))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def evaluate_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Append ``columns``, each evaluated exactly once per row.

    The values come out of a one-row generator. The optimizer cannot push a
    later filter below a generator that produces the filtered columns, nor
    fold the expressions into later projections, so an expensive expression
    (a base64 decode, a JSON parse) is never re-evaluated for each place
    that reads it.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def top_level_values(text: Column) -> Column:
    """How many times the bracket depth of JSON text returns to zero: 1 for a
    single object or array, 2 or more when further values follow it.
    Brackets inside string literals (and escaped quotes) are skipped."""
    start = F.struct(
        F.lit(False).alias("in_str"), F.lit(False).alias("esc"), F.lit(0).alias("depth"), F.lit(0).alias("closes")
    )

    def step(acc, c):
        opening = (c == "{") | (c == "[")
        closing = (c == "}") | (c == "]")
        plain = ~acc["esc"] & ~acc["in_str"]
        in_str = (
            F.when(acc["esc"], acc["in_str"])
            .when(acc["in_str"], c != '"')
            .otherwise(c == '"')
        )
        esc = ~acc["esc"] & acc["in_str"] & (c == "\\")
        depth = F.when(plain & opening, acc["depth"] + 1).when(plain & closing, acc["depth"] - 1).otherwise(acc["depth"])
        closes = F.when(plain & closing & (acc["depth"] == 1), acc["closes"] + 1).otherwise(acc["closes"])
        return F.struct(in_str.alias("in_str"), esc.alias("esc"), depth.alias("depth"), closes.alias("closes"))

    return F.aggregate(F.split(text, ""), start, step)["closes"]


def decode_notifications(raw: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Envelopes to typed rows; one output row per input row.

    ``data`` must be standard padded base64 of strict UTF-8 holding one JSON
    object. JSON types are read from a variant parse, so a quoted amount is a
    string, not a number. Text the strict parser refuses only because of a
    bare NaN or Infinity or a repeated key is read leniently, with the same
    checks of types: such an amount is a bad amount, not bad JSON, and of a
    repeated key the last value counts. ``reject_reason`` is one of
    bad_base64, bad_utf8, bad_json, bad_amount, or NULL for a valid row.
    ``passthrough`` names raw columns to keep beside the typed ones.
    """
    data = F.col("data")
    b64_ok = F.coalesce(data.rlike(_BASE64_TEXT) & (F.length(data) % 4 == 0), F.lit(False))
    staged = evaluate_once(
        raw.select("message_id", "publish_time", "delivery_attempt", *passthrough, "data"),
        b64_ok.alias("_b64_ok"),
    )
    staged = evaluate_once(
        staged, F.when(F.col("_b64_ok"), F.expr("try_to_binary(data, 'base64')").cast("string")).alias("_raw")
    )
    staged = evaluate_once(staged, F.when(F.expr("is_valid_utf8(_raw)"), F.col("_raw")).alias("_text"))
    staged = evaluate_once(staged, F.expr("try_parse_json(_text)").alias("_v"))
    staged = evaluate_once(
        staged,
        F.when(
            F.col("_v").isNull() & F.col("_text").isNotNull(),
            F.from_json("_text", _LENIENT_SCHEMA, _LENIENT_OPTIONS),
        ).alias("_j"),
    )
    strict = F.col("_v").isNotNull()
    # The parsers stop at the end of the first value; text after the closing
    # brace (other than JSON white space), or a second value, makes the
    # payload bad JSON.
    # The character scan only runs where a '}' is followed later by a '{',
    # which a flat payload never has.
    single_value = F.when(F.col("_text").rlike(r"(?s)\}.*\{"), top_level_values(F.col("_text")) == 1).otherwise(True)
    # The strict parser too stops after a first value, but text with anything
    # after it fails as an array element or as a member of an object.
    alone = F.expr("try_parse_json('[' || _text || ']') IS NOT NULL AND try_parse_json('{\"a\":' || _text || '}') IS NOT NULL")
    ends_with_object = F.col("_text").rlike(r"\}[ \t\n\r]*\z") & F.when(strict, alone).otherwise(single_value)
    is_object = ends_with_object & F.when(strict, F.expr("schema_of_variant(_v)").startswith("OBJECT")).otherwise(
        F.col("_j").isNotNull() & F.col("_j._corrupt").isNull() & F.ltrim(F.col("_text")).startswith("{")
    )

    parsed = evaluate_once(
        staged,
        F.coalesce(is_object, F.lit(False)).alias("_obj"),
        _payload_string("budgetDisplayName").alias("_name"),
        _payload_number("costAmount").alias("_cost"),
        _payload_number("budgetAmount").alias("_budget"),
        _payload_string("currencyCode").alias("_currency"),
        _payload_string("budgetAmountType").alias("_amount_type"),
        _payload_number("alertThresholdExceeded").alias("_threshold"),
        _payload_string("costIntervalStart").alias("_interval"),
    )
    reason = (
        F.when(~F.col("_b64_ok"), F.lit("bad_base64"))
        .when(F.col("_text").isNull(), F.lit("bad_utf8"))
        .when(~F.col("_obj"), F.lit("bad_json"))
        .when(~_finite(F.col("_cost")) | ~_finite(F.col("_budget")), F.lit("bad_amount"))
    )

    def kept(c: Column) -> Column:
        return F.when(F.col("_obj"), c)

    return parsed.select(
        "message_id",
        "publish_time",
        "delivery_attempt",
        *passthrough,
        kept(F.col("_name")).alias("budget_display_name"),
        kept(F.when(_finite(F.col("_cost")), F.col("_cost"))).alias("cost_amount"),
        kept(F.when(_finite(F.col("_budget")), F.col("_budget"))).alias("budget_amount"),
        kept(F.col("_currency")).alias("currency_code"),
        kept(F.col("_amount_type")).alias("budget_amount_type"),
        kept(F.when(_finite(F.col("_threshold")), F.col("_threshold"))).alias("alert_threshold_exceeded"),
        kept(F.when(F.col("_interval").rlike(_FULL_DATE), F.col("_interval").try_cast("timestamp"))).alias("cost_interval_start"),
        reason.alias("reject_reason"),
    )


def valid_notifications(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNull())


def over_budget(decoded: DataFrame) -> DataFrame:
    """Valid notifications with cost strictly over budget and a budget name;
    the name becomes ``project_id``. Redeliveries stay."""
    return valid_notifications(decoded).where(
        (F.col("cost_amount") > F.col("budget_amount")) & F.col("budget_display_name").isNotNull()
    ).select(
        "message_id",
        "publish_time",
        F.col("budget_display_name").alias("project_id"),
        "cost_amount",
        "budget_amount",
        "currency_code",
    )


def still_billed(breaches: DataFrame, status: DataFrame) -> DataFrame:
    """Breaches on projects still being billed.

    Kept: an enabled project with a good lookup, or no status row, or a
    failed lookup (the last two with ``status_assumed``). Dropped: a good
    lookup whose flag is false or NULL. ``enable_epoch`` is 0 without a row.
    """
    s = status.select(
        "project_id",
        F.col("billing_enabled").alias("_enabled"),
        F.col("lookup_ok").alias("_lookup_ok"),
        F.col("enable_epoch").alias("_epoch"),
        F.lit(True).alias("_has_status"),
    )
    joined = breaches.join(checked_broadcast(s), "project_id", "left")
    assumed = F.col("_has_status").isNull() | ~F.coalesce(F.col("_lookup_ok"), F.lit(False))
    enabled = F.coalesce(F.col("_lookup_ok"), F.lit(False)) & F.coalesce(F.col("_enabled"), F.lit(False))
    return joined.where(assumed | enabled).select(
        "message_id",
        "publish_time",
        "project_id",
        "cost_amount",
        "budget_amount",
        "currency_code",
        F.coalesce(F.col("_epoch"), F.lit(0)).cast("long").alias("enable_epoch"),
        assumed.alias("status_assumed"),
    )


ACTION_COLUMNS = [
    "project_id", "enable_epoch", "message_id", "publish_time", "cost_amount", "budget_amount",
    "currency_code", "status_assumed",
]


def earliest_per_pair(billed: DataFrame) -> DataFrame:
    """The first billed breach of each (project, enable epoch), by publish
    time then message id. A min over a struct is a hash aggregate with a
    partial step, so a hot project never lands whole in one task."""
    first = F.min(
        F.struct("publish_time", "message_id", "cost_amount", "budget_amount", "currency_code", "status_assumed")
    ).alias("first")
    return billed.groupBy("project_id", "enable_epoch").agg(first).select(
        "project_id", "enable_epoch", "first.message_id", "first.publish_time", "first.cost_amount",
        "first.budget_amount", "first.currency_code", "first.status_assumed",
    )


def cap_actions(billed: DataFrame, ledger: DataFrame) -> DataFrame:
    """One disable request per (project, enable epoch) not already in the ledger."""
    done = checked_broadcast(ledger.select("project_id", "enable_epoch"))
    return earliest_per_pair(billed).join(done, ["project_id", "enable_epoch"], "left_anti").select(*ACTION_COLUMNS)


def cap_alert_text() -> Column:
    """Alert text of a request: the project and its cost over budget."""
    currency = F.when(F.col("currency_code").isNull(), F.lit("")).otherwise(F.concat(F.lit(" "), F.col("currency_code")))
    return F.concat(
        F.lit("*Warning:* requested billing disable for project '"),
        F.col("project_id"),
        F.lit("', which is over budget ("),
        plain_amount(F.col("cost_amount")), currency,
        F.lit(" > "),
        plain_amount(F.col("budget_amount")), currency,
        F.lit(")."),
    )


def cap_alerts(actions: DataFrame) -> DataFrame:
    """One alert per request."""
    return actions.select("project_id", "enable_epoch", cap_alert_text().alias("message"))


def threshold_crossings(decoded: DataFrame) -> DataFrame:
    """First message of each (budget, interval, alert threshold)."""
    rows = valid_notifications(decoded).where(
        F.col("budget_display_name").isNotNull()
        & F.col("cost_interval_start").isNotNull()
        & F.col("alert_threshold_exceeded").isNotNull()
    )
    first = F.min(F.struct("publish_time", "message_id", "cost_amount", "budget_amount")).alias("f")
    return rows.groupBy(
        "budget_display_name", "cost_interval_start", F.col("alert_threshold_exceeded").alias("threshold")
    ).agg(first).select(
        "budget_display_name", "cost_interval_start", "threshold",
        F.col("f.publish_time").alias("first_publish_time"), F.col("f.message_id").alias("first_message_id"),
        F.col("f.cost_amount").alias("cost_amount"), F.col("f.budget_amount").alias("budget_amount"),
    )


def latest_per_message(decoded: DataFrame) -> DataFrame:
    """Valid, named notifications with an interval, one row per (budget,
    interval, message id), carrying the fields the status board reads.
    Redeliveries of a message collapse here."""
    rows = valid_notifications(decoded).where(
        F.col("budget_display_name").isNotNull() & F.col("cost_interval_start").isNotNull()
    )
    return rows.groupBy("budget_display_name", "cost_interval_start", "message_id").agg(
        F.max(F.struct("publish_time", "message_id", "cost_amount", "budget_amount", "currency_code")).alias("last")
    )


def status_board(per_message: DataFrame) -> DataFrame:
    """Latest report per (budget, interval) and the number of distinct messages."""
    board = per_message.groupBy("budget_display_name", "cost_interval_start").agg(
        F.max("last").alias("last"), F.count_distinct("message_id").alias("messages")
    )
    budget = F.col("last.budget_amount")
    return board.select(
        "budget_display_name",
        "cost_interval_start",
        F.col("last.publish_time").alias("last_publish_time"),
        F.col("last.cost_amount").alias("cost_amount"),
        budget.alias("budget_amount"),
        F.col("last.currency_code").alias("currency_code"),
        F.when(budget == 0, F.lit(None).cast("double")).otherwise(F.col("last.cost_amount") / budget).alias("used_ratio"),
        "messages",
    )


def unique_messages(raw: DataFrame) -> DataFrame:
    """One row per message id with its delivery count and first attempt.

    ``first_attempt`` is the smallest non-NULL attempt, or NULL when any
    delivery had none (a first delivery)."""
    agg = raw.groupBy("message_id").agg(
        F.any_value("publish_time").alias("publish_time"),
        F.any_value("attributes").alias("attributes"),
        F.any_value("data").alias("data"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivery_attempt").alias("_min_attempt"),
        F.count_if(F.col("delivery_attempt").isNull()).alias("_first_deliveries"),
    )
    return agg.select(
        "message_id", "publish_time", "attributes", "data", "deliveries",
        F.when(F.col("_first_deliveries") > 0, F.lit(None)).otherwise(F.col("_min_attempt")).cast("int").alias("first_attempt"),
    )
