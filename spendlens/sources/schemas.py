"""Explicit schemas of the input tables. Nothing is inferred at read time."""

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_KEY_VALUE = _struct(("key", _S), ("value", _S))

BILLING_EXPORT = _struct(
    ("billing_account_id", _S),
    ("service", _struct(("id", _S), ("description", _S))),
    ("sku", _struct(("id", _S), ("description", _S))),
    ("usage_start_time", _TS),
    ("usage_end_time", _TS),
    ("project", _struct(("id", _S), ("name", _S), ("number", _S))),
    ("labels", T.ArrayType(_KEY_VALUE)),
    ("location", _struct(("location", _S), ("country", _S), ("region", _S), ("zone", _S))),
    ("export_time", _TS),
    ("cost", T.DoubleType()),
    ("currency", _S),
    ("currency_conversion_rate", T.DoubleType()),
    ("usage", _struct(("amount", T.DoubleType()), ("unit", _S))),
    ("credits", T.ArrayType(_struct(("name", _S), ("amount", T.DoubleType()), ("type", _S), ("id", _S)))),
    ("invoice", _struct(("month", _S))),
    ("cost_type", _S),
    ("partition_date", T.DateType()),
)

BUDGETS = _struct(
    ("name", _S),
    ("display_name", _S),
    ("amount", _struct(
        ("specified_amount", _struct(("currency_code", _S), ("units", _S), ("nanos", T.IntegerType()))),
        ("last_period_amount", T.BooleanType()),
    )),
    ("threshold_rules", T.ArrayType(_struct(("threshold_percent", T.DoubleType()), ("spend_basis", _S)))),
    ("budget_filter", _struct(
        ("projects", T.ArrayType(_S)),
        ("calendar_period", _S),
        ("credit_types_treatment", _S),
    )),
    ("etag", _S),
    ("seq", T.LongType()),
)

BUDGET_MESSAGES = _struct(
    ("message_id", _S),
    ("publish_time", _TS),
    ("attributes", T.ArrayType(_KEY_VALUE)),
    ("data", _S),
    ("delivery_attempt", T.IntegerType()),
)

BILLING_STATUS = _struct(
    ("project_id", _S),
    ("billing_enabled", T.BooleanType()),
    ("lookup_ok", T.BooleanType()),
    ("enable_epoch", T.LongType()),
    ("billing_account_name", _S),
    ("checked_at", _TS),
)

CAP_LEDGER = _struct(
    ("project_id", _S),
    ("enable_epoch", T.LongType()),
    ("message_id", _S),
    ("requested_at", _TS),
    ("run_key", _S),
)

TEAM_BUDGETS = _struct(
    ("name", _S),
    ("team", _S),
    ("currency", _S),
    ("units", T.LongType()),
)

# The JSON object carried, base64-encoded, in a budget notification.
NOTIFICATION_PAYLOAD = _struct(
    ("budgetDisplayName", _S),
    ("costAmount", T.DoubleType()),
    ("budgetAmount", T.DoubleType()),
    ("currencyCode", _S),
    ("budgetAmountType", _S),
    ("alertThresholdExceeded", T.DoubleType()),
    ("costIntervalStart", _S),
)

TABLES = {
    "billing_export": BILLING_EXPORT,
    "budgets": BUDGETS,
    "budget_messages": BUDGET_MESSAGES,
    "billing_status": BILLING_STATUS,
    "cap_ledger": CAP_LEDGER,
    "team_budgets": TEAM_BUDGETS,
}
