"""Small hand-made input tables for tests, in the real input schemas.

Every project, budget, notification and status row built here is made up
for the tests."""

from __future__ import annotations

import base64
import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources import schemas

UTC = timezone.utc


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def billing_row(project, service, sku, cost, currency, export_time, invoice, **extra):
    export = ts(export_time)
    row = {f.name: None for f in schemas.BILLING_EXPORT.fields}
    row.update(
        billing_account_id="acct-1",
        service={"id": None, "description": service},
        sku={"id": sku, "description": sku},
        usage_start_time=export,
        usage_end_time=export,
        project={"id": project, "name": project, "number": None},
        labels=[],
        credits=[],
        export_time=export,
        cost=cost,
        currency=currency,
        invoice={"month": invoice},
        cost_type="regular",
        partition_date=export.date(),
    )
    row.update(extra)
    return row


def billing(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.BILLING_EXPORT)


def budget_row(name: str, display_name: str, units, currency="AUD", seq=1, specified=True):
    amount = {
        "specified_amount": {"currency_code": currency, "units": None if units is None else str(units), "nanos": 0}
        if specified else None,
        "last_period_amount": not specified,
    }
    return {
        "name": name, "display_name": display_name, "amount": amount, "threshold_rules": [],
        "budget_filter": None, "etag": "e", "seq": seq,
    }


def budgets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.BUDGETS)


def envelope(payload) -> str:
    """Base64 envelope of a JSON payload (dicts are serialised, text kept)."""
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def message_row(message_id: str, publish: str, data: str, attempt=None):
    return {
        "message_id": message_id, "publish_time": ts(publish), "attributes": [], "data": data,
        "delivery_attempt": attempt,
    }


def messages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.BUDGET_MESSAGES)


def status_row(project_id, enabled, lookup_ok=True, epoch=0, checked="2020-01-01T00:00:00"):
    return {
        "project_id": project_id, "billing_enabled": enabled, "lookup_ok": lookup_ok, "enable_epoch": epoch,
        "billing_account_name": "", "checked_at": ts(checked),
    }


def status(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.BILLING_STATUS)


def ledger(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [{"project_id": p, "enable_epoch": e, "message_id": "m0", "requested_at": ts("2020-01-01T00:00:00"),
          "run_key": "earlier"} for p, e in rows],
        schemas.CAP_LEDGER,
    )

