"""Budget notifications: decoding, breaches, billing status and cap requests.

The notification payloads here are made up for the tests.
"""

from __future__ import annotations

import base64
import json

import pytest

from builders import envelope, ledger, message_row, messages, status, status_row
from spendlens.operators import notifications as N
from spendlens.session import prepare

SAMPLE = {
    "budgetDisplayName": "proj-a", "alertThresholdExceeded": 0.9, "costAmount": 57.25,
    "costIntervalStart": "2026-11-30T13:00:00Z", "budgetAmount": 50.0, "budgetAmountType": "SPECIFIED_AMOUNT",
    "currencyCode": "AUD",
}


def payload(**changes):
    body = dict(SAMPLE)
    for key, value in changes.items():
        if value is ...:
            body.pop(key)
        else:
            body[key] = value
    return body


@pytest.mark.parametrize(
    "data, reason",
    [
        (envelope(SAMPLE), None),
        ("!!!!", "bad_base64"),
        (envelope(SAMPLE)[:-1], "bad_base64"),
        (base64.b64encode(b'{"budgetDisplayName": "\xff\xfe", "costAmount": 1.0, "budgetAmount": 1.0}').decode(), "bad_utf8"),
        (envelope('{"budgetDisplayName": "proj-a", "costAmount": 1'), "bad_json"),
        (envelope("[1, 2]"), "bad_json"),
        (envelope(json.dumps(SAMPLE) + " trailing"), "bad_json"),
        (envelope(json.dumps(SAMPLE) + "\n"), None),
        (envelope(json.dumps(SAMPLE) + " " + json.dumps(SAMPLE)), "bad_json"),
        (envelope(json.dumps(payload(budgetDisplayName='p}{"x')) + " "), None),
        (envelope(payload(costAmount="110.01")), "bad_amount"),
        (envelope(payload(budgetAmount=...)), "bad_amount"),
        (envelope('{"budgetDisplayName": "p", "costAmount": NaN, "budgetAmount": 1.0}'), "bad_amount"),
        (envelope(payload(currencyCode=...)), None),
    ],
)
def test_reject_reasons(spark, data, reason):
    decoded = N.decode_notifications(messages(spark, [message_row("m1", "2024-01-01T00:00:00", data)])).first()
    assert decoded.reject_reason == reason


def test_typed_fields(spark):
    row = N.decode_notifications(messages(spark, [message_row("m1", "2024-01-01T00:00:00", envelope(SAMPLE))])).first()
    assert (row.budget_display_name, row.cost_amount, row.budget_amount, row.currency_code) == ("proj-a", 57.25, 50.0, "AUD")
    assert row.alert_threshold_exceeded == 0.9
    assert row.cost_interval_start.year == 2026 and row.budget_amount_type == "SPECIFIED_AMOUNT"


@pytest.mark.parametrize(
    "text, reason, expected",
    [
        ('{"budgetDisplayName": "p", "costAmount": NaN, "budgetAmount": "1.0"}', "bad_amount", {"budget_display_name": "p", "budget_amount": None}),
        ('{"costAmount": 3, "costAmount": 2, "budgetAmount": 1, "alertThresholdExceeded": "0.9"}', None, {"cost_amount": 2.0, "alert_threshold_exceeded": None}),
        ('{"costAmount": 2, "budgetAmount": 1, "budgetDisplayName": "p", "budgetDisplayName": 7}', None, {"budget_display_name": None, "cost_amount": 2.0}),
        ('{"costAmount": 2, "budgetAmount": 1, "alertThresholdExceeded": NaN}', None, {"alert_threshold_exceeded": None, "budget_amount": 1.0}),
        ('{"costAmount": 2, "budgetAmount": -Infinity, "currencyCode": {"a": 1, "a": 2}}', "bad_amount", {"currency_code": None, "cost_amount": 2.0}),
    ],
)
def test_types_are_checked_beside_nan_and_repeated_keys(spark, text, reason, expected):
    row = N.decode_notifications(messages(prepare(spark), [message_row("m1", "2024-01-01T00:00:00", envelope(text))])).first().asDict()
    assert row["reject_reason"] == reason
    assert {key: row[key] for key in expected} == expected


def _actions(spark, msgs, stat, done=()):
    decoded = N.decode_notifications(messages(spark, msgs))
    billed = N.still_billed(N.over_budget(decoded), status(spark, stat))
    return N.cap_actions(billed, ledger(spark, list(done)))


def test_one_action_per_epoch(spark):
    msgs = [
        message_row("m1", "2024-01-01T00:00:00", envelope(SAMPLE)),
        message_row("m1", "2024-01-01T00:00:00", envelope(SAMPLE), attempt=2),
        message_row("m2", "2024-01-02T00:00:00", envelope(payload(costAmount=120.0))),
    ]
    rows = _actions(spark, msgs, [status_row("proj-a", True)]).collect()
    assert [(r.project_id, r.enable_epoch, r.message_id, r.status_assumed) for r in rows] == [("proj-a", 0, "m1", False)]
    assert _actions(spark, msgs, [status_row("proj-a", True)], done=[("proj-a", 0)]).count() == 0
    assert _actions(spark, msgs, [status_row("proj-a", True, epoch=1)], done=[("proj-a", 0)]).count() == 1


@pytest.mark.parametrize(
    "stat, expected",
    [
        ([status_row("proj-a", False)], []),
        ([status_row("proj-a", None)], []),
        ([], [True]),
        ([status_row("proj-a", None, lookup_ok=False)], [True]),
        ([status_row("proj-a", False, lookup_ok=False)], [True]),
        ([status_row("proj-a", True)], [False]),
    ],
)
def test_billing_status_rules(spark, stat, expected):
    msgs = [message_row("m1", "2024-01-01T00:00:00", envelope(SAMPLE))]
    assert [r.status_assumed for r in _actions(spark, msgs, stat).collect()] == expected


def test_equal_cost_is_within_budget(spark):
    msgs = [message_row("m1", "2024-01-01T00:00:00", envelope(payload(costAmount=50.0)))]
    assert _actions(spark, msgs, [status_row("proj-a", True)]).count() == 0


def test_nameless_breach_is_dropped(spark):
    msgs = [message_row("m1", "2024-01-01T00:00:00", envelope(payload(budgetDisplayName=...)))]
    assert _actions(spark, msgs, []).count() == 0


def test_alert_text(spark):
    msgs = [
        message_row("m1", "2024-01-01T00:00:00", envelope(SAMPLE)),
        message_row("m2", "2024-01-01T00:00:00", envelope(payload(budgetDisplayName="proj-b", currencyCode=...))),
    ]
    alerts = {r.project_id: r.message for r in N.cap_alerts(_actions(spark, msgs, [])).collect()}
    assert alerts["proj-a"] == "*Warning:* requested billing disable for project 'proj-a', which is over budget (57.25 AUD > 50.0 AUD)."
    assert alerts["proj-b"] == "*Warning:* requested billing disable for project 'proj-b', which is over budget (57.25 > 50.0)."


def test_unique_messages(spark):
    msgs = messages(spark, [
        message_row("m1", "2024-01-01T00:00:00", "x"),
        message_row("m1", "2024-01-01T00:00:00", "x", attempt=2),
        message_row("m2", "2024-01-01T00:00:00", "y", attempt=3),
        message_row("m2", "2024-01-01T00:00:00", "y", attempt=2),
    ])
    got = {r.message_id: (r.deliveries, r.first_attempt) for r in N.unique_messages(msgs).collect()}
    assert got == {"m1": (2, None), "m2": (2, 2)}


def test_decode_steps_appear_once_in_the_plan(spark):
    """Filters downstream of decoding must not copy the decode into themselves."""
    msgs = messages(spark, [message_row("m1", "2024-01-01T00:00:00", envelope(SAMPLE))])
    plan = N.over_budget(N.decode_notifications(msgs))._jdf.queryExecution().optimizedPlan().toString()
    # One parse reads the fields, two show that nothing follows the object.
    assert plan.count("parseJson") == 3
    assert plan.count("unbase64") == 1
    assert plan.count("from_json") == 1


def test_repeated_key_keeps_last_value(spark):
    text = '{"budgetDisplayName": "p", "costAmount": 1.0, "costAmount": 200.0, "budgetAmount": 100.0}'
    row = N.decode_notifications(messages(spark, [message_row("m1", "2024-01-01T00:00:00", envelope(text))])).first()
    assert (row.cost_amount, row.reject_reason) == (200.0, None)


# Payloads corrupted on purpose for these tests.
@pytest.mark.parametrize("tail", ["}", " junk }", " [1]}", "]", " {}"])
def test_text_after_the_object_is_bad_json(spark, tail):
    import json

    rows = messages(spark, [message_row("m1", "2026-12-01T00:00:00", envelope(json.dumps(SAMPLE) + tail))])
    assert N.decode_notifications(rows).first().reject_reason == "bad_json"


def test_base64_with_a_line_end_is_refused(spark):
    rows = messages(spark, [message_row("m1", "2026-12-01T00:00:00", "AAA\n")])
    assert N.decode_notifications(rows).first().reject_reason == "bad_base64"


def test_interval_without_a_date_is_null(spark):
    rows = messages(spark, [message_row("m1", "2026-12-01T00:00:00", envelope(payload(costIntervalStart="12:30")))])
    assert N.decode_notifications(rows).first().cost_interval_start is None
