"""The whole gateway log in one job, against a plain replay of call after call."""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import rules
from ledgerline.plans import jobs as J
from ledgerline.sources import read_table
from tests.rows import at, table

ROLES = {"trader": "TRADER", "agent": "SETTLEMENT_AGENT", "compliance": "COMPLIANCE_OFFICER", "auditor": "AUDITOR",
         "signer": "SIGNER", "admin": "ADMIN", "system": "SYSTEM"}
POSTS = {"/v1/ledger/journal": "journal", "/v1/settlement": "settlement", "/v1/compliance/screen": "screen", "/v1/sign": "sign"}


def principals(spark, log):
    """A registry made up for the test from the words in the credentials."""
    words = [(c, c.split("_")[1]) for (c,) in log.select("credential_id").distinct().collect() if c and c.count("_") == 2]
    return spark.createDataFrame([(c, f"{w}/1", ROLES[w]) for c, w in words if w in ROLES], "credential_id string, actor string, role string")


def as_object(body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def replay(spark, location, registry):
    """Outcome and replayed call of every call, one after the other; service reasons other than those of
    transitions come from the service's own job."""
    role_of = {r["credential_id"]: r["role"] for r in registry.collect()}
    known = {r["id"] for r in read_table(spark, location, "settlements").select("id").collect()}
    state = {r["settlement_id"]: r["status"] for r in read_table(spark, location, "settlement_events").orderBy("created_at", "id").collect()}
    signed = defaultdict(dict)
    for r in read_table(spark, location, "mpc_signatures").collect():
        signed[r["settlement_id"]][r["id"]] = r["signed_at"]
    reasons = {r["request_id"]: r["reject_reason"] for job in (J.post_journal_requests, J.create_settlement_requests, J.screen_entities)
               for r in job(spark, location).collect()}
    responses, outcomes = {}, {}
    for call in read_table(spark, location, "api_requests").orderBy("received_at", "request_id").collect():
        role, post, path, body = role_of.get(call["credential_id"]), call["method"] == "POST", call["path"], call["body"]
        rule = next((roles for _, method, prefix, roles in rules.ROUTE_RULES if method == call["method"] and path.startswith(prefix)), [])
        key = call["idempotency_key"] if post else None
        transition = post and path.startswith("/v1/settlement/") and path.endswith("/transition")
        found = transition or (post and path in POSTS) or (not post and path.startswith(("/v1/ledger/balance/", "/v1/settlement/")))
        if role is None:
            outcome = "UNAUTHENTICATED"
        elif role not in [*rule, "ADMIN", "SYSTEM"]:
            outcome = "FORBIDDEN"
        elif key and key in responses:
            outcomes[call["request_id"]] = ("REPLAYED", responses[key])
            continue
        elif post and body and as_object(body) is None:
            outcome = "MALFORMED"
        elif not found:
            outcome = "NOT_FOUND"
        else:
            if key:
                responses[key] = call["request_id"]
            outcome = "DONE"
            if transition:
                settlement, target = path[len("/v1/settlement/"):-len("/transition")], (as_object(body) or {}).get("status")
                now = state.get(settlement)
                if not isinstance(target, str):
                    outcome = "MALFORMED"
                elif settlement not in known:
                    outcome = "UNKNOWN_SETTLEMENT"
                elif target == "SIGNED" and sum(t <= call["received_at"] for t in signed[settlement].values()) < 2:
                    outcome = "NO_QUORUM"
                elif now is None and target != "PENDING":
                    outcome = "BAD_INITIAL"
                elif now in ("CONFIRMED", "FAILED"):
                    outcome = "TERMINAL_STATE"
                elif now is not None and (now, target) not in rules.SETTLEMENT_EDGES:
                    outcome = "INVALID_TRANSITION"
                else:
                    state[settlement] = target
            elif post and reasons.get(call["request_id"]) not in (None, "REPLAYED"):
                outcome = reasons[call["request_id"]]
        outcomes[call["request_id"]] = (outcome, None)
    return outcomes


def answers(frame):
    rows = frame.collect()
    found = {r["request_id"]: (r["outcome"], r["replayed_from"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def whole_log(spark, sf001):
    registry = principals(spark, read_table(spark, sf001, "api_requests"))
    store = tempfile.mkdtemp(prefix="gateway-")
    return store, registry, answers(J.process_gateway_log_job(spark, sf001, registry, store))


def test_every_call_gets_the_outcome_of_a_plain_replay(spark, sf001, whole_log):
    _, registry, found = whole_log
    wanted = replay(spark, sf001, registry)
    # A replay in the service's own job hides the call's reason; there the outcomes need not agree.
    hidden = {r["request_id"] for job in (J.post_journal_requests, J.create_settlement_requests)
              for r in job(spark, sf001).filter("reject_reason = 'REPLAYED'").collect()}
    assert found.keys() == wanted.keys()
    assert [(i, found[i], wanted[i]) for i in found if found[i] != wanted[i] and i not in hidden] == []


def stored(spark, store):
    tables = ["journal_entries", "settlements", "transactions", "settlement_events", "outbox_events", "compliance_screenings",
              "audit_events", "idempotency_keys"]
    return {t: sorted(r[0] for r in spark.read.parquet(os.path.join(store, t)).select("key" if t == "idempotency_keys" else "id").collect())
            for t in tables}


def test_batches_and_reruns_change_nothing(spark, sf001, whole_log):
    store, registry, found = whole_log
    log = read_table(spark, sf001, "api_requests")
    times = [r[0] for r in log.select("received_at").orderBy("received_at").collect()]
    cuts = [times[len(times) // 3], times[len(times) // 2]]
    parts = [log.filter(F.col("received_at") < cuts[0]), log.filter((F.col("received_at") >= cuts[0]) & (F.col("received_at") < cuts[1])),
             log.filter(F.col("received_at") >= cuts[1])]
    other = tempfile.mkdtemp(prefix="gateway-")
    together = {}
    for i, part in enumerate(parts):
        together |= answers(J.process_gateway_log_job(spark, sf001, registry, other, str(i), part))
    assert together == found
    rows = stored(spark, other)
    assert rows == stored(spark, store)
    # The first part again, although the store knows what followed.
    again = answers(J.process_gateway_log_job(spark, sf001, registry, other, "0", parts[0]))
    assert again == {i: found[i] for i in again}
    assert stored(spark, other) == rows


def transition(request, status, hour):
    return {"request_id": request, "received_at": at(hour), "method": "POST", "path": "/v1/settlement/s1/transition",
            "body": json.dumps({"status": status}), "response_code": 200}


def export(spark, calls, events):
    """An export made up for the test with one settlement."""
    location = tempfile.mkdtemp(prefix="export-")
    for name, rows in {"api_requests": calls, "settlement_events": events, "settlements": [{"id": "s1"}], "mpc_signatures": []}.items():
        table(spark, name, rows).write.parquet(os.path.join(location, f"{name}.parquet"))
    return location


def test_events_exported_after_a_stored_change_count(spark):
    store = tempfile.mkdtemp(prefix="store-")
    pending = {"id": "e1", "settlement_id": "s1", "status": "PENDING", "created_at": at(9)}
    first = export(spark, [transition("r1", "APPROVED", 2)], [pending])
    assert J.admit_settlement_events_job(spark, first, store, "1").first()["accepted"]
    # The export has nothing new: the stored change is the state, though the exported event has a later time.
    second = export(spark, [transition("r2", "APPROVED", 3)], [pending])
    assert J.admit_settlement_events_job(spark, second, store, "second").first()["reject_reason"] == "INVALID_TRANSITION"
    failed = {"id": "e2", "settlement_id": "s1", "status": "FAILED", "created_at": at(10)}
    third = export(spark, [transition("r3", "SIGNED", 11), transition("r4", "BROADCASTED", 12)], [pending, failed])
    reasons = {r["request_id"]: r["reject_reason"] for r in J.admit_settlement_events_job(spark, third, store, "03").collect()}
    assert reasons == {"r3": "NO_QUORUM", "r4": "TERMINAL_STATE"}
