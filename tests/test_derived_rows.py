"""Derived JSON rows compared field by field, as parsed JSON, with values read
independently through DuckDB."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from tests.compare import duck

EVENTS_SQL = """
SELECT e.id, e.settlement_id, e.status, e.reason, e.tx_hash, e.block_number, e.created_at, e.request_id,
       e.trace_id, e.actor, e.actor_role, s.transaction_id, s.amount, s.currency
FROM (SELECT DISTINCT ON (id) * FROM settlement_events
      WHERE status IN ('PENDING', 'APPROVED', 'SIGNED', 'BROADCASTED', 'CONFIRMED', 'FAILED')) e
JOIN settlements s ON s.id = e.settlement_id
"""


def _expected_events(location):
    con = duck(location)
    rel = con.sql(EVENTS_SQL)
    return {row[0]: dict(zip(rel.columns, row)) for row in rel.fetchall()}


def _transition_details(e):
    out = {"status": e["status"]}
    for k in ("reason", "tx_hash", "block_number"):
        if e[k] is not None:
            out[k] = e[k]
    return out


def _same_amount(parsed: dict, amount: Decimal) -> bool:
    return Decimal(parsed.pop("amount")) == amount


def _python_journal_parse(body):
    """Plain-Python reading of one journal request body: (reject_reason, amount, currency, narrative)."""
    import re
    from decimal import InvalidOperation

    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "MALFORMED", None, None, None
    required = ["account_id", "counterparty_id", "coa_code_debit", "coa_code_credit", "amount", "entry_type"]
    currency = obj.get("currency") if obj.get("currency") is not None else "USD"
    narrative = obj.get("narrative") if obj.get("narrative") is not None else ""
    if any(obj.get(f) is None for f in required):
        return "MISSING_FIELD", None, currency, narrative
    text = obj["amount"] if isinstance(obj["amount"], str) else json.dumps(obj["amount"])
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text):
        return "BAD_AMOUNT", None, currency, narrative
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return "BAD_AMOUNT", None, currency, narrative
    places = max(0, -value.normalize().as_tuple().exponent) if value != 0 else 0
    if value <= 0 or places > 18 or abs(value) >= Decimal(10) ** 20:
        return "BAD_AMOUNT", None, currency, narrative
    return None, value, currency, narrative


def test_domain_violations_against_python(spark, sf001):
    import re

    from ledgerline.operators.quality import DOMAIN_RULES, UUID_TEXT
    from ledgerline.plans.quality import domain_violations

    con = duck(sf001)
    expected = set()
    for table, rules in DOMAIN_RULES.items():
        rel = con.sql(f"SELECT * FROM {table}")
        for row in rel.fetchall():
            r = dict(zip(rel.columns, row))
            found = []
            for col, allowed in rules["enums"].items():
                if r.get(col) is not None and r[col] not in allowed:
                    found.append(f"enum:{col}")
            for col in rules["positive"]:
                if not (r.get(col) is not None and r[col] > 0):
                    found.append(f"positive:{col}")
            for col in rules["required"]:
                if r.get(col) is None:
                    found.append(f"required:{col}")
            for col, n in rules["lengths"].items():
                if r.get(col) is not None and len(r[col]) > n:
                    found.append(f"length:{col}")
            for col in rules["uuids"]:
                if r.get(col) is not None and not re.match(UUID_TEXT, r[col]):
                    found.append(f"uuid:{col}")
            if found:
                key = [r[c] for c in rules["key"]]
                row_id = "|".join(str(v) for v in key if v is not None) if len(key) > 1 else key[0]
                expected.add((table, row_id, tuple(found)))
    got = {(r["table_name"], r["row_id"], tuple(r["violations"])) for r in domain_violations(spark, sf001).collect()}
    assert got == expected
