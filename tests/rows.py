"""Small typed inputs for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.schemas import TABLES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def money(x) -> Decimal:
    return Decimal(str(x))


def table(spark, name: str, rows: list[dict]):
    """A frame with the store's schema for ``name``; missing columns are null."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def chart(spark):
    rows = [("OPERATING", "asset", "debit"), ("CUSTODY_ASSET", "asset", "debit"),
            ("COLLATERAL_POSTED", "asset", "debit"), ("ESCROW_HOLD", "asset", "debit"),
            ("SETTLEMENT_PENDING", "liability", "credit"), ("INSTITUTION_LIABILITY", "liability", "credit"),
            ("FEE_REVENUE", "revenue", "credit"), ("TREASURY", "equity", "credit")]
    return table(spark, "chart_of_accounts",
                 [{"code": c, "name": c.title(), "account_type": t, "normal_balance": n} for c, t, n in rows])


def leg(id_, journal, account, code, debit, credit, minutes=0, currency="USD"):
    return {"id": id_, "journal_id": journal, "account_id": account, "coa_code": code, "currency": currency,
            "debit": money(debit), "credit": money(credit), "entry_type": "transfer", "created_at": at(minutes),
            "request_id": "r", "trace_id": "t", "actor": "a", "actor_role": "SYSTEM"}


def event(id_, settlement, status, minutes, **extra):
    row = {"id": id_, "settlement_id": settlement, "status": status, "created_at": at(minutes),
           "request_id": "r", "trace_id": "t", "actor": "a", "actor_role": "SYSTEM"}
    row.update(extra)
    return row
