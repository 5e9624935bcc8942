"""Matching of incoming with outgoing money, and funds at approval, on small made-up ledgers."""

from __future__ import annotations

import pytest

from ledgerline.operators import custody, sequence
from ledgerline.session import exact_decimals
from tests.rows import at, chart, event, leg, money, table


@pytest.fixture(params=[sequence.HOT_KEY_ROWS, 0], ids=["one window per account", "accounts split across tasks"])
def any_plan(request, monkeypatch):
    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", request.param)


def sources(spark, legs):
    with exact_decimals(spark):
        found = custody.source_of_funds(table(spark, "journal_entries", legs), chart(spark)).collect()
    assert len({(r["out_id"], r["in_id"]) for r in found}) == len(found)
    return {(r["out_id"], r["in_id"]): r["amount"] for r in found}


def test_money_out_comes_from_the_oldest_money_in(spark, any_plan):
    legs = [leg("i1", "j", "a", "OPERATING", 10, 0, 1), leg("o1", "j", "a", "OPERATING", 0, 4, 2),
            leg("o2", "j", "a", "OPERATING", 0, 6, 3), leg("i2", "j", "a", "OPERATING", "0.000000000000000001", 0, 4),
            leg("o3", "j", "a", "OPERATING", 0, 5, 5), leg("i3", "j", "a", "OPERATING", 3, 0, 6),
            leg("o4", "j", "a", "OPERATING", 0, 1, 7)]
    tiny = money("0.000000000000000001")
    assert sources(spark, [*legs, legs[0], legs[4]]) == {
        ("o1", "i1"): 4, ("o2", "i1"): 6, ("o3", "i2"): tiny, ("o3", "i3"): 3,
        ("o3", "NONE"): 2 - tiny, ("o4", "NONE"): 1}


def test_accounts_currencies_and_codes_do_not_mix(spark):
    legs = [leg("i1", "j", "a", "OPERATING", 5, 0), leg("o1", "j", "b", "OPERATING", 0, 5),
            leg("o2", "j", "a", "OPERATING", 0, 5, currency="EUR"), leg("o3", "j", "a", "ESCROW_HOLD", 0, 5),
            leg("o4", "j", "a", "FEE_REVENUE", 0, 5), leg("both", "j", "a", "OPERATING", 5, 5)]
    assert sources(spark, legs) == {(o, "NONE"): 5 for o in ("o1", "o2", "o3")}
    assert sources(spark, []) == {}


def test_open_approvals_reserve_money_until_they_end(spark, any_plan):
    names = ["s1", "s2", "s3", "s4", "never", "late"]
    settlements = table(spark, "settlements", [
        {"id": n, "sender_account_id": "a", "currency": "USD", "amount": money(60)} for n in names])
    events = table(spark, "settlement_events", [
        event("e1", "s1", "APPROVED", 10), event("e2", "s2", "APPROVED", 10), event("e3", "s1", "CONFIRMED", 20),
        event("e4", "s3", "APPROVED", 20), event("e5", "s2", "FAILED", 25), event("e6", "s4", "APPROVED", 40),
        event("e7", "s4", "APPROVED", 50), event("e8", "never", "PENDING", 5),
        # Failed before it was approved, so it holds nothing back.
        event("e9", "late", "FAILED", 30), event("e10", "late", "APPROVED", 35), event("e10", "late", "APPROVED", 35)])
    journal = table(spark, "journal_entries", [
        leg("l1", "j", "a", "OPERATING", 100, 0, 10), leg("l1", "j", "a", "OPERATING", 100, 0, 10),
        leg("l2", "j", "a", "OPERATING", 0, 30, 39), leg("l3", "j", "a", "ESCROW_HOLD", 500, 0, 1),
        leg("l4", "j", "a", "OPERATING", 900, 0, 60)])
    with exact_decimals(spark):
        found = custody.verify_settlement_funds(settlements.union(settlements), events, journal).collect()
    assert {r["settlement_id"]: (r["approved_at"].timestamp(), r["available"], r["funded"]) for r in found} == {
        "s1": (at(10).timestamp(), 100, True), "s2": (at(10).timestamp(), 40, False),
        "s3": (at(20).timestamp(), 40, False), "late": (at(35).timestamp(), 40, False),
        "s4": (at(40).timestamp(), 10, False)}
    assert len(found) == 5
