"""Golden cases: the ledger's documented rules on small inputs built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import rules
from ledgerline.operators import ledger as L
from ledgerline.operators import lifecycle as LC
from ledgerline.operators import quality as QA
from ledgerline.operators import reconcile as RC
from ledgerline.operators import reports as RP
from ledgerline.session import exact_decimals
from tests.rows import at, chart, event, leg, money, table

E18 = Decimal("0.000000000000000001")


def by(rows, key):
    return {r[key]: r for r in rows}


# ---------------------------------------------------------------- state machines

def test_settlement_edges_and_illegal_moves(spark):
    pairs = [("PENDING", "APPROVED", True), ("APPROVED", "SIGNED", True), ("SIGNED", "BROADCASTED", True),
             ("BROADCASTED", "CONFIRMED", True), ("PENDING", "FAILED", True), ("APPROVED", "FAILED", True),
             ("SIGNED", "FAILED", True), ("BROADCASTED", "FAILED", True), ("PENDING", "SIGNED", False),
             ("APPROVED", "PENDING", False), ("CONFIRMED", "FAILED", False), ("FAILED", "PENDING", False),
             ("PENDING", "PENDING", False), ("pending", "approved", False), (None, "PENDING", False)]
    req = spark.createDataFrame([(str(i), f"s{i}", t) for i, (_, t, _) in enumerate(pairs)],
                                "request_id string, settlement_id string, status string")
    cur = spark.createDataFrame([(f"s{i}", c) for i, (c, _, _) in enumerate(pairs)],
                                "settlement_id string, status string")
    got = by(LC.check_transition_pairs(req, cur).collect(), "request_id")
    for i, (_, _, valid) in enumerate(pairs):
        assert got[str(i)]["valid"] is valid, pairs[i]


def test_every_state_pair_of_both_machines(spark):
    """All 36 settlement and 49 transaction (current, target) pairs against the edge lists."""
    for states, edges in ((rules.SETTLEMENT_STATUSES, rules.SETTLEMENT_EDGES),
                          (["pending", "approved", "rejected", "signed", "broadcasted", "confirmed", "failed"],
                           rules.TRANSACTION_EDGES)):
        pairs = [(a, b) for a in states for b in states]
        df = spark.createDataFrame(pairs, "a string, b string")
        got = df.select("a", "b", LC.edge_test(F.col("a"), F.col("b"), edges).alias("ok")).collect()
        assert len(got) == len(states) ** 2
        for r in got:
            assert r["ok"] == ((r["a"], r["b"]) in set(edges))


def _attempts(spark, targets, quorum_ok=True):
    rows = [(f"a{i}", "s1", (at(i), f"a{i}"), t, None if quorum_ok or t != "SIGNED" else "NO_QUORUM")
            for i, t in enumerate(targets)]
    return spark.createDataFrame(rows, "attempt_id string, entity_id string, "
                                       "seq struct<t:timestamp,id:string>, target string, pre_reason string")


def test_admission_replays_against_last_accepted_state(spark):
    targets = ["APPROVED", "PENDING", "SIGNED", "BROADCASTED", "APPROVED", "FAILED", "PENDING"]
    seed = spark.createDataFrame([], "entity_id string, state string")
    got = by(LC.admit_transitions(_attempts(spark, targets), seed, rules.SETTLEMENT_EDGES, "PENDING",
                                  rules.SETTLEMENT_TERMINAL).collect(), "attempt_id")
    expected = ["BAD_INITIAL", None, "INVALID_TRANSITION", "INVALID_TRANSITION", None, None, "TERMINAL_STATE"]
    for i, reason in enumerate(expected):
        assert got[f"a{i}"]["reject_reason"] == reason, (i, got[f"a{i}"])
        assert got[f"a{i}"]["accepted"] is (reason is None)


def test_lag_would_accept_what_the_fold_rejects(spark):
    """PENDING, SIGNED, BROADCASTED: SIGNED is never stored, so BROADCASTED has no SIGNED before it."""
    seed = spark.createDataFrame([], "entity_id string, state string")
    got = by(LC.admit_transitions(_attempts(spark, ["PENDING", "SIGNED", "BROADCASTED"]), seed,
                                  rules.SETTLEMENT_EDGES, "PENDING", rules.SETTLEMENT_TERMINAL).collect(), "attempt_id")
    assert [got[f"a{i}"]["accepted"] for i in range(3)] == [True, False, False]


def test_admission_starts_from_stored_state(spark):
    seed = spark.createDataFrame([("s1", "SIGNED")], "entity_id string, state string")
    got = by(LC.admit_transitions(_attempts(spark, ["PENDING", "BROADCASTED", "CONFIRMED", "FAILED"]), seed,
                                  rules.SETTLEMENT_EDGES, "PENDING", rules.SETTLEMENT_TERMINAL).collect(), "attempt_id")
    assert [got[f"a{i}"]["reject_reason"] for i in range(4)] == ["INVALID_TRANSITION", None, None, "TERMINAL_STATE"]


def test_transaction_machine_rejected_is_terminal(spark):
    seed = spark.createDataFrame([], "entity_id string, state string")
    got = by(LC.admit_transitions(_attempts(spark, ["pending", "rejected", "approved"]), seed,
                                  rules.TRANSACTION_EDGES, "pending", rules.TRANSACTION_TERMINAL).collect(),
             "attempt_id")
    assert [got[f"a{i}"]["reject_reason"] for i in range(3)] == [None, None, "TERMINAL_STATE"]


def test_latest_status_keeps_nulls_of_latest_row(spark):
    events = table(spark, "settlement_events", [event("e1", "s1", "SIGNED", 1, tx_hash="0xabc"),
                                                event("e2", "s1", "FAILED", 2)])
    row = LC.settlement_current_status(events).collect()[0]
    assert row["status"] == "FAILED" and row["tx_hash"] is None


def test_latest_status_tie_goes_to_greatest_id(spark):
    events = table(spark, "settlement_events", [event("e1", "s1", "APPROVED", 1), event("e2", "s1", "FAILED", 1)])
    assert LC.settlement_current_status(events).collect()[0]["status"] == "FAILED"


def test_repeated_event_is_not_a_self_loop(spark):
    e = event("e2", "s1", "APPROVED", 2)
    events = table(spark, "settlement_events", [event("e1", "s1", "PENDING", 1), e, e,
                                                event("e3", "s1", "CONFIRMED", 3)])
    got = LC.invalid_transitions(events).collect()
    assert [(r["event_id"], r["from_status"], r["to_status"]) for r in got] == [("e3", "APPROVED", "CONFIRMED")]


# ---------------------------------------------------------------- signing


# ---------------------------------------------------------------- ledger and reconciliation

def test_reconciliation_scenario(spark):
    """Three journals, a reported snapshot and two settlements; exact to 1e-18."""
    journal = table(spark, "journal_entries", [
        leg("1", "j1", "A", "OPERATING", 100, 0), leg("2", "j1", "B", "INSTITUTION_LIABILITY", 0, 100),
        leg("3", "j2", "B", "INSTITUTION_LIABILITY", 150, 0), leg("4", "j2", "A", "OPERATING", 0, 150),
        leg("5", "j3", "A", "ESCROW_HOLD", "1.000000000000000001", 0), leg("6", "j3", "A", "ESCROW_HOLD", 0, 1)])
    accounts = table(spark, "accounts", [{"id": "A", "account_name": "Alpha"}, {"id": "B", "account_name": "Beta"}])
    reported = spark.createDataFrame(
        [("A", "USD", "OPERATING", money(-50)), ("B", "USD", "INSTITUTION_LIABILITY", money(-40)),
         ("B", "USD", "FEE_REVENUE", money(7)), ("B", "USD", "TREASURY", money(0))],
        "account_id string, currency string, coa_code string, balance decimal(38,18)")
    events = table(spark, "settlement_events", [event("e1", "s1", "APPROVED", 1), event("e2", "s2", "PENDING", 1),
                                                event("e3", "s2", "CONFIRMED", 2)])
    with exact_decimals(spark):
        findings = RC.reconcile(journal, accounts, chart(spark), events, reported)
        replayed = L.replay_balances(journal, chart(spark))
        summary = RC.reconciliation_summary(findings, RC.balance_keys(replayed, reported)).collect()[0]
    got = sorted((r["mismatch_type"], r["entity_id"], r["coa_code"]) for r in findings.collect())
    assert got == sorted([("UNBALANCED_JOURNAL", "j3", None), ("NEGATIVE_ASSET_BALANCE", "A", "OPERATING"),
                          ("BALANCE_MISMATCH", "B", "INSTITUTION_LIABILITY"), ("BALANCE_MISMATCH", "A", "ESCROW_HOLD"),
                          ("BALANCE_MISMATCH", "B", "FEE_REVENUE"), ("INVALID_INITIAL_STATE", "s1", None)])
    assert (summary["status"], summary["total_checked"], summary["mismatches"]) == ("FAILED", 8, 6)
    escrow = [r for r in findings.collect() if r["coa_code"] == "ESCROW_HOLD"][0]
    assert escrow["expected_value"] == E18


def test_balances_ignore_copies_and_order(spark):
    rows = [leg("1", "j1", "A", "OPERATING", "0.000000000000000003", 0),
            leg("2", "j1", "B", "FEE_REVENUE", 0, "0.000000000000000003")]
    accounts = table(spark, "accounts", [{"id": "A", "account_name": "Alpha"}, {"id": "B", "account_name": "Beta"}])
    with exact_decimals(spark):
        once = {(r["account_id"], r["coa_code"]): r["balance"]
                for r in L.account_balances(table(spark, "journal_entries", rows), accounts, chart(spark)).collect()}
        thrice = {(r["account_id"], r["coa_code"]): r["balance"]
                  for r in L.account_balances(table(spark, "journal_entries", list(reversed(rows)) * 3),
                                              accounts, chart(spark)).collect()}
    assert once == thrice == {("A", "OPERATING"): 3 * E18, ("B", "FEE_REVENUE"): 3 * E18}


def test_one_sided_rule_and_currency_blind_totals(spark):
    journal = table(spark, "journal_entries", [
        leg("1", "j1", "A", "OPERATING", 0, 0), leg("2", "j1", "A", "OPERATING", 1, 1),
        leg("3", "j1", "A", "OPERATING", -1, 0), leg("4", "j1", "A", "OPERATING", 2, 0),
        leg("5", "j2", "A", "OPERATING", 10, 0), leg("6", "j2", "B", "FEE_REVENUE", 0, 4),
        leg("7", "j2", "B", "FEE_REVENUE", 0, 6), leg("8", "j3", "A", "OPERATING", 5, 0),
        leg("9", "j3", "B", "FEE_REVENUE", 0, 5, currency="EUR")])
    assert {r["id"] for r in L.invalid_legs(journal).collect()} == {"1", "2", "3"}
    assert {r["journal_id"] for r in L.unbalanced_journals(journal).collect()} == {"j1"}


def test_admission_counts_stored_legs(spark):
    stored = table(spark, "journal_entries", [leg("1", "j1", "A", "OPERATING", 10, 0)])
    new = table(spark, "journal_entries", [leg("2", "j1", "B", "FEE_REVENUE", 0, 10),
                                           leg("3", "j2", "B", "FEE_REVENUE", 0, 10),
                                           leg("4", "j3", "A", "OPERATING", 5, 0), leg("5", "j3", "B", "FEE_REVENUE", 5, 5)])
    got = {r["id"]: r["accepted"] for r in L.admit_journals(new, stored).collect()}
    assert got == {"2": True, "3": False, "4": False, "5": False}


def test_posting_gives_balanced_legs(spark):
    postings = spark.createDataFrame(
        [("p1", "j1", "A", "B", "OPERATING", "FEE_REVENUE", money("12.345678901234567891"))],
        "request_id string, journal_id string, account_id string, counterparty_id string, "
        "coa_code_debit string, coa_code_credit string, amount decimal(38,18)")
    legs = {r["side"]: r for r in L.post_legs(postings).collect()}
    assert legs["debit"]["account_id"] == "A" and legs["credit"]["account_id"] == "B"
    assert legs["debit"]["debit"] == legs["credit"]["credit"] == money("12.345678901234567891")
    assert legs["debit"]["credit"] == legs["credit"]["debit"] == 0


# ---------------------------------------------------------------- screening


# ---------------------------------------------------------------- access and gateway


def test_latest_run_keeps_ties(spark):
    runs = spark.createDataFrame([("r1", "FULL", at(60)), ("r2", "FULL", at(60)), ("r3", "FULL", at(0)),
                                  ("r4", "BALANCE", at(5))], "run_id string, run_type string, started_at timestamp")
    assert {r["run_id"] for r in RP.latest_run_per_type(runs).collect()} == {"r1", "r2", "r4"}


def test_outbox_snapshot_rules(spark):
    before = table(spark, "outbox_events", [
        {"id": f"o{i}", "aggregate_id": "s", "aggregate_type": "settlement", "event_type": "e", "topic": "t",
         "payload": "{}", "created_at": at(0), "request_id": "r", "trace_id": "t", "actor": "a",
         "actor_role": "SYSTEM"} for i in range(3)])
    after = (before.filter(F.col("id") != "o2")
             .withColumn("published_at", F.when(F.col("id") == "o0", F.lit(at(1)))
                         .otherwise(F.col("published_at")))
             .withColumn("topic", F.when(F.col("id") == "o1", F.lit("t2")).otherwise(F.col("topic"))))
    got = {r["id"]: r["violation"] for r in QA.outbox_change_violations(before, after).collect()}
    assert got == {"o1": "CHANGED", "o2": "DELETED"}


def test_running_runs_may_change(spark):
    before = spark.createDataFrame([("r1", "RUNNING", 0), ("r2", "PASSED", 0), ("r3", "RUNNING", 0)],
                                   "run_id string, status string, mismatches int")
    after = spark.createDataFrame([("r1", "FAILED", 3), ("r2", "FAILED", 3)],
                                  "run_id string, status string, mismatches int")
    got = {r["run_id"]: r["violation"] for r in QA.run_change_violations(before, after).collect()}
    assert got == {"r2": "CHANGED", "r3": "DELETED"}


def test_golden_sequence_through_rounds(spark, monkeypatch):
    monkeypatch.setattr(LC, "FOLD_IN_ONE_PASS", 2)
    targets = ["APPROVED", "PENDING", "SIGNED", "BROADCASTED", "APPROVED", "FAILED", "PENDING"]
    seed = spark.createDataFrame([], "entity_id string, state string")
    got = by(LC.admit_transitions(_attempts(spark, targets), seed, rules.SETTLEMENT_EDGES, "PENDING",
                                  rules.SETTLEMENT_TERMINAL).collect(), "attempt_id")
    expected = ["BAD_INITIAL", None, "INVALID_TRANSITION", "INVALID_TRANSITION", None, None, "TERMINAL_STATE"]
    assert [got[f"a{i}"]["reject_reason"] for i in range(7)] == expected


def test_recent_journal_with_copies_among_the_newest(spark):
    rows = [leg(str(i), f"j{i}", "A", "OPERATING", i + 1, 0, minutes=i) for i in range(30)]
    newest = rows[-1]
    got_plain = RP.recent_journal(table(spark, "journal_entries", rows), 5).collect()
    got_copies = RP.recent_journal(table(spark, "journal_entries", rows + [newest] * 4), 5).collect()
    assert [r["journal_id"] for r in got_plain] == [r["journal_id"] for r in got_copies] == \
        ["j29", "j28", "j27", "j26", "j25"]


def test_balances_do_not_depend_on_partitioning(spark, sf001):
    from ledgerline.sources import read_table
    from tests.compare import spark_rows

    journal = read_table(spark, sf001, "journal_entries")
    accounts = read_table(spark, sf001, "accounts")
    with exact_decimals(spark):
        base = L.account_balances(journal, accounts, chart(spark))
        shuffled = L.account_balances(journal.repartition(7, "currency").sortWithinPartitions("id"),
                                      accounts.repartition(3), chart(spark))
    cols = base.columns
    assert spark_rows(base, cols) == spark_rows(shuffled, cols)
