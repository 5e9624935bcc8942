"""Batch jobs: every request gets a verdict, outputs are consistent, and a rerun adds nothing."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import quality as QA
from ledgerline.plans import jobs as J
from ledgerline.plans.jobs import batch_id_for
from ledgerline.plans.signing import share_digests, signing_inputs
from ledgerline.session import session_setting
from ledgerline.sources import read_table
from tests.rows import table


def _count(spark, store, table):
    return spark.read.parquet(f"{store}/{table}").count()


def test_settlement_job_writes_five_rows_per_accepted_request(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    verdicts = J.create_settlement_requests_job(spark, sf001, store)
    accepted = verdicts.filter("accepted").count()
    assert accepted > 0
    for table in ["settlements", "settlement_events", "outbox_events", "audit_events"]:
        assert _count(spark, store, table) == accepted, table
    assert _count(spark, store, "transactions") <= accepted
    J.create_settlement_requests_job(spark, sf001, store).count()
    assert _count(spark, store, "settlements") == accepted


def test_reconciliation_run_records_run_findings_and_audit(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    summary = J.run_reconciliation_job(spark, sf001, store).collect()[0]
    assert summary["run_type"] == "FULL" and summary["status"] == "FAILED"
    runs = spark.read.parquet(f"{store}/reconciliation_runs").collect()
    assert sorted(r["status"] for r in runs) == ["FAILED", "RUNNING"]
    assert _count(spark, store, "reconciliation_mismatches") == summary["mismatches"]
    audit = spark.read.parquet(f"{store}/audit_events").collect()
    assert [a["action"] for a in audit] == ["reconciliation.complete"]


def test_quarantine_splits_every_row(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    summary = {r["table_name"]: r for r in J.quarantine_bad_rows_job(spark, sf001, store).collect()}
    for table, r in summary.items():
        assert r["clean_rows"] + r["quarantined_rows"] == read_table(spark, sf001, table).distinct().count()
    assert summary["journal_entries"]["quarantined_rows"] > 0


def test_quarantine_holds_back_a_bad_row_of_every_table(spark, tmp_path):
    """Each table has only one made-up row, without any required value; ``actor_roles`` also
    has one actor with the same role twice, which no other rule objects to."""
    from tests.rows import at, table

    for name in QA.DOMAIN_RULES:
        rows = [{}]
        if name == "actor_roles":
            rows += [{"actor": "ann", "role_name": "CLERK", "created_at": at(m)} for m in (0, 1)]
        if name == "role_permissions":
            rows += [{"role_name": "CLERK", "permission": "ledger.read", "created_at": at(0)}]
        table(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    summary = {r["table_name"]: (r["clean_rows"], r["quarantined_rows"])
               for r in J.quarantine_bad_rows_job(spark, str(tmp_path), str(tmp_path / "store")).collect()}
    assert summary == {t: (0, 1) for t in QA.DOMAIN_RULES} | {"actor_roles": (0, 3), "role_permissions": (1, 1)}


def test_quarantine_shuffles_whole_rows_once(spark, tmp_path, monkeypatch, capsys):
    """Also with references too many to be sent to every task.  The rows are made up."""
    for name in QA.DOMAIN_RULES:
        table(spark, name, [{}]).write.parquet(str(tmp_path / f"{name}.parquet"))
    plans, append = {}, J.append_batch

    def noted(df, store, name, *rest, **options):
        df.explain("formatted")
        plans[name] = capsys.readouterr().out
        append(df, store, name, *rest, **options)

    monkeypatch.setattr(J, "append_batch", noted)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        J.quarantine_bad_rows_job(spark, str(tmp_path), str(tmp_path / "store"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans["checked/journal_entries"])
    assert len(shuffled) > 1 and sum("narrative" in columns for columns in shuffled) == 1


def test_quarantine_of_rows_without_a_key(spark, tmp_path):
    """Made-up legs: two without an id are no duplicates of each other, and each of their references is checked."""
    for name in QA.DOMAIN_RULES:
        table(spark, name, [{"id": "a1"}] if name == "accounts" else []).write.parquet(str(tmp_path / f"{name}.parquet"))
    legs = [{"account_id": "a1"}, {"account_id": "a2"}, {"account_id": "a2"}, {"id": "i", "account_id": "a1"},
            {"id": "i", "account_id": "a2"}]
    table(spark, "journal_entries", legs).write.mode("overwrite").parquet(str(tmp_path / "journal_entries.parquet"))
    J.quarantine_bad_rows_job(spark, str(tmp_path), str(tmp_path / "store"), "b")
    rows = spark.read.parquet(str(tmp_path / "store" / "checked" / "journal_entries")).collect()
    found = sorted((r["id"] or "", r["account_id"], [p for p in r["problems"] if p.startswith(("duplicate", "reference"))]) for r in rows)
    assert found == [("", "a1", []), ("", "a2", ["reference:account_id"]), ("i", "a1", ["duplicate:id"]),
                     ("i", "a2", ["duplicate:id", "reference:account_id"])]


def test_batch_ids_are_stable():
    assert batch_id_for("/x", "job") == batch_id_for("/x", "job") != batch_id_for("/y", "job")


def _in_two_batches(spark, location: str, job):
    """Verdicts of ``job`` over the request log split in the middle of its time, for one store."""
    work, store = tempfile.mkdtemp(prefix="halves-"), tempfile.mkdtemp(prefix="store-")
    log = read_table(spark, location, "api_requests")
    middle = log.orderBy("received_at", "request_id").limit(log.count() // 2).agg(F.max("received_at")).first()[0]
    found = []
    for half, part in enumerate((F.col("received_at") <= middle, F.col("received_at") > middle)):
        folder = os.path.join(work, str(half))
        os.mkdir(folder)
        for name in os.listdir(location):
            if name != "api_requests.parquet":
                os.symlink(os.path.join(location, name), os.path.join(folder, name))
        log.filter(part).write.parquet(os.path.join(folder, "api_requests.parquet"))
        found += job(spark, folder, store).collect()
    return found


@pytest.mark.parametrize("job", [J.post_journal_requests_job, J.create_settlement_requests_job,
                                 J.admit_settlement_events_job])
def test_two_batches_decide_like_one(spark, sf001, job):
    whole = job(spark, sf001, tempfile.mkdtemp(prefix="store-")).collect()
    halves = _in_two_batches(spark, sf001, job)
    assert sorted(map(str, halves)) == sorted(map(str, whole))


def test_signing_keeps_the_shares_of_signed_rounds(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    rounds, shares = signing_inputs(spark, sf001)
    decided = {r["tx_id"]: r for r in J.sign_settlement_job(spark, sf001, store, rounds, shares).collect()}
    known = {r["id"] for r in read_table(spark, sf001, "settlements").collect()}
    taken = {(r["settlement_id"], r["signer_id"]) for r in read_table(spark, sf001, "mpc_signatures").collect()}
    wanted = {(r["settlement_id"], signer) for r in decided.values() if r["status"] == "SIGNED"
              and r["settlement_id"] in known for signer in r["signers"]} - taken
    kept = spark.read.parquet(f"{store}/mpc_signatures").collect()
    assert wanted and len(kept) == len(wanted)
    assert {(r["settlement_id"], r["signer_id"]) for r in kept} == wanted
    J.sign_settlement_job(spark, sf001, store, rounds, shares)
    assert _count(spark, store, "mpc_signatures") == len(kept)


def test_recomputed_digests_agree_with_noted_hashes(spark, sf001):
    counts = {r["agrees"]: r["count"] for r in share_digests(spark, sf001).groupBy("agrees").count().collect()}
    assert counts[True] > counts.get(False, 0)
