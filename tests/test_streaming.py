"""Streams equal their batch counterparts, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

import json
import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F
from ledgerline.plans import ledger as PL
from ledgerline.schemas import DEAD_LETTERS
from ledgerline.sources import generations, read_table
from ledgerline.sources.events import Message
from ledgerline.streaming import recent_events, run_until_drained
from ledgerline.streaming.balances import current_balances, start_balances
from ledgerline.streaming.consumer import consumed_audit, start_consumer
from ledgerline.streaming.recent_events import start_recent_events
from ledgerline.streaming.relay import relay_batch, replay_dead_letters, start_relay
from tests.compare import spark_rows
from tests.rows import at, event, table

STATIC = ["accounts", "chart_of_accounts", "settlements", "settlement_events", "mpc_signatures"]


def _split_copy(spark, source, name, parts, order):
    """A folder holding ``source``'s tables: ``name`` split into ``parts`` files by ``order``,
    and the other tables copied once."""
    work = tempfile.mkdtemp(prefix="stream-")
    for t in STATIC:
        shutil.copy(os.path.join(source, f"{t}.parquet"), os.path.join(work, f"{t}.parquet"))
    df = read_table(spark, source, name)
    staged = os.path.join(work, "staged")
    df.repartitionByRange(parts, *order).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    target = os.path.join(work, f"{name}.parquet")
    os.makedirs(target)
    return work, staged, files, target


def _release(staged, files, target):
    """Copy files into the watched folder with increasing modification times, so the
    file source takes them in this order."""
    for f in files:
        dest = os.path.join(target, f)
        if os.path.exists(dest):
            continue
        shutil.copy(os.path.join(staged, f), dest)
        stamp = 1_700_000_000 + sorted(os.listdir(staged)).index(f)
        os.utime(dest, (stamp, stamp))


def test_stream_balances_survive_restart(spark, sf001, monkeypatch):
    # A new generation of merged balances begins with every second micro-batch.
    monkeypatch.setattr(generations, "EPOCHS", 2)
    work, staged, files, target = _split_copy(spark, sf001, "journal_entries", 4, ["created_at"])
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    _release(staged, files[:2], target)
    run_until_drained(start_balances(spark, work, store, ckpt, max_files_per_trigger=1))
    _release(staged, files, target)
    _release(staged, files[:1], target)
    run_until_drained(start_balances(spark, work, store, ckpt, max_files_per_trigger=1))
    got = current_balances(spark, store)
    assert len(os.listdir(f"{store}/generation-1/balance_versions")) <= 3
    want = PL.account_balances(spark, sf001)
    cols = want.columns
    assert spark_rows(got.select(*cols), cols) == spark_rows(want, cols)


def bus(refuses):
    """A bus made up for the test that refuses some messages, at once or when asked for the result."""

    def connect():
        def send(message):
            if refuses(message):
                if message.event_id[-1] in "01234567":
                    raise RuntimeError("topic refused")
                return lambda: 1 / 0
            return lambda: None

        return send

    return connect


def test_each_failed_send_becomes_one_dead_letter(spark, sf001):
    outbox = read_table(spark, sf001, "outbox_events")
    pending = outbox.filter("published_at is null")
    for refuses in (lambda m: m.topic == "settlement.created", lambda m, bad=pending.first()["id"]: m.event_id == bad):
        store = tempfile.mkdtemp(prefix="relay-")
        relay_batch(outbox, 0, store, bus(refuses))
        dead = spark.read.parquet(f"{store}/dead_letter_queue").collect()
        refused = {r["id"] for r in pending.collect() if refuses(Message(r["id"], r["topic"], None, "", 1))}
        assert sorted(r["source_id"] for r in dead) == sorted(refused) != []
        assert {r["error_message"] for r in dead} <= {"send failed: topic refused", "send failed: division by zero"}
        sent = spark.read.parquet(f"{store}/messages")
        assert sent.filter("error is null").count() == pending.count() - len(refused)


def test_dead_letters_are_sent_until_resolved_or_used_up(spark, sf001, tmp_path):
    """Letters succeed at the send that their id's last digit names; made up for the test."""
    outbox, store, log = read_table(spark, sf001, "outbox_events"), str(tmp_path / "store"), tmp_path / "sends"
    log.mkdir()
    relay_batch(outbox, 0, store, bus(lambda m: True))
    letters = spark.read.schema(DEAD_LETTERS).parquet(f"{store}/dead_letter_queue")

    def connect():
        def send(message):
            (log / f"{message.event_id}-{message.attempt}").touch(exist_ok=False)
            assert json.loads(message.value)["event_id"] == message.event_id and message.topic.startswith("settlement.")
            if int(message.event_id[-1], 16) != message.attempt:
                raise RuntimeError("not yet")
            return lambda: None

        return send

    found = replay_dead_letters(letters, outbox, store, connect).collect()
    assert len(found) == letters.count() > 10
    for r in found:
        due = int(r["source_id"][-1], 16)
        assert (r["retry_count"], r["resolved_at"] is not None) == ((due, True) if 2 <= due <= 5 else (5, False))
        assert r["last_retry_at"] is not None and r["error_message"].startswith("send failed")
    sends = len(os.listdir(log))
    assert sends == sum(r["retry_count"] - 1 for r in found)
    again = replay_dead_letters(letters, outbox, store, connect)
    assert sorted(again.collect()) == sorted(found) and len(os.listdir(log)) == sends


def test_events_share_deduplication_state(spark, tmp_path, monkeypatch):
    """Three made-up deliveries of each of 200 events, in two runs: state is kept for four groups, not for each event."""
    monkeypatch.setattr(recent_events, "GROUPS", 4)
    monkeypatch.setattr(recent_events, "SORTED_ROWS", 64)

    def deliver(copy, minute):
        rows = [{"topic": "settlement.created", "kafka_partition": 0, "kafka_offset": 1000 * copy + i, "received_at": at(minute),
                 "value": json.dumps({"event_id": f"e{i}", "event_type": "settlement.created"})} for i in range(200)]
        table(spark, "bus_messages", rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "bus_messages.parquet"))

    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    deliver(0, 0)
    run_until_drained(start_recent_events(spark, str(tmp_path), out, checkpoint, "1 hour"))
    deliver(1, 50)
    deliver(2, 120)
    query = start_recent_events(spark, str(tmp_path), out, checkpoint, "1 hour")
    run_until_drained(query)
    assert json.loads(query.lastProgress.json)["stateOperators"][0]["numRowsTotal"] == 4
    passed = sorted((r["event_id"], r["kafka_offset"]) for r in spark.read.parquet(out).collect())
    assert passed == sorted((f"e{i}", 1000 * copy + i) for i in range(200) for copy in (0, 2))


def test_relay_sends_every_unpublished_row(spark, sf001):
    work = tempfile.mkdtemp(prefix="relay-")
    shutil.copy(os.path.join(sf001, "outbox_events.parquet"), os.path.join(work, "outbox_events.parquet"))
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    run_until_drained(start_relay(spark, work, store, ckpt))
    sent = spark.read.parquet(os.path.join(store, "messages"))
    receipts = spark.read.parquet(os.path.join(store, "receipts"))
    pending = read_table(spark, sf001, "outbox_events").filter(F.col("published_at").isNull())
    assert receipts.select("outbox_id").distinct().count() == pending.count()
    failed = receipts.filter(F.col("error").isNotNull()).count()
    assert sent.select("event_id").distinct().count() == pending.count()
    assert sent.filter(F.col("error").isNull()).select("event_id").distinct().count() == pending.count() - failed
    if failed:
        assert spark.read.parquet(os.path.join(store, "dead_letter_queue")).count() == failed
    from ledgerline.streaming.relay import published_state
    state = published_state(spark, sf001, store)
    assert state.filter(F.col("delivery_status") != "DELIVERED").count() == 0


def test_bounded_dedup_drops_copies_within_the_horizon(spark):
    import datetime as dt

    from ledgerline.streaming.recent_events import dedup_events_within_horizon

    work = tempfile.mkdtemp(prefix="horizon-")
    folder = os.path.join(work, "bus_messages.parquet")
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    schema = ("topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, "
              "received_at timestamp")
    # Envelopes below are made up for the test.
    batches = [
        [("settlement.created", 0, 1, "s1", '{"event_id": "e1", "event_type": "settlement.created"}', t0)],
        [("settlement.created", 0, 2, "s1", '{"event_id": "e1", "event_type": "settlement.created"}',
          t0 + dt.timedelta(hours=2)),
         ("settlement.approved", 0, 3, "s1", '{"event_id": "e2", "event_type": "settlement.approved"}',
          t0 + dt.timedelta(hours=3))],
        [("settlement.created", 0, 4, "s1", '{"event_id": "e1", "event_type": "settlement.created"}',
          t0 + dt.timedelta(days=5))],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    got = dedup_events_within_horizon(spark, work, horizon="1 day")
    offsets = sorted((r["event_id"], r["kafka_offset"]) for r in got.collect())
    # The copy two hours later is within the horizon and is dropped; both events pass once.
    # So does the copy after a longer pause.
    assert offsets == [("e1", 1), ("e1", 4), ("e2", 3)]


def test_continuous_reconciliation_stores_one_run_per_trigger(spark, sf001, monkeypatch):
    monkeypatch.setattr(generations, "EPOCHS", 2)
    from ledgerline.plans.jobs import run_reconciliation_job
    from ledgerline.streaming.reconciliation import latest_run, start_continuous

    work, staged, files, target = _split_copy(spark, sf001, "journal_entries", 3, ["created_at"])
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    _release(staged, files, target)
    run_until_drained(start_continuous(spark, work, store, ckpt, max_files_per_trigger=1))
    runs = spark.read.parquet(os.path.join(store, "runs", "reconciliation_runs"))
    finished = runs.filter(F.col("status") != "RUNNING")
    assert finished.count() == runs.filter(F.col("status") == "RUNNING").count() >= 2
    audit = spark.read.parquet(os.path.join(store, "runs", "audit_events"))
    assert audit.count() == finished.count()
    last = latest_run(spark, store).collect()[0]
    batch = run_reconciliation_job(spark, sf001, tempfile.mkdtemp(prefix="store-")).collect()[0]
    assert (last["status"], last["total_checked"], last["mismatches"]) == \
        (batch["status"], batch["total_checked"], batch["mismatches"])


def test_a_repeated_micro_batch_and_an_idle_trigger_each_store_one_run(spark, sf001):
    from ledgerline import schemas
    from ledgerline.sources import read_table
    from ledgerline.sources.generations import read_changes
    from ledgerline.streaming.reconciliation import TOTALS, store_and_reconcile

    store = tempfile.mkdtemp(prefix="store-")
    legs = read_table(spark, sf001, "journal_entries")
    arrived = legs.select(F.struct(*legs.columns).alias("journal_entries"),
                          F.lit(None).cast(schemas.TABLES["settlement_events"]).alias("settlement_events"))
    for epoch, batch in [(0, arrived), (0, arrived), (1, arrived.limit(0))]:
        store_and_reconcile(batch, epoch, sf001, store, "checkpoint")
    runs = spark.read.parquet(os.path.join(store, "runs", "reconciliation_runs")).filter("status != 'RUNNING'")
    assert runs.count() == runs.select("id").distinct().count() == 2
    assert runs.select("total_checked", "mismatches").distinct().count() == 1
    totals = read_changes(spark, f"{store}/totals", "journal_totals", TOTALS["journal_totals"])
    assert totals.count() == legs.select("journal_id").distinct().count()


def test_reconciliation_keeps_its_schedule_without_new_data(spark):
    import time

    from ledgerline.streaming.reconciliation import start_continuous
    from tests.conftest import tables_at

    store = tempfile.mkdtemp(prefix="store-")
    query = start_continuous(spark, tables_at("sf0.001"), store, tempfile.mkdtemp(prefix="ckpt-"),
                             available_now=False, interval="1 second")
    finished = os.path.join(store, "runs", "audit_events")
    deadline = time.time() + 90
    while query.isActive and time.time() < deadline and not (os.path.isdir(finished) and len(os.listdir(finished)) > 1):
        time.sleep(0.5)
    query.stop()
    assert len(os.listdir(finished)) > 1


def test_consumer_drops_redeliveries_of_earlier_micro_batches(spark, tmp_path):
    """The messages are made up for the test; each run is a micro-batch or more of its own."""
    def message(offset, minute, value):
        return {"topic": "settlement.created", "kafka_partition": 0, "kafka_offset": offset, "received_at": at(minute), "value": value}

    one, two = '{"event_id": "e1", "event_type": "a"}', '{"event_id": "e2", "event_type": "b"}'
    store, broken, unnamed = str(tmp_path / "store"), message(3, 1, '{"event_id"'), message(4, 1, '{"event_type": "c"}')
    for part in ([message(1, 5, one), message(2, 1, one.replace('"a"', '"first"')), broken, unnamed],
                 [message(5, 0, one), broken, unnamed, message(6, 9, two)], [message(7, 10, two), broken]):
        table(spark, "bus_messages", part).coalesce(1).write.mode("append").parquet(str(tmp_path / "bus_messages.parquet"))
        for group in ("audit", "copy"):
            run_until_drained(start_consumer(spark, str(tmp_path), f"{store}-{group}", f"{store}-{group}-progress", group))
    for group in ("audit", "copy"):
        audit = sorted((r["resource_id"], r["action"]) for r in consumed_audit(spark, f"{store}-{group}").collect())
        assert audit == [("e1", "event.consumed.first"), ("e2", "event.consumed.b"), ("settlement.created:0:4", "event.consumed.c")]
        assert spark.read.parquet(f"{store}-{group}/processed_events").count() == 3
        assert [r["kafka_offset"] for r in spark.read.parquet(f"{store}-{group}/quarantined_messages").collect()] == [3]
