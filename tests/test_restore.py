"""Settlements rebuilt from the bus.  All messages below are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.restore import instant
from ledgerline.sources import generations
from ledgerline.streaming import run_until_drained
from ledgerline.streaming.restore import (
    RESTORE_SETTLEMENTS_SQL, current_settlements, restore_settlements, start_restore, unused_messages,
)
from tests.compare import assert_same, duck
from tests.conftest import tables_at
from tests.rows import at, money, table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    assert assert_same(restore_settlements(spark, tables_at(scale)), duck(tables_at(scale)), RESTORE_SETTLEMENTS_SQL) > 0


def message(offset, received, event, sent=None, settlement="s1", **payload):
    value = {"event_id": event, "aggregate_id": settlement, "created_at": sent, "payload": payload}
    return {"topic": "settlement.created", "kafka_partition": 0, "kafka_offset": offset, "received_at": at(received),
            "value": json.dumps({k: v for k, v in value.items() if v is not None})}


def raw(offset, value):
    return {"topic": "settlement.failed", "kafka_partition": 1, "kafka_offset": offset, "received_at": at(0), "value": value}


MESSAGES = [
    message(1, 1, "e1", "2026-01-01 00:00:30", status="PENDING", amount="12.000000000000000001", currency="USD", transaction_id="t1"),
    message(2, 5, "e3", "2026-01-01T01:04:00+01:00", status="SIGNED", tx_hash="0x1", block_number=7),
    message(3, 9, "e2", "2026-01-01 00:03:00Z", status="APPROVED", amount=99),  # late, so it replaces nothing
    message(4, 10, "e3", "2026-01-01 00:09:00", status="FAILED"),  # a copy that differs; the first one counts
    message(5, 2, "f1", "soon", "s2", status="PENDING", amount="much", currency="EUR"),
    message(6, 2, "f2", None, "s2", status="APPROVED"),
    raw(1, '{"event_id": "x1"'), raw(2, '{"event_id": "x2", "payload": {"status": "FAILED"}}'),
    raw(3, '{"event_id": "x3", "aggregate_id": "s1", "payload": [1]}'),
    raw(4, '{"event_id": "x4", "aggregate_id": "s3", "payload": "{\\"status\\": \\"CONFIRMED\\"}"}'),
    raw(5, '{"event_id": "x5", "aggregate_id": "s4"}'),
]


@pytest.mark.parametrize("order", [1, -1])
def test_order_of_arrival_and_restarts_change_nothing(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(generations, "EPOCHS", 2)
    folder, store, checkpoint = (str(tmp_path / n) for n in ("bus_messages.parquet", "store", "checkpoint"))
    messages = MESSAGES[::order]
    for part in (messages[:3], messages[3:7], messages[7:] + messages[:2]):
        table(spark, "bus_messages", part).coalesce(1).write.mode("append").parquet(folder)
        run_until_drained(start_restore(spark, os.path.dirname(folder), store, checkpoint))
    found = {r["settlement_id"]: tuple(r)[1:-1] + (r["status_at"].timestamp(),) for r in current_settlements(spark, store).collect()}
    assert found == {
        "s1": ("t1", money("12.000000000000000001"), "USD", "SIGNED", "0x1", 7, at(4).timestamp()),
        "s2": (None, None, "EUR", "APPROVED", None, None, at(2).timestamp()),
        "s3": (None, None, None, "CONFIRMED", None, None, at(0).timestamp()),
        "s4": (None, None, None, None, None, None, at(0).timestamp())}
    assert {(r["kafka_offset"], r["problem"]) for r in unused_messages(spark, store).collect()} == {
        (1, "MALFORMED"), (2, "NO_SETTLEMENT"), (3, "BAD_PAYLOAD")}


def test_times_without_an_offset_are_utc(spark):
    texts = ["2026-01-01", "2026-01-01 02:00", "2026-01-01T02:00:00.5", "2026-01-01 02:00:00+02:00", "02:00", "2026", "x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = rows.select("i", F.unix_micros(instant(F.col("t"))).alias("at")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    start = int(at(0).timestamp()) * 1_000_000
    assert [r["at"] for r in found] == [start, start + 7_200_000_000, start + 7_200_500_000, start, None, None, None, None]
