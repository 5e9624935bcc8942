"""Settlements rebuilt from the messages about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions import jsonbody as J
from ledgerline.functions.money import parse_money
from ledgerline.operators import events as EV

#: What is kept of each event.  ``opening`` is null for events that name no amount.
EVENT = ["aggregate_id", "occurred_at", "problem", "latest", "opening"]
EVENT_SCHEMA = ("event_id string, received_at timestamp, topic string, kafka_partition int, kafka_offset long, "
                "aggregate_id string, occurred_at timestamp, problem string, "
                "latest struct<status: string, tx_hash: string, block_number: long>, "
                "opening struct<transaction_id: string, amount: decimal(38,18), currency: string>")
MALFORMED_SCHEMA = "topic string, kafka_partition int, kafka_offset long, received_at timestamp"


def instant(text: Column) -> Column:
    """Timestamp of a date with or without a time, in UTC unless it names an offset; null for other text."""
    date, time = r"^\d{4}-\d{1,2}-\d{1,2}", r"[ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d*)?"
    # Spark reads no time without seconds.
    text = F.regexp_replace(F.trim(text), date + r"[ T]\d{1,2}:\d{1,2}(?![:\d])", "$0:00")
    return (F.when(text.rlike(f"{date}$"), F.concat(text, F.lit("T00:00:00Z")))
            .when(text.rlike(f"{date}{time}$"), F.concat(text, F.lit("Z")))
            .when(text.rlike(date + time), text).try_cast("timestamp"))


def settlement_messages(messages: DataFrame) -> DataFrame:
    """Every message with what it says of a settlement, and ``malformed``.

    ``problem`` tells why an event can't be used: ``NO_SETTLEMENT`` or ``BAD_PAYLOAD``."""
    v = J.parse(F.col("value"))
    payload = (F.when(J.is_text(v, "payload"), J.parse(J.text(v, "payload")))
               .when(J.has(v, "payload"), F.try_variant_get(v, "$.payload", "variant")).otherwise(J.parse(F.lit("{}"))))
    parsed = messages.withColumns({"sent_at": instant(J.text(v, "created_at")), "_p": payload})
    decoded, p = EV.decode_events(parsed, ["sent_at", "_p"]), F.col("_p")
    return decoded.select(
        "event_id", "received_at", *EV.POSITION, "malformed", "aggregate_id",
        F.coalesce("sent_at", "received_at").alias("occurred_at"),
        F.when(F.col("aggregate_id").isNull(), "NO_SETTLEMENT").when(~J.is_object(p), "BAD_PAYLOAD").alias("problem"),
        F.struct(J.text(p, "status").alias("status"), J.text(p, "tx_hash").alias("tx_hash"),
                 J.long_value(p, "block_number").alias("block_number")).alias("latest"),
        F.when(J.has(p, "amount"), F.struct(
            J.text(p, "transaction_id").alias("transaction_id"), parse_money(J.text(p, "amount"), rounded=True)[0].alias("amount"),
            J.text(p, "currency").alias("currency"))).alias("opening"))


def restored_settlements(events: DataFrame) -> DataFrame:
    """One row per settlement from ``events``, each event once: its latest status, and the
    amount, currency and transaction of the earliest event that names an amount."""
    order = ["occurred_at", "event_id"]
    return (events.filter(F.col("problem").isNull()).groupBy(F.col("aggregate_id").alias("settlement_id"))
            .agg(F.max(F.struct(*order, "latest")).alias("last"),
                 F.min(F.when(F.col("opening").isNotNull(), F.struct(*order, "opening"))).alias("first"))
            .select("settlement_id", "first.opening.*", "last.latest.*", F.col("last.occurred_at").alias("status_at")))
