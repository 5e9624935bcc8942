"""Outbox relay: publish every unpublished outbox row to its topic at least once.

The stream of outbox rows replaces polling; its checkpoint replaces row locks.
Each micro-batch builds the envelopes, checks each message before sending
(a topic is named, the payload is valid JSON), sends the
good ones, and records one receipt per attempted send — success or failure —
which sets ``published_at``.  A failed send also becomes a dead letter.
Messages go to the bus that ``connect`` reaches from each task (for Kafka
:func:`ledgerline.sources.events.kafka_connection`); without one the Parquet message log is the
bus.  A retried epoch overwrites its own partitions; across a restart a row
may be sent again (at least once), never lost.  :func:`replay_dead_letters` sends failed messages again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline import schemas
from ledgerline.operators import outbox as OB
from ledgerline.operators.lifecycle import latest_rows
from ledgerline.sources import read_stream
from ledgerline.sources.events import Send, deliver
from ledgerline.sources.store import read_store, write_and_read, write_batch
from ledgerline.streaming import run_until_drained


def send_errors(envelopes: DataFrame) -> DataFrame:
    """Adds ``error``: why a message cannot be sent, null when it can."""
    err = (F.when(F.col("topic").isNull() | (F.col("topic") == ""), F.lit("no topic"))
           .when(F.try_parse_json("payload").isNull(), F.lit("payload is not valid JSON")))
    return envelopes.withColumn("error", err)


def relay_batch(batch: DataFrame, epoch_id: int, store: str, connect: Callable[[], Send] | None = None) -> None:
    """Send one micro-batch of outbox rows and record receipts and dead letters.

    Each message is sent by itself, through what ``connect`` returns in each task, so one
    that fails becomes a dead letter with the failure's text and the others are sent."""
    spark, tag = batch.sparkSession, str(epoch_id)
    pending = batch.filter(F.col("published_at").isNull()).persist()
    envelopes = send_errors(OB.event_envelopes(pending).join(
        pending.select(F.col("id").alias("event_id"), "payload"), "event_id")).drop("payload").withColumn("attempt", F.lit(1))
    if connect:
        invalid = envelopes.filter(F.col("error").isNotNull())
        envelopes = deliver(envelopes.filter(F.col("error").isNull()), connect).unionByName(invalid)
    # The message log holds every attempted send; a failed one carries its error.  Written
    # once, it is what receipts and dead letters are derived from.
    sent = write_and_read(envelopes.drop("attempt"), store, "messages", tag)
    # One send time per micro-batch, fixed on the driver, so receipts and dead letters agree.
    sent_at = F.lit(dt.datetime.now(dt.timezone.utc))
    receipts = sent.select(F.col("event_id").alias("outbox_id"), sent_at.alias("sent_at"), "error")
    write_batch(spark, store, tag, {"receipts": receipts, "dead_letter_queue": OB.route_dead_letters(pending, receipts)})
    pending.unpersist()


def start_relay(spark: SparkSession, location: str, store: str, checkpoint: str,
                connect: Callable[[], Send] | None = None, available_now: bool = True, max_files_per_trigger=None):
    """Start the relay over the outbox folder under ``location``; returns the query."""
    stream = read_stream(spark, location, "outbox_events", max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: relay_batch(df, epoch, store, connect)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def relay_outbox(spark: SparkSession, location: str) -> DataFrame:
    """Drain the outbox once through the relay; returns every message sent
    (``event_id, topic, key, value``), failed sends included."""
    from ledgerline.session import run_dir

    work = run_dir(spark, "relay")
    run_until_drained(start_relay(spark, location, f"{work}/store", f"{work}/checkpoint"))
    return read_store(spark, f"{work}/store", "messages",
                      "event_id string, topic string, key string, value string").select(
        "event_id", "topic", "key", "value")


def published_state(spark: SparkSession, location: str, store: str) -> DataFrame:
    """Outbox rows with ``published_at`` and delivery status after the relay's receipts."""
    outbox = spark.read.schema(schemas.TABLES["outbox_events"]).parquet(f"{location}/outbox_events.parquet")
    receipts = read_store(spark, store, "receipts", "outbox_id string, sent_at timestamp, error string")
    return OB.mark_published(outbox, receipts)


RETRIES = "id string, retry_count int, last_retry_at timestamp, resolved_at timestamp"


def current_dead_letters(letters: DataFrame, store: str) -> DataFrame:
    """``letters`` as their latest stored retry left them."""
    retries = read_store(letters.sparkSession, store, "dead_letter_retries", RETRIES)
    latest = latest_rows(retries, "id", ["retry_count"], ["retry_count", "last_retry_at", "resolved_at"]).select(
        "id", F.struct("retry_count", "last_retry_at", "resolved_at").alias("_latest"))
    changed = [c for c in ("retry_count", "last_retry_at", "resolved_at") if c in letters.columns]
    return letters.join(latest, "id", "left").select(
        *[F.when(F.col("_latest").isNotNull(), F.col(f"_latest.{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
          for c in letters.columns])


def replay_dead_letters(letters: DataFrame, outbox: DataFrame, store: str, connect: Callable[[], Send]) -> DataFrame:
    """Send every unresolved dead letter again until a send succeeds or its retries are used up.

    ``letters`` are rows of :func:`ledgerline.operators.outbox.route_dead_letters` and stay as they
    are.  Each round sends every open letter's envelope once and commits one version of its
    retry state (``retry_count`` up by one, ``last_retry_at``, ``resolved_at`` on success), so
    a job that stops goes on where it was, and a rerun sends nothing resolved or used
    up.  There are at most ``max_retries`` rounds.  A round that is cut short may send again.

    Returns the letters in their final state."""
    spark = letters.sparkSession
    while True:
        waiting = current_dead_letters(letters, store).filter(
            F.col("resolved_at").isNull() & (F.col("retry_count") < F.col("max_retries")))
        if waiting.isEmpty():
            return current_dead_letters(letters, store)
        messages = OB.event_envelopes(outbox.join(waiting.select(F.col("source_id").alias("id")), "id", "left_semi")).join(
            waiting.select("id", F.col("source_id").alias("event_id"), (F.col("retry_count") + 1).alias("attempt")), "event_id")
        batch = f"retry-{uuid.uuid4()}"
        sent = write_and_read(deliver(messages, connect), store, "retried_messages", batch)
        now = F.lit(dt.datetime.now(dt.timezone.utc))
        write_batch(spark, store, batch, {"dead_letter_retries": sent.select(
            "id", F.col("attempt").alias("retry_count"), now.alias("last_retry_at"),
            F.when(F.col("error").isNull(), now).alias("resolved_at"))})
