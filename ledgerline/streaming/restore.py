"""Settlements rebuilt from the bus alone, as a downstream copy or after loss of the store.

The stream keeps the first message of every event.  A redelivery or a late event then changes
nothing, and neither does the order of arrival: a message that arrives late but
was received earlier takes the place of its copy.  Each micro-batch adds what it
brought, and older changes are merged as the stream runs, so the settlements are
current after each one.  Messages that can't be used are kept apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import events as EV
from ledgerline.operators import restore as RS
from ledgerline.session import run_dir
from ledgerline.sources.events import SETTLEMENT_TOPICS, read_events
from ledgerline.sources.generations import read_changes, write_changes
from ledgerline.streaming import run_until_drained


def _merged(table: str, rows: DataFrame) -> DataFrame:
    if table == "settlement_messages":
        return EV.first_delivery(rows, RS.EVENT)
    return rows.groupBy(*EV.POSITION).agg(F.min("received_at").alias("received_at"))


def start_restore(spark: SparkSession, location: str, store: str, checkpoint: str, available_now: bool = True,
                  max_files_per_trigger=None, kafka_options: dict | None = None):
    """Start to rebuild settlements from the bus feed, from its earliest position; returns the query."""
    messages = RS.settlement_messages(read_events(spark, location, SETTLEMENT_TOPICS, kafka_options, max_files_per_trigger))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        parts = {"settlement_messages": batch.filter(~F.col("malformed")), "malformed_messages": batch.filter("malformed")}
        write_changes(batch.sparkSession, store, epoch_id, {t: _merged(t, rows) for t, rows in parts.items()}, _merged)
        batch.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def _events(spark: SparkSession, store: str) -> DataFrame:
    return _merged("settlement_messages", read_changes(spark, store, "settlement_messages", RS.EVENT_SCHEMA))


def current_settlements(spark: SparkSession, store: str) -> DataFrame:
    """The settlements by all messages so far: ``settlement_id, transaction_id, amount,
    currency, status, tx_hash, block_number, status_at``."""
    return RS.restored_settlements(_events(spark, store))


def unused_messages(spark: SparkSession, store: str) -> DataFrame:
    """Bus position and ``problem`` of malformed messages and of events that name no settlement or hold no object."""
    malformed = _merged("malformed_messages", read_changes(spark, store, "malformed_messages", RS.MALFORMED_SCHEMA))
    return (_events(spark, store).filter("problem is not null").select(*EV.POSITION, "received_at", "problem")
            .unionByName(malformed.withColumn("problem", F.lit("MALFORMED"))))


def restore_settlements(spark: SparkSession, location: str) -> DataFrame:
    """Drain the bus feed once and return the rebuilt settlements."""
    work = run_dir(spark, "restore")
    run_until_drained(start_restore(spark, location, f"{work}/store", f"{work}/checkpoint"))
    return current_settlements(spark, f"{work}/store")


RESTORE_SETTLEMENTS_SQL = """
WITH parsed AS (
  SELECT *, try_cast(value AS JSON) AS v FROM bus_messages WHERE json_valid(value) AND topic LIKE 'settlement.%'),
decoded AS (
  SELECT coalesce(v->>'$.event_id', topic || ':' || kafka_partition || ':' || kafka_offset) AS event_id,
         v->>'$.aggregate_id' AS settlement_id, coalesce(try_cast(v->>'$.created_at' AS TIMESTAMPTZ), received_at) AS happened,
         CASE json_type(v->'$.payload') WHEN 'VARCHAR' THEN try_cast(v->>'$.payload' AS JSON)
                                        ELSE coalesce(v->'$.payload', '{}'::JSON) END AS p,
         received_at, topic, kafka_partition, kafka_offset
  FROM parsed WHERE json_type(v) = 'OBJECT'),
events AS (
  SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM decoded ORDER BY event_id, received_at, topic, kafka_partition, kafka_offset)
  WHERE settlement_id IS NOT NULL AND json_type(p) = 'OBJECT'),
latest AS (SELECT DISTINCT ON (settlement_id) * FROM events ORDER BY settlement_id, happened DESC, event_id DESC),
opening AS (SELECT DISTINCT ON (settlement_id) * FROM events WHERE p->>'$.amount' IS NOT NULL ORDER BY settlement_id, happened, event_id)
SELECT l.settlement_id, o.p->>'$.transaction_id' AS transaction_id, try_cast(o.p->>'$.amount' AS DECIMAL(38,18)) AS amount,
       o.p->>'$.currency' AS currency, l.p->>'$.status' AS status, l.p->>'$.tx_hash' AS tx_hash,
       try_cast(l.p->>'$.block_number' AS BIGINT) AS block_number, l.happened AS status_at
FROM latest l LEFT JOIN opening o USING (settlement_id)
"""
