"""Streaming consumer of settlement events: decode, drop redeliveries per consumer
group, and write one audit row and one processed marker per new event.

An event is new to a consumer group when no earlier micro-batch delivered it, so a
copy arriving days later is still dropped.  The stream's state tells: it is kept by
event id, and a micro-batch looks up its own events only, however many came before
(use the RocksDB state store provider at scale).  Of several copies in one
micro-batch the earliest counts, in whatever order they are stored.  Each consumer group
runs its own query with its own checkpoint, so groups are independent.  Malformed
messages go to quarantine, once for each bus position.  Each micro-batch writes
quarantined messages, audit rows and processed markers into partitions named by
the epoch; a retried epoch overwrites its own partitions, and the checkpoint
records progress only after the writes, so a restart neither loses nor repeats an
audit row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline import schemas
from ledgerline.functions.ids import stable_uuid
from ledgerline.operators import events as EV
from ledgerline.sources.events import SETTLEMENT_TOPICS, read_events
from ledgerline.sources.store import read_store, write_batch
from ledgerline.streaming import run_until_drained


def new_deliveries(decoded: DataFrame) -> DataFrame:
    """The first delivery of each event, and each malformed message, that no earlier micro-batch held.

    All rows of a micro-batch have the same current time, so an event is new when
    the first and the last time it was seen are equal."""
    values = ["received_at", *EV.POSITION, "event_id", *EV.ENVELOPE]
    identity = F.coalesce("event_id", F.concat_ws(":", *EV.POSITION)).alias("identity")
    return (decoded.withColumn("seen_at", F.current_timestamp()).groupBy("malformed", identity)
            .agg(F.min(F.struct(*values)).alias("first"), F.min("seen_at").alias("since"), F.max("seen_at").alias("last_at"))
            .filter(F.col("since") == F.col("last_at")).select("malformed", "first.*"))


def consume_batch(batch: DataFrame, epoch_id: int, store: str, group: str) -> None:
    """Write the quarantined messages, audit rows and processed markers of one micro-batch's new deliveries."""
    # Read once per micro-batch; the quarantine, audit and marker writes all use it.
    batch.persist()
    malformed = batch.filter("malformed").select(*EV.POSITION, "received_at")
    new = batch.filter(~F.col("malformed"))
    audit = EV.consumed_audit_rows(new.withColumnRenamed("received_at", "created_at"), keep=["created_at"]).select(
        stable_uuid("audit", F.lit(group), F.col("resource_id")).alias("id"), "request_id", "trace_id", "actor",
        "actor_role", "action", "resource_type", "resource_id", "details", "created_at")
    markers = new.select(stable_uuid("processed", F.col("event_id"), F.lit(group)).alias("id"), "event_id",
                         F.lit(group).alias("consumer_group"), F.col("received_at").alias("processed_at"))
    write_batch(batch.sparkSession, store, f"{group}-{epoch_id}", {
        "quarantined_messages": malformed, "audit_events": audit, "processed_events": markers})
    batch.unpersist()


def start_consumer(spark: SparkSession, location: str, store: str, checkpoint: str, group: str = "audit",
                   topics: list[str] | None = None, available_now: bool = True, max_files_per_trigger=None,
                   kafka_options: dict | None = None):
    """Start the consumer over the bus feed (all six settlement topics from the
    earliest position; Kafka when ``kafka_options`` are given).  Returns the
    streaming query."""
    stream = read_events(spark, location, topics or SETTLEMENT_TOPICS, kafka_options, max_files_per_trigger)
    decoded = EV.decode_events(stream)
    writer = (new_deliveries(decoded).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: consume_batch(df, epoch, store, group)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def consumed_audit(spark: SparkSession, store: str) -> DataFrame:
    """The audit rows the consumer has written: ``resource_id, action, resource_type,
    actor, actor_role, request_id, trace_id, details``."""
    return (read_store(spark, store, "audit_events", schemas.AUDIT_EVENTS)
            .select("resource_id", "action", "resource_type", "actor", "actor_role", "request_id", "trace_id",
                    "details"))


def consume_settlement_events(spark: SparkSession, location: str, group: str = "audit") -> DataFrame:
    """Drain the bus feed once through the consumer and return its audit rows."""
    from ledgerline.session import run_dir

    work = run_dir(spark, "consumer")
    run_until_drained(start_consumer(spark, location, f"{work}/store", f"{work}/checkpoint", group))
    return consumed_audit(spark, f"{work}/store")
