"""Reading and writing the settlement event streams.

Offline (and in tests) the bus is a folder of Parquet files with the columns
``topic, kafka_partition, kafka_offset, msg_key, value, received_at``.  On a
cluster with Spark's Kafka connector the same readers and writers take
``kafka_options`` (``kafka.bootstrap.servers`` and friends) and use the
``kafka`` source and sink; the rest of every job is unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.sources.tables import read_stream

SETTLEMENT_TOPICS = ["settlement.created", "settlement.approved", "settlement.signed", "settlement.broadcasted",
                     "settlement.confirmed", "settlement.failed"]


def read_events(spark: SparkSession, location: str | None = None, topics: list[str] | None = None,
                kafka_options: dict | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Stream of bus messages on ``topics`` from the earliest position, in the bus
    table's shape."""
    topics = topics or SETTLEMENT_TOPICS
    if kafka_options:
        reader = (spark.readStream.format("kafka").options(**kafka_options)
                  .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        raw = reader.load()
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("value"), F.col("timestamp").alias("received_at"))
    return read_stream(spark, location, "bus_messages", max_per_trigger).filter(F.col("topic").isin(topics))


def write_events(messages: DataFrame, location: str | None = None, kafka_options: dict | None = None) -> None:
    """Send a batch of ``topic, key, value`` messages: to Kafka with ``acks=all``
    when ``kafka_options`` are given, else appended to a Parquet message log
    partitioned by topic."""
    out = messages.select("topic", "key", "value")
    if kafka_options:
        out.write.format("kafka").options(**kafka_options).option("kafka.acks", "all").save()
    else:
        out.write.mode("append").partitionBy("topic").parquet(location)


class Message(NamedTuple):
    """One message for the bus; ``attempt`` counts its sends from 1."""

    event_id: str
    topic: str
    key: str | None
    value: str
    attempt: int


#: Starts to send a message and returns a function that waits for the result.  Either raises if the send fails.
Send = Callable[[Message], Callable[[], object]]


def deliver(messages: DataFrame, connect: Callable[[], Send]) -> DataFrame:
    """Send every row of ``messages`` by itself: the rows with the ``error`` of their send, null on success.

    ``messages`` needs the fields of :class:`Message`.  Each task calls ``connect`` once,
    starts the sends of a batch of rows and then waits for their results.  A failed
    ``connect`` fails the task, which Spark repeats.  Rows are sent whenever the
    result is computed, so write it before using it."""

    def send_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = connect()
        for batch in batches:
            waiting = [_attempted(lambda m=Message(**row): send(m)) for row in batch.select(Message._fields).to_pylist()]
            errors = [error or _attempted(result)[1] for result, error in waiting]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(errors, pa.string())], names=[*batch.schema.names, "error"])

    messages = messages.drop("error")
    return messages.mapInArrow(send_all, StructType([*messages.schema, StructField("error", StringType())]))


def _attempted(action: Callable):
    """Result of ``action`` and null, or null and why it failed."""
    try:
        return action(), None
    except Exception as failure:
        return None, f"send failed: {(str(failure).splitlines() or [''])[0] or type(failure).__name__}"


def kafka_connection(options: dict) -> Callable[[], Send]:
    """``connect`` for :func:`deliver` that sends through the ``kafka`` client package,
    which every executor then needs.  ``options`` are those of its ``KafkaProducer``."""

    def connect() -> Send:
        from kafka import KafkaProducer

        producer = KafkaProducer(**{"acks": "all", "key_serializer": str.encode, "value_serializer": str.encode, **options})

        def send(message: Message) -> Callable[[], object]:
            sent = producer.send(message.topic, key=message.key, value=message.value)
            return lambda: sent.get(timeout=30)

        return send

    return connect
