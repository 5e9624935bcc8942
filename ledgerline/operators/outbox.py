"""Transactional outbox: the events a settlement change must publish, their
envelopes, delivery status, send receipts and dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions import rules
from ledgerline.functions.ids import stable_uuid

ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def delivery_status(published_at: Column) -> Column:
    """DELIVERED once ``published_at`` is set (a failed send sets it too), else PENDING."""
    return F.when(published_at.isNotNull(), "DELIVERED").otherwise("PENDING")


def outbox_delivery_status(outbox: DataFrame) -> DataFrame:
    """Each outbox row with DELIVERED or PENDING by whether ``published_at`` is set."""
    return outbox.select("id", "aggregate_id", "aggregate_type", "event_type", "topic", "created_at",
                         "published_at", delivery_status(F.col("published_at")).alias("delivery_status"))


def event_topic(status: Column) -> Column:
    """``settlement.created`` for PENDING, otherwise ``settlement.<lower-case status>``."""
    return F.when(status == "PENDING", F.lit("settlement.created")).otherwise(
        F.concat(F.lit("settlement."), F.lower(status)))


def settlement_payload(status: Column, settlement_id: Column, transaction_id: Column, amount: Column,
                       currency: Column, reason: Column, tx_hash: Column, block_number: Column) -> Column:
    """Outbox payload: creation carries the settlement's terms with ``amount`` as
    a decimal string; a transition carries the status and whichever of reason,
    hash and block were given (``to_json`` omits null fields)."""
    created = F.to_json(F.struct(settlement_id.alias("settlement_id"), transaction_id.alias("transaction_id"),
                                 amount.cast("string").alias("amount"), currency.alias("currency"),
                                 status.alias("status")))
    moved = F.to_json(F.struct(settlement_id.alias("settlement_id"), status.alias("status"),
                               reason.alias("reason"), tx_hash.alias("tx_hash"),
                               block_number.alias("block_number")))
    return F.when(status == "PENDING", created).otherwise(moved)


def stored_settlement_events(events: DataFrame, settlements: DataFrame) -> DataFrame:
    """Distinct events with one of the six statuses (exact case) on known settlements,
    with the settlement's terms attached.  Events repeating an id are exact
    copies, so a ``distinct`` over the event's columns keeps one of each."""
    terms = settlements.select(F.col("id").alias("settlement_id"), "transaction_id",
                               F.col("amount").alias("settlement_amount"),
                               F.col("currency").alias("settlement_currency"))
    cols = ["id", "settlement_id", "status", "reason", "tx_hash", "block_number", "created_at",
            "request_id", "trace_id", "actor", "actor_role"]
    return (events.filter(F.col("status").isin(rules.SETTLEMENT_STATUSES)).select(*cols).distinct()
            .join(terms, "settlement_id"))


def derive_outbox(events: DataFrame, settlements: DataFrame) -> DataFrame:
    """The outbox row each stored settlement event should have produced."""
    ev = stored_settlement_events(events, settlements)
    topic = event_topic(F.col("status"))
    return ev.select(
        F.col("id").alias("event_id"), F.col("settlement_id").alias("aggregate_id"),
        F.lit("settlement").alias("aggregate_type"), topic.alias("event_type"), topic.alias("topic"),
        settlement_payload(F.col("status"), F.col("settlement_id"), F.col("transaction_id"),
                           F.col("settlement_amount"), F.col("settlement_currency"), F.col("reason"),
                           F.col("tx_hash"), F.col("block_number")).alias("payload"))


def event_envelopes(outbox: DataFrame) -> DataFrame:
    """``event_id, topic, key, value``: the keyed JSON message each outbox row is
    published as.  The payload is nested as an object, not a quoted string;
    the message key is the aggregate id so one settlement's messages share a
    partition of the topic."""
    value = F.to_json(F.struct(
        F.col("id").alias("event_id"), "aggregate_id", "aggregate_type", "event_type",
        F.try_parse_json("payload").alias("payload"), "request_id", "trace_id", "actor", "actor_role",
        F.date_format("created_at", ISO_TIME).alias("created_at")))
    return outbox.select(F.col("id").alias("event_id"), "topic", F.col("aggregate_id").alias("key"),
                         value.alias("value"))


def mark_published(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """``id, published_at, delivery_status`` after applying send receipts.

    ``receipts``: ``outbox_id, sent_at`` (and an optional ``error``): a send sets
    ``published_at`` whether it succeeded or failed.  A stored time is kept; an
    unpublished row takes its earliest receipt.  Receipts of unknown ids are ignored.
    """
    first = receipts.groupBy("outbox_id").agg(F.min("sent_at").alias("_first"))
    published = F.coalesce(F.col("published_at"), F.col("_first"))
    return (outbox.select("id", "published_at")
            .join(first.withColumnRenamed("outbox_id", "id"), "id", "left")
            .select("id", published.alias("published_at"), delivery_status(published).alias("delivery_status")))


def route_dead_letters(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """One dead letter per failed send (``receipts`` with a non-null ``error``).

    Source ``outbox_events``, ``retry_count`` 1, ``max_retries`` 5, unresolved.
    The dead letter's id is derived from the outbox id and send time, so
    replaying the same receipts yields the same rows.
    """
    failed = receipts.filter(F.col("error").isNotNull())
    return (failed.join(outbox.select(F.col("id").alias("outbox_id"), "event_type", "payload"), "outbox_id")
            .select(stable_uuid("dead-letter", F.col("outbox_id"), F.col("sent_at")).alias("id"),
                    F.lit("outbox_events").alias("source_table"), F.col("outbox_id").alias("source_id"),
                    "event_type", "payload", F.col("error").alias("error_message"),
                    F.lit(rules.DLQ_RETRY_COUNT).alias("retry_count"),
                    F.lit(rules.DLQ_MAX_RETRIES).alias("max_retries"),
                    F.lit(None).cast("timestamp").alias("last_retry_at"),
                    F.lit(None).cast("timestamp").alias("resolved_at"),
                    F.col("sent_at").alias("created_at")))


def next_outbox_batch(outbox: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` oldest unpublished rows (``created_at``, then ``id``): the next relay batch.
    Runs as a pushed-down ``IsNull`` filter and a top-k (``TakeOrderedAndProject``)."""
    return (outbox.filter(F.col("published_at").isNull())
            .select("id", "aggregate_id", "event_type", "topic", "payload", "created_at")
            .orderBy(F.col("created_at").asc(), F.col("id").asc()).limit(n))


def recent_outbox(outbox: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest outbox rows with their delivery status."""
    return (outbox.select("id", "event_type", "topic", "created_at", "published_at",
                          delivery_status(F.col("published_at")).alias("delivery_status"))
            .orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(n))


def unresolved_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Every dead letter without ``resolved_at``, newest first, no limit."""
    return (dead_letters.filter(F.col("resolved_at").isNull())
            .select("source_id", "source_table", "event_type", "error_message", "retry_count",
                    "created_at", "id")
            .orderBy(F.col("created_at").desc(), F.col("id").asc())
            .drop("created_at", "id"))
