"""Audit trail: the rows stored actions must leave, and chains of custody."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.outbox import stored_settlement_events


def derive_audit_rows(events: DataFrame, settlements: DataFrame) -> DataFrame:
    """The audit row each stored settlement event should have produced.

    PENDING: ``settlement.create`` with details ``{status, amount}`` (amount as
    a decimal string).  Otherwise ``settlement.transition.<lower status>`` with
    the status and whichever of reason, hash and block are set.
    """
    ev = stored_settlement_events(events, settlements)
    created = F.to_json(F.struct("status", F.col("settlement_amount").cast("string").alias("amount")))
    moved = F.to_json(F.struct("status", "reason", "tx_hash", "block_number"))
    pending = F.col("status") == "PENDING"
    return ev.select(
        F.col("id").alias("event_id"),
        F.when(pending, F.lit("settlement.create"))
        .otherwise(F.concat(F.lit("settlement.transition."), F.lower("status"))).alias("action"),
        F.lit("settlement").alias("resource_type"), F.col("settlement_id").alias("resource_id"),
        "request_id", "trace_id", "actor", "actor_role",
        F.when(pending, created).otherwise(moved).alias("details"), "created_at")


def custody_entries(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union of ``source_table, row_id, trace_id, actor, actor_role, at`` over
    tables that record a request context; ``sources`` maps a table name to
    ``(frame, time column)``.  Copies of a row count once."""
    parts = [df.select(F.lit(name).alias("source_table"), F.col("id").alias("row_id"), "trace_id", "actor",
                       "actor_role", F.col(time_col).alias("at"))
             for name, (df, time_col) in sources.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def audit_timeline(entries: DataFrame) -> DataFrame:
    """Number entries within each trace from 1 by ``at``, ``source_table``, ``row_id``.

    Numbered with :func:`ledgerline.operators.sequence.sequence_within`, so a
    trace with a very large share of all entries is split across tasks."""
    from ledgerline.operators.sequence import sequence_within

    numbered = sequence_within(entries, "trace_id", ["at", "source_table", "row_id"], [])
    return numbered.select("trace_id", "seq", "source_table", "row_id", "actor", "actor_role", "at")


def recent_audit(audit: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest audit rows (``created_at`` desc, then ``event_id``)."""
    return (audit.select("event_id", "trace_id", "actor", "actor_role", "action", "resource_type", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("event_id").asc()).limit(n))
