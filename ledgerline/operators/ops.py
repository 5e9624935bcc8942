"""Operational reports over the ledger, the settlement pipeline and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.ledger import chart_codes, distinct_legs
from ledgerline.operators.outbox import event_topic
from ledgerline.schemas import MONEY
from ledgerline.functions import rules


def trial_balance(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Total debits and credits per currency and chart code, with one total row per
    currency (``coa_code`` null) whose ``balanced`` flag says whether the
    currency's debits equal its credits.  Legs on codes outside the chart are
    left out.  Sums run per (currency, code) first; the rollup then works on
    that small result, so currencies are never added together."""
    sums = (distinct_legs(journal.select("id", "currency", "coa_code", "debit", "credit"))
            .groupBy("currency", "coa_code")
            .agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
            .join(chart_codes(chart).select("coa_code"), "coa_code", "left_semi"))
    rolled = (sums.rollup("currency", "coa_code")
              .agg(F.sum("d").cast(MONEY).alias("total_debit"), F.sum("c").cast(MONEY).alias("total_credit"))
              .filter(F.col("currency").isNotNull()))
    return rolled.select("currency", "coa_code", "total_debit", "total_credit",
                         F.when(F.col("coa_code").isNull(), F.col("total_debit") == F.col("total_credit"))
                         .alias("balanced"))


def outbox_gaps(events: DataFrame, settlements: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per settlement and topic, stored events that should each have produced an
    outbox row, against the outbox rows present; one row where the counts
    differ (``missing`` > 0: events without their outbox row)."""
    ev = (events.filter(F.col("status").isin(rules.SETTLEMENT_STATUSES)).select("id", "settlement_id", "status")
          .distinct()
          .join(settlements.select(F.col("id").alias("settlement_id")), "settlement_id", "left_semi")
          .groupBy(F.col("settlement_id").alias("aggregate_id"), event_topic(F.col("status")).alias("topic"))
          .agg(F.count("*").alias("events")))
    ob = (outbox.filter(F.col("aggregate_type") == "settlement")
          .groupBy("aggregate_id", "topic").agg(F.count("*").alias("outbox_rows")))
    events_n = F.coalesce("events", F.lit(0)).cast("bigint")
    rows_n = F.coalesce("outbox_rows", F.lit(0)).cast("bigint")
    return (ev.join(ob, ["aggregate_id", "topic"], "full_outer")
            .select("aggregate_id", "topic", events_n.alias("events"), rows_n.alias("outbox_rows"),
                    (events_n - rows_n).alias("missing"))
            .filter(F.col("events") != F.col("outbox_rows")))


def settlement_pipeline(settlements: DataFrame, current: DataFrame) -> DataFrame:
    """Settlements counted by type, currency and current status (``NONE`` without
    events), with their total amount."""
    status = F.coalesce(F.col("status"), F.lit("NONE"))
    return (settlements.select(F.col("id").alias("settlement_id"), "settlement_type", "currency", "amount")
            .join(current.select("settlement_id", "status"), "settlement_id", "left")
            .groupBy("settlement_type", "currency", status.alias("status"))
            .agg(F.count("*").alias("settlements"), F.sum("amount").cast(MONEY).alias("total_amount")))


def outbox_publish_latency(outbox: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Relay health per topic: rows, rows still unpublished, rows published more
    than ``late_after_seconds`` after creation, and the longest delay in seconds."""
    delay = F.unix_micros("published_at") - F.unix_micros("created_at")
    return (outbox.groupBy("topic")
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col("published_at").isNull()).alias("unpublished"),
                 F.count_if(delay > late_after_seconds * 1_000_000).alias("late"),
                 (F.max(delay) / 1_000_000).cast("double").alias("max_delay_seconds")))
