"""Operational report queries: trial balance, outbox gaps, settlement pipeline, relay latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import lifecycle as LC
from ledgerline.operators import ops as OPS
from ledgerline.session import exact_decimals
from ledgerline.sources import read_table


def trial_balance(spark: SparkSession, location: str) -> DataFrame:
    """Debits and credits per currency and chart code, with per-currency totals."""
    with exact_decimals(spark):
        return OPS.trial_balance(read_table(spark, location, "journal_entries"),
                                 read_table(spark, location, "chart_of_accounts"))


def outbox_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Settlements and topics whose stored events and outbox rows do not match one to one."""
    return OPS.outbox_gaps(read_table(spark, location, "settlement_events"),
                           read_table(spark, location, "settlements"),
                           read_table(spark, location, "outbox_events"))


def settlement_pipeline(spark: SparkSession, location: str) -> DataFrame:
    """Settlements by type, currency and current status, with their total amount."""
    return OPS.settlement_pipeline(read_table(spark, location, "settlements"),
                                   LC.settlement_current_status(read_table(spark, location, "settlement_events")))


def outbox_publish_latency(spark: SparkSession, location: str) -> DataFrame:
    """Per topic: rows, unpublished rows, rows published over an hour late, longest delay."""
    return OPS.outbox_publish_latency(read_table(spark, location, "outbox_events"))


TRIAL_BALANCE_SQL = """
WITH legs AS (SELECT DISTINCT ON (id) * FROM journal_entries WHERE coa_code IN (SELECT code FROM chart_of_accounts)),
per_code AS (SELECT currency, coa_code, CAST(sum(debit) AS DECIMAL(38,18)) AS total_debit,
                    CAST(sum(credit) AS DECIMAL(38,18)) AS total_credit, CAST(NULL AS BOOLEAN) AS balanced
             FROM legs GROUP BY currency, coa_code)
SELECT * FROM per_code
UNION ALL
SELECT currency, NULL, CAST(sum(total_debit) AS DECIMAL(38,18)), CAST(sum(total_credit) AS DECIMAL(38,18)),
       sum(total_debit) = sum(total_credit)
FROM per_code GROUP BY currency
"""

OUTBOX_GAPS_SQL = """
WITH ev AS (
  SELECT e.settlement_id AS aggregate_id,
         CASE WHEN e.status = 'PENDING' THEN 'settlement.created' ELSE 'settlement.' || lower(e.status) END AS topic,
         count(*) AS events
  FROM (SELECT DISTINCT ON (id) * FROM settlement_events
        WHERE status IN ('PENDING', 'APPROVED', 'SIGNED', 'BROADCASTED', 'CONFIRMED', 'FAILED')) e
  WHERE e.settlement_id IN (SELECT id FROM settlements) GROUP BY 1, 2),
ob AS (SELECT aggregate_id, topic, count(*) AS outbox_rows FROM outbox_events
       WHERE aggregate_type = 'settlement' GROUP BY 1, 2)
SELECT coalesce(ev.aggregate_id, ob.aggregate_id) AS aggregate_id, coalesce(ev.topic, ob.topic) AS topic,
       coalesce(events, 0) AS events, coalesce(outbox_rows, 0) AS outbox_rows,
       coalesce(events, 0) - coalesce(outbox_rows, 0) AS missing
FROM ev FULL OUTER JOIN ob ON ev.aggregate_id = ob.aggregate_id AND ev.topic = ob.topic
WHERE coalesce(events, 0) <> coalesce(outbox_rows, 0)
"""

SETTLEMENT_PIPELINE_SQL = """
SELECT s.settlement_type, s.currency, coalesce(e.status, 'NONE') AS status, count(*) AS settlements,
       CAST(sum(s.amount) AS DECIMAL(38,18)) AS total_amount
FROM settlements s LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlement_id ORDER BY created_at DESC, id DESC) AS rn
                 FROM settlement_events) WHERE rn = 1) e ON e.settlement_id = s.id
GROUP BY 1, 2, 3
"""

OUTBOX_PUBLISH_LATENCY_SQL = """
SELECT topic, count(*) AS rows, count(*) FILTER (WHERE published_at IS NULL) AS unpublished,
       count(*) FILTER (WHERE epoch_us(published_at) - epoch_us(created_at) > 3600000000) AS late,
       CAST(max(epoch_us(published_at) - epoch_us(created_at)) AS DOUBLE) / 1000000 AS max_delay_seconds
FROM outbox_events GROUP BY topic
"""
