"""Custody queries: what paid for each outgoing leg, and whether approved settlements were funded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import custody as C
from ledgerline.session import exact_decimals
from ledgerline.sources import read_table


def source_of_funds(spark: SparkSession, location: str) -> DataFrame:
    """The incoming legs that paid for each outgoing leg of an asset account, first in, first out."""
    with exact_decimals(spark):
        return C.source_of_funds(read_table(spark, location, "journal_entries"),
                                 read_table(spark, location, "chart_of_accounts"))


def verify_settlement_funds(spark: SparkSession, location: str) -> DataFrame:
    """Whether the sender of each approved settlement had the money at that moment."""
    with exact_decimals(spark):
        return C.verify_settlement_funds(read_table(spark, location, "settlements"),
                                         read_table(spark, location, "settlement_events"),
                                         read_table(spark, location, "journal_entries"))


SOURCE_OF_FUNDS_SQL = """
WITH legs AS (
  SELECT DISTINCT ON (id) id, account_id, currency, coa_code, created_at, debit > 0 AS incoming, debit + credit AS amount
  FROM journal_entries
  WHERE ((debit > 0 AND credit = 0) OR (debit = 0 AND credit > 0))
    AND coa_code IN (SELECT code FROM chart_of_accounts WHERE account_type = 'asset')),
queued AS (
  SELECT *, sum(amount) OVER (PARTITION BY account_id, currency, coa_code, incoming ORDER BY created_at, id
                              ROWS UNBOUNDED PRECEDING) AS hi FROM legs),
shared AS (
  SELECT o.id AS out_id, i.id AS in_id, least(o.hi, i.hi) - greatest(o.hi - o.amount, i.hi - i.amount) AS amount
  FROM queued o JOIN queued i USING (account_id, currency, coa_code)
  WHERE NOT o.incoming AND i.incoming AND i.hi - i.amount < o.hi AND o.hi - o.amount < i.hi)
SELECT out_id, in_id, CAST(amount AS DECIMAL(38,18)) AS amount FROM shared
UNION ALL
SELECT o.id, 'NONE', CAST(o.amount - coalesce(s.covered, 0) AS DECIMAL(38,18))
FROM queued o LEFT JOIN (SELECT out_id, sum(amount) AS covered FROM shared GROUP BY out_id) s ON s.out_id = o.id
WHERE NOT o.incoming AND o.amount > coalesce(s.covered, 0)
"""

VERIFY_SETTLEMENT_FUNDS_SQL = """
WITH legs AS (SELECT DISTINCT ON (id) * FROM journal_entries WHERE coa_code = 'OPERATING'),
approved AS (
  SELECT s.id, s.sender_account_id AS sender, s.currency, s.amount, e.approved_at
  FROM (SELECT DISTINCT id, sender_account_id, currency, amount FROM settlements) s
  JOIN (SELECT settlement_id, min(created_at) AS approved_at FROM settlement_events
        WHERE status = 'APPROVED' GROUP BY settlement_id) e ON e.settlement_id = s.id),
money AS (
  SELECT a.id, sum(l.debit - l.credit) AS held FROM approved a JOIN legs l
    ON l.account_id = a.sender AND l.currency = a.currency AND l.created_at <= a.approved_at GROUP BY a.id),
reserved AS (
  SELECT a.id, sum(b.amount) AS amount FROM approved a JOIN approved b
    ON b.sender = a.sender AND b.currency = a.currency AND (b.approved_at, b.id) < (a.approved_at, a.id)
  WHERE NOT EXISTS (SELECT 1 FROM settlement_events f WHERE f.settlement_id = b.id
                    AND f.status IN ('CONFIRMED', 'FAILED') AND f.created_at <= a.approved_at)
  GROUP BY a.id)
SELECT a.id AS settlement_id, a.approved_at,
       CAST(coalesce(m.held, 0) - coalesce(r.amount, 0) AS DECIMAL(38,18)) AS available,
       coalesce(m.held, 0) - coalesce(r.amount, 0) >= a.amount AS funded
FROM approved a LEFT JOIN money m USING (id) LEFT JOIN reserved r USING (id)
"""
