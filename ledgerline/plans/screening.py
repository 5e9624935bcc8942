"""Screening queries: account holders against the watchlists, and logged screening requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import funds
from ledgerline.operators import screening as SC
from ledgerline.sources import read_table
from ledgerline.sources import requests as R


def _holders(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "accounts").select(F.col("id").alias("account_id"), "entity_id")


def screen_sanctions(spark: SparkSession, location: str) -> DataFrame:
    """Sanctions decision for every account holder's entity id."""
    return SC.screen_sanctions(_holders(spark, location), read_table(spark, location, "watchlist_entries"))


def screen_pep(spark: SparkSession, location: str) -> DataFrame:
    """Politically-exposed-person decision for every account holder's entity id."""
    return SC.screen_pep(_holders(spark, location), read_table(spark, location, "watchlist_entries"))


def screen_aml(spark: SparkSession, location: str) -> DataFrame:
    """AML risk decision for every account holder's entity id."""
    return SC.screen_aml(_holders(spark, location))


def screen_kyc(spark: SparkSession, location: str) -> DataFrame:
    """KYC decision for every account holder: cleared only when on neither watchlist."""
    return SC.screen_kyc(_holders(spark, location), read_table(spark, location, "watchlist_entries"))


def screening_decisions(spark: SparkSession, location: str) -> DataFrame:
    """Decide every logged ``POST /v1/compliance/screen`` request."""
    return SC.screen_requests(R.screening_requests(read_table(spark, location, "api_requests")),
                              read_table(spark, location, "watchlist_entries"))


_LISTED = """
(SELECT upper(entity_id) AS k, bool_or(list_name = 'SANCTIONS') AS on_s, bool_or(list_name = 'PEP') AS on_p
 FROM watchlist_entries GROUP BY 1)
"""

SCREEN_SANCTIONS_SQL = f"""
SELECT a.id AS account_id, a.entity_id, NOT coalesce(w.on_s, false) AS is_cleared,
       CASE WHEN coalesce(w.on_s, false) THEN 'Entity ' || a.entity_id || ' found on sanctions list'
            ELSE 'Entity cleared all sanctions lists' END AS reason
FROM accounts a LEFT JOIN {_LISTED} w ON w.k = upper(a.entity_id) WHERE a.entity_id IS NOT NULL
"""

SCREEN_PEP_SQL = f"""
SELECT a.id AS account_id, a.entity_id, NOT coalesce(w.on_p, false) AS is_cleared,
       CASE WHEN coalesce(w.on_p, false) THEN 'Entity ' || a.entity_id || ' identified as PEP'
            ELSE 'Entity not a PEP' END AS reason
FROM accounts a LEFT JOIN {_LISTED} w ON w.k = upper(a.entity_id) WHERE a.entity_id IS NOT NULL
"""

SCREEN_AML_SQL = """
SELECT id AS account_id, entity_id, NOT starts_with(sha256(entity_id), '00') AS is_cleared,
       CASE WHEN starts_with(sha256(entity_id), '00') THEN 'AML risk threshold exceeded'
            ELSE 'AML screening passed' END AS reason
FROM accounts WHERE entity_id IS NOT NULL
"""

SCREEN_KYC_SQL = f"""
SELECT a.id AS account_id, a.entity_id, NOT (coalesce(w.on_s, false) OR coalesce(w.on_p, false)) AS is_cleared,
       'Full screening completed' AS reason
FROM accounts a LEFT JOIN {_LISTED} w ON w.k = upper(a.entity_id) WHERE a.entity_id IS NOT NULL
"""

SCREEN_ENTITIES_SQL = f"""
WITH req AS (
  SELECT request_id,
         CASE WHEN json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
               AND json_type(try_cast(body AS JSON), '$.entity_id') = 'VARCHAR' THEN true ELSE false END AS ok,
         try_cast(body AS JSON) AS j
  FROM api_requests WHERE method = 'POST' AND path = '/v1/compliance/screen'),
typed AS (
  SELECT request_id, ok, CASE WHEN ok THEN j->>'$.entity_id' END AS entity_id,
         CASE WHEN ok THEN coalesce(j->>'$.screening_type', 'FULL') END AS screening_type
  FROM req),
flagged AS (
  SELECT t.*, coalesce(w.on_s, false) AS on_s, coalesce(w.on_p, false) AS on_p,
         starts_with(sha256(t.entity_id), '00') AS risky,
         CASE WHEN NOT t.ok THEN 'MALFORMED'
              WHEN t.screening_type NOT IN ('KYC', 'AML', 'SANCTIONS', 'PEP', 'FULL') THEN 'UNKNOWN_TYPE' END AS rej
  FROM typed t LEFT JOIN {_LISTED} w ON w.k = upper(t.entity_id))
SELECT request_id, entity_id, screening_type,
       CASE WHEN rej IS NULL THEN NOT CASE WHEN screening_type IN ('SANCTIONS', 'FULL') THEN on_s
            WHEN screening_type = 'PEP' THEN on_p WHEN screening_type = 'AML' THEN risky
            ELSE on_s OR on_p END END AS is_cleared,
       CASE WHEN rej IS NULL THEN CASE
            WHEN screening_type IN ('SANCTIONS', 'FULL') THEN CASE WHEN on_s
                 THEN 'Entity ' || entity_id || ' found on sanctions list' ELSE 'Entity cleared all sanctions lists' END
            WHEN screening_type = 'PEP' THEN CASE WHEN on_p
                 THEN 'Entity ' || entity_id || ' identified as PEP' ELSE 'Entity not a PEP' END
            WHEN screening_type = 'AML' THEN CASE WHEN risky
                 THEN 'AML risk threshold exceeded' ELSE 'AML screening passed' END
            ELSE 'Full screening completed' END END AS reason,
       rej AS reject_reason,
       CASE WHEN rej IS NULL THEN 'SCR-' || upper(substr(sha256(request_id), 1, 12)) END AS screening_reference
FROM flagged
"""


def uncleared_settlements(spark: SparkSession, location: str) -> DataFrame:
    """Confirmed settlements with a party that had not passed KYC, AML or sanctions screening in time."""
    return SC.uncleared_settlements(*(read_table(spark, location, t) for t in (
        "settlements", "settlement_events", "accounts", "watchlist_entries")))


UNCLEARED_SETTLEMENTS_SQL = """
WITH moved AS (SELECT settlement_id, min(created_at) AS moved_at FROM settlement_events
               WHERE status = 'CONFIRMED' GROUP BY settlement_id),
parties AS (
  SELECT s.id AS settlement_id, 'sender' AS party, s.sender_account_id AS account_id, m.moved_at
  FROM settlements s JOIN moved m ON m.settlement_id = s.id
  UNION SELECT s.id, 'receiver', s.receiver_account_id, m.moved_at
  FROM settlements s JOIN moved m ON m.settlement_id = s.id)
SELECT settlement_id, party, 'UNKNOWN_ACCOUNT' AS reason, account_id, moved_at FROM parties p
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.account_id)
UNION SELECT settlement_id, party, 'KYC_MISSING', account_id, moved_at
FROM parties p JOIN accounts a ON a.id = p.account_id WHERE NOT a.kyc_verified
UNION SELECT settlement_id, party, 'AML_MISSING', account_id, moved_at
FROM parties p JOIN accounts a ON a.id = p.account_id WHERE NOT a.aml_cleared
UNION SELECT settlement_id, party, 'SANCTIONED', account_id, moved_at
FROM parties p JOIN accounts a ON a.id = p.account_id
JOIN watchlist_entries w ON upper(w.entity_id) = upper(a.entity_id)
WHERE w.list_name = 'SANCTIONS' AND w.listed_at <= p.moved_at
"""


def trace_listed_funds(spark: SparkSession, location: str) -> DataFrame:
    """Accounts that money of sanctioned holders reached through confirmed settlements, over any number of hands."""
    return funds.trace_funds(screen_sanctions(spark, location).filter("NOT is_cleared"), funds.settled_movements(
        read_table(spark, location, "settlements"), read_table(spark, location, "settlement_events")))


TRACE_LISTED_FUNDS_SQL = """
WITH RECURSIVE sources AS (
  SELECT DISTINCT a.id FROM accounts a JOIN watchlist_entries w ON upper(w.entity_id) = upper(a.entity_id)
  WHERE w.list_name = 'SANCTIONS' AND a.id IS NOT NULL),
moved AS (SELECT settlement_id, min(created_at) AS moved_at FROM settlement_events
          WHERE status = 'CONFIRMED' GROUP BY settlement_id),
movements AS (SELECT DISTINCT s.sender_account_id AS sender, s.receiver_account_id AS receiver, m.moved_at
              FROM settlements s JOIN moved m ON m.settlement_id = s.id WHERE s.receiver_account_id IS NOT NULL),
chains AS (
  SELECT receiver, moved_at, 1 AS hops FROM movements WHERE sender IN (SELECT id FROM sources)
  UNION
  SELECT m.receiver, m.moved_at, c.hops + 1 FROM chains c
  JOIN movements m ON m.sender = c.receiver AND m.moved_at > c.moved_at)
SELECT receiver AS account_id, min(moved_at) AS first_reached_at, min(hops)::INTEGER AS hops
FROM chains WHERE receiver NOT IN (SELECT id FROM sources) GROUP BY receiver
"""
