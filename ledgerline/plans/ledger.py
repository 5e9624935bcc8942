"""Ledger queries: balances, journal integrity and balance reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import ledger as L
from ledgerline.session import exact_decimals
from ledgerline.sources import read_table
from ledgerline.sources import requests as R


def account_balances(spark: SparkSession, location: str) -> DataFrame:
    """Exact balance of each known account per currency and chart code."""
    with exact_decimals(spark):
        return L.account_balances(read_table(spark, location, "journal_entries"),
                                  read_table(spark, location, "accounts"),
                                  read_table(spark, location, "chart_of_accounts"))


def replay_balances(spark: SparkSession, location: str) -> DataFrame:
    """Balances replayed from the journal alone, for every account id seen."""
    with exact_decimals(spark):
        return L.replay_balances(read_table(spark, location, "journal_entries"),
                                 read_table(spark, location, "chart_of_accounts"))


def unbalanced_journals(spark: SparkSession, location: str) -> DataFrame:
    """Journals whose total debits differ from their total credits, exactly."""
    return L.unbalanced_journals(read_table(spark, location, "journal_entries"))


def invalid_legs(spark: SparkSession, location: str) -> DataFrame:
    """Stored legs without exactly one positive side and one zero side."""
    return L.invalid_legs(read_table(spark, location, "journal_entries"))


def balance_reads(spark: SparkSession, location: str) -> DataFrame:
    """Answer every logged ``GET /v1/ledger/balance/{account}`` with the account's
    USD balances by chart code (over the whole journal).

    A balance depends only on the account's own legs, so only the requested
    accounts' legs are deduplicated and summed."""
    requests = R.balance_requests(read_table(spark, location, "api_requests"))
    journal = read_table(spark, location, "journal_entries").join(
        requests.select("account_id").distinct(), "account_id", "left_semi")
    with exact_decimals(spark):
        balances = L.account_balances(journal, read_table(spark, location, "accounts"),
                                      read_table(spark, location, "chart_of_accounts"))
        return L.balance_lookup(requests, balances, "USD")


def account_statement(spark: SparkSession, location: str) -> DataFrame:
    """Every leg of each known account with its running balance per currency and code."""
    with exact_decimals(spark):
        return L.account_statement(read_table(spark, location, "journal_entries"),
                                   read_table(spark, location, "accounts"),
                                   read_table(spark, location, "chart_of_accounts"))


def recent_journal(spark: SparkSession, location: str) -> DataFrame:
    """The twenty newest journal legs (the ledger report)."""
    from ledgerline.operators.reports import recent_journal as report
    return report(read_table(spark, location, "journal_entries"), 20)


DISTINCT_LEGS_SQL = "(SELECT DISTINCT ON (id) * FROM journal_entries)"

REPLAY_BALANCES_SQL = f"""
SELECT l.account_id, l.currency, l.coa_code,
       CAST(CASE WHEN c.normal_balance = 'debit' THEN sum(l.debit) - sum(l.credit)
                 ELSE sum(l.credit) - sum(l.debit) END AS DECIMAL(38,18)) AS balance
FROM {DISTINCT_LEGS_SQL} l JOIN chart_of_accounts c ON c.code = l.coa_code
GROUP BY l.account_id, l.currency, l.coa_code, c.normal_balance
"""

ACCOUNT_BALANCES_SQL = f"""
SELECT b.account_id, a.account_name, b.currency, b.coa_code, b.balance
FROM ({REPLAY_BALANCES_SQL}) b JOIN accounts a ON a.id = b.account_id
"""

UNBALANCED_JOURNALS_SQL = f"""
SELECT journal_id, CAST(sum(debit) AS DECIMAL(38,18)) AS total_debit,
       CAST(sum(credit) AS DECIMAL(38,18)) AS total_credit
FROM {DISTINCT_LEGS_SQL} l GROUP BY journal_id HAVING sum(debit) <> sum(credit)
"""

INVALID_LEGS_SQL = f"""
SELECT id, journal_id, debit, credit FROM {DISTINCT_LEGS_SQL} l
WHERE NOT ((debit > 0 AND credit = 0) OR (debit = 0 AND credit > 0))
"""

RECENT_JOURNAL_SQL = f"""
SELECT journal_id, coa_code, currency, debit, credit, entry_type, created_at
FROM {DISTINCT_LEGS_SQL} l ORDER BY created_at DESC, id ASC LIMIT 20
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH legs AS (
  SELECT l.*, CAST(CASE WHEN c.normal_balance = 'debit' THEN l.debit - l.credit ELSE l.credit - l.debit END
                   AS DECIMAL(38,18)) AS amount
  FROM {DISTINCT_LEGS_SQL} l JOIN chart_of_accounts c ON c.code = l.coa_code
  WHERE l.account_id IN (SELECT id FROM accounts))
SELECT account_id, currency, coa_code,
       CAST(row_number() OVER w AS INTEGER) AS seq, id AS leg_id, journal_id, created_at, debit, credit, amount,
       CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,18)) AS balance
FROM legs
WINDOW w AS (PARTITION BY account_id, currency, coa_code ORDER BY created_at, id)
"""
