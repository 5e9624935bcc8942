"""Reconciliation queries and the reconciliation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import ledger as L
from ledgerline.operators import reconcile as RC
from ledgerline.session import exact_decimals
from ledgerline.sources import read_table


def negative_asset_balances(spark: SparkSession, location: str) -> DataFrame:
    """Known accounts' balances below zero on asset codes."""
    with exact_decimals(spark):
        chart = read_table(spark, location, "chart_of_accounts")
        balances = L.account_balances(read_table(spark, location, "journal_entries"),
                                      read_table(spark, location, "accounts"), chart)
        return RC.negative_asset_balances(balances, chart)


def invalid_initial_states(spark: SparkSession, location: str) -> DataFrame:
    """Settlements whose first stored event is not PENDING."""
    from ledgerline.operators.lifecycle import invalid_initial_states as check
    return check(read_table(spark, location, "settlement_events"))


def reconcile(spark: SparkSession, location: str, reported: DataFrame | None = None) -> DataFrame:
    """All findings of a run, with ``reported`` balances from a stored snapshot
    (defaults to the journal's own replay)."""
    with exact_decimals(spark):
        return RC.reconcile(read_table(spark, location, "journal_entries"),
                            read_table(spark, location, "accounts"),
                            read_table(spark, location, "chart_of_accounts"),
                            read_table(spark, location, "settlement_events"), reported)


NEGATIVE_ASSET_BALANCES_SQL = """
SELECT b.account_id, b.currency, b.coa_code, b.balance
FROM ({account_balances}) b JOIN chart_of_accounts c ON c.code = b.coa_code
WHERE c.account_type = 'asset' AND b.balance < 0
"""

INVALID_INITIAL_STATES_SQL = """
SELECT settlement_id, first_status FROM (
  SELECT settlement_id, status AS first_status,
         row_number() OVER (PARTITION BY settlement_id ORDER BY created_at, id) AS rn
  FROM settlement_events) t
WHERE rn = 1 AND first_status IS DISTINCT FROM 'PENDING'
"""


def negative_asset_balances_sql() -> str:
    """Reference SQL of :func:`negative_asset_balances`."""
    from ledgerline.plans.ledger import ACCOUNT_BALANCES_SQL
    return NEGATIVE_ASSET_BALANCES_SQL.format(account_balances=ACCOUNT_BALANCES_SQL)
