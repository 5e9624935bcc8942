"""Shape of the physical plans: batch queries stay in the JVM, windows are
partitioned, scans read only the columns they need."""

from __future__ import annotations

import re

import pytest

from ledgerline.plans import ledger as pl


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_balance_scan_is_pruned_and_chart_is_broadcast(spark, sf001):
    plan = physical(pl.account_balances(spark, sf001))
    journal_scan = [line for line in plan.splitlines() if "journal_entries.parquet" in line][0]
    columns = {c.split("#")[0] for c in re.search(r"FileScan parquet \[(.*?)\]", journal_scan).group(1).split(",")}
    assert columns == {"id", "account_id", "coa_code", "currency", "debit", "credit"}
    assert "BroadcastExchange" in plan
    assert "SortAggregate" not in plan
