"""The store's tables and its derived state as temporary views for Spark SQL.

The derived views are the lazy DataFrames of the operators, so a SQL query
over them gets the same plans (aggregate-first balances, partially aggregated
latest rows) and Catalyst still pushes filters and column pruning down to the
Parquet scans, e.g. ``SELECT * FROM account_balances WHERE account_id = ...``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline.operators import ledger as L
from ledgerline.operators import lifecycle as LC
from ledgerline.operators import outbox as OB
from ledgerline.operators import quorum as Q
from ledgerline.schemas import TABLES
from ledgerline.session import exact_decimals
from ledgerline.sources import read_table

DERIVED_VIEWS = ["account_balances", "replay_balances", "settlement_current_status", "quorum_status",
                 "settlement_detail", "outbox_delivery_status"]


def register_views(spark: SparkSession, location: str, prefix: str = "") -> list[str]:
    """Register every table under ``location`` and the derived views; returns the view names."""
    tables = {name: read_table(spark, location, name) for name in TABLES}
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
    with exact_decimals(spark):
        balances = L.account_balances(tables["journal_entries"], tables["accounts"], tables["chart_of_accounts"])
        replayed = L.replay_balances(tables["journal_entries"], tables["chart_of_accounts"])
    current = LC.settlement_current_status(tables["settlement_events"])
    quorum = Q.quorum_status(tables["settlements"], tables["mpc_signatures"])
    derived = {
        "account_balances": balances,
        "replay_balances": replayed,
        "settlement_current_status": current,
        "quorum_status": quorum,
        "settlement_detail": Q.settlement_detail(tables["settlements"], current, quorum),
        "outbox_delivery_status": OB.outbox_delivery_status(tables["outbox_events"]),
    }
    for name, df in derived.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in [*tables, *derived]]
