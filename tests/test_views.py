"""Spark SQL over the registered views gives the same rows as the DataFrame queries."""

from __future__ import annotations
from ledgerline.plans.views import register_views


def test_filter_on_a_view_reaches_the_scan(spark, sf001):
    register_views(spark, sf001, prefix="p_")
    one = spark.sql("SELECT id FROM p_accounts LIMIT 1").collect()[0]["id"]
    plan = spark.sql(f"SELECT * FROM p_account_balances WHERE account_id = '{one}'") \
        ._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "journal_entries.parquet" in line][0]
    assert "EqualTo(account_id" in scan
