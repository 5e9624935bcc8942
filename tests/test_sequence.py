"""Numbering rows within a key splits a hot key across tasks and still equals a
plain per-key window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window, functions as F

from ledgerline.operators.sequence import sequence_within


def test_hot_key_sequence_equals_window(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # One key holds most rows; two rows share a time and are ordered by id.
    rows = [("hot", t0 + dt.timedelta(seconds=i // 2), f"e{i:05d}", f"v{i % 7}") for i in range(3000)]
    rows += [(f"k{j}", t0 + dt.timedelta(seconds=j), f"x{j}", "v") for j in range(200)]
    df = spark.createDataFrame(rows, "key string, at timestamp, id string, value string").repartition(5)
    got = sequence_within(df, "key", ["at", "id"], ["value", "id"], partitions=8, hot_key_rows=1000)
    w = Window.partitionBy("key").orderBy("at", "id")
    want = df.select("*", F.row_number().over(w).alias("seq"), F.lag("value").over(w).alias("prev_value"),
                     F.lag("id").over(w).alias("prev_id"))
    cols = ["key", "id", "seq", "prev_value", "prev_id"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    spread = (df.repartitionByRange(8, "key", "at", "id").select("key", F.spark_partition_id().alias("p"))
              .filter(F.col("key") == "hot").select("p").distinct().count())
    assert spread > 1


def test_statement_through_split_plan_matches_window_plan(spark, sf001, monkeypatch):
    """The running balances of the statement agree between the two plans, and the
    last balance of every key equals the account balance."""
    from ledgerline.operators import sequence
    from ledgerline.plans.ledger import account_balances, account_statement
    from tests.compare import spark_rows

    plain = account_statement(spark, sf001)
    cols = plain.columns
    expected = spark_rows(plain, cols)
    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", 50)
    assert spark_rows(account_statement(spark, sf001), cols) == expected
    w = Window.partitionBy("account_id", "currency", "coa_code").orderBy(F.col("seq").desc())
    last = plain.withColumn("r", F.row_number().over(w)).filter("r = 1").select(
        "account_id", "currency", "coa_code", "balance")
    balances = account_balances(spark, sf001).select("account_id", "currency", "coa_code", "balance")
    key = ["account_id", "currency", "coa_code", "balance"]
    assert spark_rows(last, key) == spark_rows(balances, key)
