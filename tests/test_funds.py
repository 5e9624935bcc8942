"""Fund tracing on small made-up movements."""

from __future__ import annotations

from ledgerline.operators.funds import trace_funds
from tests.rows import at


def trace(spark, sources, movements):
    rows = spark.createDataFrame([(a, b, at(m)) for a, b, m in movements], "sender string, receiver string, moved_at timestamp")
    found = trace_funds(spark.createDataFrame([(s,) for s in sources], "account_id string"), rows)
    minutes = {at(m).timestamp(): m for _, _, m in movements}
    return {r["account_id"]: (minutes[r["first_reached_at"].timestamp()], r["hops"]) for r in found.collect()}


def test_earliest_arrival_and_fewest_movements_may_be_different_chains(spark):
    movements = [("s", "a", 1), ("a", "b", 2), ("b", "c", 3), ("s", "c", 9), ("c", "d", 5), ("c", "e", 10)]
    assert trace(spark, ["s"], movements) == {"a": (1, 1), "b": (2, 2), "c": (3, 1), "d": (5, 4), "e": (10, 2)}


def test_chains_need_strictly_later_movements_and_may_run_in_circles(spark):
    movements = [("s", "a", 5), ("a", "b", 5), ("a", "c", 4), ("a", "d", 6), ("d", "a", 7), ("d", "s", 8), ("x", "y", 9)]
    assert trace(spark, ["s", None], movements) == {"a": (5, 1), "d": (6, 2)}


def test_no_source_reaches_nothing(spark):
    assert trace(spark, [], [("a", "b", 1)]) == {}
