"""Where funds went: accounts reached from given ones through a series of movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def settled_movements(settlements: DataFrame, events: DataFrame) -> DataFrame:
    """``sender, receiver, moved_at`` of each settlement whose funds moved: at its first ``CONFIRMED`` event."""
    moved = (events.filter(F.col("status") == "CONFIRMED").groupBy("settlement_id")
             .agg(F.min("created_at").alias("moved_at")))
    return (settlements.select(F.col("id").alias("settlement_id"), F.col("sender_account_id").alias("sender"),
                               F.col("receiver_account_id").alias("receiver"))
            .join(moved, "settlement_id").select("sender", "receiver", "moved_at").dropna().distinct())


def trace_funds(sources: DataFrame, movements: DataFrame) -> DataFrame:
    """``account_id, first_reached_at, hops`` of every account that funds of ``sources`` (``account_id``) can reach.

    Each movement of a chain is strictly later than the one before.  Round n
    follows chains of n movements, but only from accounts that round n - 1
    reached earlier than any shorter chain did; a later arrival by a longer chain
    leads nowhere new.  So each round carries one row per account, and the
    search ends when no arrival improves."""
    sources = sources.select("account_id").dropna().distinct()
    # A chain that returns to a source is never better than one that starts there.
    onward = movements.join(sources.withColumnRenamed("account_id", "receiver"), "receiver", "left_anti").checkpoint()
    arrived = (onward.join(sources.withColumnRenamed("account_id", "sender"), "sender", "left_semi")
               .groupBy(F.col("receiver").alias("account_id")).agg(F.min("moved_at").alias("first_reached_at"))
               .withColumn("hops", F.lit(1)).checkpoint())
    reached = arrived
    hops = 1
    while not arrived.isEmpty():
        hops += 1
        known = reached.select("account_id", F.col("first_reached_at").alias("_known_at"))
        arrived = (arrived.join(onward, (F.col("account_id") == F.col("sender"))
                                & (F.col("moved_at") > F.col("first_reached_at")))
                   .groupBy(F.col("receiver").alias("account_id")).agg(F.min("moved_at").alias("first_reached_at"))
                   .join(known, "account_id", "left")
                   .filter(F.col("_known_at").isNull() | (F.col("first_reached_at") < F.col("_known_at")))
                   .select("account_id", "first_reached_at", F.lit(hops).alias("hops")).checkpoint())
        reached = (reached.union(arrived).groupBy("account_id")
                   .agg(F.min("first_reached_at").alias("first_reached_at"), F.min("hops").alias("hops")).checkpoint())
    return reached
