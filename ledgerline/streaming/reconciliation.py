"""Continuous reconciliation: the full reconciliation over everything received so far,
at every trigger.

Journal legs and settlement events are read as streams; a query that keeps running
unites them with a clock, so its triggers also fire when no data arrives.  The checks
need only totals per journal and per balance key and each settlement's first
event, so a micro-batch adds what arrived to these totals, and the run reads them
and not the history.  Copies of a leg are dropped by the ids seen so far, in the query's state.  Totals
and run are named by the micro-batch, so a retried one replaces its own rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline import schemas
from ledgerline.operators import ledger as L
from ledgerline.plans.jobs import run_reconciliation_job
from ledgerline.schemas import MONEY
from ledgerline.sources import read_stream
from ledgerline.sources.generations import read_changes, write_changes
from ledgerline.sources.store import read_store
from ledgerline.streaming import run_until_drained

SOURCES = ["journal_entries", "settlement_events"]


TOTALS = {
    "journal_totals": "journal_id string, debit decimal(38,18), credit decimal(38,18)",
    "balance_totals": "account_id string, currency string, coa_code string, debit decimal(38,18), credit decimal(38,18)",
    "first_events": "settlement_id string, created_at timestamp, id string, status string",
}


def merged(table: str, rows: DataFrame) -> DataFrame:
    """One row per journal, balance key or settlement."""
    if table == "first_events":
        first = rows.groupBy("settlement_id").agg(F.min(F.struct("created_at", "id", "status")).alias("_first"))
        return first.select("settlement_id", "_first.*")
    keys = ["journal_id"] if table == "journal_totals" else L.BALANCE_KEY
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("debit", "credit")])


def store_and_reconcile(batch: DataFrame, epoch_id: int, location: str, store: str, checkpoint: str,
                        reported=None) -> None:
    """What one micro-batch does; repeating it leaves the store as after the first time."""
    spark = batch.sparkSession
    journal, events = (batch.filter(F.col(t).isNotNull()).select(f"{t}.*") for t in SOURCES)
    legs = L.reconciliation_legs(journal)
    arrived = {"journal_totals": legs, "balance_totals": legs, "first_events": events}
    write_changes(spark, f"{store}/totals", epoch_id, {t: merged(t, rows) for t, rows in arrived.items()}, merged)
    journals, balances, first = (merged(t, read_changes(spark, f"{store}/totals", t, schema)) for t, schema in TOTALS.items())
    run_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint}|{epoch_id}"))
    run_reconciliation_job(spark, location, f"{store}/runs", reported=reported, events=first, run_id=run_id,
                           totals=(journals, balances))


def start_continuous(spark: SparkSession, location: str, store: str, checkpoint: str, reported=None,
                     available_now: bool = True, interval: str = "60 seconds", max_files_per_trigger=None):
    """Start continuous reconciliation over both streams; returns the query.

    With ``available_now`` it ends once all that has arrived is reconciled; else it runs
    every ``interval``, also when nothing arrives.  A checkpoint belongs to one of the two."""
    journal, events = (read_stream(spark, location, t, max_files_per_trigger) for t in SOURCES)
    journal = journal.dropDuplicates(["id"])
    arrivals = journal.select(F.struct(*journal.columns).alias(SOURCES[0])).unionByName(
        events.select(F.struct(*events.columns).alias(SOURCES[1])), allowMissingColumns=True)
    if not available_now:
        clock = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
        arrivals = arrivals.unionByName(clock.select(F.col("value").alias("tick")), allowMissingColumns=True)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        store_and_reconcile(batch, epoch_id, location, store, checkpoint, reported)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest_run(spark: SparkSession, store: str) -> DataFrame:
    """Summary of the most recent completed run: ``status, total_checked, mismatches``."""
    runs = read_store(spark, f"{store}/runs", "reconciliation_runs", schemas.RECONCILIATION_RUNS)
    done = runs.filter(F.col("status") != "RUNNING")
    return (done.orderBy(F.col("completed_at").desc(), F.col("id").desc()).limit(1)
            .select("status", "total_checked", "mismatches"))


def continuous_reconciliation(spark: SparkSession, location: str, work: str, reported=None) -> DataFrame:
    """Drain both streams once and return the last run's summary."""
    run_until_drained(start_continuous(spark, location, f"{work}/store", f"{work}/checkpoint", reported))
    return latest_run(spark, f"{work}/store")
