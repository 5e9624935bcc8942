"""Account balances kept current as journal legs arrive on a stream.

Legs are deduplicated by id across batches with streaming ``dropDuplicates``
(state keeps every id seen; use the RocksDB state store provider at scale),
joined to the static accounts and chart (stream-static joins), and summed per
balance key in update mode.  Each epoch writes only the keys it changed, as a
new version of those keys; old versions are merged as the stream runs, and the
current balances are the latest version per key.  A restart resumes from the checkpoint without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.money import signed_balance
from ledgerline.operators.ledger import BALANCE_KEY, chart_codes
from ledgerline.session import exact_decimals
from ledgerline.sources import read_stream, read_table
from ledgerline.sources.generations import read_changes, write_changes
from ledgerline.streaming import run_until_drained


def start_balances(spark: SparkSession, location: str, store: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger=None):
    """Start the balance stream over the journal folder under ``location``; returns the query."""
    with exact_decimals(spark):
        legs = (read_stream(spark, location, "journal_entries", max_files_per_trigger)
                .select("id", *BALANCE_KEY, "debit", "credit").dropDuplicates(["id"]))
        names = read_table(spark, location, "accounts").select(F.col("id").alias("account_id"), "account_name")
        codes = chart_codes(read_table(spark, location, "chart_of_accounts"))
        sums = (legs.join(names, "account_id").join(codes, "coa_code")
                .groupBy(*BALANCE_KEY, "account_name", "normal_balance")
                .agg(F.sum("debit").alias("debits"), F.sum("credit").alias("credits")))

        def write(batch: DataFrame, epoch_id: int) -> None:
            changed = batch.select(*BALANCE_KEY, "account_name", "normal_balance", "debits", "credits",
                                   F.lit(epoch_id).cast("long").alias("version"))
            write_changes(batch.sparkSession, store, epoch_id, {"balance_versions": changed}, lambda _, rows: latest_versions(rows))

        writer = (sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(write))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        return writer.start()


VERSION = ("account_id string, currency string, coa_code string, account_name string, normal_balance string, "
           "debits decimal(38,18), credits decimal(38,18), version long")


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each balance key."""
    values = [c for c in versions.columns if c not in [*BALANCE_KEY, "version"]]
    latest = versions.groupBy(*BALANCE_KEY).agg(F.max(F.struct("version", *values)).alias("_v"))
    return latest.select(*BALANCE_KEY, *[F.col(f"_v.{c}").alias(c) for c in [*values, "version"]])


def current_balances(spark: SparkSession, store: str) -> DataFrame:
    """Latest version of every balance key: ``account_id, account_name, currency, coa_code, balance``."""
    with exact_decimals(spark):
        latest = latest_versions(read_changes(spark, store, "balance_versions", VERSION))
        return latest.select("account_id", "account_name", "currency", "coa_code",
                             signed_balance(F.col("debits"), F.col("credits"), F.col("normal_balance")).alias("balance"))


def stream_balances(spark: SparkSession, location: str) -> DataFrame:
    """Drain the journal stream once and return the current balances."""
    from ledgerline.session import run_dir

    work = run_dir(spark, "balances")
    run_until_drained(start_balances(spark, location, f"{work}/store", f"{work}/checkpoint"))
    return current_balances(spark, f"{work}/store")
