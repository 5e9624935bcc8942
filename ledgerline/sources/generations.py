"""State that micro-batches add to, kept so that reading it stays cheap.

Each micro-batch writes only what it changed.  Every ``EPOCHS`` micro-batches a new
generation begins with the merged state so far, and readers open only the latest
complete generation: one merged state and at most ``EPOCHS`` changes, however long
the stream has run.  Earlier generations are left to the storage's own retention.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.sources.store import commit_batch, committed_batches, read_store, write_batch

EPOCHS = 20


def _folder(store: str, generation: int) -> str:
    return f"{store}/generation-{generation}"


def write_changes(spark: SparkSession, store: str, epoch: int, changes: dict[str, DataFrame],
                  merge: Callable[[str, DataFrame], DataFrame]) -> None:
    """Add one micro-batch's ``changes`` of each table; ``merge(table, rows)`` gives one
    row per key.  A repeated micro-batch replaces its own rows."""
    generation, place = divmod(epoch, EPOCHS)
    if place == 0 and generation:
        before = {t: merge(t, read_store(spark, _folder(store, generation - 1), t, rows.schema)) for t, rows in changes.items()}
        write_batch(spark, _folder(store, generation), "start", before)
    write_batch(spark, _folder(store, generation), str(epoch), changes)
    if place == 0:
        commit_batch(spark, store, str(generation))


def read_changes(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """The latest generation of a table: several rows of a key are still to be merged."""
    latest = committed_batches(spark, store).agg(F.max(F.col("batch_id").cast("int"))).first()[0]
    return read_store(spark, _folder(store, latest or 0), table, schema)
