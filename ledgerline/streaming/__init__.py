"""Structured Streaming jobs.  Each reads a table's folder as a file stream,
keeps its progress in a checkpoint below the shared folder, and writes its
output with idempotent per-epoch partitions, so a restart neither loses nor
repeats rows.  ``run_until_drained`` runs a query with ``availableNow`` for
batch-style use and tests."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
