"""The operational reports: newest rows of each store, as top-k queries.

Every ordering ends with the row's unique key, so the rows a report shows are
fully determined; Spark runs each as ``TakeOrderedAndProject`` (a per-task
top-k merged on one task), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.ledger import distinct_legs


def recent_journal(journal: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest legs (``created_at`` desc, ``id`` asc); copies count once.

    Copies of a leg are identical and sort next to each other, so when the raw
    top ``n`` rows hold ``n`` distinct ids they are exactly the answer: that
    case costs a scan with a per-task top-``n`` heap and no shuffle.  Only when
    copies sit among the newest rows is the journal deduplicated before the
    top-k (a hash aggregate whose map-side step collapses copies, so a leg
    copied very many times costs no single task more than its share)."""
    cols = ["id", "journal_id", "coa_code", "currency", "debit", "credit", "entry_type", "created_at"]
    order = [F.col("created_at").desc(), F.col("id").asc()]
    raw_top = journal.select(*cols).orderBy(*order).limit(n)
    counts = raw_top.agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids")).first()
    top = raw_top if counts["rows"] == counts["ids"] else distinct_legs(journal.select(*cols)).orderBy(*order).limit(n)
    return top.select("journal_id", "coa_code", "currency", "debit", "credit", "entry_type", "created_at")


def recent_settlements(settlements: DataFrame, current: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest settlements by their own time, shown with the latest
    event's status, hash and time.  The top-k runs before the join, so only
    ``n`` settlements meet the status table."""
    top = (settlements.select("id", "amount", "currency", "created_at")
           .orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(n)
           .select("id", "amount", "currency"))
    cur = current.select(F.col("settlement_id").alias("id"), "status", "tx_hash", "created_at")
    return top.join(cur, "id", "left").select("id", "amount", "currency", "status", "tx_hash", "created_at")


def recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest reconciliation runs (``started_at`` desc, ``run_id`` asc)."""
    return (runs.select("run_id", "run_type", "started_at")
            .orderBy(F.col("started_at").desc(), F.col("run_id").asc()).limit(n))


def latest_run_per_type(runs: DataFrame) -> DataFrame:
    """Runs whose ``started_at`` equals the latest of their type; ties are all kept.
    A max aggregate per type joined back (the decorrelated form of the
    correlated subquery)."""
    latest = runs.groupBy("run_type").agg(F.max("started_at").alias("_latest"))
    return (runs.join(latest, "run_type")
            .filter(F.col("started_at") == F.col("_latest"))
            .select("run_id", "run_type", "started_at"))
