"""Batch jobs that turn logged requests into stored rows.

Each job reads a whole request log, decides every request in one distributed
plan, and appends its outputs (business rows, outbox rows, audit rows,
quarantined requests) to a store as one batch, which readers see once it is
complete.  Ids of derived rows are hashed from the request, and a batch
overwrites only what it wrote itself, so rerunning it adds nothing.  Every job
returns its per-request verdicts as written to the store.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline import schemas
from ledgerline.functions.ids import stable_uuid
from ledgerline.operators import gateway as G
from ledgerline.operators import ledger as L
from ledgerline.operators import quality as QA
from ledgerline.operators import quorum as Q
from ledgerline.operators import reconcile as RC
from ledgerline.operators.lifecycle import invalid_initial_states
from ledgerline.plans import services as S
from ledgerline.session import exact_decimals, run_dir
from ledgerline.sources import read_table
from ledgerline.sources.store import append_batch, commit_batch, read_batch, read_store, write_and_read, write_batch

RECONCILER_ACTOR = "SYSTEM/reconciliation"


def batch_id_for(location: str, job: str) -> str:
    """A batch id fixed by the input location and the job, so a rerun is the same batch."""
    return hashlib.sha256(f"{job}|{location}".encode()).hexdigest()[:16]


def job_batch(job: str, location: str, batch_id: str | None) -> str:
    """Name of a job's batch in the store.  Several jobs may share a store and the caller's batch ids."""
    return f"{job}-{batch_id or batch_id_for(location, job)}"


def _replayed(spark: SparkSession, log: DataFrame, store: str, batch_id: str) -> DataFrame:
    """Ids of the calls that the log answers from a stored response."""
    answered = G.idempotent_responses(log, S.stored_responses(spark, store, batch_id))
    return answered.filter(~F.col("executed")).select("request_id")


def post_journal_requests_job(spark: SparkSession, location: str, store: str,
                              batch_id: str | None = None) -> DataFrame:
    """Take logged journal requests through parsing, idempotency, reference checks
    and balance admission; append two legs and one ``journal.create`` audit row
    per accepted request, quarantine the rejected ones with their reason, and
    store first responses by idempotency key.

    Verdicts: ``request_id, accepted, reject_reason, journal_id``.
    """
    batch_id = job_batch("post_journal_requests", location, batch_id)
    log = read_table(spark, location, "api_requests")
    verdicts, tables = S.post_journals(spark, log, location, store, batch_id, _replayed(spark, log, store, batch_id))
    write_batch(spark, store, batch_id, tables, {"idempotency_keys": S.first_responses(spark, log, store, batch_id)})
    return verdicts


def post_journal_requests(spark: SparkSession, location: str) -> DataFrame:
    """Batch job over the logged journal requests, writing to a fresh store below the shared folder."""
    return post_journal_requests_job(spark, location, run_dir(spark, "post-journal-requests"))


def create_settlement_requests_job(spark: SparkSession, location: str, store: str,
                                   batch_id: str | None = None) -> DataFrame:
    """Turn logged settlement requests into a parent transaction (skipped when its
    idempotency key exists), a settlement, its PENDING event, a
    ``settlement.created`` outbox row and a ``settlement.create`` audit row.

    Verdicts: ``request_id, accepted, reject_reason, settlement_type, currency, settlement_id``.
    """
    batch_id = job_batch("create_settlement_requests", location, batch_id)
    log = read_table(spark, location, "api_requests")
    verdicts, tables = S.create_settlements(spark, log, location, store, batch_id, _replayed(spark, log, store, batch_id))
    write_batch(spark, store, batch_id, tables, {"idempotency_keys": S.first_responses(spark, log, store, batch_id)})
    return verdicts


def create_settlement_requests(spark: SparkSession, location: str) -> DataFrame:
    """Settlement request job writing to a fresh store below the shared folder."""
    return create_settlement_requests_job(spark, location, run_dir(spark, "create-settlement-requests"))


def admit_settlement_events_job(spark: SparkSession, location: str, store: str,
                                batch_id: str | None = None) -> DataFrame:
    """Replay logged transition requests against the state machine and quorum
    gate, starting from the exported events and the changes that batches with
    earlier calls stored; append each accepted transition as a settlement event
    with its outbox and audit rows.  Verdicts: ``request_id, settlement_id, status,
    accepted, reject_reason``."""
    batch_id = job_batch("admit_settlement_events", location, batch_id)
    verdicts, tables = S.move_settlements(spark, read_table(spark, location, "api_requests"), location, store, batch_id)
    write_batch(spark, store, batch_id, tables)
    return verdicts


def admit_settlement_events(spark: SparkSession, location: str) -> DataFrame:
    """Transition request job writing to a fresh store below the shared folder."""
    return admit_settlement_events_job(spark, location, run_dir(spark, "admit-settlement-events"))


def screen_entities_job(spark: SparkSession, location: str, store: str, batch_id: str | None = None) -> DataFrame:
    """Decide every logged screening request; append one screening row and one
    ``compliance.screen`` audit row per decided request."""
    batch_id = job_batch("screen_entities", location, batch_id)
    decided, tables = S.screen_calls(spark, read_table(spark, location, "api_requests"), location, store, batch_id)
    write_batch(spark, store, batch_id, tables)
    return decided


def screen_entities(spark: SparkSession, location: str) -> DataFrame:
    """Screening request job writing to a fresh store below the shared folder."""
    return screen_entities_job(spark, location, run_dir(spark, "screen-entities"))


def process_gateway_log_job(spark: SparkSession, location: str, registry: DataFrame, store: str,
                            batch_id: str | None = None, log: DataFrame | None = None) -> DataFrame:
    """Take a gateway log through login, route permission, stored responses and the
    named service, and store what each call changes.

    ``registry`` holds the principals (``credential_id, actor, role``); ``log`` is
    the batch's part of the log (default: the whole exported log).  Batches are
    consecutive parts: each starts from the responses and settlement states that
    batches with earlier calls stored, so cutting the log differently changes no
    outcome, and a repeated batch replaces its own rows.  Calls stopped before their
    service change nothing but, by their key, which response later calls get.

    Returns ``request_id, outcome, replayed_from``: what the gateway answered itself
    (:func:`ledgerline.operators.gateway.gate_calls`), else the service's reason to
    reject the call, else ``DONE``."""
    log = read_table(spark, location, "api_requests") if log is None else log
    batch_id = job_batch("process_gateway_log", location, batch_id)
    responses = S.only_earlier(S.stored_responses(spark, store, batch_id), "created_at", "request_id", log)
    calls = write_and_read(G.gate_calls(log, registry, responses), store, "gateway_calls", batch_id)
    served = calls.filter(F.col("outcome").isNull()).select(*log.columns)
    decided = [service(spark, served, location, store, batch_id)
               for service in (S.post_journals, S.create_settlements, S.move_settlements, S.screen_calls)]
    write_batch(spark, store, batch_id, *(tables for _, tables in decided),
                {"idempotency_keys": S.response_rows(calls.filter("stores"))})
    rejected = QA.union_all([verdicts.select("request_id", "reject_reason") for verdicts, _ in decided])
    return calls.join(rejected.filter(F.col("reject_reason").isNotNull()), "request_id", "left").select(
        "request_id", F.coalesce("outcome", "reject_reason", F.lit("DONE")).alias("outcome"), "replayed_from")


def sign_settlement_job(spark: SparkSession, location: str, store: str, rounds: DataFrame, shares: DataFrame,
                        batch_id: str | None = None) -> DataFrame:
    """Decide signing rounds and persist the shares of successful rounds that name
    a known settlement (first writer wins per settlement and signer).  Returns the
    round decisions with their combined digest."""
    batch_id = job_batch("sign_settlement_requests", location, batch_id)
    decided = Q.signing_rounds(rounds, shares)
    digests = Q.share_digests(rounds, shares).select("tx_id", "combined_signature", "tx_hash")
    existing = read_table(spark, location, "mpc_signatures").select("settlement_id", "signer_id").unionByName(
        read_store(spark, store, "mpc_signatures", "settlement_id string, signer_id string", batch_id)
        .select("settlement_id", "signer_id"))
    settlements = read_table(spark, location, "settlements").select(F.col("id").alias("settlement_id"))
    kept = Q.kept_shares(rounds, shares, existing).join(settlements, "settlement_id", "left_semi").select(
        stable_uuid("signature", F.col("settlement_id"), F.col("signer_id")).alias("id"), "settlement_id",
        "signer_id", "signature_share", "tx_id")
    out = decided.join(digests, "tx_id", "left")
    write_batch(spark, store, batch_id, {"mpc_signatures": kept, "signing_rounds": out})
    return read_batch(spark, store, "signing_rounds", batch_id)


def run_reconciliation_job(spark: SparkSession, location: str, store: str, reported=None,
                           journal: DataFrame | None = None, events: DataFrame | None = None,
                           run_id: str | None = None, totals: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One full reconciliation run over the whole history.

    Writes a RUNNING run row first, then one mismatch row per finding, the
    final run row (FAILED or PASSED) and a ``reconciliation.complete`` audit
    row; if the run fails, an ERROR run row.  Run rows are versions appended
    to the store (the latest per run id is its state).  ``reported`` is a
    function of ``(journal, chart)`` giving a reported balance snapshot;
    without one the journal's own replay is used.  ``totals`` replace the journal's legs where they
    have been summed before: ``debit`` and ``credit`` per journal, and per balance key.
    Returns ``run_type, status, total_checked, mismatches``.
    """
    run_id = run_id or str(uuid.uuid4())
    started = dt.datetime.now(dt.timezone.utc)
    journal = journal if journal is not None else read_table(spark, location, "journal_entries")
    events = events if events is not None else read_table(spark, location, "settlement_events")
    accounts = read_table(spark, location, "accounts")
    chart = read_table(spark, location, "chart_of_accounts")
    ctx = (run_id, run_id, RECONCILER_ACTOR, "SYSTEM")

    def run_row(status, total, mismatches, completed):
        return spark.createDataFrame([(run_id, "FULL", status, total, mismatches, started, completed, *ctx)],
                                     schemas.RECONCILIATION_RUNS)

    write_batch(spark, store, f"{run_id}-0", {"reconciliation_runs": run_row("RUNNING", 0, 0, None)})
    result = f"{run_id}-1"
    # Deduplicated once for all checks and kept only during the run.  A lazy frame would be
    # deduplicated once per check, because each check pushes another filter into it.
    if totals is None:
        by_journal = by_key = L.reconciliation_legs(journal).persist()
    else:
        by_journal, by_key = (t.withColumn("id", F.lit("total")).persist() for t in totals)
    try:
        with exact_decimals(spark):
            replayed = L.replay_balances(by_key, chart, legs_are_distinct=True)
            rep = reported(by_key, chart) if reported is not None else replayed
            known = replayed.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
            findings = RC.reconcile_findings(L.unbalanced_journals(by_journal, legs_are_distinct=True),
                                             RC.balance_mismatches(replayed, rep),
                                             RC.negative_asset_balances(known, chart),
                                             invalid_initial_states(events))
            rows = RC.mismatch_records(findings, run_id, started)
            stored = write_and_read(rows, store, "reconciliation_mismatches", result)
            summary = RC.reconciliation_summary(stored, RC.balance_keys(replayed, rep)).first()
        done = dt.datetime.now(dt.timezone.utc)
        details = (f'{{"status": "{summary["status"]}", "total_checked": {summary["total_checked"]}, '
                   f'"mismatches": {summary["mismatches"]}}}')
        audit = spark.createDataFrame(
            [(str(uuid.uuid5(uuid.NAMESPACE_URL, f"audit|{run_id}")), run_id, run_id, RECONCILER_ACTOR, "SYSTEM",
              "reconciliation.complete", "reconciliation_run", run_id, details, done)], schemas.AUDIT_EVENTS)
        write_batch(spark, store, result, {"audit_events": audit, "reconciliation_runs": run_row(
            summary["status"], summary["total_checked"], summary["mismatches"], done)})
    except Exception:
        failed = run_row("ERROR", 0, 0, dt.datetime.now(dt.timezone.utc))
        none = spark.createDataFrame([], schemas.RECONCILIATION_MISMATCHES)
        write_batch(spark, store, result, {"reconciliation_mismatches": none, "reconciliation_runs": failed})
        raise
    finally:
        by_journal.unpersist()
        by_key.unpersist()
    return (read_batch(spark, store, "reconciliation_runs", result)
            .select("run_type", "status", "total_checked", "mismatches"))


def run_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """A reconciliation run with the journal's own replay as the reported side."""
    return run_reconciliation_job(spark, location, run_dir(spark, "reconciliation"))


def quarantine_bad_rows_job(spark: SparkSession, location: str, store: str,
                            batch_id: str | None = None) -> DataFrame:
    """Load every table with its fixed schema and split off rows that break a
    column rule, repeat a unique key (every holder of a repeated key is held
    back, except exact copies, of which one is kept) or dangle a reference;
    write each table's rows once, in one folder for the clean and one for the
    quarantined, with their ``problems``.

    Returns ``table_name, clean_rows, quarantined_rows``.
    """
    from ledgerline.plans.quality import STORE_KEYS, STORE_REFERENCES

    batch_id = job_batch("quarantine_bad_rows", location, batch_id)
    tables = {t: read_table(spark, location, t) for t in QA.DOMAIN_RULES}
    summaries = []
    for table, df in tables.items():
        keys = [k for t, k in STORE_KEYS if t == table]
        references = [(col, tables[target], target_col) for t, col, target, target_col in STORE_REFERENCES if t == table]
        # Whole rows are shuffled once, to where copies and holders of one key meet.  Rows without a key need to meet copies only.
        place = F.xxhash64(*([col for col, _, _ in references] or df.columns))
        if keys:
            place = F.when(F.concat(*(F.col(c).cast("string") for c in keys[0])).isNotNull(), F.xxhash64(*keys[0])).otherwise(place)
        placed = df.withColumn("_place", place)
        tagged = placed.repartition("_place").distinct()
        reasons = [QA.domain_checks(df, QA.DOMAIN_RULES[table])]
        if keys:
            tagged = tagged.withColumn("_holders 0", F.count("*").over(Window.partitionBy("_place", *keys[0])))
        if references:
            tagged = tagged.join(QA.missing_references(placed, "_place", references), "_place", "left")
        for i, key in enumerate(keys):
            if i:
                tagged = tagged.withColumn(f"_holders {i}", F.count("*").over(Window.partitionBy(*key)))
            whole = F.concat(*(F.col(c).cast("string") for c in key)).isNotNull()
            reasons.append(F.array(F.when(whole & (F.col(f"_holders {i}") > 1), F.lit(f"duplicate:{','.join(key)}"))))
        for col, _, _ in references:
            reasons.append(F.array(F.when(F.array_contains("missing", F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value"))),
                                          F.lit(f"reference:{col}"))))
        problems = F.filter(F.flatten(F.array(*reasons)), lambda x: x.isNotNull())
        verdict = F.when(F.size("problems") == 0, "clean").otherwise("quarantined")
        judged = tagged.select(*df.columns, problems.alias("problems")).withColumn("verdict", verdict)
        append_batch(judged, store, f"checked/{table}", batch_id, by=("verdict",))
        summaries.append((table, read_batch(spark, store, f"checked/{table}", batch_id, judged.schema)))
    commit_batch(spark, store, batch_id)
    parts = [judged.agg(F.lit(table).alias("table_name"), F.count_if(F.col("verdict") == "clean").alias("clean_rows"),
                        F.count_if(F.col("verdict") == "quarantined").alias("quarantined_rows"))
             for table, judged in summaries]
    return QA.union_all(parts)


def quarantine_bad_rows(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine job writing clean and quarantined rows below the shared folder."""
    return quarantine_bad_rows_job(spark, location, run_dir(spark, "quarantine"))
