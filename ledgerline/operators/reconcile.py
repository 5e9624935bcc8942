"""Reconciliation: integrity checks over the whole ledger and settlement history.

All checks are lazy DataFrames combined into one plan; nothing is collected to
the driver.  Findings share one shape so a run can store them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.ledger import BALANCE_KEY, chart_codes, unbalanced_journals
from ledgerline.operators.lifecycle import invalid_initial_states
from ledgerline.schemas import MONEY

FINDING_COLUMNS = ["mismatch_type", "entity_type", "entity_id", "expected_value", "actual_value",
                   "currency", "coa_code"]

# Checks a run performs besides one per balance key: journal totals, negative assets, first states.
FIXED_CHECKS = 3


def balance_keys(replayed: DataFrame, reported: DataFrame) -> DataFrame:
    """Distinct balance keys present on either side."""
    return replayed.select(*BALANCE_KEY).unionByName(reported.select(*BALANCE_KEY)).distinct()


def balance_mismatches(replayed: DataFrame, reported: DataFrame) -> DataFrame:
    """Keys whose replayed and reported balances differ exactly; an absent side is 0.

    A full outer join on the balance key (both sides are already aggregated, one
    row per key) followed by an exact decimal comparison.
    """
    r = replayed.select(*BALANCE_KEY, F.col("balance").alias("r"))
    p = reported.select(*BALANCE_KEY, F.col("balance").alias("p"))
    zero = F.lit(0).cast(MONEY)
    return (r.join(p, BALANCE_KEY, "full_outer")
            .select(*BALANCE_KEY, F.coalesce("r", zero).alias("replayed"),
                    F.coalesce("p", zero).alias("reported"))
            .filter(F.col("replayed") != F.col("reported")))


def negative_asset_balances(balances: DataFrame, chart: DataFrame) -> DataFrame:
    """Balances below zero on codes whose class is ``asset``; other classes never appear."""
    assets = chart_codes(chart).filter(F.col("code_class") == "asset").select("coa_code")
    return (balances.join(assets, "coa_code", "left_semi")
            .filter(F.col("balance") < 0)
            .select(*BALANCE_KEY, "balance"))


def reconcile_findings(unbalanced: DataFrame, mismatches: DataFrame, negatives: DataFrame,
                       bad_initial: DataFrame) -> DataFrame:
    """All findings in one shape; duplicates are kept."""
    none_s, none_m = F.lit(None).cast("string"), F.lit(None).cast(MONEY)
    parts = [
        unbalanced.select(F.lit("UNBALANCED_JOURNAL").alias("mismatch_type"),
                          F.lit("journal").alias("entity_type"), F.col("journal_id").alias("entity_id"),
                          F.col("total_debit").alias("expected_value"),
                          F.col("total_credit").alias("actual_value"),
                          none_s.alias("currency"), none_s.alias("coa_code")),
        mismatches.select(F.lit("BALANCE_MISMATCH"), F.lit("account_balance"), "account_id",
                          "replayed", "reported", "currency", "coa_code"),
        negatives.select(F.lit("NEGATIVE_ASSET_BALANCE"), F.lit("account_balance"), "account_id",
                         F.lit(0).cast(MONEY), "balance", "currency", "coa_code"),
        bad_initial.select(F.lit("INVALID_INITIAL_STATE"), F.lit("settlement"), "settlement_id",
                           none_m, none_m, none_s, none_s),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.select(*[F.col(c).cast(MONEY) if c.endswith("_value") else F.col(c)
                        for c in FINDING_COLUMNS])


def mismatch_records(findings: DataFrame, run_id: str, created_at) -> DataFrame:
    """Findings in the shape of the stored mismatch table: one row per finding
    with the run id, ``details`` as JSON of currency and code where set, and an
    id derived from the run and the finding."""
    from ledgerline.functions.ids import stable_uuid

    key = F.to_json(F.struct("mismatch_type", "entity_id", "currency", "coa_code"))
    return findings.select(
        stable_uuid("mismatch", F.lit(run_id), key).alias("id"),
        F.lit(run_id).alias("run_id"), "mismatch_type", "entity_type", "entity_id", "expected_value",
        "actual_value",
        F.when(F.col("currency").isNotNull(), F.to_json(F.struct("currency", "coa_code"))).alias("details"),
        F.lit(created_at).alias("created_at"), "currency", "coa_code")


def reconcile(journal: DataFrame, accounts: DataFrame, chart: DataFrame, events: DataFrame,
              reported: DataFrame | None = None) -> DataFrame:
    """Every finding of one reconciliation run.

    ``reported`` is a separately stored balance snapshot (``account_id,
    currency, coa_code, balance``); without one, the journal's own replayed
    balances are used and the balance check can only pass.  Negative assets are
    checked on :func:`account_balances`, i.e. known accounts only.  The journal
    is deduplicated once for all checks.
    """
    from ledgerline.operators.ledger import reconciliation_legs, replay_balances

    legs = reconciliation_legs(journal)
    replayed = replay_balances(legs, chart, legs_are_distinct=True)
    if reported is None:
        reported = replayed
    known = replayed.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
    return reconcile_findings(unbalanced_journals(legs, legs_are_distinct=True),
                              balance_mismatches(replayed, reported),
                              negative_asset_balances(known, chart),
                              invalid_initial_states(events))


def reconciliation_summary(findings: DataFrame, keys: DataFrame) -> DataFrame:
    """One row: ``run_type`` FULL, ``status`` FAILED with any finding else PASSED,
    ``total_checked`` = 3 + number of balance keys, ``mismatches`` = findings.

    Both counts come from one aggregate over a tagged union, without a join.
    """
    tagged = (findings.select(F.lit(1).alias("f"), F.lit(0).alias("k"))
              .unionByName(keys.select(F.lit(0).alias("f"), F.lit(1).alias("k"))))
    counts = tagged.agg(F.coalesce(F.sum("f"), F.lit(0)).alias("n_findings"),
                        F.coalesce(F.sum("k"), F.lit(0)).alias("n_keys"))
    return counts.select(
        F.lit("FULL").alias("run_type"),
        F.when(F.col("n_findings") > 0, "FAILED").otherwise("PASSED").alias("status"),
        (F.col("n_keys") + FIXED_CHECKS).cast("int").alias("total_checked"),
        F.col("n_findings").cast("int").alias("mismatches"))
