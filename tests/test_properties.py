"""Properties checked on generated inputs against plain-Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions import rules
from ledgerline.operators import lifecycle as LC

STATUSES = rules.SETTLEMENT_STATUSES + ["pending", "UNKNOWN"]
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def replay(seed, targets, pre):
    """The state machine applied one attempt at a time."""
    state, out = seed, []
    for target, p in zip(targets, pre):
        if p is not None:
            out.append((False, p))
            continue
        if state is None:
            ok, reason = target == rules.SETTLEMENT_FIRST, "BAD_INITIAL"
        elif state in rules.SETTLEMENT_TERMINAL:
            ok, reason = False, "TERMINAL_STATE"
        else:
            ok, reason = (state, target) in set(rules.SETTLEMENT_EDGES), "INVALID_TRANSITION"
        if ok:
            state = target
        out.append((ok, None if ok else reason))
    return out


entity = st.tuples(
    st.sampled_from([None] + rules.SETTLEMENT_STATUSES),
    st.lists(st.tuples(st.sampled_from(STATUSES), st.sampled_from([None, None, None, "NO_QUORUM"])),
             min_size=1, max_size=12))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(entity, min_size=1, max_size=4), st.sampled_from([128, 0]))
def test_fold_equals_one_at_a_time_replay(spark, entities, one_pass_bound):
    rows, seeds, expected = [], [], {}
    for e, (seed, attempts) in enumerate(entities):
        if seed is not None:
            seeds.append((f"s{e}", seed))
        targets = [t for t, _ in attempts]
        pre = [p for _, p in attempts]
        for i, ((target, p), verdict) in enumerate(zip(attempts, replay(seed, targets, pre))):
            attempt_id = f"s{e}-{i}"
            rows.append((attempt_id, f"s{e}", (T0 + dt.timedelta(seconds=i), attempt_id), target, p))
            expected[attempt_id] = verdict
    attempts_df = spark.createDataFrame(rows, "attempt_id string, entity_id string, "
                                              "seq struct<t:timestamp,id:string>, target string, pre_reason string")
    seed_df = spark.createDataFrame(seeds, "entity_id string, state string")
    saved = LC.FOLD_IN_ONE_PASS
    LC.FOLD_IN_ONE_PASS = one_pass_bound
    try:
        got = {r["attempt_id"]: (r["accepted"], r["reject_reason"])
               for r in LC.admit_transitions(attempts_df.repartition(3), seed_df, rules.SETTLEMENT_EDGES,
                                             rules.SETTLEMENT_FIRST, rules.SETTLEMENT_TERMINAL).collect()}
    finally:
        LC.FOLD_IN_ONE_PASS = saved
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.decimals(min_value=0, max_value=10**6, places=18,
                                                         allow_nan=False, allow_infinity=False)),
                min_size=1, max_size=15))
def test_posted_legs_always_balance(spark, postings):
    from ledgerline.operators import ledger as L

    rows = [(f"p{i}", f"j{i}", f"a{a}", f"a{(a + 1) % 4}", "OPERATING", "FEE_REVENUE", amount)
            for i, (a, amount) in enumerate(postings)]
    df = spark.createDataFrame(rows, "request_id string, journal_id string, account_id string, "
                                     "counterparty_id string, coa_code_debit string, coa_code_credit string, "
                                     "amount decimal(38,18)")
    from pyspark.sql import functions as F

    legs = L.post_legs(df).withColumn("id", F.concat_ws(":", "request_id", "side"))
    assert legs.count() == 2 * len(rows)
    assert L.unbalanced_journals(legs).count() == 0
