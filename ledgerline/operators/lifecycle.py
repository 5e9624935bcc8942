"""Settlement and transaction lifecycles over append-only status histories.

Histories are ordered by ``created_at`` and then ``id`` so that ties are
resolved the same way on every run.  "Latest row per entity" is computed as
``max(struct(order..., values...))`` in a hash aggregate: its map-side partial
aggregation keeps one row per entity per task before the shuffle, so an entity
holding a large share of all events costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions import rules
from ledgerline.functions.joins import materialize

EVENT_VALUES = ["status", "reason", "tx_hash", "block_number", "created_at"]


def edge_test(current: Column, target: Column, edges: list[tuple[str, str]]) -> Column:
    """True when (current, target) is one of ``edges``; false for a null state.
    Comparisons are exact and case-sensitive."""
    return F.coalesce(reduce(lambda a, b: a | b,
                             [(current == a) & (target == b) for a, b in edges]), F.lit(False))


def latest_rows(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``key``; copies of a row are harmless."""
    packed = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(c).alias(c) for c in values])).alias("_latest")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_latest.{c}").alias(c) for c in values])


def settlement_current_status(events: DataFrame) -> DataFrame:
    """Latest stored event per settlement (greatest ``created_at``, then ``id``),
    with its values exactly as stored: nulls are not filled from earlier events."""
    return latest_rows(events, "settlement_id", ["created_at", "id"], EVENT_VALUES)


def transaction_current_status(history: DataFrame) -> DataFrame:
    """Latest row per business transaction from its status history
    (``transaction_id, id, status, reason, tx_hash, block_number, created_at``)."""
    return latest_rows(history, "transaction_id", ["created_at", "id"], EVENT_VALUES)


def invalid_initial_states(events: DataFrame) -> DataFrame:
    """Settlements whose first event (least ``created_at``, then ``id``) is not exactly PENDING."""
    first = (events.groupBy("settlement_id")
             .agg(F.min(F.struct("created_at", "id", "status")).alias("_first"))
             .select("settlement_id", F.col("_first.status").alias("first_status")))
    return first.filter(~F.coalesce(F.col("first_status") == rules.SETTLEMENT_FIRST, F.lit(False)))


def invalid_transitions(events: DataFrame, edges: list[tuple[str, str]] = rules.SETTLEMENT_EDGES) -> DataFrame:
    """Every adjacent pair of a stored history that is not a legal edge.

    Each event is paired with the previous event of its settlement in
    ``(created_at, id)`` order by :func:`ledgerline.operators.sequence.sequence_within`,
    which splits a settlement with a very long history across tasks.  Copies
    of an event are removed first (a ``distinct`` over its columns), so a
    repeated event is never paired with itself.  The row is identified by the
    later event's id.
    """
    from ledgerline.operators.sequence import sequence_within

    distinct = events.select("id", "settlement_id", "status", "created_at").distinct()
    prev = sequence_within(distinct, "settlement_id", ["created_at", "id"], ["status"], counted=events)
    pairs = prev.filter(F.col("seq") > 1).withColumnRenamed("prev_status", "from_status")
    return (pairs.filter(~edge_test(F.col("from_status"), F.col("status"), edges))
            .select(F.col("id").alias("event_id"), "settlement_id", "from_status",
                    F.col("status").alias("to_status"), "created_at"))


def check_transition_pairs(requests: DataFrame, current: DataFrame,
                           edges: list[tuple[str, str]] = rules.SETTLEMENT_EDGES) -> DataFrame:
    """Whether each requested ``(current_status, status)`` is a legal edge.

    ``requests``: ``request_id, settlement_id, status``; ``current``: the
    output of :func:`settlement_current_status`.  A null, terminal or unknown
    current status is never valid."""
    cur = current.select("settlement_id", F.col("status").alias("current_status"))
    return (requests.join(cur, "settlement_id", "left")
            .select("request_id", "settlement_id", "current_status", "status",
                    edge_test(F.col("current_status"), F.col("status"), edges).alias("valid")))


def _lineage_cut(df: DataFrame):
    """Reliable checkpoints into the session's checkpoint folder when one is set,
    so each round of an iterative plan starts from stored data (surviving the
    loss of executors) instead of re-planning every earlier round."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        return lambda frame: frame

    def cut(frame: DataFrame) -> DataFrame:
        frame.persist()
        stored = frame.checkpoint(eager=True)
        frame.unpersist()
        return stored

    return cut


# Entities with at most this many eligible attempts are folded in one pass.
FOLD_IN_ONE_PASS = 128


def _legal(state: Column, target: Column, edges, first: str) -> Column:
    return F.when(state.isNull(), target == first).otherwise(edge_test(state, target, edges))


def _fold_small(candidates: DataFrame, seed: DataFrame, edges, first: str) -> DataFrame:
    """One-pass fold for entities with a bounded number of attempts: the attempts
    of each entity are sorted into an array (at most ``FOLD_IN_ONE_PASS``
    elements) and replayed with ``aggregate``.  Returns ``attempt_id, accepted,
    state_before``."""
    result_type = "array<struct<attempt_id:string,accepted:boolean,state_before:string>>"
    grouped = (candidates.groupBy("entity_id")
               .agg(F.array_sort(F.collect_list(F.struct("seq", "attempt_id", "target"))).alias("_att"))
               .join(seed.select("entity_id", F.col("state").alias("_seed")), "entity_id", "left"))

    def step(acc, x):
        ok = _legal(acc["state"], x["target"], edges, first)
        return F.struct(F.when(ok, x["target"]).otherwise(acc["state"]).alias("state"),
                        F.concat(acc["results"], F.array(F.struct(
                            x["attempt_id"].alias("attempt_id"), ok.alias("accepted"),
                            acc["state"].alias("state_before")))).alias("results"))

    start = F.struct(F.col("_seed").alias("state"), F.array().cast(result_type).alias("results"))
    folded = grouped.select(F.aggregate("_att", start, step).alias("_f"))
    return folded.select(F.inline("_f.results"))


def _fold_in_rounds(candidates: DataFrame, seed: DataFrame, edges, first: str) -> DataFrame:
    """Fold for entities with many attempts, without gathering any entity's
    attempts in one place.  Round k finds, for every entity that advanced in
    round k-1, the first attempt after its last acceptance that is a legal edge
    from its current state (a join with the frontier and a ``min`` aggregate
    with map-side partial aggregation).  An entity that did not advance never
    advances again, and none can accept more transitions than the longest path
    of the machine, so the number of rounds is fixed by the machine.  Each
    attempt's state before it is then the last of at most that many accepted
    transitions of its entity.  Returns ``attempt_id, accepted, state_before``."""
    n_rounds = rules.longest_path(edges, first)
    cut = _lineage_cut(candidates)
    # Attempts stay where they are; each round joins the frontier, one row for each entity, to them.
    cands = cut(candidates)
    seq_type = candidates.schema["seq"].dataType
    frontier = (cands.select("entity_id").distinct()
                .join(seed.select("entity_id", "state"), "entity_id", "left")
                .select("entity_id", "state", F.lit(None).cast(seq_type).alias("last_seq")))
    accepted_rounds = []
    for _ in range(n_rounds):
        step = (cands.join(frontier, "entity_id")
                .filter((F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
                        & _legal(F.col("state"), F.col("target"), edges, first))
                .groupBy("entity_id")
                .agg(F.min(F.struct("seq", "target")).alias("_m")))
        frontier = cut(step.select("entity_id", F.col("_m.target").alias("state"),
                                   F.col("_m.seq").alias("last_seq")))
        accepted_rounds.append(frontier)
    accepted = reduce(DataFrame.unionByName, accepted_rounds)
    history = (accepted.groupBy("entity_id")
               .agg(F.array_sort(F.collect_list(F.struct(F.col("last_seq").alias("seq"),
                                                         F.col("state").alias("state")))).alias("_acc")))
    joined = (cands.join(history, "entity_id", "left")
              .join(seed.select("entity_id", F.col("state").alias("_seed")), "entity_id", "left"))
    acc = F.coalesce("_acc", F.array())
    before = F.filter(acc, lambda x: x["seq"] < F.col("seq"))
    state_before = F.when(F.size(before) > 0, F.element_at(before, -1)["state"]).otherwise(F.col("_seed"))
    was_accepted = F.coalesce(F.exists(acc, lambda x: x["seq"] == F.col("seq")), F.lit(False))
    return joined.select("attempt_id", was_accepted.alias("accepted"), state_before.alias("state_before"))


def admit_transitions(attempts: DataFrame, seed: DataFrame, edges: list[tuple[str, str]],
                      first: str, terminal: list[str]) -> DataFrame:
    """Replay status attempts in order against a state machine.

    ``attempts``: ``attempt_id, entity_id, seq, target, pre_reason`` where
    ``seq`` is any orderable value (e.g. a struct of time and id) unique per
    entity and ``pre_reason`` is a rejection decided before the state is
    consulted (malformed, unknown entity, missing quorum), else null.
    ``seed``: ``entity_id, state`` — the stored status each entity starts from.

    The state moves only on an accepted attempt.  Rejections, in order:
    ``pre_reason``; ``BAD_INITIAL`` (no state, target is not ``first``);
    ``TERMINAL_STATE``; ``INVALID_TRANSITION``.

    How it runs: eligible attempts are counted per entity (a partial
    aggregate).  Entities with at most ``FOLD_IN_ONE_PASS`` of them, the normal
    case, are replayed in one pass over a bounded sorted array; an entity with
    more (a hot key) is replayed by :func:`_fold_in_rounds`, which never
    gathers its attempts.  That path runs only when such entities exist.
    Returns ``attempt_id, entity_id, target, state_before, accepted, reject_reason``.
    """
    # Attempts usually come from parsing and joining a request log; they are
    # computed once and stored, and the size check, the fold and the final join
    # all read the stored rows.
    attempts = materialize(attempts.select("attempt_id", "entity_id", "seq", "target", "pre_reason"))
    candidates = attempts.filter(F.col("pre_reason").isNull()).select("attempt_id", "entity_id", "seq", "target")
    sizes = candidates.groupBy("entity_id").agg(F.count("*").alias("_n"))
    sized = candidates.join(sizes, "entity_id")
    small = sized.filter(F.col("_n") <= FOLD_IN_ONE_PASS).drop("_n")
    results = _fold_small(small, seed, edges, first)
    hot = sized.filter(F.col("_n") > FOLD_IN_ONE_PASS).drop("_n")
    if hot.limit(1).count() > 0:
        results = results.unionByName(_fold_in_rounds(hot, seed, edges, first))
    out = attempts.join(results, "attempt_id", "left").select(
        "attempt_id", "entity_id", "target", "state_before",
        (F.col("pre_reason").isNull() & F.coalesce("accepted", F.lit(False))).alias("accepted"), "pre_reason")
    reason = (F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
              .when(F.col("accepted"), F.lit(None))
              .when(F.col("state_before").isNull(), F.lit("BAD_INITIAL"))
              .when(F.col("state_before").isin(terminal), F.lit("TERMINAL_STATE"))
              .otherwise(F.lit("INVALID_TRANSITION")))
    return out.select("attempt_id", "entity_id", "target", "state_before", "accepted",
                      reason.alias("reject_reason"))
