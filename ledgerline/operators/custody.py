"""Which money paid for which: incoming legs matched with outgoing ones, and the
money an account had free when a settlement was approved.

Both follow one running total per account, so they are linear in the rows of an
account, and :func:`ledgerline.operators.sequence.sequence_within` splits an account
that holds a large share of all rows.  Build inside
:func:`ledgerline.session.exact_decimals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.money import leg_is_one_sided, zero
from ledgerline.operators.ledger import BALANCE_KEY, distinct_legs
from ledgerline.operators.sequence import sequence_within
from ledgerline.schemas import MONEY

#: Code of the money an account can settle with.
SPENDABLE = "OPERATING"
UNCOVERED = "NONE"


def source_of_funds(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """``out_id, in_id, amount``: which debits of an asset account paid for each credit, first in, first out.

    Laid end to end, an account's incoming legs and its outgoing legs each cover a
    stretch of money from 0.  The ends of all legs cut it into pieces, and each
    piece belongs to one leg of either side: the next that ends there or later.
    Money that nothing covers has the ``in_id`` ``NONE``."""
    assets = chart.filter(F.col("account_type") == "asset").select(F.col("code").alias("coa_code"))
    incoming = (F.col("debit") > 0).alias("incoming")
    legs = (distinct_legs(journal.select("id", *BALANCE_KEY, "debit", "credit", "created_at"))
            .filter(leg_is_one_sided(F.col("debit"), F.col("credit"))).join(assets, "coa_code", "left_semi")
            .select("id", *BALANCE_KEY, "created_at", incoming, (F.col("debit") + F.col("credit")).cast(MONEY).alias("amount")))
    queued = sequence_within(legs, [*BALANCE_KEY, "incoming"], ["created_at", "id"], [], running=["amount"],
                             counted=journal.select(*BALANCE_KEY, incoming))
    queued = queued.withColumn("ends_at", F.col("running_amount").cast(MONEY))

    ends = queued.groupBy(*BALANCE_KEY, "ends_at").agg(F.count_if("incoming").alias("ins"), F.count_if(~F.col("incoming")).alias("outs"))
    pieces = sequence_within(ends, BALANCE_KEY, ["ends_at"], ["ends_at"], running=["ins", "outs"], counted=journal)
    pieces = pieces.select(
        *BALANCE_KEY, (F.col("ends_at") - F.coalesce("prev_ends_at", zero())).cast(MONEY).alias("amount"),
        (F.col("running_ins") - F.col("ins") + 1).alias("in_seq"), (F.col("running_outs") - F.col("outs") + 1).alias("out_seq"))

    def side(name: str, condition) -> DataFrame:
        return queued.filter(condition).select(*BALANCE_KEY, F.col("seq").cast("long").alias(f"{name}_seq"), F.col("id").alias(f"{name}_id"))

    return (pieces.join(side("out", ~F.col("incoming")), [*BALANCE_KEY, "out_seq"])
            .join(side("in", F.col("incoming")), [*BALANCE_KEY, "in_seq"], "left")
            .select("out_id", F.coalesce("in_id", F.lit(UNCOVERED)).alias("in_id"), "amount"))


def verify_settlement_funds(settlements: DataFrame, events: DataFrame, journal: DataFrame) -> DataFrame:
    """``settlement_id, approved_at, available, funded`` of each settlement that was approved.

    ``available`` is what the sender's journal held by then, less the amounts of settlements
    approved earlier and neither confirmed nor failed yet.  Legs, approvals and
    endings form one timeline for each sender and currency; at one instant, legs and
    endings come before approvals."""
    owner = ["account_id", "currency"]
    moments = events.groupBy(F.col("settlement_id").alias("id")).agg(
        F.min(F.when(F.col("status") == "APPROVED", F.col("created_at"))).alias("approved_at"),
        F.min(F.when(F.col("status").isin("CONFIRMED", "FAILED"), F.col("created_at"))).alias("ended_at"))
    approved = (settlements.select("id", F.col("sender_account_id").alias("account_id"), "currency", "amount").distinct()
                .join(moments.filter("approved_at is not null"), "id"))
    # A settlement that had ended before its approval reserves nothing.
    reserves = F.col("ended_at").isNull() | (F.col("ended_at") > F.col("approved_at"))
    approval = F.struct(F.col("approved_at").alias("at"), F.lit(2).alias("kind"),
                        F.when(reserves, zero() - F.col("amount")).otherwise(zero()).cast(MONEY).alias("change"))
    ending = F.when(reserves & F.col("ended_at").isNotNull(), F.struct(
        F.col("ended_at").alias("at"), F.lit(1).alias("kind"), F.col("amount").alias("change")))
    turns = approved.select("id", *owner, "amount", F.inline(F.array_compact(F.array(approval, ending))))
    spendable = journal.filter(F.col("coa_code") == SPENDABLE)
    legs = (distinct_legs(spendable.select("id", *owner, "debit", "credit", "created_at"))
            .join(approved.select(*owner).distinct(), owner, "left_semi")
            .select("id", *owner, F.lit(None).cast(MONEY).alias("amount"), F.col("created_at").alias("at"), F.lit(0).alias("kind"),
                    (F.col("debit") - F.col("credit")).cast(MONEY).alias("change")))
    senders = settlements.select(F.col("sender_account_id").alias("account_id"), "currency")
    timeline = sequence_within(legs.unionByName(turns), owner, ["at", "kind", "id"], [], running=["change"],
                               counted=spendable.select(*owner).union(senders).union(senders))
    available = (F.col("running_change") - F.col("change")).cast(MONEY)
    return (timeline.filter(F.col("kind") == 2)
            .select(F.col("id").alias("settlement_id"), F.col("at").alias("approved_at"), available.alias("available"),
                    (available >= F.col("amount")).alias("funded")))
