"""Double-entry ledger: legs, balances and journal admission.

Balances are derived from the journal legs, never stored.  Every aggregate runs
before any join with a dimension: the house treasury account sits on one side
of a large share of all postings, and aggregating first lets Spark's map-side
partial aggregation absorb that skew before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.money import leg_is_one_sided, signed_balance, zero
from ledgerline.schemas import MONEY

BALANCE_KEY = ["account_id", "currency", "coa_code"]


def distinct_legs(journal: DataFrame) -> DataFrame:
    """Legs that repeat an id are exact copies; keep one of each.

    Because copies are exact, ``distinct()`` over the projected columns (which
    include ``id``) equals a dedup by id and runs as a hash aggregate spread
    evenly by id, unlike ``dropDuplicates`` which falls back to a sort-based
    aggregate for decimal(38,18) columns."""
    return journal.distinct()


def chart_codes(chart: DataFrame) -> DataFrame:
    """Chart codes with their normal side."""
    return chart.select(F.col("code").alias("coa_code"), "normal_balance", F.col("account_type").alias("code_class"))


LEG_COLUMNS = ["id", "journal_id", "account_id", "currency", "coa_code", "debit", "credit"]


def replay_balances(journal: DataFrame, chart: DataFrame, legs_are_distinct: bool = False) -> DataFrame:
    """Balance per (account_id, currency, coa_code) replayed from the journal alone.

    Legs on codes missing from the chart are dropped; account ids are not
    checked.  Zero balances stay.  Plan: dedup by id (one shuffle on id),
    partial+final sum per balance key, then a broadcast join to the chart.
    Build inside :func:`ledgerline.session.exact_decimals`.  With
    ``legs_are_distinct`` the input is already free of copies (see
    :func:`reconciliation_legs`) and is not deduplicated again.
    """
    legs = journal.select("id", *BALANCE_KEY, "debit", "credit")
    sums = ((legs if legs_are_distinct else distinct_legs(legs))
            .groupBy(*BALANCE_KEY)
            .agg(F.sum("debit").alias("debits"), F.sum("credit").alias("credits")))
    return (sums.join(chart_codes(chart), "coa_code")
            .select(*BALANCE_KEY,
                    signed_balance(F.col("debits"), F.col("credits"), F.col("normal_balance"))
                    .alias("balance")))


def account_balances(journal: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Balances of known accounts on chart codes, with the account's name.

    ``account_id, account_name, currency, coa_code, balance``.  Accounts with no
    legs are absent.  The accounts table grows with the data, so it gets no
    broadcast hint: adaptive execution broadcasts it at run time only when the
    measured size is small, and otherwise sort-merge joins the already
    aggregated balances.
    """
    names = accounts.select(F.col("id").alias("account_id"), "account_name")
    return (replay_balances(journal, chart).join(names, "account_id")
            .select("account_id", "account_name", "currency", "coa_code", "balance"))


def reconciliation_legs(journal: DataFrame) -> DataFrame:
    """The journal's legs without copies, with every column the reconciliation
    checks need.  Passing this one frame to all of them lets Spark deduplicate
    the journal once and reuse that exchange."""
    return distinct_legs(journal.select(*LEG_COLUMNS))


def unbalanced_journals(journal: DataFrame, legs_are_distinct: bool = False) -> DataFrame:
    """Journals whose exact total debit differs from total credit; currency is ignored."""
    legs = journal.select("id", "journal_id", "debit", "credit")
    return ((legs if legs_are_distinct else distinct_legs(legs))
            .groupBy("journal_id")
            .agg(F.sum("debit").cast(MONEY).alias("total_debit"),
                 F.sum("credit").cast(MONEY).alias("total_credit"))
            .filter(F.col("total_debit") != F.col("total_credit")))


def invalid_legs(journal: DataFrame) -> DataFrame:
    """Legs that do not have exactly one positive side and one zero side."""
    return (distinct_legs(journal.select("id", "journal_id", "debit", "credit"))
            .filter(~leg_is_one_sided(F.col("debit"), F.col("credit"))))


def admit_journals(new_legs: DataFrame, stored_legs: DataFrame) -> DataFrame:
    """Accept or reject arriving legs journal by journal.

    A journal's new legs are accepted together when, over its stored and new
    legs, total debit equals total credit (currency ignored) and every new leg
    is one-sided.  Only stored legs of journals that receive new legs are read
    (a semi-join), so the work follows the size of the batch.
    Returns ``id, journal_id, accepted`` per new leg.
    """
    new = distinct_legs(new_legs.select("id", "journal_id", "debit", "credit"))
    stored = (distinct_legs(stored_legs.select("id", "journal_id", "debit", "credit"))
              .join(new.select("journal_id").distinct(), "journal_id", "left_semi"))
    verdict = (new.select("journal_id", "debit", "credit",
                          leg_is_one_sided(F.col("debit"), F.col("credit")).alias("leg_ok"))
               .unionByName(stored.select("journal_id", "debit", "credit",
                                          F.lit(True).alias("leg_ok")))
               .groupBy("journal_id")
               .agg((F.sum("debit") == F.sum("credit")).alias("balanced"),
                    F.bool_and("leg_ok").alias("legs_ok"))
               .select("journal_id", (F.col("balanced") & F.col("legs_ok")).alias("accepted")))
    return new.join(verdict, "journal_id").select("id", "journal_id", "accepted")


def post_legs(postings: DataFrame, journal_id: str = "journal_id") -> DataFrame:
    """Two legs per posting: debit ``account_id`` on ``coa_code_debit`` and credit
    ``counterparty_id`` on ``coa_code_credit``, sharing the journal id.

    One scan, no shuffle: both legs come from one ``inline`` of a two-element array.
    Extra columns of ``postings`` are carried onto both legs.
    """
    keep = [c for c in postings.columns
            if c not in ("account_id", "counterparty_id", "coa_code_debit", "coa_code_credit", "amount")]
    debit = F.struct(F.lit("debit").alias("side"), F.col("account_id").alias("leg_account"),
                     F.col("coa_code_debit").alias("leg_code"), F.col("amount").cast(MONEY).alias("debit"),
                     zero().alias("credit"))
    credit = F.struct(F.lit("credit").alias("side"), F.col("counterparty_id").alias("leg_account"),
                      F.col("coa_code_credit").alias("leg_code"), zero().alias("debit"),
                      F.col("amount").cast(MONEY).alias("credit"))
    legs = postings.select(*keep, F.inline(F.array(debit, credit)))
    return legs.select(*[c for c in keep if c != journal_id], journal_id, "side",
                       F.col("leg_account").alias("account_id"), F.col("leg_code").alias("coa_code"),
                       "debit", "credit")


def balance_lookup(requests: DataFrame, balances: DataFrame, currency: str = "USD") -> DataFrame:
    """Map of ledger code to balance for each requested account in one currency.

    ``requests`` has ``request_id, account_id``.  Balances are grouped into one
    map per account before the join, so each request meets at most one row;
    an unknown account gets an empty map.  A map's size is bounded by the
    number of chart codes.
    """
    per_account = (balances.filter(F.col("currency") == currency)
                   .groupBy("account_id")
                   .agg(F.map_from_entries(F.array_sort(F.collect_list(
                       F.struct("coa_code", "balance")))).alias("balances")))
    empty = F.create_map().cast("map<string,decimal(38,18)>")
    return (requests.join(per_account, "account_id", "left")
            .select("request_id", "account_id", F.coalesce("balances", empty).alias("balances")))


def account_statement(journal: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Every leg of a known account on a chart code, in ``(created_at, id)`` order
    within its (account, currency, code), with the signed amount (by the code's
    normal side) and the running balance after it.  The last running balance of
    each key equals :func:`account_balances`.

    The running sum uses :func:`ledgerline.operators.sequence.sequence_within`,
    which splits a key holding a very large share of all legs (the house
    treasury account) across tasks.  Build inside
    :func:`ledgerline.session.exact_decimals`.
    """
    from ledgerline.operators.sequence import sequence_within

    legs = distinct_legs(journal.select("id", "journal_id", *BALANCE_KEY, "debit", "credit", "created_at"))
    known = (legs.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
             .join(chart_codes(chart).select("coa_code", "normal_balance"), "coa_code"))
    signed = known.select("id", "journal_id", *BALANCE_KEY, "debit", "credit", "created_at",
                          signed_balance(F.col("debit"), F.col("credit"), F.col("normal_balance")).alias("amount"))
    numbered = sequence_within(signed, BALANCE_KEY, ["created_at", "id"], [], running=["amount"], counted=journal)
    return numbered.select("account_id", "currency", "coa_code", "seq", F.col("id").alias("leg_id"), "journal_id",
                           "created_at", "debit", "credit", "amount",
                           F.col("running_amount").cast(MONEY).alias("balance"))
