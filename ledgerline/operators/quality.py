"""Data quality of an append-only store: unique keys, references, column rules
and snapshot audits for rows that must never change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

UUID_TEXT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def duplicate_keys(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row of ``table``:
    ``table_name, key_columns, key_value, occurrences``."""
    return (df.groupBy(*keys).count().filter(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                    F.col("count").alias("occurrences")))


def duplicate_keys_of_table(table: str, df: DataFrame, key_sets: list[list[str]]) -> DataFrame:
    """:func:`duplicate_keys` for several unique keys of one table in one
    aggregate (``GROUPING SETS``): one scan and one shuffle however many keys
    the table declares.  ``grouping_id`` tells the key sets apart, so a null
    key value is never mistaken for a column outside the set."""
    if len(key_sets) == 1:
        return duplicate_keys(table, df, key_sets[0])
    cols = list(dict.fromkeys(c for keys in key_sets for c in keys))
    counted = df.groupingSets([[F.col(c) for c in keys] for keys in key_sets], *cols).agg(
        F.count("*").alias("occurrences"), F.grouping_id().alias("_gid"))
    parts = []
    for keys in key_sets:
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)
        parts.append(counted.filter((F.col("_gid") == gid) & (F.col("occurrences") > 1))
                     .select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                             F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                             "occurrences"))
    return union_all(parts)


def dangling_references(references: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Rows whose reference finds no row, for many references in one anti-join.
    A null reference passes.  ``table_name, row_id, column_name, value``, one per row id.

    ``references``: ``(table, frame, column, target_table, target, target_column)``.
    Every reference becomes a ``(target_table, value)`` row and every referenced
    key a ``(target_table, key)`` row; one anti-join on both columns finds the
    dangling ones, instead of one join (and one scan of each source) per
    reference.  Null references pass.
    """
    by_table: dict[str, tuple[DataFrame, list[tuple[str, str]]]] = {}
    for table, df, col, target_table, _, _ in references:
        by_table.setdefault(table, (df, []))[1].append((col, target_table))
    # One scan per source table: its reference columns become rows with ``inline``.
    refs = union_all([
        df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                  F.inline(F.array(*[F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value"),
                                              F.lit(target).alias("_target")) for col, target in cols])))
        .filter(F.col("value").isNotNull())
        for table, (df, cols) in by_table.items()])
    targets = {(target_table, target_col): target for _, _, _, target_table, target, target_col in references}
    keys = union_all([target.select(F.lit(name).alias("_target"), F.col(col).alias("value"))
                      for (name, col), target in targets.items()]).distinct()
    return (refs.join(keys, ["_target", "value"], "left_anti")
            .select("table_name", "row_id", "column_name", "value").distinct())


def missing_references(df: DataFrame, place: str, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``place, missing``: which references (``column_name, value``) of the rows at a ``place`` find no row.

    ``references``: ``(column, target, target_column)``.  Only the references are shuffled, not the rows."""
    lost = [df.select(place, F.lit(col).alias("column_name"), F.col(col).alias("value")).filter(F.col("value").isNotNull())
            .join(target.select(F.col(target_col).alias("value")), "value", "left_anti")
            for col, target, target_col in references]
    return union_all(lost).groupBy(place).agg(F.collect_set(F.struct("column_name", "value")).alias("missing"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames with the same columns, matched by name."""
    return reduce(DataFrame.unionByName, frames)


# Column rules of the store, per table: allowed values, positive amounts,
# required columns, maximum lengths and uuid columns.
DOMAIN_RULES: dict[str, dict] = {
    "chart_of_accounts": {
        "enums": {"account_type": ["asset", "liability", "equity", "revenue", "expense"],
                  "normal_balance": ["debit", "credit"]},
        "required": ["code", "name", "account_type", "normal_balance"],
        "lengths": {"code": 32, "name": 128, "account_type": 16, "normal_balance": 8},
        "uuids": [], "positive": [], "key": ["code"]},
    "accounts": {
        "enums": {"account_type": ["institutional", "custodian", "treasury", "system", "escrow"]},
        "required": ["id", "account_name", "account_type", "currency", "is_active", "kyc_verified",
                     "aml_cleared", "metadata", "created_at"],
        "lengths": {"account_name": 256, "account_type": 30, "entity_id": 256, "currency": 10},
        "uuids": ["id"], "positive": [], "key": ["id"]},
    "journal_entries": {
        "enums": {},
        "required": ["id", "journal_id", "account_id", "coa_code", "currency", "debit", "credit",
                     "entry_type", "created_at", "request_id", "trace_id", "actor", "actor_role"],
        "lengths": {"coa_code": 32, "currency": 10, "entry_type": 50, "actor": 256, "actor_role": 50},
        "uuids": ["id", "journal_id", "account_id", "reference_id", "request_id", "trace_id"],
        "positive": [], "key": ["id"]},
    "settlements": {
        "enums": {"settlement_type": ["dvp", "pvp", "standard", "collateral"]},
        "required": ["id", "transaction_id", "settlement_type", "sender_account_id", "receiver_account_id",
                     "amount", "currency", "created_at", "request_id", "trace_id", "actor", "actor_role"],
        "lengths": {"settlement_type": 30, "currency": 10, "actor": 256, "actor_role": 50},
        "uuids": ["id", "transaction_id", "sender_account_id", "receiver_account_id", "request_id", "trace_id"],
        "positive": ["amount"], "key": ["id"]},
    "settlement_events": {
        "enums": {"status": ["PENDING", "APPROVED", "SIGNED", "BROADCASTED", "CONFIRMED", "FAILED"]},
        "required": ["id", "settlement_id", "status", "created_at", "request_id", "trace_id", "actor",
                     "actor_role"],
        "lengths": {"status": 20, "tx_hash": 66, "actor": 256, "actor_role": 50},
        "uuids": ["id", "settlement_id", "request_id", "trace_id"], "positive": [], "key": ["id"]},
    "mpc_signatures": {
        "enums": {},
        "required": ["id", "settlement_id", "signer_id", "signature_share", "signed_at", "request_id",
                     "trace_id", "actor", "actor_role"],
        "lengths": {"signer_id": 50, "signature_share": 256, "actor": 256, "actor_role": 50},
        "uuids": ["id", "settlement_id", "request_id", "trace_id"], "positive": [], "key": ["id"]},
    "outbox_events": {
        "enums": {},
        "required": ["id", "aggregate_id", "aggregate_type", "event_type", "topic", "payload", "created_at",
                     "request_id", "trace_id", "actor", "actor_role"],
        "lengths": {"aggregate_type": 50, "event_type": 100, "topic": 100, "actor": 256, "actor_role": 50},
        "uuids": ["id", "aggregate_id", "request_id", "trace_id"], "positive": [], "key": ["id"]},
    "api_requests": {
        "enums": {}, "required": ["request_id", "received_at", "method", "path", "response_code"], "lengths": {},
        "uuids": [], "positive": [], "key": ["request_id"]},
    "bus_messages": {
        "enums": {}, "required": ["topic", "kafka_partition", "kafka_offset", "value", "received_at"],
        "lengths": {"topic": 100}, "uuids": [], "positive": [], "key": ["topic", "kafka_partition", "kafka_offset"]},
    "signing_calls": {
        "enums": {},
        "required": ["id", "payload_hash", "requested_at", "request_id", "trace_id", "actor", "actor_role"],
        "lengths": {"payload_hash": 64, "tx_hash": 66}, "uuids": ["id", "settlement_id"], "positive": [], "key": ["id"]},
    "signing_shares": {
        "enums": {}, "required": ["round_id", "node_id", "answered_at"],
        "lengths": {"node_id": 50, "partial_signature": 256}, "uuids": ["round_id"], "positive": [],
        "key": ["round_id", "node_id"]},
    "role_permissions": {
        "enums": {}, "required": ["role_name", "permission", "created_at"],
        "lengths": {"role_name": 50, "permission": 100}, "uuids": [], "positive": [], "key": ["role_name", "permission"]},
    "actor_roles": {
        "enums": {}, "required": ["actor", "role_name", "created_at"],
        "lengths": {"actor": 256, "role_name": 50, "granted_by": 256}, "uuids": [], "positive": [],
        "key": ["actor", "role_name"]},
    "watchlist_entries": {
        "enums": {"list_name": ["SANCTIONS", "PEP"]}, "required": ["entity_id", "list_name", "listed_at"],
        "lengths": {"entity_id": 256}, "uuids": [], "positive": [], "key": ["entity_id", "list_name"]},
}


def domain_checks(df: DataFrame, rules_for_table: dict) -> Column:
    """Array of the rule names a row breaks (``enum:status``, ``required:id``, ...)."""
    present = set(df.columns)
    checks: list[Column] = []
    for col, allowed in rules_for_table["enums"].items():
        if col in present:
            checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(allowed), F.lit(f"enum:{col}")))
    for col in rules_for_table["positive"]:
        if col in present:
            checks.append(F.when(~(F.col(col) > 0), F.lit(f"positive:{col}")))
    for col in rules_for_table["required"]:
        if col in present:
            checks.append(F.when(F.col(col).isNull(), F.lit(f"required:{col}")))
    for col, n in rules_for_table["lengths"].items():
        if col in present:
            checks.append(F.when(F.length(col) > n, F.lit(f"length:{col}")))
    for col in rules_for_table["uuids"]:
        if col in present:
            checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).rlike(UUID_TEXT), F.lit(f"uuid:{col}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def domain_violations(table: str, df: DataFrame) -> DataFrame:
    """``table_name, row_id, violations`` for rows breaking a column rule of ``table``.
    The parts of a key with several columns are joined with ``|``."""
    r = DOMAIN_RULES[table]
    key = [F.col(c).cast("string") for c in r["key"]]
    row_id = F.concat_ws("|", *key) if len(key) > 1 else key[0]
    return (df.select(F.lit(table).alias("table_name"), row_id.alias("row_id"),
                      domain_checks(df, r).alias("violations"))
            .filter(F.size("violations") > 0))


def snapshot_changes(before: DataFrame, after: DataFrame, key: str, protected: list[str],
                     allow_change: Column | None = None) -> DataFrame:
    """Rows of ``before`` deleted (``DELETED``) or changed in a protected column
    (``CHANGED``, null-safe) in ``after``.  Inserts are allowed.  Rows of
    ``before`` that repeat a key are exact copies and count once.

    ``allow_change`` may reference ``old.<col>`` / ``new.<col>`` columns and
    permits a change when true.  Both snapshots are joined once on the key.
    """
    b = before.select(F.col(key).alias("_k"), F.struct(*protected).alias("old")).distinct()
    a = after.select(F.col(key).alias("_k"), F.struct(*protected).alias("new"), F.lit(True).alias("_present"))
    joined = b.join(a, "_k", "left")
    changed = reduce(lambda x, y: x | y,
                     [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in protected])
    if allow_change is not None:
        changed = changed & ~F.coalesce(allow_change, F.lit(False))
    violation = (F.when(F.col("_present").isNull(), F.lit("DELETED"))
                 .when(changed, F.lit("CHANGED")))
    return (joined.select(F.col("_k").alias(key), violation.alias("violation"))
            .filter(F.col("violation").isNotNull()))


# Columns of an outbox row that may never change; published_at may.
OUTBOX_PROTECTED = ["id", "aggregate_id", "aggregate_type", "event_type", "topic", "payload", "created_at",
                    "request_id", "trace_id", "actor", "actor_role"]
# Columns of a dead letter that may never change; retries and resolution may.
DLQ_PROTECTED = ["id", "source_table", "source_id", "event_type", "payload", "created_at"]


def immutability_violations(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Append-only table: any change to any column, or a deletion, is a violation."""
    return snapshot_changes(before, after, key, [c for c in before.columns])


def outbox_change_violations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Outbox rows deleted or changed in any column but ``published_at``."""
    return snapshot_changes(before, after, "id", OUTBOX_PROTECTED)


def dlq_change_violations(before: DataFrame, after: DataFrame, key: str = "source_id") -> DataFrame:
    """Dead letters deleted or changed in a protected column; retries and resolution may change."""
    return snapshot_changes(before, after, key, DLQ_PROTECTED)


def run_change_violations(before: DataFrame, after: DataFrame, key: str = "run_id") -> DataFrame:
    """A reconciliation run may change only while its stored status is RUNNING,
    and may never be deleted."""
    cols = [c for c in before.columns]
    return snapshot_changes(before, after, key, cols, allow_change=F.col("old.status") == "RUNNING")
