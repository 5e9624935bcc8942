"""Fixed schemas of the store's tables, as exported to Parquet.

Every scan uses these types; nothing is inferred.  ``money`` is
decimal(38,18) and times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 18)
S, TS, B = T.StringType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CTX = [("request_id", S), ("trace_id", S), ("actor", S), ("actor_role", S)]

TABLES: dict[str, T.StructType] = {
    "chart_of_accounts": _schema(
        ("code", S), ("name", S), ("account_type", S), ("normal_balance", S)),
    "accounts": _schema(
        ("id", S), ("account_name", S), ("account_type", S), ("entity_id", S), ("currency", S),
        ("is_active", B), ("kyc_verified", B), ("aml_cleared", B), ("metadata", S),
        ("created_at", TS)),
    "journal_entries": _schema(
        ("id", S), ("journal_id", S), ("account_id", S), ("coa_code", S), ("currency", S),
        ("debit", MONEY), ("credit", MONEY), ("entry_type", S), ("reference_id", S),
        ("narrative", S), ("created_at", TS), *CTX),
    "settlements": _schema(
        ("id", S), ("transaction_id", S), ("settlement_type", S), ("sender_account_id", S),
        ("receiver_account_id", S), ("amount", MONEY), ("currency", S), ("created_at", TS), *CTX),
    "settlement_events": _schema(
        ("id", S), ("settlement_id", S), ("status", S), ("reason", S), ("tx_hash", S),
        ("block_number", T.LongType()), ("created_at", TS), *CTX),
    "mpc_signatures": _schema(
        ("id", S), ("settlement_id", S), ("signer_id", S), ("signature_share", S),
        ("signed_at", TS), *CTX),
    "outbox_events": _schema(
        ("id", S), ("aggregate_id", S), ("aggregate_type", S), ("event_type", S), ("topic", S),
        ("payload", S), ("created_at", TS), ("published_at", TS), *CTX),
    "bus_messages": _schema(
        ("topic", S), ("kafka_partition", T.IntegerType()), ("kafka_offset", T.LongType()),
        ("msg_key", S), ("value", S), ("received_at", TS)),
    "api_requests": _schema(
        ("request_id", S), ("received_at", TS), ("method", S), ("path", S), ("credential_id", S),
        ("idempotency_key", S), ("body", S), ("response_code", T.IntegerType()),
        ("response_body", S), ("trace_id", S)),
    "signing_calls": _schema(
        ("id", S), ("settlement_id", S), ("payload_hash", S), ("tx_hash", S), ("requested_at", TS), *CTX),
    "signing_shares": _schema(("round_id", S), ("node_id", S), ("partial_signature", S), ("answered_at", TS)),
    "role_permissions": _schema(("role_name", S), ("permission", S), ("created_at", TS)),
    "actor_roles": _schema(("actor", S), ("role_name", S), ("granted_by", S), ("created_at", TS)),
    "watchlist_entries": _schema(
        ("entity_id", S), ("list_name", S), ("listed_at", TS), ("source", S)),
}

# Tables the jobs write.
AUDIT_EVENTS = _schema(
    ("id", S), ("request_id", S), ("trace_id", S), ("actor", S), ("actor_role", S),
    ("action", S), ("resource_type", S), ("resource_id", S), ("details", S), ("created_at", TS))

RECONCILIATION_RUNS = _schema(
    ("id", S), ("run_type", S), ("status", S), ("total_checked", T.IntegerType()),
    ("mismatches", T.IntegerType()), ("started_at", TS), ("completed_at", TS), *CTX)

RECONCILIATION_MISMATCHES = _schema(
    ("id", S), ("run_id", S), ("mismatch_type", S), ("entity_type", S), ("entity_id", S),
    ("expected_value", MONEY), ("actual_value", MONEY), ("details", S), ("created_at", TS))

DEAD_LETTERS = _schema(
    ("id", S), ("source_table", S), ("source_id", S), ("event_type", S), ("payload", S),
    ("error_message", S), ("retry_count", T.IntegerType()), ("max_retries", T.IntegerType()),
    ("last_retry_at", TS), ("resolved_at", TS), ("created_at", TS))

PROCESSED_EVENTS = _schema(
    ("id", S), ("event_id", S), ("consumer_group", S), ("processed_at", TS))
