"""Data-quality queries over the store: unique keys, references, column rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality as QA
from ledgerline.sources import read_table

# Keys the store declares unique: (table, key columns).
UNIQUE_KEYS = [
    ("chart_of_accounts", ["code"]),
    ("accounts", ["id"]),
    ("journal_entries", ["id"]),
    ("settlements", ["id"]),
    ("settlement_events", ["id"]),
    ("mpc_signatures", ["id"]),
    ("outbox_events", ["id"]),
    ("api_requests", ["request_id"]),
    ("mpc_signatures", ["settlement_id", "signer_id"]),
    ("role_permissions", ["role_name", "permission"]),
    ("actor_roles", ["actor", "role_name"]),
]

# Foreign keys: (table, column, referenced table, referenced column).
REFERENCES = [
    ("journal_entries", "account_id", "accounts", "id"),
    ("journal_entries", "coa_code", "chart_of_accounts", "code"),
    ("settlements", "sender_account_id", "accounts", "id"),
    ("settlements", "receiver_account_id", "accounts", "id"),
    ("settlement_events", "settlement_id", "settlements", "id"),
    ("mpc_signatures", "settlement_id", "settlements", "id"),
]

# What the quarantine checks besides: feed positions, and roles of actors.
STORE_KEYS = [*UNIQUE_KEYS, ("bus_messages", ["topic", "kafka_partition", "kafka_offset"])]
STORE_REFERENCES = [*REFERENCES, ("actor_roles", "role_name", "role_permissions", "role_name")]


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Key values held by more than one row where the store declares them unique.
    Each table is scanned once, with all of its unique keys in one aggregate."""
    by_table: dict[str, list[list[str]]] = {}
    for t, keys in UNIQUE_KEYS:
        by_table.setdefault(t, []).append(keys)
    return QA.union_all([
        QA.duplicate_keys_of_table(t, read_table(spark, location, t).select(*dict.fromkeys(
            c for keys in key_sets for c in keys)), key_sets)
        for t, key_sets in by_table.items()])


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose reference finds no row in the referenced table.

    One anti-join serves all references to tables that grow.  Chart codes are checked
    apart: the chart is small enough to be broadcast, and a shuffle would send all legs to a few codes."""
    return QA.union_all([QA.dangling_references([
        (t, read_table(spark, location, t), col, target, read_table(spark, location, target), target_col)
        for t, col, target, target_col in REFERENCES if (target == "chart_of_accounts") == small]) for small in (False, True)])


def domain_violations(spark: SparkSession, location: str) -> DataFrame:
    """Rows breaking a column rule: ``table_name, row_id, violations``."""
    return QA.union_all([QA.domain_violations(t, read_table(spark, location, t)) for t in QA.DOMAIN_RULES])


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"concat_ws('|', {', '.join(k)}) AS key_value, count(*) AS occurrences "
    f"FROM {t} GROUP BY {', '.join(k)} HAVING count(*) > 1" for t, k in UNIQUE_KEYS)

ORPHAN_ROWS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{t}' AS table_name, id AS row_id, '{c}' AS column_name, {c} AS value FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL)"
    for t, c, tt, tc in REFERENCES)
