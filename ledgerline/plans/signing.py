"""Signing rounds: decisions, digests to audit recorded hashes, and the shares to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import quorum as Q
from ledgerline.plans.jobs import sign_settlement_job
from ledgerline.session import run_dir
from ledgerline.sources import read_table


def signing_inputs(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The logged rounds and the answers of the signing nodes."""
    rounds = read_table(spark, location, "signing_calls").withColumnRenamed("id", "tx_id")
    shares = read_table(spark, location, "signing_shares").withColumnRenamed("round_id", "tx_id")
    return rounds, shares


def signing_rounds(spark: SparkSession, location: str) -> DataFrame:
    """Each round with its status, number of shares and signers."""
    return Q.signing_rounds(*signing_inputs(spark, location))


def share_digests(spark: SparkSession, location: str) -> DataFrame:
    """Recomputed digest of each successful round, and whether the hash that the caller
    noted down agrees (null where none was noted)."""
    rounds, shares = signing_inputs(spark, location)
    noted = rounds.select("tx_id", F.col("tx_hash").alias("noted_tx_hash"))
    return (Q.share_digests(rounds, shares).join(noted, "tx_id")
            .withColumn("agrees", F.col("tx_hash") == F.col("noted_tx_hash")))


def sign_settlement_requests(spark: SparkSession, location: str) -> DataFrame:
    """Signing job writing to a fresh store below the shared folder."""
    return sign_settlement_job(spark, location, run_dir(spark, "signing"), *signing_inputs(spark, location))


SIGNING_ROUNDS_SQL = """
WITH n AS (SELECT round_id, count(DISTINCT node_id) AS n, list_sort(list(DISTINCT node_id)) AS signers
           FROM signing_shares WHERE partial_signature <> '' GROUP BY round_id)
SELECT id AS tx_id, settlement_id, payload_hash, CASE WHEN n >= 2 THEN 'SIGNED' ELSE 'FAILED' END AS status,
       coalesce(n, 0)::INT AS partials_received, CASE WHEN n >= 2 THEN signers END AS signers
FROM signing_calls LEFT JOIN n ON round_id = id
"""
