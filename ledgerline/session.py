"""Session-level settings the operators rely on."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

PRECISION_LOSS = "spark.sql.decimalOperations.allowPrecisionLoss"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str):
    """Hold a session setting for a while, then restore it."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def exact_decimals(spark: SparkSession):
    """Build plans in which decimal(38,18) arithmetic keeps all 18 decimals.

    By default Spark gives ``decimal(38,18) - decimal(38,18)`` the type
    ``decimal(38,17)`` and silently rounds the last digit.  The type of an
    expression is fixed when the DataFrame is analysed, so the setting only has
    to hold while the plan is built; it is restored afterwards.  Overflow beyond
    20 integer digits raises under ANSI mode instead of rounding.
    """
    return session_setting(spark, PRECISION_LOSS, "false")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from the session: ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting, else a ``ledgerline`` folder below the
    session's warehouse (``spark.sql.warehouse.dir``, the cluster's shared table
    storage).  Jobs never fall back to a machine-local temporary folder,
    because executors on other hosts could not see it.
    """
    location = spark.sparkContext.getCheckpointDir()
    if not location:
        location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            location = f"{warehouse.rstrip('/')}/ledgerline-work"
    if not location:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return location.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"
