"""Position, predecessor and running totals of each row within its key, without
sorting any key in one task.

A per-key window puts every row of a key into one task, so a key holding a
large share of all rows (a busy trace, the house treasury account, a
settlement with a long history) would be sorted by a single executor.  When
some key is that large, rows are range-partitioned on ``(key, order...)``: a
hot key is cut into several contiguous ranges that are numbered and summed in
parallel.  Each (partition, key) group is summarised (row count, running-sum
totals, last row), a window over those summaries (at most one row per
partition a key spans) gives each group its offsets and the last row before
it, and a join on the small summary table stitches the pieces together.  The
result equals ``row_number()``, ``lag()`` and running ``sum()`` windows over
the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.functions.joins import materialize

# A key with more rows than this is split across tasks; below it one task sorts it easily.
HOT_KEY_ROWS = 10_000_000


def sequence_within(df: DataFrame, key: str | list[str], order: list[str], carry: list[str],
                    running: list[str] | None = None, partitions: int | None = None,
                    hot_key_rows: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Adds ``seq`` (1-based position within ``key`` by ``order``; the order
    columns must make rows unique within a key), ``prev_<c>`` for each ``carry``
    column (its value on the previous row of the key, null on the first) and
    ``running_<c>`` for each ``running`` column (sum over the key's rows up to
    and including this one).

    A partially aggregated count per key decides the plan: when no key holds
    more than ``hot_key_rows`` rows, one window per key is used; otherwise the
    range-split plan described above.  ``counted`` may name a plain table that holds
    at least ``df``'s rows of each key, so that the count reads only its key columns."""
    keys = [key] if isinstance(key, str) else list(key)
    running = running or []
    limit = HOT_KEY_ROWS if hot_key_rows is None else hot_key_rows
    if (df if counted is None else counted).groupBy(*keys).count().filter(F.col("count") > limit).limit(1).count() == 0:
        w = Window.partitionBy(*keys).orderBy(*order)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select(*df.columns, F.row_number().over(w).cast("int").alias("seq"),
                         *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
                         *[F.sum(c).over(upto).alias(f"running_{c}") for c in running])
    return _split_sequence(df, keys, order, carry, running, partitions)


def _split_sequence(df: DataFrame, keys: list[str], order: list[str], carry: list[str], running: list[str],
                    partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id())
    local_w = Window.partitionBy("_pid", *keys).orderBy(*order)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The partition id depends on range bounds sampled at run time; the numbered
    # pieces are materialized once so the summaries and the rows agree on it.
    local = materialize(ranged.select("*", F.row_number().over(local_w).alias("_lseq"),
                                      *[F.lag(c).over(local_w).alias(f"_lprev_{c}") for c in carry],
                                      *[F.sum(c).over(upto).alias(f"_lrun_{c}") for c in running]))
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carry] or [F.lit(None).alias("_none")]),
                    F.struct(*order))
    groups = local.groupBy("_pid", *keys).agg(F.count("*").alias("_cnt"), last.alias("_last"),
                                              *[F.sum(c).alias(f"_tot_{c}") for c in running])
    group_w = Window.partitionBy(*keys).orderBy("_pid")
    before = group_w.rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        "_pid", *keys,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.lag("_last").over(group_w).alias("_before"),
        *[F.sum(f"_tot_{c}").over(before).alias(f"_base_{c}") for c in running])
    joined = local.join(groups, ["_pid", *keys])

    def prev(c: str) -> Column:
        return F.when(F.col("_lseq") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_lprev_{c}"))

    def run(c: str) -> Column:
        return F.when(F.col(f"_base_{c}").isNull(), F.col(f"_lrun_{c}")).otherwise(
            F.col(f"_base_{c}") + F.col(f"_lrun_{c}"))

    return joined.select(*df.columns, (F.col("_offset") + F.col("_lseq")).cast("int").alias("seq"),
                         *[prev(c).alias(f"prev_{c}") for c in carry],
                         *[run(c).cast(df.schema[c].dataType).alias(f"running_{c}") for c in running])
