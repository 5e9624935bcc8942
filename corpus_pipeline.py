"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the previous stage kept and
the folder of the tables, and returns the documents it keeps; the last one
returns packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import jaccard_join, language_id, packing, quality
from ledgerline.llm.queries import table, token_ranks
from ledgerline.session import run_dir

#: Nearness to a language's profile below which a text counts as in none of them.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that ``docs`` names."""
    return language_id.keep_identified(docs, language_id.fit_profiles(docs), least_score=LEAST_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score like those labelled as good."""
    statistics = quality.document_statistics(docs, keep=["doc_id"])
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(statistics.join(labels, "doc_id").checkpoint())
    return quality.keep_good(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or one without an id if none has any.

    Rows with the same id and the same text are copies, of which one stays.  Rows
    that share only the id, or have none, are judged by their texts."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("digest"))
    rows = docs.withColumn("_key", key)
    groups = jaccard_join.near_duplicate_groups(rows, doc_id="_key")
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return rows.dropDuplicates(["_key"]).join(kept, "_key", "left_semi").select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids, packed into sequences."""
    pieces = f"{run_dir(spark, 'corpus-pipeline')}/pieces"
    packing.token_pieces(docs, token_ranks()).write.option("compression", "zstd").parquet(pieces)
    return packing.pack_sequences(spark.read.parquet(pieces))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``, each result written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        kept = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
