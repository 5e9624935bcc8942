"""The package's operators applied to whole tables.

Every function takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm import (
    hilbert_search, jaccard_join, kd_search, language_id, manifest, orchard, packing, pseudo_likelihood, quality,
    sharding, unigram_pieces, url_rules, warc,
)
from ledgerline.session import run_dir
from ledgerline.sources.tables import table_path


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One corpus table with the columns its files hold."""
    return spark.read.parquet(table_path(location, name))


def id_remainder(column: str, modulus: int) -> Column:
    """A fixed split of rows: checksum of the id's digits modulo ``modulus``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, location, "documents").withColumn("held_out", id_remainder("doc_id", 4) == 2)
    profiles = language_id.fit_profiles(docs.filter(~F.col("held_out")))
    return language_id.identify_languages(docs, profiles, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs = table(spark, location, "documents").withColumn("held_out", id_remainder("doc_id", 5) == 0)
    statistics = quality.document_statistics(docs, keep=["doc_id", "held_out"]).checkpoint()
    labels = table(spark, location, "labels").select("doc_id", "quality")
    model = quality.fit_quality(statistics.filter(~F.col("held_out")).join(labels, "doc_id"))
    return quality.score_quality(statistics, model)


def token_ranks() -> str:
    """The vocabulary file in the folder that the ``TOKENIZER_DIR`` environment variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 tokens, with a checksum in place of each piece's ids."""
    pieces = packing.token_pieces(table(spark, location, "documents"), token_ranks())
    return packing.pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint())


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return jaccard_join.near_duplicate_groups(table(spark, location, "documents"))


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents shuffled into 16 shards with row counts at most one apart."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    return sharding.shard_rows(docs).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page as its WARC record says after writing all pages and reading the archives back."""
    archives = run_dir(spark, "web-archives")
    warc.write_archives(table(spark, location, "pages"), archives)
    return warc.read_pages(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                   "refers_to")


def embedding_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Id and vector of every embedding."""
    return table(spark, location, "embeddings").select("vec_id", F.col("embedding").alias("vector"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest embeddings found by cosine for every fiftieth one."""
    vectors = embedding_vectors(spark, location)
    return hilbert_search.nearest_by_curves(vectors, vectors.filter("vec_id % 50 = 0"))


def largest_embedding_products(spark: SparkSession, location: str) -> DataFrame:
    """The five embeddings with the largest whole-number inner products for every fiftieth one."""
    vectors = embedding_vectors(spark, location)
    return kd_search.largest_products(vectors, vectors.filter("vec_id % 50 = 0"))


def document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its exact text."""
    model = unigram_pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = unigram_pieces.encode_pieces(table(spark, location, "documents"), model, keep=["doc_id"])
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip")


def document_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the whole corpus."""
    return pseudo_likelihood.score_documents(table(spark, location, "documents"))


#: Sites and their sections to take or leave out: the organisations' pages, but not some of one site; the French
#: pages of companies, but not the German ones.
URL_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def judged_pages(spark: SparkSession, location: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, and by which rule."""
    pages = table(spark, location, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def document_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Merkle root and proof of every document by language, and whether a copy passes its proof.

    In the copy, the length of every seventh document or so is off by one."""
    docs = table(spark, location, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.when(id_remainder("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", manifest.row_digest(*fields).alias("leaf"), "n_chars", "source", "text").select(
        "doc_id", "lang", "leaf", "source", "text", changed.alias("n_chars")).select(
        "doc_id", "lang", "leaf", manifest.row_digest(*fields).alias("copied_leaf"))
    proven = manifest.build_manifest(leaves, "leaf", "lang", "doc_id")
    return (proven.withColumn("folded_root", manifest.folded_root(F.col("copied_leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(F.concat_ws("", F.flatten("proof.others")), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def embedding_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster of every embedding after five rounds over 40 centroids."""
    return orchard.cluster_vectors(embedding_vectors(spark, location))
