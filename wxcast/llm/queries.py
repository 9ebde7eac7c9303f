"""Jobs over a folder of corpus tables, ``job(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""
from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxcast.llm import (
    bpe,
    centroid_clusters,
    exact_dedup,
    jaccard_join,
    piece_counts,
    posting_lists,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_mix,
    toxicity,
    url_filter,
)
from wxcast.sources.tables import read_table

#: Vocabulary of the encoding and counting jobs.
VOCABULARY = "word_bpe_49k.json"

#: Texts with at least this score count as good.
GOOD_SCORE = 0.7

#: The listed addresses: host, path, verdict.
ADDRESS_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labels outside a held-out quarter of the ids."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    known = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_rules.score_quality(docs, quality_rules.train_rules(docs, known))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, a digest of their spans, and all spans."""
    docs = read_table(spark, root, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.train_network(docs))
    spans = F.col("found")
    return found.select(
        "doc_id",
        *[secret_scan.count_kind(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(F.encode(secret_scan.span_text(F.filter(spans, lambda s: s["kind"] != "model")), "UTF-8"), 256).alias(
            "base_sha256"
        ),
        secret_scan.span_text(spans).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more over five-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return posting_lists.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def address_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return url_filter.judge_addresses(read_table(spark, root, "pages"), rules)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of greedy longest-match word pieces of every document."""
    count = piece_counts.piece_count(spark, vocabulary_path())
    return read_table(spark, root, "documents").select("doc_id", count("text").alias("n_tokens"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken when sources are mixed 5 : 2 : 1 to one and a half times their size."""
    return source_mix.mix_sources(read_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group with equal text."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, root, "documents")
    return toxicity.grade_documents(docs, toxicity.train_severity(docs, read_table(spark, root, "labels")))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair encoding of every document: its length, and digests of the ids and of the text decoded from them."""
    digests = bpe.digest_function(spark, vocabulary_path())
    encoded = read_table(spark, root, "documents").select("doc_id", digests("text").alias("e"))
    return encoded.select("doc_id", "e.*")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that documents before it hold: counts and a digest."""
    docs = read_table(spark, root, "documents")
    plain = repeated_passages.plain_words(F.col("text"))
    whole = docs.select(
        "doc_id",
        repeated_passages.text_mark(F.col("text")).alias("mark"),
        repeated_passages.count_words(plain).alias("n_words"),
        F.sha2(plain, 256).alias("whole_sha256"),
    )
    cut = repeated_passages.without_repeats(docs).select(
        "doc_id",
        "mark",
        repeated_passages.count_words(F.col("kept")).alias("n_kept"),
        F.sha2("kept", 256).alias("cut_sha256"),
    )
    return whole.join(cut, ["doc_id", "mark"], "left").select(
        "doc_id",
        "n_words",
        (F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector after three rounds with 16 centroids, with the clusters' inertia."""
    found, centroids = centroid_clusters.cluster_vectors(read_table(spark, root, "embeddings"))
    sums = {r["cluster"]: int(r["d"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    # One small row per centroid.
    totals = spark.createDataFrame(
        [
            (i, fits(sums.get(i, 0)), fits(sum(sums.values())), sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
            for i, c in enumerate(centroids)
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
