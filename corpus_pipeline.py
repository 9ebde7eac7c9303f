"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the tables.  Toxic documents go first, then exact copies, then near duplicates; sources
are mixed to their target weights, and the mix is encoded.  ``run`` applies the stages to
the table ``documents``; every stage's result is written as Parquet and read again, so a
failure costs one stage at most.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxcast.llm import bpe, exact_dedup, jaccard_join, source_mix, toxicity
from wxcast.llm.queries import vocabulary_path
from wxcast.llm.storage import stored
from wxcast.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model fitted on the labelled ones."""
    model = toxicity.train_severity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.severity_function(model)("text")["toxic"] < toxicity.TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text; repeated rows go too, and so do rows without an id."""
    # First, so that no row without an id is the one that stays of its group.
    docs = docs.where(F.col("doc_id").isNotNull())
    groups = exact_dedup.exact_groups(docs).where("kept").select("doc_id", F.col("text_sha256").alias("_digest"))
    return (
        docs.withColumn("_digest", exact_dedup.text_digest(F.col("text")))
        .join(groups, ["doc_id", "_digest"], "left_semi")
        .dropDuplicates(["doc_id", "_digest"])
        .select(docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates.

    Rows that share an id but not a text count as documents of their own; rows without an id go.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    # A number for each id and text, since the join below must not confuse texts of one id.
    numbered = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    named = groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    return numbered.join(first, "_row", "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    sized = stored(
        docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size")), "document-sizes"
    )
    cuts, few = source_mix.source_cuts(sized)
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    taken = source_mix.with_copies(rows, cuts, few).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    encode, _ = bpe.bpe_functions(spark, vocabulary_path())
    encoded = docs.select("doc_id", "lang", "source", encode("text").alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
