"""The corpus pipeline: from raw documents to the tokens of those worth training on.

Toxic documents are dropped first, then exact copies, then all but one of each
group of near duplicates. What is left is sampled to wanted shares of source,
language and topic, and encoded. Each stage reads what the one before wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm import bpe, copies, mixing, shingles, toxicity
from wattsight.llm.corpus import corpus_table, written


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a model learnt from the ``labels`` table."""
    model = toxicity.trained(spark, docs, corpus_table(spark, sf_dir, "labels"))
    return toxicity.scored(docs.select("*"), model).where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one row of those that repeat it; rows without an identifier stay.

    Where an identifier has several texts, each is judged for itself.
    """
    groups = written(spark, copies.copy_groups(spark, docs).where("doc_id IS NOT NULL").select("doc_id", "text_sha256", "kept"), "copy-groups")
    content = docs.withColumn("copied_text", F.sha2(copies.without_blanks(), 256))
    same = lambda rows: (content["doc_id"] == rows["doc_id"]) & (content["copied_text"] == rows["text_sha256"])
    dropped = groups.where("NOT kept")
    repeated = groups.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").drop("count")
    single = content.join(dropped, same(dropped), "left_anti")
    if not repeated.isEmpty():
        once = content.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "copied_text"])
        single = single.join(repeated, same(repeated), "left_anti").unionByName(once)
    return single.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles, similar from 80 percent on."""
    dropped = shingles.similar_groups(spark, docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that their tokens follow the wanted shares; rows without an identifier are not drawn."""
    drawn = mixing.mixed_documents(spark, docs).where("selected").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, lang, token_ids`` of each document."""
    return bpe.encoded(spark, docs.select("doc_id", "source", "lang", "text")).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_duplicates),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each over the written result of the one before."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
