"""Prepares a corpus for training: filters documents and turns them into tokens.

Each stage takes what the one before it kept.  Toxic documents, documents in
no known language, near-duplicates but one of each group, and documents that
hold benchmark items go; what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetscope.llm import byte_pairs, languages, simhash, toxicity
from budgetscope.llm.decontamination import contained_items
from budgetscope.llm.jobs import SHINGLE_WORDS, held_out, tokenizer_file
from budgetscope.llm.storage import written
from budgetscope.session import bound_batches
from budgetscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier not toxic than toxic.  Null is like an empty text, which has no insult and stays."""
    bound_batches(spark)
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.learn_toxicity(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents close to one of the languages that the labelled documents are in.  Null and texts without letters have no language and go."""
    bound_batches(spark)
    model = languages.learn_languages(docs)
    return docs.where(languages.language(F.col("text"), model)["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; rows without an id stay, rows that share one count once."""
    bound_batches(spark)
    kept = simhash.near_duplicate_groups(docs, SHINGLE_WORDS).select(F.col("component_id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  A document without an id is told by its text; null and empty texts stay."""
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)))
    leaks = contained_items(keyed, read_table(spark, sf_dir, "benchmark"), doc_id="_key").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(leaks, "_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document as little-endian unsigned 32-bit integers, and their number.  Null and empty texts have none."""
    bound_batches(spark)
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = docs.select("doc_id", "lang", "source", byte_pairs.token_ids(F.col("text"), ranks).alias("ids"))
    return ids.withColumn("n_tokens", byte_pairs.token_count(F.col("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is stored and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
