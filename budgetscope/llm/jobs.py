"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetscope.llm import byte_pairs, decontamination, languages, lexicon, sharding, simhash, token_counts, toxicity, urls
from budgetscope.session import bound_batches
from budgetscope.sources.tables import read_table

CONTEXT_TOKENS = 512
SHARDS = 24
SHINGLE_WORDS = 3
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by rules or else by the spelling of its URL."""
    return urls.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document and how much of it fits a context of 512 tokens."""
    tokenizer = token_counts.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_budget(F.col("text"), tokenizer, CONTEXT_TOKENS).alias("t"))
    return counted.select("doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "t.fitting_chars")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = read_table(spark, data_dir, "documents").select("doc_id", byte_pairs.token_ids(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", byte_pairs.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(byte_pairs.token_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def lexicon_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids, looked up in a lexicon of the documents' frequent words, and of their text."""
    bound_batches(spark)
    tokenizer = token_counts.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents")
    trip = docs.select("doc_id", lexicon.round_trip(F.col("text"), lexicon.learn_lexicon(docs, tokenizer)).alias("t"))
    return trip.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("t.text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), SHINGLE_WORDS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from labels of four fifths of the documents."""
    bound_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 contiguous shards of nearly equal size, each with 8 bytes of framing."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.balanced_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = languages.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    judged = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), languages.language(F.col("text"), model).alias("l"))
    return judged.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.accepted")
