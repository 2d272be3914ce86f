"""Ready-to-run jobs over a folder with the corpus tables ``documents`` and
``embeddings`` as Parquet. Each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import collocations, decomposition, divergence, language, mixing, packing, quality, repeats, secret_scan, simhash, token_counts, token_shards, top_products
from shelfscope.llm.storage import new_path
from shelfscope.llm.words import word_count


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), top_products.quantized(F.col("embedding")).alias("vector"))
    return top_products.top_products(vectors, F.col("id") % 100 == 0)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), token_counts.token_count(F.col("text"), _vocabulary()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to shard files and reads them back."""
    docs, out = _table(spark, folder, "documents"), new_path(spark, "token-ids")
    token_shards.write_token_ids(docs, out, _vocabulary(), end_id=2, shards=token_shards.shards_for(docs))
    return token_shards.read_token_ids(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def document_lengths(docs: DataFrame) -> DataFrame:
    """Tokens of each document with an end token; 0 for one without any text."""
    n = token_shards.encoded_length(F.col("text"), _vocabulary())
    return docs.select("doc_id", n.alias("n")).select("doc_id", F.when(F.col("n") > 0, F.col("n") + 1).otherwise(0).alias("size"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to the sources' targets takes, and
    from which place in the mix."""
    taken = mixing.words_taken(mixing.mixed_blocks(document_sizes(_table(spark, folder, "documents"))))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    found = quality.judged(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    told = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*told, *[c for c in found.columns if c not in told])


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of several lengths."""
    return packing.packed(document_lengths(_table(spark, folder, "documents")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that
    name theirs; ``held_out`` marks the other quarter."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = language.learn(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), languages).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score", "told.ambiguous")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string that could be a credential, and whether it is one."""
    return secret_scan.secrets(_table(spark, folder, "documents"), secret_scan.starter_findings(spark))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes or more that
    an earlier one holds."""
    return repeats.without_repeats(_table(spark, folder, "documents"), keep_text=False).withColumnRenamed("kept", "kept_sha256")


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"), least=30, most=2000)


def unpadded_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids as sequences of power-of-two lengths, by
    length, and tells where each of them lies."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = decomposition.sequences(_table(spark, folder, "documents"), vocabulary, end_id=0, longest=1024)
    written = decomposition.write_buckets(found, new_path(spark, "sequences"))
    # A sequence holds one piece, so each piece starts its sequence.
    return written.select("doc_id", "start", F.col("length").cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("bigint").alias("offset"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each language's sources differ, and the terms typical of each."""
    return divergence.source_divergence(_table(spark, folder, "documents"), least_documents=30, most_terms=50)
