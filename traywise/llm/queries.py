"""The corpus operators applied to the ``documents`` table: one function of (spark, tables_dir) each."""

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traywise.llm import (byte_bpe, exact_dedup, fill_in_middle, jaccard_join, language_id, line_quality, merkle_manifest, mixing,
                          near_dedup, repeated_passages, sharding, token_counts)
from traywise.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 4096
SHARDS = 40


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of 4096 holds."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return (docs.select("doc_id", n_bytes.alias("n_bytes"), token_counts.count_tokens("text", model).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays of all texts equal up to white space."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in 40 shards, and its shard if there were one more.

    ``law`` says what holds: a document's key and the number of shards decide its shard.
    """
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    grown = sharding.rendezvous_shard("doc_id", [1.0] * (SHARDS + 1))
    return (sharding.assign_shards(records, "doc_id", [1.0] * SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    F.col("slot").cast("bigint").alias("slot"), grown.alias("grown_shard")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources with weights 5, 2, 1 in turn takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def _held_out(doc_id: str = "doc_id"):
    """A third of the documents, chosen by their ids, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from the ids that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.filter(~_held_out()), "doc_id", "text", "lang")
    return (docs.select("doc_id", _held_out().alias("held_out"), language_id.predict("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that learned from the labelled ids that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    labelled = docs.filter(~_held_out()).select("doc_id", "text").join(labels, "doc_id")
    model = line_quality.train(labelled, "doc_id", "text", "quality")
    return (docs.select("doc_id", _held_out().alias("held_out"), line_quality.quality("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_byte_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document to byte-level tokens and decode them again, with digests of ids and bytes."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", byte_bpe.round_trip_digests("text", ranks).alias("found")).select("doc_id", "found.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 80% of their pairs of neighbouring words."""
    return near_dedup.find_near_copies(read_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier in the corpus."""
    cut = repeated_passages.cut_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash all documents into one root, and show for a third of them that lower-casing the text would be noticed."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lower).otherwise(F.col("text"))
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "lang", *(
        merkle_manifest.row_digest(["doc_id", "source", "lang", "n_chars", text]).alias(name) for text, name in (("text", "leaf"), (altered, "changed"))))
    proved = merkle_manifest.build_manifest(rows, "lang", "doc_id", "leaf", "changed")
    return proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn half of the documents into fill-in-the-middle examples, with digests of each example and of the text rebuilt from it."""
    made = (read_table(spark, tables_dir, "documents").select("doc_id", fill_in_middle.fill_in_middle("text", "doc_id").alias("made"))
            .select("doc_id", "made.*"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore("output", "form"), 256).alias("restored_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their runs of four words."""
    return jaccard_join.join_similar(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)
