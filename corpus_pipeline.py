"""From raw documents to training tokens in five stages.

Each stage is a function of (spark, docs, tables_dir): it gets the documents that the stage
before it kept and returns those that it keeps, with the same columns. The last one returns tokens.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traywise.llm import byte_bpe, exact_dedup, line_quality, mixing, near_dedup
from traywise.llm.queries import RANKS_FILE
from traywise.llm.tables import saved
from traywise.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines look bad to a model trained on the labelled ones."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = line_quality.train(docs.select("doc_id", "text").join(labels, "doc_id"), "doc_id", "text", "quality")
    return docs.filter(line_quality.quality("text", model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents that are equal up to white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents linked by at least 80% shared runs of five words."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents or parts of them so that the sources' words come to their target shares."""
    return mixing.mix_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, and whether decoding them gives the text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = docs.select("doc_id", "lang", "source", "text", byte_bpe.encode(F.coalesce("text", F.lit("")), ranks)["ids"].alias("ids"))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                          (byte_bpe.decode("ids", ranks) == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, saving what each one returns before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
