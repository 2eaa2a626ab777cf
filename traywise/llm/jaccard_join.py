"""Similarity join of documents on runs of words, through a matrix of tokens and groups of documents.

A document's tokens are its different runs of words. Two documents whose token sets have a Jaccard
similarity of t share at least t of the tokens of each, which leaves little to compare:

1. Most documents go at once. In any fixed order of tokens, the first tokens of two similar documents
   must overlap, so a document whose first tokens occur nowhere else has no partner.
2. Tokens of the rest are counted. A document with more than a share of 1 - t of tokens of its own has no
   partner, and the others need one common token among their rarest ones.
3. Similar documents are put into groups of 64. The matrix says which groups hold a token among the rarest of
   a member. A document meets a group only if they share such a token, and the group is opened only if its
   union of tokens covers enough of the document; then the members are compared one by one.

Groups are first met through the first group of each token, which joins groups of copies of any size. What
then shares a token but is in another component is compared as well, so no link between components is lost.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traywise.llm.linking import components, links_between_components, links_with_groups, shingle_sets, similar_groups
from traywise.llm.tables import saved

SPARE = 10
"""Percent of a document's tokens by which its first tokens are more than needed, so that several must be shared."""


def _first_tokens(shingle_words: int, percent: int) -> Callable:
    """Task function: each text's number of tokens, the digest of its set and its first tokens in order of their hashes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, first = [], [], []
            for tokens in shingle_sets(batch.column(1), shingle_words):
                n = len(tokens)
                sizes.append(n)
                names.append(hashlib.blake2b(tokens, digest_size=16).digest() if n else None)
                first.append(tokens[:n + max(1, n * SPARE // 100) - -(-n * percent // 100)].astype(np.int64))
            yield pa.record_batch({"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(names, pa.binary()),
                                   "first": pa.array(first, pa.list_(pa.int64()))})
    return find


def _all_tokens(shingle_words: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                tokens = [t.astype(np.int64) for t in shingle_sets(part.column(1), shingle_words)]
                yield pa.record_batch({"node": part.column(0), "tokens": pa.array(tokens, pa.list_(pa.int64()))})
    return find


def _least_overlap(n: Column | str, percent: int) -> Column:
    """How many of ``n`` tokens a similar document shares at least."""
    return F.ceil((F.col(n) if isinstance(n, str) else n) * percent / 100)


def _with_shared_tokens(signed: DataFrame, percent: int) -> DataFrame:
    """The documents, one of each token set, that share enough of their first tokens with others: ``node`` and ``n``."""
    # Shared tokens grow with the corpus, so they are joined by a shuffle at every size.
    tokens = signed.select("doc_id", F.xxhash64("set_id").alias("set"), F.explode("first").alias("token"))
    shared = saved(tokens.groupBy("token").agg(F.min("set").alias("low"), F.max("set").alias("high")).filter("low < high").select("token"))
    counts = tokens.select("doc_id", "token").join(shared.hint("merge"), "token", "left_semi").groupBy("doc_id").agg(F.count("*").alias("shared"))
    wanted = F.greatest(F.lit(1), F.floor(_least_overlap("n_shingles", percent) * SPARE / 100))
    return saved(signed.select("doc_id", "set_id", "n_shingles").join(counts, "doc_id").filter(F.col("shared") >= wanted)
                 .groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n")).drop("set_id"))


def _rarest_tokens(tokens: DataFrame, percent: int) -> DataFrame:
    """The documents whose tokens occur elsewhere often enough, with these ``tokens`` and the ``rare`` ones that decide.

    The rest of a document's tokens cannot reach the least overlap, so a similar one has one of the rare tokens.
    """
    each = tokens.select("node", "n", F.explode("tokens").alias("token"))
    repeated = saved(each.groupBy("token").agg(F.count("*").alias("documents")).filter("documents > 1"))
    found = (each.join(repeated.hint("merge"), "token").groupBy("node", "n")
             .agg(F.array_sort(F.collect_list(F.struct("documents", "token"))).alias("listed"))
             .filter(F.size("listed") >= _least_overlap("n", percent)))
    rare = F.slice("listed", F.lit(1), (F.size("listed") - _least_overlap("n", percent) + 1).cast("int"))
    return found.select("node", "n", F.array_sort(F.col("listed")["token"]).alias("tokens"), rare["token"].alias("rare"))


def _joined(docs: DataFrame, percent: int) -> DataFrame:
    """The component of every document that is linked with another: ``node`` and ``component``."""
    docs = saved(docs.join(similar_groups(docs), "node"))
    entries = saved(docs.select("node", "group", F.explode("rare").alias("key")))
    first = entries.groupBy("key").agg(F.min("group").alias("family"))
    entries = saved(entries.join(first, "key"))
    near = entries.select("node", F.explode(F.array("group", "family")).alias("group")).distinct()
    found = components(links_with_groups(saved(near), docs, percent))
    late = links_between_components(entries, docs, found, percent)
    return components(saved(late.unionByName(found.select(F.col("component").alias("a"), F.col("node").alias("b")))))


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose sets of runs of ``shingle_words`` words have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the smallest id that can
    be reached over links, its own included. Words are parted by ASCII white space, with A to Z in lower case; a text with
    fewer words is one run, and one without words, null included, has none and no links. The result is exact. Ids are
    whole numbers that stand for one text each; repeated rows get equal results, and a row with a null id gets the
    component of its equals, or null. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = saved(docs.mapInArrow(_first_tokens(shingle_words, percent), "doc_id long, n_shingles long, set_id binary, first array<long>"))
    likely = _with_shared_tokens(signed.filter("n_shingles > 0"), percent)
    texts = docs.join(likely.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    tokens = saved(texts.mapInArrow(_all_tokens(shingle_words), "node long, tokens array<long>").join(likely, "node"))
    linked = _joined(saved(_rarest_tokens(tokens, percent)), percent)

    sets = signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    by_set = sets.join(linked, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
