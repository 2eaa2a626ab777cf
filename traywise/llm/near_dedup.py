"""Near-duplicate documents by one-permutation MinHash and star-shaped candidate edges.

One hash of every shingle fills the bins of a signature. An empty bin copies the first
filled bin in a random order of its own (optimal densification). Bands of bins form
buckets, and each bucket links its members to one centre instead of to each other.
The centre is the member that shares most buckets with others, usually the text
that the others were copied from. Candidates are confirmed on full shingle sets.
Members of a bucket that the stars leave in different components are then compared in blocks,
and only with blocks that hold enough of their shingles, so no link between candidates is lost.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traywise.llm.linking import ODD, components, links_between_components, mix, shingle_sets
from traywise.llm.tables import saved

BANDS, BAND_BINS = 60, 8
"""At a similarity of 0.8, two documents share no bucket with a chance of about 2 in 100,000."""
BINS = BANDS * BAND_BINS


def bin_orders() -> np.ndarray:
    """For each bin, the place of every bin in the order in which it looks for a filled one."""
    return np.random.default_rng(0).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)


def bucket_keys(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The bucket of each band for a sorted, non-empty set of shingle hashes."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    filled, signature = bins[first].astype(np.int64), np.zeros(BINS, np.uint64)
    signature[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        signature[empty] = shingles[first][orders[empty][:, filled].argmin(1)]
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_BINS).T:
        keys = mix(keys * ODD + column)
    return keys


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = bin_orders()
        for batch in batches:
            sizes, names, buckets = [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
                buckets.append(bucket_keys(shingles, orders).astype(np.int64) if len(shingles) else [])
            yield pa.record_batch({"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(names, pa.binary()),
                                   "buckets": pa.array(buckets, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, buckets array<long>")


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [shingles.astype(np.int64) for shingles in shingle_sets(part.column(1), shingle_words)]
                yield pa.record_batch({"node": part.column(0), "tokens": pa.array(found, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(sets, "node long, tokens array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are alike enough."""
    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).select("a", "b"))


def find_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """Group documents that are linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that can be
    reached over links, its own included) and ``kept``. Texts without words, null included, have no shingles
    and no links. Ids are whole numbers; repeated rows get equal results. A row with a null id gets null for ``kept``,
    and for ``component_id`` unless another row has the same shingles. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = saved(_signatures(docs, shingle_words))
    # Documents with equal sets are one node, so exact copies add no candidates.
    nodes = saved(signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n")))
    entries = (signed.join(nodes.select("node", "n"), signed["doc_id"] == nodes["node"], "left_semi").distinct()
               .select(F.col("doc_id").alias("node"), "n_shingles", F.explode("buckets").alias("bucket")))
    crowded = saved(entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"))
    members = saved(entries.join(crowded, "bucket"))
    common = members.groupBy("node").agg(F.sum("members").alias("company"))
    centres = saved(members.join(common, "node").groupBy("bucket")
                    .agg(F.min(F.struct(-F.col("company"), "node", "n_shingles")).alias("first")))
    families = saved(members.join(centres, "bucket").select(
        F.col("first.node").alias("centre"), F.col("first.n_shingles").alias("n_centre"), "node", "n_shingles").distinct())
    sets = saved(_shingle_sets(docs.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), shingle_words)
                 .dropDuplicates(["node"]))

    alike = F.least("n_shingles", "n_centre") * 100 >= F.greatest("n_shingles", "n_centre") * percent
    stars = saved(families.filter((F.col("node") != F.col("centre")) & alike).select(F.col("centre").alias("a"), F.col("node").alias("b")))
    found = components(saved(_confirmed(stars, sets, percent)))
    entries = members.join(centres, "bucket").select("node", F.col("bucket").alias("key"), F.col("first.node").alias("family"))
    late = links_between_components(entries, sets.withColumn("n", F.size("tokens").cast("long")), found, percent)
    stars_of_components = found.select(F.col("component").alias("a"), F.col("node").alias("b"))
    merged = components(saved(late.unionByName(stars_of_components)))

    by_set = nodes.join(merged, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all columns of ``docs``."""
    dropped = find_near_copies(docs, doc_id, text, shingle_words, percent).filter(~F.col("kept"))
    return docs.join(dropped.select(F.col("doc_id").alias(doc_id)), doc_id, "left_anti")
