"""What both similarity operators share: shingle sets of texts, comparison with groups of documents, components of links."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traywise.llm.arrow_text import even_batches, split_text
from traywise.llm.tables import WHITE_SPACE, numbered, saved

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 2**64))
SLICE_CHARS = 1 << 17
WORD_END = re.compile(f"[{WHITE_SPACE}]")
GROUP_DOCS, BLOCK_DOCS = 64, 256


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words, with A to Z in lower case; ASCII white space parts words."""
    data = np.frombuffer((" ".join(texts) + " ").encode("utf-8", "surrogatepass"), np.uint8)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    power = np.full(len(data), ODD)
    power[0] = 1
    np.cumprod(power, out=power)
    letters = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letters[lower] * power)])
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    back = np.full(len(data), INVERSE)
    back[0] = 1
    np.cumprod(back, out=back)
    words = mix((sums[ends] - sums[starts]) * back[starts])
    lengths = np.array([len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts])
    yield from np.split(words, np.searchsorted(starts, np.cumsum(lengths)[:-1]))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; of fewer words, the whole sequence as one."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        runs = runs * ODD + words[i:len(words) - size + 1 + i]
    return np.unique(mix(runs))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text in turn; a null text has an empty one.

    Long texts are worked through in slices that end between words, and short ones together, so memory beyond
    the text stays at a few times the set.
    """
    row, words, found = 0, np.empty(0, np.uint64), []

    def whole() -> np.ndarray:
        return found[0] if len(found) == 1 else np.unique(np.concatenate(found)) if found else shingle_set(words, size)

    for rows, parts in even_batches(texts.fill_null(""), lambda t: split_text(t, WORD_END, SLICE_CHARS), SLICE_CHARS):
        for at, more in zip(rows, word_hashes(parts), strict=True):
            if at != row:
                yield whole()
                row, words, found = at, words[:0], []
            words = np.concatenate([words, more])
            if len(words) >= size:
                found.append(shingle_set(words, size))
                words = words[len(words) - size + 1:]
    if len(texts):
        yield whole()


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: ``node`` and ``component`` from edges ``a``, ``b``.

    Every round takes the smallest label among neighbours and then the label of that label, so
    the number of rounds grows with the logarithm of the longest path.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        hooked = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("jump"))
        following = saved(hooked.join(target, "component").select("node", "old", F.least("component", "jump").alias("component")))
        labels = following.drop("old")
        if following.filter("component < old").isEmpty():
            return labels


def similar_groups(sets: DataFrame) -> DataFrame:
    """Deal documents, given as ``node`` and sorted ``tokens``, into groups of 64 with mostly similar ones: ``node`` and ``group``.

    Documents are ordered by their smallest tokens, which similar ones mostly have in common.
    """
    low = [F.get("tokens", F.lit(i)).alias(f"low{i}") for i in range(3)]
    placed = numbered(sets.select("node", F.lit("").alias("all"), *low), "all", ["low0", "low1", "low2", "node"])
    return saved(placed.select("node", F.floor(F.col("place") / GROUP_DOCS).alias("group")))


def _open_groups(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Task function: links between documents and the members of one group, as edges that join the same documents.

    Documents of one component, where that is given, are not compared.
    """
    def link(queries: pa.Table, members: pa.Table) -> pa.Table:
        ids, sizes = members["node"].to_numpy(), members["n"].to_numpy()
        lists = members["tokens"].combine_chunks()
        order = np.argsort(values := lists.flatten().to_numpy(), kind="stable")
        values, owner = values[order], np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())[order]
        known = "component" in members.column_names
        component = members["component"].to_numpy() if known else ids
        own = queries["component" if known else "node"].to_pylist()
        a, b, between = [], [], set()
        for node, apart, n, tokens in zip(queries["node"].to_pylist(), own, queries["n"].to_pylist(), queries["tokens"], strict=True):
            tokens = tokens.values.to_numpy()
            first, last = np.searchsorted(values, tokens, "left"), np.searchsorted(values, tokens, "right")
            count = last - first
            if 100 * np.count_nonzero(count) < percent * n:
                continue
            hits = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            shared = np.bincount(owner[hits], minlength=len(ids))
            linked = np.flatnonzero((100 * shared >= percent * (n + sizes - shared)) & (component != apart)).tolist()
            if linked:
                a.append(node)
                b.append(ids[linked[0]])
                between.update((linked[0], other) for other in linked[1:])
        a += [ids[i] for i, _ in between]
        b += [ids[i] for _, i in between]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def links_with_groups(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Compare documents with groups, given as ``node`` and ``group``, in blocks of about ``BLOCK_DOCS`` documents.

    ``docs`` has ``node``, ``group``, ``n`` (tokens of the document) and ``tokens``, which may leave out those that no other document has.
    A group is opened for a document only if its union of tokens covers ``percent`` of the document's.
    """
    blocks = pairs.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    # Aliases tell the two sides apart, which both come from the same table.
    body = docs.select(*(F.col(c).alias(c) for c in ("node", "n", "tokens")))
    asking = (pairs.join(blocks, "group").select("group", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "node")
              .join(body, "node"))
    asked = (docs.join(blocks, "group")
             .select("group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "node", "n", "tokens"))
    return saved(asking.groupBy("group", "block").cogroup(asked.groupBy("group", "block"))
                 .applyInArrow(_open_groups(percent), "a long, b long"))


def links_between_components(entries: DataFrame, docs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different components that share a key, as edges ``a``, ``b``.

    ``entries`` has ``node``, ``key`` and ``family``, which stands for keys with much the same documents, so that those meet once
    and not once a key. Keys within one component are left out. Of two documents in different components, at least one is
    outside the family's largest component; these are compared with all of the family, in blocks of at most about ``BLOCK_DOCS``.
    """
    placed = entries.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    members = saved(placed.join(mixed, "key", "left_semi").select("family", "node", "component").distinct())
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("docs"))
    blocks = saved(sizes.groupBy("family").agg(F.max_by("component", F.struct("docs", "component")).alias("main"), F.sum("docs").alias("docs"),
                                               F.max("docs").alias("most"))
                   .select("family", "main", *(F.ceil(c / BLOCK_DOCS).cast("int").alias(name) for name, c in (
                       ("inner", F.col("docs")), ("outer", F.col("docs") - F.col("most"))))).filter("outer > 0"))
    rows = members.join(blocks, "family").join(docs.select(*(F.col(c).alias(c) for c in ("node", "n", "tokens"))), "node")
    place, body = F.xxhash64("node"), ["node", "component", "n", "tokens"]

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    asking = rows.filter("component != main").select("family", F.pmod(place, "outer").cast("int").alias("block"), every("inner").alias("other"), *body)
    asked = rows.select(F.col("family").alias("family"), every("outer").alias("block"), F.pmod(place, "inner").cast("int").alias("other"), *(F.col(c).alias(c) for c in body))
    pair = ["family", "block", "other"]
    return saved(asking.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInArrow(_open_groups(percent), "a long, b long"))
