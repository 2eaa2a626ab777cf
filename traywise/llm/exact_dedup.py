"""Exact deduplication by deterministic block naming.

A text is cut into blocks of fixed size. Equal blocks get one integer name,
different blocks get different names; then neighbouring names are paired and the
pairs named in turn, until one name stands for the whole document. Two documents
of equal length have the same last name exactly when their texts are equal.

A block's name is its 64-bit hash with the low eight bits replaced by its rank
among the different blocks that share the other 56 bits, in sorted order. The
rank is what makes names free of collisions. Only one copy of each different block
per task is shuffled, so a block that fills a third of the corpus costs no more
than a rare one.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from traywise.llm.tables import WHITE_SPACE, saved

BLOCK_CHARS = 8192
RANKS = 256


def name_blocks(blocks: DataFrame, content: str, hash_bits: int = 56) -> DataFrame:
    """Add ``name``: a bigint that is equal for equal ``content`` and different for different content.

    ``hash_bits`` below 56 makes names share their hash part more often; the result
    stays right as long as no more than 256 different contents share it.
    """
    blocks = blocks.withColumn("_hash", F.shiftleft(F.shiftright(F.xxhash64(content), 64 - hash_bits), 8))
    contents = blocks.select("_hash", content)
    shared = saved(contents.distinct().groupBy("_hash").count().filter("count > 1").select("_hash"))
    order = W.partitionBy("_hash").orderBy(content)
    ranks = saved(contents.join(shared, "_hash", "left_semi").distinct()
                  .withColumn("_rank", F.row_number().over(order) - 1))
    rank = F.coalesce("_rank", F.lit(0))
    full = F.raise_error(F.lit(f"over {RANKS} different blocks share a hash")).cast("bigint")
    named = blocks.join(ranks, ["_hash", content], "left")
    return (named.withColumn("name", F.when(rank < RANKS, F.col("_hash") + rank).otherwise(full))
            .drop("_hash", "_rank"))


def text_identities(texts: DataFrame, block_chars: int = BLOCK_CHARS, hash_bits: int = 56) -> DataFrame:
    """Name whole texts: the input's columns without ``text``, plus ``length`` and ``name``.

    Texts are equal exactly when both ``length`` and ``name`` are equal. ``texts`` has a
    ``text`` column without nulls and a ``row_key`` column that differs between rows with different texts.
    """
    whole = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    others = [c for c in texts.columns if c != "text"]
    blocks = texts.select(*others, F.length("text").alias("length"),
                          F.posexplode(F.when(F.length("text") <= block_chars, F.array("text")).otherwise(whole))
                          .alias("position", "block"))
    named = saved(name_blocks(blocks, "block", hash_bits).drop("block"))
    one_block = F.col("length") <= block_chars
    longest = named.agg(F.max("length")).first()[0] or 0
    level = (named.filter(~one_block).select("row_key", "length", "position", "name").distinct())
    last_names = []
    for step in range(1, math.ceil(math.log2(max(1, math.ceil(longest / block_chars)))) + 1):
        even = F.col("position") % 2 == 0
        pairs = (level.groupBy("row_key", "length", F.floor(F.col("position") / 2).alias("position"))
                 .agg(F.struct(F.max(F.when(even, F.col("name"))).alias("left"),
                               F.max(F.when(~even, F.col("name"))).alias("right")).alias("pair")))
        level = saved(name_blocks(pairs, "pair", hash_bits).drop("pair"))
        done = F.col("length") <= block_chars * 2**step
        last_names.append(level.filter(done).select("row_key", F.col("name").alias("last_name")))
        level = level.filter(~done)
    result = named.filter(F.col("position") == 0).drop("position")
    if not last_names:
        return result
    ends = last_names[0]
    for names in last_names[1:]:
        ends = ends.unionByName(names)
    return (result.join(ends, "row_key", "left")
            .withColumn("name", F.coalesce("last_name", "name")).drop("last_name"))


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS,
                hash_bits: int = 56) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns one row per input row: ``doc_id``, ``keep_id`` (of the copy with the most
    characters before deletion, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. A null text counts as empty, and
    empty texts are copies of each other. Repeated rows are counted, and all rows of
    the kept id are kept. Other columns of ``docs`` are not read.
    """
    original = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.length(original).alias("n_chars"),
                        F.regexp_replace(original, f"[{WHITE_SPACE}]+", "").alias("text"))
    texts = (texts.withColumn("text_sha256", F.sha2("text", 256))
             .withColumn("row_key", F.struct("doc_id", "text_sha256")))
    found = saved(text_identities(texts, block_chars, hash_bits))
    groups = saved(found.groupBy("length", "name")
                   .agg(F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("first"), F.count("*").alias("group_size"))
                   .filter("group_size > 1")
                   .select("length", "name", "group_size", F.col("first.doc_id").alias("keep_id")))
    own = F.coalesce("keep_id", "doc_id")
    return (found.join(groups, ["length", "name"], "left")
            .select("doc_id", own.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    F.col("doc_id").eqNullSafe(own).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay when only one of each group of equal texts is kept, with all their columns.

    Of repeated rows one stays. An id that stands for several texts keeps those that are no copies, and a
    null id is an id like any other.
    """
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    found = find_copies(docs.select(key.alias("key"), F.col(text).alias("text")), "key")
    listed = saved(found.groupBy(F.col("doc_id").alias("key")).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
                   .filter("not kept or rows > 1"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    repeated = rows.join(listed.filter("kept"), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(listed, "key", "left_anti").unionByName(repeated).select("row.*")
