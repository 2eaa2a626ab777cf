"""Mixing sources to target weights in fixed-length blocks.

The words of each source are laid end to end and packed into blocks of fixed
length. Sources get target sizes by weight. Every output shard draws how many
blocks it takes from each source from a multinomial distribution over what is left
of the targets, and the slots drawn are mapped to blocks through a pseudorandom
permutation per source, so a source is used up before any of its blocks repeats.
Within an output shard, another permutation mixes the blocks of all sources.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from traywise.llm.tables import WHITE_SPACE, running_total, saved

BLOCK_WORDS = 1024
OUTPUT_SHARDS = 64
RANGE_SLOTS = 1_000_000
"""Slots that one row of the plan stands for at most, so that large draws are spread over tasks."""


def target_words(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Split ``share`` times all words by weight, giving no source over ``most`` times its size.

    What a source may not take goes to the others by weight, until none is above its limit.
    """
    limits, targets = most * sizes, np.zeros(len(sizes))
    open_, left = np.ones(len(sizes), bool), share * sizes.sum()
    while open_.any():
        targets[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (targets > limits)
        if not above.any():
            break
        targets[above] = limits[above]
        left -= limits[above].sum()
        open_ &= ~above
    return targets


def draw_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many blocks each output shard (row) takes from each source (column).

    Each shard draws from a multinomial distribution over the slots the sources have
    left, so the columns add up to ``slots`` and no source is overdrawn.
    """
    rng, left, counts = np.random.default_rng(seed), slots.copy(), []
    for shard in range(shards - 1):
        wanted, drawn = round(left.sum() / (shards - shard)), np.zeros_like(left)
        while (missing := wanted - drawn.sum()) > 0:
            free = left - drawn
            drawn += np.minimum(rng.multinomial(missing, free / free.sum()), free)
        counts.append(drawn)
        left = left - drawn
    return np.array([*counts, left])


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Map each index below ``size`` to another one: a pseudorandom permutation for every ``size`` and ``seed``.

    Four Feistel rounds permute the next power of four; an index that lands outside is mapped again.
    """
    half = np.array([((int(n) - 1).bit_length() + 1) // 2 for n in size], np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        high, low = out[todo] >> half[todo], out[todo] & mask[todo]
        for step in range(4):
            mixed = (low + np.uint64(step + 1) + (seed[todo].astype(np.uint64) << np.uint64(20))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            high, low = low, high ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (high << half[todo]) | low
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _blocks_of_slots(batches):
    """Turn ranges of a source's slots into the blocks they take, how many words from its start, and where each goes."""
    for ranges in batches:
        for r in ranges.itertuples():
            slot = np.arange(r.first_slot, r.first_slot + r.slots)
            blocks, full = -(-r.source_size // r.block_words), r.source_size // r.block_words
            turn, place = slot // blocks, slot % blocks
            block = place.copy()
            if full:
                inside = place < full
                block[inside] = permuted(place[inside], np.full(inside.sum(), full), np.full(inside.sum(), r.source_no))
            words_before = turn * r.source_size + np.minimum(place * r.block_words, r.source_size)
            words = np.minimum(r.block_words, r.words - words_before)
            place_in_shard = permuted(r.shard_before + slot - r.first, np.full(len(slot), r.shard_slots), np.full(len(slot), r.shard_seed))
            yield pd.DataFrame({"source_no": r.source_no, "output_shard": r.output_shard, "slot": place_in_shard,
                                "turn": turn, "block": block, "words": words})


def _place_documents(docs: DataFrame, doc_id: str, text: str, source: str, row: str | None, weights: Sequence[float],
                     share: float, most: float, block_words: int, output_shards: int, seed: int) -> DataFrame:
    """One row per piece of a document and slot that takes it; pieces that no slot takes have a null ``slot`` and no words.

    So have documents without words, which have no piece.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("bigint")
    number = F.col(row) if row else F.monotonically_increasing_id()
    sizes = saved(docs.select(F.col(doc_id).alias("doc_id"), number.alias("row_no"), F.col(source).alias("source"), size.alias("size")))
    plan = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .orderBy(F.col("source").asc_nulls_last()).toPandas())
    plan["source_no"] = np.arange(len(plan))
    plan["target"] = target_words(plan["source_size"].to_numpy(float), np.resize(np.array(weights, float), len(plan)), share, most)
    plan["words"] = plan["target"].round().astype("int64")

    used = plan[plan["words"] > 0]
    whole, rest = used["words"] // used["source_size"], used["words"] % used["source_size"]
    slots = (whole * -(-used["source_size"] // block_words) + -(-rest // block_words)).to_numpy("int64")
    counts = draw_counts(slots, output_shards, seed)
    shard_seeds = np.random.default_rng([seed, 1]).integers(1 << 40, size=output_shards)
    draws = used.loc[used.index.repeat(output_shards), ["source_no", "source_size", "words"]].assign(
        output_shard=np.tile(np.arange(output_shards), len(used)), slots=counts.T.ravel(),
        first=(np.cumsum(counts, axis=0) - counts).T.ravel(), block_words=block_words,
        shard_before=(np.cumsum(counts, axis=1) - counts).T.ravel(), shard_slots=np.tile(counts.sum(axis=1), len(used)),
        shard_seed=np.tile(shard_seeds, len(used)))
    ranges = (spark.createDataFrame(draws[draws["slots"] > 0], "source_no int, source_size long, words long, output_shard int, "
                                    "slots long, first long, block_words long, shard_before long, shard_slots long, shard_seed long")
              .withColumn("first_slot", F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1, F.lit(RANGE_SLOTS))))
              .withColumn("slots", F.least(F.lit(RANGE_SLOTS), F.col("first") + F.col("slots") - F.col("first_slot"))))
    taken_blocks = ranges.mapInPandas(_blocks_of_slots, "source_no int, output_shard int, slot long, turn long, block long, words long")

    plan["source"] = plan["source"].astype(object).where(plan["source"].notna(), None)
    sources = spark.createDataFrame(plan[["source", "source_no", "source_size", "target"]],
                                    "source string, source_no int, source_size long, target double")
    known = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = running_total(known.filter("size > 0"), "source_no", "doc_id", F.col("size"))
    length = F.lit(block_words)
    pieces = (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("before") / length),
                                                              F.floor((F.col("before") + F.col("size") - 1) / length))))
              .withColumn("begin", F.greatest(F.lit(0), F.col("before") - F.col("block") * length))
              .withColumn("end", F.least(length, F.col("before") + F.col("size") - F.col("block") * length)))
    overlap = F.greatest(F.lit(0), F.least(F.col("end"), F.coalesce("words", F.lit(0))) - F.col("begin"))
    columns = ["doc_id", "row_no", "source", "size", "source_size", "target"]
    return (pieces.join(taken_blocks, ["source_no", "block"], "left")
            .select(*columns, "output_shard", "slot", "turn", F.col("begin").cast("bigint").alias("block_word"),
                    (F.col("block") * length + F.col("begin") - F.col("before")).cast("bigint").alias("first_word"),
                    overlap.cast("bigint").alias("words"))
            .unionByName(known.filter("size = 0").select(*columns, F.lit(0).cast("bigint").alias("words")), allowMissingColumns=True))


def pack_blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", row: str | None = None,
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, output_shards: int = OUTPUT_SHARDS, seed: int = 0) -> DataFrame:
    """The blocks of the mix, as one row per piece of a document in them.

    Sources, in order of their names with null last, get ``weights`` in turn. The mix holds ``share``
    times all words, and at most ``most`` times the words of any source. ``output_shard`` and ``slot``
    name a block, all of whose words are from one ``source``. From its word ``block_word`` on it holds
    ``words`` of the ``size`` words of the document ``doc_id``, starting with its word ``first_word``;
    both count from 0. ``turn`` tells how often the source was used up before. ``row_no`` is the column
    ``row`` of ``docs``, or else a number that tells rows with the same id apart. The same documents and
    ``seed`` give the same blocks in every run if ids are unique. One row per source passes through
    Spark's driver.
    """
    return (_place_documents(docs, doc_id, text, source, row, weights, share, most, block_words, output_shards, seed)
            .filter("words > 0")
            .select("output_shard", "slot", "source", "block_word", "doc_id", "row_no", "size", "turn", "first_word", "words"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, output_shards: int = OUTPUT_SHARDS, seed: int = 0) -> DataFrame:
    """How many words of each document the blocks of ``pack_blocks`` hold.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, ``target`` of its
    source and ``taken``, where words taken twice count twice. Documents without words take no part.
    """
    return (_place_documents(docs, doc_id, text, source, None, weights, share, most, block_words, output_shards, seed)
            .groupBy("doc_id", "row_no", "size", "source_size", "target").agg(F.sum("words").alias("taken")).drop("row_no"))


def cut_words(text: Column, ranges: Column) -> Column:
    """The parts of a text that hold the given ranges of words, structs of ``first_word`` and ``words``.

    White space stays with the word before it, and at the start of a text with its first word, so that
    the parts of a text that is cut up give it back when joined. A null text has no parts.
    """
    @F.arrow_udf("array<string>")
    def parts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wanted in batches:
            found = []
            for text_, ranges_ in zip(texts, wanted, strict=True):
                if not text_.is_valid:
                    found.append([])
                    continue
                data = text_.as_py().encode()
                codes = np.frombuffer(data, np.uint8)
                word = (codes != 32) & ((codes < 9) | (codes > 13))
                starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
                cuts = np.concatenate([[0], starts[1:], [len(data)]])
                found.append([data[cuts[r["first_word"]]:cuts[r["first_word"] + r["words"]]].decode() for r in ranges_.as_py()])
            yield pa.array(found, pa.list_(pa.string()))

    return parts(text, ranges)


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The words that the blocks of ``pack_blocks`` hold, as rows like those of ``docs``.

    Pieces of a document that follow each other are joined if they are taken in the same turn of its
    source, so a text is cut only where the mix leaves words out. All columns of ``docs`` are kept; those
    other than ``text`` describe the whole document. Documents without words stay once. ``options`` are
    those of ``pack_blocks``.
    """
    rows = saved(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")))
    pieces = pack_blocks(rows, f"row.{doc_id}", f"row.{text}", f"row.{source}", "row_no", **options)
    in_turn = W.partitionBy("row_no", "turn").orderBy("first_word")
    follows = F.lag(F.col("first_word") + F.col("words")).over(in_turn).eqNullSafe(F.col("first_word"))
    ranges = (pieces.select("row_no", "size", "turn", "first_word", "words", (~follows).cast("int").alias("starts"))
              .withColumn("part", F.sum("starts").over(in_turn))
              .groupBy("row_no", "size", "turn", "part").agg(F.min("first_word").alias("first_word"), F.sum("words").alias("words"))
              .groupBy("row_no").agg(F.count_if(F.col("words") == F.col("size")).cast("int").alias("whole"),
                                     F.collect_list(F.when(F.col("words") < F.col("size"), F.struct("first_word", "words"))).alias("cut")))

    whole_text = F.col(f"row.{text}")
    wordless = ~F.coalesce(whole_text, F.lit("")).rlike(f"[^{WHITE_SPACE}]")
    parts = cut_words(F.when(F.size("cut") > 0, whole_text), F.col("cut"))
    return (rows.join(ranges, "row_no", "left").withColumn("whole", F.when(wordless, 1).otherwise(F.col("whole")))
            .filter("whole is not null").withColumn("parts", parts)
            .withColumn("piece", F.explode(F.concat(F.array_repeat(whole_text, F.col("whole")), "parts")))
            .select(F.col("row").withField(text, F.col("piece")).alias("row")).select("row.*"))
