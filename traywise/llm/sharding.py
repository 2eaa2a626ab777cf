"""Sharding by rendezvous hashing of stable record keys over weighted shards.

Every record scores each shard with a hash of its key and the shard number and
goes to the shard with the best score. The shard depends on the key and the
weights only, never on other records, so adding a shard moves just the records
that the new shard wins, and moves them only there.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traywise.llm.tables import running_total


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard number (from 0) that wins the key, in proportion to the shards' weights.

    A shard of weight w scores -w / ln(u) with u uniform on (0, 1); a shard of
    weight 0 wins nothing. A null key is a key like any other: all null keys share a shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
            scores.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(-shard).alias("shard")))
    return (-F.array_max(F.array(*scores))["shard"]).cast("int")


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], shard: str = "shard",
                  slot: str = "slot") -> DataFrame:
    """Add each record's shard and its slot, which counts from 0 without gaps within the shard.

    Repeated keys share a shard and take neighbouring slots. An empty table stays empty.
    """
    placed = records.withColumn(shard, rendezvous_shard(key, weights))
    return running_total(placed, shard, key, F.lit(1)).withColumnRenamed("before", slot)
