"""Helpers shared by the corpus operators: saved intermediate tables and running totals."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from traywise.config import work_path

WHITE_SPACE = "\\x20\\x09-\\x0D"
"""Space and the ASCII controls from tab to carriage return, for a regular expression's class."""


BATCH_ROWS = 1000
"""Rows that go to a Python worker at a time. Whole texts are long, and a batch is held by Spark and the worker at once."""


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started within send Python workers at most ``BATCH_ROWS`` rows at a time; fewer if the session says so."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and not the whole lineage, and joins see real sizes.
    """
    path = work_path(df.sparkSession, "corpus")
    with small_batches(df.sparkSession):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_slice(key: Column | str, slices: int) -> Column:
    """A pseudorandom slice number from 0 to ``slices`` - 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")


def running_total(df: DataFrame, group: str, key: str, value: Column, slices: int = 256) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows of a group are ordered by a hash slice of ``key``, then ``key``. Slice sums
    are added up first, so a group's rows are spread over ``slices`` windows and one
    group that holds most rows does not end up in one task. ``group`` must not be null.
    """
    df = df.withColumn("_value", value).withColumn("_slice", hash_slice(key, slices))
    earlier = W.partitionBy(group).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    starts = (df.groupBy(group, "_slice").agg(F.sum("_value").alias("_sum"))
              .select(group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = W.partitionBy(group, "_slice").orderBy(key).rowsBetween(W.unboundedPreceding, -1)
    return (df.join(starts, [group, "_slice"])
            .withColumn("before", F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_value", "_slice", "_start"))


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Save the rows with ``place``: their position from 0 within ``group``, in ascending ``order``, nulls first.

    Rows are dealt to tasks by ranges of group and order, and each range starts where the rows before it end, so
    a group that holds most rows is spread over many ranges. Rows equal in ``order`` are placed in any order.
    ``group`` must not be null.
    """
    ranged = saved(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    earlier = W.partitionBy(group).orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "_range").agg(F.count("*").alias("_rows"))
              .select(group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    within = W.partitionBy(group, "_range").orderBy(*order)
    placed = ranged.withColumn("_row", F.row_number().over(within) - 1).join(starts, [group, "_range"])
    return saved(placed.withColumn("place", F.col("_start") + F.col("_row")).drop("_range", "_row", "_start"))
