"""Every figure a store's day ever had across workbook revisions, with the time it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traywise.operators import projection_layout as PL
from traywise.schemas import PLAN_COLUMNS
from traywise.sources import keyed_table as KT

FIGURES = ["total_sales", *PLAN_COLUMNS]
REVISION = {"keys": ["store_id", "date", "modification_time"], "order": ["path"]}
"""One revision per store, day and save time; of workbooks saved at the same time the greatest path counts."""


def merge_revisions(root: str, candidates: DataFrame) -> None:
    """Add the daily figures of newly read workbooks to the revisions at ``root``, which need not exist yet.

    Workbooks may come late, in any order and more than once. Those without a save time are left out.
    """
    KT.merge_keyed(root, candidates.filter(F.col("modification_time").isNotNull()).select(
        "store_id", "date", "modification_time", "path", *FIGURES), **REVISION)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The figures of each store and day in the order in which they became known.

    A revision that repeats the figures before it adds no row; figures that return after a change do. The rows with
    ``valid_from <= t`` and ``valid_to`` null or after ``t`` are the daily sales as known at time ``t``.

    Returns ``store_id, date, valid_from, valid_to`` and the figures.
    """
    in_time = Window.partitionBy("store_id", "date").orderBy("modification_time")
    figures = F.struct(*FIGURES)
    changes = (KT.read_merged(spark, root, **REVISION)
               .withColumn("same", figures.eqNullSafe(F.lag(figures).over(in_time)))
               .filter(~F.col("same")))
    return changes.select("store_id", "date", F.col("modification_time").alias("valid_from"),
                          F.lead("modification_time").over(in_time).alias("valid_to"), *FIGURES)


DAILY_SALES_HISTORY_SQL = PL.PROJECTION_LAYOUT_SQL + f"""
, revisions AS (
    SELECT c.store_id, c.date, f.modification_time, {", ".join(FIGURES)}
    FROM candidates c JOIN workbook_files f ON f.path = c.path
    QUALIFY row_number() OVER (PARTITION BY c.store_id, c.date, f.modification_time ORDER BY c.path DESC) = 1
), changes AS (
    SELECT * FROM revisions
    WINDOW w AS (PARTITION BY store_id, date ORDER BY modification_time)
    QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in FIGURES)}
)
SELECT store_id, date, modification_time AS valid_from,
       lead(modification_time) OVER (PARTITION BY store_id, date ORDER BY modification_time) AS valid_to,
       {", ".join(FIGURES)}
FROM changes
"""
"""What the history holds after all workbooks are merged, over tables registered as views under their names."""
