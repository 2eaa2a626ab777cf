"""What each store uses beyond theory, in cost, for every inventory item of its weekly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traywise.functions import parsing as P
from traywise.functions import sql_text as S
from traywise.operators import usage_layout as UL
from traywise.schemas import METRIC_HEADERS


def item_loss(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Units and cost used beyond theory per store and item, over all weekly usage reports.

    Every text that has a record of its own in a report's item column is an item. Of several reports for one week
    only the one saved last counts (ties: the greater path; reports not in ``files`` come last), so a second copy of a
    report changes nothing. Reports whose file name states no week all count. Use below theory lowers the loss. Lines
    that never have a cost, such as totals, are left out.

    Returns ``store_id, item, reports, unused_units, unused_cost``.
    """
    headers = [(header, name) for header, name in METRIC_HEADERS if name in ("usage_variance", "usage_variance_usd")]
    records = UL.metric_pivot(UL.labelled_record_cells(cells, items=None, labels=[header for header, _ in headers]), headers).select(
        "store_id", "item", "path", "usage_variance", "usage_variance_usd",
        P.report_week("file").alias("week"), P.report_year("file").alias("year"))
    saved = records.join(files.select("path", "modification_time"), "path", "left")
    without_week = F.when(F.col("week").isNull(), F.col("path")).alias("without_week")
    counted = saved.groupBy("store_id", "item", "year", "week", without_week).agg(
        F.max_by(F.struct("usage_variance", "usage_variance_usd"), F.struct("modification_time", "path")).alias("last"))
    return (counted.groupBy("store_id", "item")
            .agg(F.count("*").alias("reports"),
                 F.round(F.lit(0.0) - F.sum("last.usage_variance"), 2).alias("unused_units"),
                 F.round(F.lit(0.0) - F.sum("last.usage_variance_usd"), 2).alias("unused_cost"))
            .filter(F.col("unused_cost").isNotNull()))


ITEM_LOSS_SQL = UL.usage_layout_sql(items=None) + f"""
, saved AS (
    SELECT r.*, {S.report_week('r.file')} AS week, {S.report_year('r.file')} AS year, f.modification_time
    FROM records r LEFT JOIN workbook_files f ON f.path = r.path
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, item, year, week
                                 ORDER BY modification_time DESC NULLS LAST, path DESC) AS place
    FROM saved
)
SELECT store_id, item, count(*) AS reports, round(-sum(usage_variance), 2) AS unused_units,
       round(-sum(usage_variance_usd), 2) AS unused_cost
FROM ranked WHERE place = 1 OR week IS NULL
GROUP BY store_id, item HAVING count(usage_variance_usd) > 0
"""
"""What :func:`item_loss` returns, over tables registered as views under their names."""
