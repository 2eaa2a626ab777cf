"""Parquet tables by name, and header CSV folders in and out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables (``{dir}/{name}.parquet``).

    Reading is lazy: later filters and column choices reach the Parquet scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


CODES = "(?=0A|0D|25|00)"
"""What follows a percent sign in the codes that stand for line breaks, percent signs and empty texts in CSV files."""


def _coded(text: Column) -> Column:
    """A text on one line that is never empty, so that a CSV field can hold it beside nulls."""
    marked = F.regexp_replace(text, f"%{CODES}", "%25")
    return F.when(text == "", "%00").otherwise(F.replace(F.replace(marked, F.lit("\n"), F.lit("%0A")), F.lit("\r"), F.lit("%0D")))


def _decoded(text: Column) -> Column:
    broken = F.replace(F.replace(text, F.lit("%0A"), F.lit("\n")), F.lit("%0D"), F.lit("\r"))
    return F.when(text == "%00", "").otherwise(F.regexp_replace(broken, f"%25{CODES}", "%"))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             multi_line: bool = False, coded: bool = True) -> DataFrame:
    """A header CSV folder or file, read under a declared schema.

    Empty fields are null and numbers may carry leading or trailing spaces;
    the schema is never inferred. Text keeps its spaces. Pass ``multi_line``
    when text fields of files from elsewhere hold line breaks (the files are then not split), and
    ``coded=False`` when ``%0A``, ``%0D``, ``%25`` or ``%00`` in them are plain text and not the codes of :func:`sink_csv`.
    """
    def value(field: T.StructField) -> Column:
        if isinstance(field.dataType, whole):
            return F.trim(field.name).cast(field.dataType).alias(field.name)
        text = F.col(f"`{field.name}`")
        return _decoded(text).alias(field.name) if coded and isinstance(field.dataType, T.StringType) else text

    whole = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    as_read = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, whole) else f.dataType)
                            for f in schema.fields])
    return (
        spark.read.schema(as_read)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", multi_line)
        .csv(path)
        .select(*map(value, schema.fields))
    )


def sink_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder, replacing any earlier output.

    Nulls become empty fields; doubles are written as Java's shortest
    round-trip decimal text, so reading back with the same schema returns
    the same values. Column names are written as they are, ``$`` included. Line breaks in
    texts become ``%0A`` and ``%0D`` and an empty text ``%00``, which :func:`scan_csv` undoes.
    """
    texts = {f.name: _coded(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    (
        df.withColumns(texts).write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
