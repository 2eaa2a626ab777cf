"""Reading CSV folders under a declared schema."""

from pyspark.sql import types as T

from traywise.sources.tables import scan_csv, sink_csv


def test_numbers_may_carry_spaces(spark, tmp_path):
    (tmp_path / "weekly.csv").write_text("actual_usage,week,file\n -35.0, 7, a b\n,,c\n")
    schema = T.StructType([T.StructField("actual_usage", T.DoubleType()), T.StructField("week", T.IntegerType()),
                           T.StructField("file", T.StringType())])
    rows = scan_csv(spark, str(tmp_path), schema)
    assert rows.schema == schema
    assert [tuple(r) for r in rows.collect()] == [(-35.0, 7, " a b"), (None, None, "c")]


def test_line_breaks_and_empty_texts_come_back(spark, tmp_path):
    texts = ["", None, "a\nb", "\r\n", "5%", "%0A", "%250A", "%25", "%00", "%\n25", "%2525", " x ", 'say "hi", ok', "%%0D\r"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    sink_csv(table, str(tmp_path / "csv"))
    assert dict(map(tuple, scan_csv(spark, str(tmp_path / "csv"), table.schema).collect())) == dict(enumerate(texts))
