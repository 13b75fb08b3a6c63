"""Numbering of rows in a total order, with every column written."""

from pyspark.sql import functions as F

from tabsmith.functions.ordering import with_group_position


def test_numbering_keeps_every_row_and_gives_each_its_own_number(spark, tmp_path):
    n = 300_000
    rows = spark.range(n).select("id", (F.col("id") % 3).alias("g"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    with_group_position(rows, ["g"], [F.col("text")], "k").write.parquet(str(tmp_path / "numbered"))
    got = spark.read.parquet(str(tmp_path / "numbered"))
    assert got.count() == n
    per = got.groupBy("g").agg(F.count_distinct("k").alias("n"), F.min("k").alias("least"), F.max("k").alias("most")).collect()
    assert all(r.n == r.most == n // 3 and r.least == 1 for r in per)
