"""Column profiles that are kept for each part of a growing table and merged when read.

A part's profile is a handful of rows: counts, sums and two sketches for each column, one for distinct
values (HyperLogLog) and one for quantiles (KLL). Both merge without loss beyond their own error, so the
whole table's profile never needs the rows of parts that were profiled before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions import columns as C

#: Size of the distinct-value sketch (2^14 places: 0.8% standard error) and of the quantile sketch (0.4% of ranks).
DISTINCT_BITS, QUANTILE_SIZE = 14, 800


def part_profiles(rows: DataFrame, part: str) -> DataFrame:
    """One row for each value of the column ``part`` and each other column, with mergeable figures.

    NULL and NaN count as missing. Numbers are also summed and sketched as doubles; of other columns
    only the distinct values are counted. The rows are read once and grouped as they are: with a row
    for each value there would be more groups than Spark keeps sketches for, and it would sort them all.
    """
    entries = []
    for f in rows.schema.fields:
        if f.name == part:
            continue
        value = F.when(C.present(f.name, f.dataType), F.col(f"`{f.name}`"))
        number = value.cast("double") if C.is_numeric(f.dataType) else F.lit(None).cast("double")
        # -0.0 and 0.0 are one value
        text = value + F.lit(0.0) if C.is_floating(f.dataType) else value
        distinct = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(text)), F.lit(DISTINCT_BITS))
        entries.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(C.is_numeric(f.dataType)).alias("numeric"), F.count("*").alias("n"),
            F.count_if(value.isNull()).alias("n_missing"), distinct.alias("distinct"), F.min(number).alias("min"), F.max(number).alias("max"),
            F.sum(number).alias("sum"), F.kll_sketch_agg_double(number, F.lit(QUANTILE_SIZE)).alias("quantiles")))
    return rows.groupBy(part).agg(F.array(*entries).alias("_profiles")).select(part, F.inline("_profiles"))


def store_profiles(rows: DataFrame, part: str, path: str) -> None:
    """Profile the parts that ``rows`` holds and replace theirs under ``path``; other parts stay as they are."""
    profiles = part_profiles(rows, part).repartition(part)
    profiles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def read_profiles(spark: SparkSession, path: str, part: str) -> DataFrame:
    """The profile of every stored part, and of all together with a NULL part, from the stored profiles alone.

    ``n``, ``n_missing``, ``min``, ``max`` and ``mean`` are exact, ``n_distinct`` and ``median`` within the
    sketches' error. Whatever a column has no value for is NULL, but ``n_distinct`` is 0.
    """
    stored = spark.read.schema(f"column string, numeric boolean, n long, n_missing long, distinct binary, min double, max double, "
                               f"sum double, quantiles binary, `{part}` string").parquet(path)
    each = stored.select(F.explode(F.array(F.col(part), F.lit(None).cast("string"))).alias("_part"), *[c for c in stored.columns if c != part])
    merged = each.groupBy("_part", "column", "numeric").agg(
        F.sum("n").alias("n"), F.sum("n_missing").alias("n_missing"), F.hll_union_agg("distinct").alias("distinct"), F.min("min").alias("min"),
        F.max("max").alias("max"), F.sum("sum").alias("sum"), F.kll_merge_agg_double("quantiles").alias("quantiles"))
    known = F.col("n") - F.col("n_missing")
    some = F.col("numeric") & (known > 0)
    return merged.select(
        F.col("_part").alias(part), "column", "n", "n_missing",
        F.when(known > 0, F.hll_sketch_estimate("distinct")).otherwise(0).cast("long").alias("n_distinct"), "min", "max",
        F.when(some, F.col("sum") / known).alias("mean"), F.when(some, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))).alias("median"))
