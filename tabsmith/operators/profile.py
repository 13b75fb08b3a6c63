"""Column profiles of a table: frequencies, cardinality, moments, quantiles.

Every operator takes any DataFrame and returns a tidy frame with one row per
column (or per column and value). Statistics that need distinct values share
one frequency table built in a single pass: the table is unpivoted to
(column, value) rows and counted with a partially aggregated ``groupBy``, so a
value held by a third of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.functions import columns as C
from tabsmith.functions.quantiles import exact_quantiles


def _text_for_distinct(name: str, dt: T.DataType) -> Column:
    # -0.0 + 0.0 is 0.0, so both zeros count as one value
    if C.is_floating(dt):
        return C.value_text_expr(C.q(name) + F.lit(0.0), dt)
    return C.value_text(name, dt)


def frequencies(df: DataFrame) -> DataFrame:
    """(column, value, freq) for every non-missing value of every column."""
    flds = C.fields(df)
    long = C.long_values(df, flds, _text_for_distinct)
    return long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))


def _column_order(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(f.name, i) for i, f in enumerate(df.schema.fields)], "column string, _ord int")


def value_counts(df: DataFrame) -> DataFrame:
    """Frequency and rank of every non-missing value of every column.

    rank 1 is the most frequent value of its column, ties going to the
    smallest value text. The rank is a position in a global sort by
    (column, -freq, value), so a column with billions of distinct values is
    spread over all tasks rather than held in one window partition.
    """
    from tabsmith.functions.ordering import with_sorted_position

    freq = frequencies(df)
    ranked = with_sorted_position(freq, [F.col("column"), F.col("freq").desc(), F.col("value")], "_gpos")
    first = ranked.groupBy("column").agg(F.min("_gpos").alias("_first"))
    return ranked.join(first, "column").select(
        "column", "value", "freq", (F.col("_gpos") - F.col("_first") + 1).cast("bigint").alias("rank")
    )


def _counts(df: DataFrame) -> DataFrame:
    """(column, n, count) per column, from one aggregate over the table."""
    flds = C.fields(df)
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count(F.when(C.present(f.name, f.dataType), F.lit(1))).alias(f"_c{i}") for i, f in enumerate(flds)
    ]
    row = df.agg(*aggs)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column"), F.col("_n").alias("n"), F.col(f"_c{i}").alias("count"))
                    for i, f in enumerate(flds)
                ]
            )
        ).alias("e")
    ).select("e.*")


def cardinality(df: DataFrame) -> DataFrame:
    """Distinct, singleton and missing counts and shares per column."""
    freq = frequencies(df)
    per = freq.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("freq") == 1, F.lit(1))).alias("n_unique"),
    )
    out = _counts(df).join(per, "column", "left").fillna(0, ["n_distinct", "n_unique"])
    return out.select(
        "column",
        F.col("n").cast("bigint").alias("n"),
        F.col("count").cast("bigint").alias("count"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.col("n_unique").cast("bigint").alias("n_unique"),
        F.try_divide(F.col("n_distinct").cast("double"), F.col("count")).alias("p_distinct"),
        F.try_divide(F.col("n_unique").cast("double"), F.col("count")).alias("p_unique"),
        (F.col("n_distinct") == F.col("count")).alias("is_unique"),
        F.try_divide((F.col("n") - F.col("count")).cast("double"), F.col("n")).alias("p_missing"),
    )


def _declared_kinds(df: DataFrame) -> DataFrame:
    rows = []
    for f in df.schema.fields:
        kind = (
            "boolean" if C.is_boolean(f.dataType)
            else "numeric" if C.is_numeric(f.dataType)
            else "string" if C.is_string(f.dataType)
            else "other"
        )
        rows.append((f.name, kind))
    return df.sparkSession.createDataFrame(rows, "column string, _kind string")


def semantic_type_expr(kind: Column, d: Column, c: Column) -> Column:
    """Boolean; numbers with <= 5 distinct are Categorical; strings with <= 50 and under half distinct."""
    return (
        F.when(kind == "boolean", "Boolean")
        .when(kind == "numeric", F.when(d <= 5, "Categorical").otherwise("Numeric"))
        .when(kind == "string", F.when((d <= 50) & (d < c / 2), "Categorical").otherwise("Text"))
        .otherwise("Unsupported")
    )


def semantic_types(df: DataFrame) -> DataFrame:
    """Label each column Numeric, Categorical, Text, Boolean or Unsupported."""
    return typed_cardinality(df).select("column", "n_distinct", "semantic_type")


def typed_cardinality(df: DataFrame) -> DataFrame:
    """``cardinality`` with the semantic type that follows from it."""
    kind = semantic_type_expr(F.col("_kind"), F.col("n_distinct"), F.col("count"))
    return cardinality(df).join(F.broadcast(_declared_kinds(df)), "column").withColumn("semantic_type", kind).drop("_kind")


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN when floating); only columns with some."""
    c = _counts(df)
    return c.select(
        "column",
        (F.col("n") - F.col("count")).cast("bigint").alias("n_missing"),
        F.try_divide((F.col("n") - F.col("count")).cast("double"), F.col("n")).alias("p_missing"),
    ).where(F.col("n_missing") > 0)


def _numeric_fields(df: DataFrame) -> list[T.StructField]:
    return C.fields(df, C.is_numeric)


def _numeric_long(df: DataFrame, finite: bool = False) -> DataFrame:
    """(column, x) for non-missing numeric values as DOUBLE."""
    flds = _numeric_fields(df)
    long = C.long_values(df, flds, C.as_double)
    long = long.withColumnRenamed("value", "x").where(F.col("x").isNotNull())
    if finite:
        long = long.where(~F.col("x").isin(float("inf"), float("-inf")))
    return long


def _numeric_columns(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([(f.name,) for f in _numeric_fields(df)], "column string")


def describe_numeric(df: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column."""
    long = _numeric_long(df)
    basic = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    qs = exact_quantiles(df, [(f.name, C.as_double(f.name, f.dataType)) for f in _numeric_fields(df)],
                         {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    out = _numeric_columns(df).join(basic, "column", "left").join(qs, "column", "left")
    return out.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max",
    )


def moments(df: DataFrame) -> DataFrame:
    """Mean, sum, range, variance, cv and bias-corrected skewness and kurtosis.

    Over finite non-missing values. Spark's ``skewness`` and ``kurtosis`` are
    the population forms g1 and g2; they are corrected here to the sample
    forms G1 and G2 that pandas and most profilers report.
    """
    long = _numeric_long(df, finite=True)
    a = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("c"),
        F.avg("x").alias("mean"),
        F.sum("x").alias("sum"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.var_samp("x").alias("variance"),
        F.skewness("x").alias("g1"),
        F.kurtosis("x").alias("g2"),
    )
    c = F.col("c").cast("double")
    std = F.sqrt(F.col("variance"))
    skew = F.try_divide(F.col("g1") * F.sqrt(c * (c - 1)), c - 2)
    kurt = F.try_divide(((c + 1) * F.col("g2") + 6) * (c - 1), (c - 2) * (c - 3))
    out = _numeric_columns(df).join(a, "column", "left")
    return out.select(
        "column",
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "sum",
        "min",
        "max",
        (F.col("max") - F.col("min")).alias("range"),
        F.when(F.col("c") >= 2, F.col("variance")).alias("variance"),
        F.when(F.col("c") >= 2, std).alias("std"),
        F.when((F.col("c") >= 2) & (F.col("mean") != 0), std / F.col("mean")).alias("cv"),
        F.when(F.col("c") > 2, skew).alias("skewness"),
        F.when(F.col("c") > 3, kurt).alias("kurtosis"),
    )


def quantiles(df: DataFrame) -> DataFrame:
    """Exact 5/25/50/75/95% quantiles, IQR and median absolute deviation.

    Linear interpolation between order statistics. The quantiles are found by
    cutting each column into key ranges and sorting only the ranges that hold
    the wanted positions, so no column is ever sorted in one task.
    """
    flds = _numeric_fields(df)
    probs = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    qs = exact_quantiles(df, [(f.name, C.as_double(f.name, f.dataType)) for f in flds], probs)
    medians = {r["column"]: r["p50"] for r in qs.select("column", "p50").collect()}
    dev_cols = []
    for f in flds:
        m = medians.get(f.name)
        x = C.as_double(f.name, f.dataType)
        dev_cols.append((f.name, F.abs(x - F.lit(m)) if m is not None else F.lit(None).cast("double")))
    mad = exact_quantiles(df, dev_cols, {"mad": 0.5})
    out = _numeric_columns(df).join(qs, "column", "left").join(mad, "column", "left")
    return out.select(
        "column", "p05", "p25", "p50", "p75", "p95", (F.col("p75") - F.col("p25")).alias("iqr"), "mad"
    )


def special_counts(df: DataFrame) -> DataFrame:
    """Counts and shares of zeros, negatives and infinities per numeric column."""
    flds = _numeric_fields(df)
    long = C.long_values(df, flds, C.as_double).withColumnRenamed("value", "x")
    a = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("x") == 0, F.lit(1))).alias("n_zeros"),
        F.count(F.when(F.col("x") < 0, F.lit(1))).alias("n_negative"),
        F.count(F.when(F.col("x").isin(float("inf"), float("-inf")), F.lit(1))).alias("n_infinite"),
    )
    n = F.col("n").cast("double")
    return a.select(
        "column",
        F.col("n_zeros").cast("bigint").alias("n_zeros"),
        F.try_divide(F.col("n_zeros").cast("double"), n).alias("p_zeros"),
        F.col("n_negative").cast("bigint").alias("n_negative"),
        F.try_divide(F.col("n_negative").cast("double"), n).alias("p_negative"),
        F.col("n_infinite").cast("bigint").alias("n_infinite"),
        F.try_divide(F.col("n_infinite").cast("double"), n).alias("p_infinite"),
    )


def histogram(df: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of finite values; the last bin also holds the maximum."""
    return histogram_between(df, _numeric_long(df, finite=True).groupBy("column").agg(F.min("x").alias("lo"), F.max("x").alias("hi")), bins)


def histogram_between(df: DataFrame, edges: DataFrame, bins: int = 50) -> DataFrame:
    """``histogram`` for columns whose least and greatest finite values, ``lo`` and ``hi``, are known."""
    long = _numeric_long(df, finite=True)
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw = F.floor((F.col("x") - F.col("lo")) / w) + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    # one row per numeric column: a bounded broadcast
    counted = long.join(F.broadcast(edges), "column").groupBy("column", b.cast("bigint").alias("bin")).agg(
        F.count(F.lit(1)).alias("freq"), F.first("lo").alias("lo"), F.first("hi").alias("hi")
    )
    w2 = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return counted.select(
        "column",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w2).alias("lower"),
        (F.col("lo") + F.col("bin") * w2).alias("upper"),
        F.col("freq").cast("bigint").alias("freq"),
    )


def _categorical_columns(df: DataFrame) -> DataFrame:
    st = semantic_types(df)
    return st.where(F.col("semantic_type").isin("Categorical", "Boolean")).select("column")


def imbalance(df: DataFrame) -> DataFrame:
    """1 - H / log2(k) over the value shares of categorical and boolean columns."""
    freq = frequencies(df)
    cols = _categorical_columns(df)
    tot = freq.groupBy("column").agg(F.sum("freq").alias("_tot"), F.count(F.lit(1)).alias("k"))
    p = F.col("freq") / F.col("_tot")
    ent = (
        freq.join(tot, "column")
        .groupBy("column")
        .agg(F.sum(-p * F.log2(p)).alias("h"), F.first("k").alias("k"))
    )
    out = cols.join(ent, "column", "left")
    return out.select(
        "column",
        F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("n_classes"),
        F.when(F.col("k") == 1, F.lit(0.0))
        .when(F.col("k") > 1, 1 - F.col("h") / F.log2(F.col("k").cast("double")))
        .alias("imbalance"),
    )


def top_value(df: DataFrame) -> DataFrame:
    """Most frequent value of categorical and boolean columns; ties to the smallest text."""
    freq = frequencies(df)
    best = freq.groupBy("column").agg(
        F.min_by(F.struct("value", "freq"), F.struct((-F.col("freq")).alias("nf"), F.col("value"))).alias("b")
    )
    return _categorical_columns(df).join(best, "column").select(
        "column", F.col("b.value").alias("top"), F.col("b.freq").cast("bigint").alias("freq")
    )


def text_lengths(df: DataFrame) -> DataFrame:
    """Code-point length histogram of each string column with min, mean, median, max."""
    flds = C.fields(df, C.is_string)
    long = C.long_values(df, flds, lambda n, dt: F.char_length(C.q(n)).cast("bigint"))
    hist = long.where(F.col("value").isNotNull()).groupBy("column", F.col("value").alias("length")).agg(
        F.count(F.lit(1)).alias("freq")
    )
    # one row per column and distinct length: bounded by the longest value
    w = Window.partitionBy("column").orderBy("length")
    cum = hist.withColumn("_after", F.sum("freq").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cum = cum.withColumn("_before", F.col("_after") - F.col("freq"))
    stats = cum.groupBy("column").agg(
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        (F.sum(F.col("length") * F.col("freq")) / F.sum("freq")).alias("mean_length"),
        F.sum("freq").alias("_c"),
    )
    pos = (F.col("_c") - 1) / 2.0
    lo_i, hi_i = F.floor(pos), F.ceil(pos)
    j = cum.join(stats, "column")
    med = j.groupBy("column").agg(
        F.max(F.when((F.col("_before") <= lo_i) & (lo_i < F.col("_after")), F.col("length"))).alias("_lo"),
        F.max(F.when((F.col("_before") <= hi_i) & (hi_i < F.col("_after")), F.col("length"))).alias("_hi"),
        F.first(pos).alias("_pos"),
    )
    median = F.col("_lo") + (F.col("_pos") - F.floor(F.col("_pos"))) * (F.col("_hi") - F.col("_lo"))
    med = med.select("column", median.cast("double").alias("median_length"))
    return hist.join(stats, "column").join(med, "column").select(
        "column",
        F.col("length").cast("bigint").alias("length"),
        F.col("freq").cast("bigint").alias("freq"),
        F.col("min_length").cast("bigint").alias("min_length"),
        F.col("mean_length").cast("double").alias("mean_length"),
        "median_length",
        F.col("max_length").cast("bigint").alias("max_length"),
    )


# Java's Character.getType codes and the two-letter Unicode general categories they stand for
_CATEGORY_CODES = {
    0: "Cn", 1: "Lu", 2: "Ll", 3: "Lt", 4: "Lm", 5: "Lo", 6: "Mn", 7: "Me", 8: "Mc", 9: "Nd",
    10: "Nl", 11: "No", 12: "Zs", 13: "Zl", 14: "Zp", 15: "Cc", 16: "Cf", 18: "Co", 19: "Cs",
    20: "Pd", 21: "Ps", 22: "Pe", 23: "Pc", 24: "Po", 25: "Sm", 26: "Sc", 27: "Sk", 28: "So",
    29: "Pi", 30: "Pf",
}


def _character_counts(df: DataFrame) -> DataFrame:
    """How often each character occurs in each string column, by partial aggregation."""
    flds = C.fields(df, C.is_string)
    long = C.long_values(df, flds, lambda n, dt: C.q(n))
    chars = long.where(F.col("value").isNotNull()).select(
        "column", F.explode(F.split(F.col("value"), "")).alias("char")
    ).where(F.col("char") != "")
    return chars.groupBy("column", "char").agg(F.count(F.lit(1)).alias("freq"))


def _unicode_class(method: str) -> Column:
    """What the JVM's own Unicode tables say of the character in the column ``__ch``."""
    return F.expr(f"java_method({method}, ascii(__ch))")


def _category() -> Column:
    mapping = F.create_map(*[x for k, v in _CATEGORY_CODES.items() for x in (F.lit(str(k)), F.lit(v))])
    return mapping[_unicode_class("'java.lang.Character', 'getType'")]


def _script() -> Column:
    raw = _unicode_class("'java.lang.Character$UnicodeScript', 'of'")
    return F.regexp_replace(F.initcap(F.regexp_replace(F.lower(raw), "_", " ")), " ", "_")


# Unicode block names that the rule for the JVM's constants, words in capitals, does not give
_BLOCK_NAMES = {
    "Greek": "Greek and Coptic",
    "Combining Marks for Symbols": "Combining Diacritical Marks for Symbols",
    "Cyrillic Supplementary": "Cyrillic Supplement",
    "Latin 1 Supplement": "Latin-1 Supplement",
    "Phags Pa": "Phags-pa",
    "Nko": "NKo",
    "Sutton Signwriting": "Sutton SignWriting",
}


def _block() -> Column:
    """Basic Latin of BASIC_LATIN, Latin Extended-A of LATIN_EXTENDED_A; No_Block outside of all blocks."""
    name = F.initcap(F.regexp_replace(F.lower(_unicode_class("'java.lang.Character$UnicodeBlock', 'of'")), "_", " "))
    for pattern, spelled in ((r"\bCjk\b", "CJK"), (r"\bIpa\b", "IPA"), (r" And ", " and "), (r" For ", " for "), (r" Of ", " of "),
                             (r"(?<!Extension|Linear) ([A-G])$", "-$1")):
        name = F.regexp_replace(name, pattern, spelled)
    special = F.create_map(*[F.lit(x) for pair in _BLOCK_NAMES.items() for x in pair])
    return F.when(name.isNull() | (name == "Null"), "No_Block").otherwise(F.coalesce(special[name], name))


def character_profile(df: DataFrame) -> DataFrame:
    """Per-character counts of each string column with Unicode category and script.

    Only the distinct characters are classified, with the JVM's own Unicode tables.
    """
    freq = _character_counts(df)
    tot = freq.groupBy("column").agg(F.sum("freq").alias("n_chars"), F.count(F.lit(1)).alias("n_distinct_chars"))
    distinct = freq.select("char").distinct().withColumn("__ch", F.col("char"))
    classified = distinct.select("char", _category().alias("category"), _script().alias("script"))
    return freq.join(classified, "char").join(tot, "column").select(
        "column",
        "char",
        F.col("freq").cast("bigint").alias("freq"),
        "category",
        "script",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        F.col("n_distinct_chars").cast("bigint").alias("n_distinct_chars"),
    )


def character_rollup(df: DataFrame) -> DataFrame:
    """Characters of each string column by Unicode category, script and block: all, and distinct ones.

    Returns ``column``, ``kind`` (category, script or block), ``class``, ``n_chars`` and ``n_distinct``.
    Each distinct character is classified once for each column, whatever the number of rows.
    """
    counts = _character_counts(df).withColumn("__ch", F.col("char"))
    kinds = {"category": _category(), "script": _script(), "block": _block()}
    each = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("class")) for kind, name in kinds.items()]))
    return counts.select("column", "freq", each.alias("c")).groupBy("column", "c.kind", "c.class").agg(
        F.sum("freq").alias("n_chars"), F.count("*").alias("n_distinct"))


def simple_lower(text: Column) -> Column:
    """Lower case by the one-to-one Unicode mapping.

    The JVM's lower case uses the full mapping, which differs for two
    letters: capital I with dot above becomes 'i' plus a combining dot, and
    capital sigma becomes final sigma at the end of a word. Both are mapped
    to their simple lower case first.
    """
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def words(text: Column) -> Column:
    """Lower-cased pieces split on white space, stripped of edge punctuation."""
    pieces = F.split(simple_lower(text), r"(?U)\s+")
    stripped = F.transform(pieces, lambda w: F.regexp_replace(w, r"^\p{P}+|\p{P}+$", ""))
    return F.filter(stripped, lambda w: w != "")


def word_counts(df: DataFrame) -> DataFrame:
    """Word frequencies of each string column."""
    flds = C.fields(df, C.is_string)
    long = C.long_values(df, flds, lambda n, dt: C.q(n)).where(F.col("value").isNotNull())
    # equal values are split into words once
    values = long.groupBy("column", "value").agg(F.count("*").alias("freq"))
    ws = values.select("column", "freq", F.explode(words(F.col("value"))).alias("word"))
    return ws.groupBy("column", "word").agg(F.sum("freq").alias("freq"))


def trim_vocabulary(counts: DataFrame, limit: int = 50) -> DataFrame:
    """Keep a column's word list only when it has at most ``limit`` distinct words; else empty it."""
    sizes = counts.groupBy("column").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") <= limit)
    return counts.join(sizes.select("column"), "column", "left_semi").select("column", "word", "freq")


def profile_alerts(df: DataFrame, threshold: float = 0.01) -> DataFrame:
    """MISSING, UNIQUE and ZEROS alerts, with the share that triggered them."""
    sp = special_counts(df).select("column", "p_zeros")
    return alerts_of(cardinality(df).join(sp, "column", "left"), threshold)


def alerts_of(figures: DataFrame, threshold: float = 0.01) -> DataFrame:
    """``profile_alerts`` from the figures of each column: its cardinality and share of zeros."""
    alerts = F.array(
        F.when(F.col("p_missing") > threshold, F.struct(F.lit("MISSING").alias("alert"), F.col("p_missing").alias("share"))),
        F.when(
            (F.col("n_distinct") == F.col("count")) & (F.col("count") > 0),
            F.struct(F.lit("UNIQUE").alias("alert"), F.lit(1.0).alias("share")),
        ),
        F.when(F.col("p_zeros") > threshold, F.struct(F.lit("ZEROS").alias("alert"), F.col("p_zeros").alias("share"))),
    )
    return figures.select("column", F.explode(F.array_compact(alerts)).alias("a")).select(
        "column", "a.alert", F.col("a.share").cast("double").alias("share")
    )


_FIXED_WIDTH = {T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.BooleanType: 1,
                T.IntegerType: 4, T.FloatType: 4, T.DateType: 4, T.ShortType: 2, T.ByteType: 1}


def table_overview(df: DataFrame) -> DataFrame:
    """Row and column counts, logical size in bytes and columns per declared type."""
    sizes = []
    for f in df.schema.fields:
        c = C.q(f.name)
        if C.is_string(f.dataType):
            sizes.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)))
        elif isinstance(f.dataType, T.BinaryType):
            sizes.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)))
        else:
            width = next((v for k, v in _FIXED_WIDTH.items() if isinstance(f.dataType, k)), 8)
            sizes.append(F.count(c) * width)
    size = sizes[0]
    for s in sizes[1:]:
        size = size + s
    flds = df.schema.fields
    n_num = sum(1 for f in flds if C.is_numeric(f.dataType))
    n_str = sum(1 for f in flds if C.is_string(f.dataType))
    n_bool = sum(1 for f in flds if C.is_boolean(f.dataType))
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(len(flds)).cast("bigint").alias("n_columns"),
        size.cast("bigint").alias("size_bytes"),
        F.lit(n_num).cast("bigint").alias("n_numeric"),
        F.lit(n_str).cast("bigint").alias("n_string"),
        F.lit(n_bool).cast("bigint").alias("n_boolean"),
        F.lit(len(flds) - n_num - n_str - n_bool).cast("bigint").alias("n_other"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal on every column to an earlier row (NULL equals NULL, NaN equals NaN)."""
    g = df.groupBy(*[C.q(f.name) for f in df.schema.fields]).agg(F.count(F.lit(1)).alias("_k"))
    return g.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Table-level profile: rows, variables, missing cells, columns by semantic type."""
    card = cardinality(df).join(F.broadcast(_declared_kinds(df)), "column")
    st = semantic_type_expr(F.col("_kind"), F.col("n_distinct"), F.col("count"))
    nv = len(df.schema.fields)
    return card.agg(
        F.max("n").cast("bigint").alias("n"),
        F.lit(nv).cast("bigint").alias("n_var"),
        F.sum(F.col("n") - F.col("count")).cast("bigint").alias("n_cells_missing"),
        F.try_divide(F.sum(F.col("n") - F.col("count")).cast("double"), F.max("n") * F.lit(nv)).alias("p_cells_missing"),
        F.count(F.when(F.col("count") < F.col("n"), F.lit(1))).cast("bigint").alias("n_vars_with_missing"),
        F.count(F.when(F.col("count") == 0, F.lit(1))).cast("bigint").alias("n_vars_all_missing"),
        F.count(F.when(st == "Numeric", F.lit(1))).cast("bigint").alias("n_numeric"),
        F.count(F.when(st == "Categorical", F.lit(1))).cast("bigint").alias("n_categorical"),
        F.count(F.when(st == "Text", F.lit(1))).cast("bigint").alias("n_text"),
        F.count(F.when(st == "Boolean", F.lit(1))).cast("bigint").alias("n_boolean"),
    )


def categorical_summary(df: DataFrame, max_levels: int = 20) -> DataFrame:
    """Level count of each string column, with value counts when it has at most ``max_levels``."""
    flds = C.fields(df, C.is_string)
    long = C.long_values(df, flds, lambda n, dt: C.q(n)).where(F.col("value").isNotNull())
    freq = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    levels = freq.groupBy("column").agg(F.count(F.lit(1)).alias("n_levels"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in flds], "column string")
    levels = names.join(levels, "column", "left").fillna(0, ["n_levels"])
    small = freq.join(levels.where(F.col("n_levels") <= max_levels), "column").select(
        "column", "n_levels", "value", "freq"
    )
    big = levels.where(F.col("n_levels") > max_levels).select(
        "column", "n_levels", F.lit(None).cast("string").alias("value"), F.lit(None).cast("bigint").alias("freq")
    )
    return small.unionByName(big).select(
        "column", F.col("n_levels").cast("bigint").alias("n_levels"), "value", F.col("freq").cast("bigint").alias("freq")
    )


def target_summary(df: DataFrame, target: str, order_by: str) -> DataFrame:
    """Class counts and shares of a target including missing, with its type and first values."""
    dt = df.schema[target].dataType
    is_miss = C.missing(target, dt)
    val = F.when(is_miss, F.lit("<NA>")).otherwise(C.value_text(target, dt))
    counts = df.groupBy(val.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    # five smallest keys: a top-k that is combined per partition before any shuffle
    first = (
        df.where(~is_miss)
        .select(C.q(order_by).alias("_k"), C.value_text(target, dt).alias("_v"))
        .orderBy("_k", "_v")
        .limit(5)
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_v"))), lambda s: s["_v"]), ",").alias("first_values"))
        .withColumn("_j", F.lit(1))
    )
    # the totals are one row, so they travel to every task as a broadcast
    totals = counts.agg(
        F.sum("count").alias("_t"),
        F.count(F.when(F.col("value") != "<NA>", F.lit(1))).alias("n_unique"),
    ).withColumn("_j", F.lit(1))
    per = counts.withColumn("_j", F.lit(1)).join(F.broadcast(totals), "_j")
    return per.join(F.broadcast(first), "_j", "left").select(
        "value",
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.col("_t")).alias("share"),
        F.lit(C.type_name(dt)).alias("dtype"),
        F.col("n_unique").cast("bigint").alias("n_unique"),
        "first_values",
    )


def problem_type_expr(u: Column, n: Column, numeric: bool, integer: bool) -> Column:
    """First match wins: binary, non-numeric, small integer, low distinct share, else regression."""
    e = F.when(u <= 2, "binary")
    if not numeric:
        return e.otherwise("multiclass")
    if integer:
        e = e.when(u <= 20, "multiclass")
    return e.when((F.try_divide(u.cast("double"), n) < 0.05) & (u <= 50), "multiclass").otherwise("regression")


def infer_problem_type(df: DataFrame, target: str, group_by: list[str] = ()) -> DataFrame:
    """Binary, multiclass or regression for a target, per group if given; without a value it is binary."""
    dt = df.schema[target].dataType
    val = F.when(C.present(target, dt), _text_for_distinct(target, dt))
    per_value = df.groupBy(*group_by, val.alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
    g = per_value.groupBy(*group_by).agg(
        F.count("_v").alias("n_distinct"), F.sum(F.when(F.col("_v").isNotNull(), F.col("_k"))).alias("n")
    )
    pt = problem_type_expr(F.col("n_distinct"), F.col("n"), C.is_numeric(dt), C.is_integer(dt))
    return g.select(
        *group_by,
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        pt.alias("problem_type"),
    )


def approx_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every numeric column from mergeable sketches."""
    long = _numeric_long(df)
    a = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("x", [0.05, 0.25, 0.5, 0.75, 0.95], accuracy).alias("q"),
    )
    out = _numeric_columns(df).join(a, "column", "left")
    return out.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *[F.col("q")[i].alias(n) for i, n in enumerate(["p05", "p25", "p50", "p75", "p95"])],
    )


def _distinct_key(name: str, dt: T.DataType) -> Column:
    """The value itself, NaN as missing and -0.0 as 0.0: what two equal values share."""
    c = C.q(name)
    if C.is_floating(dt):
        return F.when(~F.isnan(c), c + F.lit(0.0))
    return c


def approx_distinct(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ distinct counts of every column.

    Values are unpivoted as 64-bit hashes of their typed form, so one sketch
    per column is built by a grouped aggregate: each task keeps one small
    sketch per column and the per-column merges run in parallel.
    """
    flds = C.fields(df)
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column"), F.xxhash64(_distinct_key(f.name, f.dataType)).alias("h"),
                     _distinct_key(f.name, f.dataType).isNull().alias("_nul"))
            for f in flds
        ])).alias("e")
    ).select("e.*")
    per = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct(F.when(~F.col("_nul"), F.col("h")), rsd).alias("approx_distinct"),
    )
    names = df.sparkSession.createDataFrame([(f.name,) for f in flds], "column string")
    return names.join(per, "column", "left").select(
        "column", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"),
    )


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Only the numeric (integer, floating, decimal) or only the string columns; booleans are in neither."""
    pick = {"numeric": C.is_numeric, "string": C.is_string}[kind]
    return df.select(*[C.q(f.name) for f in df.schema.fields if pick(f.dataType)])


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: n, count, missing, distinct and uniqueness, with mean, min and max of numbers.

    The distinct counts come from the shared frequency table; the numeric
    statistics from one more aggregate over the unpivoted values, which keeps
    infinities (so a mean may be infinite) and leaves NaN out.
    """
    card = cardinality(df)
    long = _numeric_long(df)
    stats = long.groupBy("column").agg(F.avg("x").alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"))
    return card.join(stats, "column", "left").select(
        "column", "n", "count",
        (F.col("n") - F.col("count")).cast("bigint").alias("n_missing"),
        "p_missing", "n_distinct", "is_unique", "mean", "min", "max",
    )


def first_values(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` non-missing values of each column, with their 1-based row positions.

    ``order_by`` must be numeric and order every row; rows sharing a key must
    be copies. Per column, the ``n`` smallest keys holding a value are a
    top-n that each task cuts before the shuffle. A row's position is the
    number of rows with a smaller key, counted for those few keys in one
    scan, plus its place among the copies of its key. Keys are compared in
    their own type, so large ids keep their last digits.
    """
    long = C.long_values(df.withColumn("_key", C.q(order_by)), df.schema.fields, _value_text_for_list, keep=["_key"])
    long = long.where(F.col("value").isNotNull())
    w = Window.partitionBy("column").orderBy("_key", "value")
    top = long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    top = top.withColumn(
        "_tie", F.row_number().over(Window.partitionBy("column", "_key").orderBy("value"))
    ).select("column", "_key", "value", "_tie")
    rows = top.collect()  # at most n rows per column
    keys = sorted({r["_key"] for r in rows})
    smaller = df.agg(F.lit(0), *[F.count_if(C.q(order_by) < F.lit(k)) for k in keys]).first()
    below = dict(zip(keys, smaller[1:], strict=True))
    out = [(r["column"], int(below[r["_key"]] + r["_tie"]), r["value"]) for r in rows]
    return df.sparkSession.createDataFrame(out, "column string, pos bigint, value string")


def _value_text_for_list(name: str, dt: T.DataType) -> Column:
    if C.is_floating(dt):
        return C.value_text_expr(C.q(name), dt)
    if C.is_numeric(dt) or C.is_string(dt) or C.is_boolean(dt):
        return C.value_text(name, dt)
    return C.q(name).cast("string")


def _runs(batches: Iterator[pd.DataFrame], names: list[str]) -> Iterator[pd.DataFrame]:
    """First and last value of each column in a sorted range, and whether its values rise or fall in between."""
    found = {}
    for batch in batches:
        for i, name in enumerate(names):
            x = batch[f"_x{i}"].to_numpy(dtype="float64", na_value=np.nan)
            x = x[~np.isnan(x)]
            if not len(x):
                continue
            known = found.setdefault(name, [name, int(batch["_range"].iloc[0]), x[0], None, True, True, True, True])
            before, after = (x[:-1], x[1:]) if known[3] is None else (np.append(known[3], x[:-1]), x)
            steps = (after >= before, after <= before, after > before, after < before)
            known[3:] = [x[-1], *(so_far and bool(step.all()) for so_far, step in zip(known[4:], steps))]
    if found:
        yield pd.DataFrame(list(found.values()), columns=["column", "range", "first", "last", "inc", "dec", "sinc", "sdec"])


def monotonicity(df: DataFrame, order_by: list[str], n_buckets: int | None = None) -> DataFrame:
    """Whether each numeric column rises or falls along the order of ``order_by``.

    Rows are cut into ranges of all order keys together, so that many rows with one first key are
    spread too, and each range is sorted once for all columns. Consecutive non-missing values are
    compared inside each range; each range's first value is then compared with the last one before
    it, in a table of one row per column and range.
    """
    flds = _numeric_fields(df)
    order, names = [f"_k{i}" for i in range(len(order_by))], [f.name for f in flds]
    values = df.select(*[C.q(k).alias(o) for k, o in zip(order_by, order)],
                       *[C.as_double(f.name, f.dataType).alias(f"_x{i}") for i, f in enumerate(flds)])
    ranges = values.repartitionByRange(*([n_buckets] if n_buckets else []), *order).sortWithinPartitions(*order)
    runs = ranges.select(F.spark_partition_id().alias("_range"), *[f"_x{i}" for i in range(len(flds))]).mapInPandas(
        lambda batches: _runs(batches, names),
        "column string, range int, first double, last double, inc boolean, dec boolean, sinc boolean, sdec boolean")
    # one row per column and range
    before = F.lag("last").over(Window.partitionBy("column").orderBy("range"))

    def holds(inside: str, across: Column) -> Column:
        return F.bool_and(F.col(inside) & F.coalesce(across, F.lit(True))).alias(inside)

    first, last = F.col("first"), F.col("_before")
    found = runs.withColumn("_before", before).groupBy("column").agg(
        holds("inc", first >= last), holds("dec", first <= last), holds("sinc", first > last), holds("sdec", first < last))
    both = df.sparkSession.createDataFrame([(name,) for name in names], "column string").join(found, "column", "left")

    def flag(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(True))

    inc, dec, sinc, sdec = flag("inc"), flag("dec"), flag("sinc"), flag("sdec")
    code = F.when(sinc, 2).when(inc & ~dec, 1).when(inc & dec, 1).when(sdec, -2).when(dec, -1).otherwise(0)
    return both.select(
        "column", inc.alias("increasing"), dec.alias("decreasing"), sinc.alias("strictly_increasing"),
        sdec.alias("strictly_decreasing"), code.cast("bigint").alias("code"),
    )
