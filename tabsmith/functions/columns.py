"""Column-level helpers: type families, missingness, text forms of values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def is_integer(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGER_TYPES)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING_TYPES)


def is_numeric(dt: T.DataType) -> bool:
    """Integer, floating or decimal; booleans are not numeric."""
    return isinstance(dt, INTEGER_TYPES + FLOATING_TYPES + (T.DecimalType,))


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def is_boolean(dt: T.DataType) -> bool:
    return isinstance(dt, T.BooleanType)


def fields(df: DataFrame, pred=None) -> list[T.StructField]:
    return [f for f in df.schema.fields if pred is None or pred(f.dataType)]


def q(name: str) -> Column:
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def missing(name: str, dt: T.DataType) -> Column:
    """NULL, or NaN in a floating column."""
    c = q(name)
    if is_floating(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(name: str, dt: T.DataType) -> Column:
    return ~missing(name, dt)


def as_double(name: str, dt: T.DataType) -> Column:
    """Numeric value as DOUBLE, NULL where missing."""
    c = q(name)
    if is_floating(dt):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def value_text(name: str, dt: T.DataType) -> Column:
    """The value as text: integers without decimals, 'true'/'false', 'Infinity'."""
    return value_text_expr(q(name), dt)


def value_text_expr(c: Column, dt: T.DataType) -> Column:
    """``value_text`` for an expression of type ``dt``."""
    if is_boolean(dt):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if is_floating(dt):
        return (
            F.when(F.isnan(c), F.lit(None).cast("string"))
            .when(c == float("inf"), F.lit("Infinity"))
            .when(c == float("-inf"), F.lit("-Infinity"))
            .otherwise(c.cast("string"))
        )
    return c.cast("string")


def long_values(df: DataFrame, flds: list[T.StructField], value: callable, keep: list[str] = ()) -> DataFrame:
    """Unpivot the given columns to rows of (column, value) plus kept columns.

    One pass over the table; each row emits one entry per column. The value
    builder receives (name, dtype) and returns a Column of one common type.
    """
    entries = [
        F.struct(F.lit(f.name).alias("column"), value(f.name, f.dataType).alias("value")) for f in flds
    ]
    return df.select(*[q(k) for k in keep], F.explode(F.array(*entries)).alias("_e")).select(
        *keep, "_e.column", "_e.value"
    )


def type_name(dt: T.DataType) -> str:
    """Declared type name in the usual SQL spelling."""
    simple = {
        T.LongType: "bigint",
        T.IntegerType: "int",
        T.ShortType: "smallint",
        T.ByteType: "tinyint",
        T.DoubleType: "double",
        T.FloatType: "float",
        T.StringType: "string",
        T.BooleanType: "boolean",
        T.TimestampType: "timestamp",
        T.TimestampNTZType: "timestamp_ntz",
        T.DateType: "date",
    }
    for k, v in simple.items():
        if isinstance(dt, k):
            return v
    return dt.simpleString()
