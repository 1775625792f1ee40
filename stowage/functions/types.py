"""Portable package types for JDBC type codes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# JDBC type codes by portable package type.
CHARACTER_CODES = (1, 12, -15, -9, -8)          # CHAR, VARCHAR, NCHAR, NVARCHAR, ROWID
LONG_TEXT_CODES = (-1, -16, 2005, 2009, 2011)   # LONGVARCHAR, LONGNVARCHAR, CLOB, SQLXML, NCLOB
BINARY_CODES = (-2, -3, -4, 2004)               # BINARY, VARBINARY, LONGVARBINARY, BLOB
INTEGER_CODES = (-6, 5, 4, -5, -7)              # TINYINT, SMALLINT, INTEGER, BIGINT, BIT
BOOLEAN_CODES = (16,)                           # BOOLEAN
NUMBER_CODES = (2, 3, 6, 7, 8)                  # NUMERIC, DECIMAL, FLOAT, REAL, DOUBLE
DATE_CODES = (91,)
TIME_CODES = (92,)
DATETIME_CODES = (93,)

TEXT_CODES = CHARACTER_CODES + LONG_TEXT_CODES

PACKAGE_TYPES = (
    ("string", CHARACTER_CODES + LONG_TEXT_CODES + BINARY_CODES),
    ("integer", INTEGER_CODES),
    ("boolean", BOOLEAN_CODES),
    ("number", NUMBER_CODES),
    ("date", DATE_CODES),
    ("time", TIME_CODES),
    ("datetime", DATETIME_CODES),
)


def package_type(code: Column) -> Column:
    """Portable type of a JDBC code; an unknown code fails the job."""
    expr = None
    for name, codes in PACKAGE_TYPES:
        cond = code.isin(*codes)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("unsupported JDBC type code "), code.cast("string")))
    ).cast("string")


def is_binary(code: Column) -> Column:
    return code.isin(*BINARY_CODES)


def is_lob(code: Column) -> Column:
    return code.isin(*(LONG_TEXT_CODES + BINARY_CODES))


def is_text(code: Column) -> Column:
    return code.isin(*TEXT_CODES)


def package_type_of(spark_type) -> str:
    """Portable type of a Spark column type, for tables without JDBC codes."""
    from pyspark.sql import types as T

    if isinstance(spark_type, T.BooleanType):
        return "boolean"
    if isinstance(spark_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(spark_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "number"
    if isinstance(spark_type, T.DateType):
        return "date"
    if isinstance(spark_type, (T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    if isinstance(spark_type, T.ArrayType):
        return "array"
    if isinstance(spark_type, (T.MapType, T.StructType)):
        return "object"
    return "string"


def jdbc_type_of(spark_type) -> int:
    """JDBC type code of a Spark column type; nested types are text to a database."""
    from pyspark.sql import types as T

    codes = ((T.BooleanType, 16), (T.ByteType, -6), (T.ShortType, 5), (T.IntegerType, 4), (T.LongType, -5), (T.FloatType, 7),
             (T.DoubleType, 8), (T.DecimalType, 3), (T.DateType, 91), (T.TimestampType, 93), (T.TimestampNTZType, 93),
             (T.BinaryType, 2004))
    return next((code for kind, code in codes if isinstance(spark_type, kind)), 12)
