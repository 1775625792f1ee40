"""Finding the references of a database that declares none, by comparing what its columns hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from stowage.workspace import checkpoint

#: Longer values are compared by a digest of 64 characters, which no shorter value can equal.
_LONGEST_PLAIN = 63


def _comparable(field: T.StructField) -> bool:
    kind = field.dataType
    return isinstance(kind, (T.StringType, T.IntegralType)) or isinstance(kind, T.DecimalType) and kind.scale == 0


def _row_digest(df: DataFrame) -> Column:
    """64 bits for a whole row; hashing skips NULLs, so where they stand is hashed too."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(*columns, *(c.isNull() for c in columns))


def _cells(df: DataFrame, fields: list[str], first: int) -> DataFrame:
    """``(column, value, row)`` for each cell of ``fields``, which are numbered from ``first``; NULL becomes empty text."""
    def value(name: str) -> Column:
        text = F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
        return F.when(F.char_length(text) > _LONGEST_PLAIN, F.sha2(text, 256)).otherwise(text)

    cells = F.array(*(F.struct(F.lit(first + i).alias("column"), value(name).alias("value")) for i, name in enumerate(fields)))
    return df.select(_row_digest(df).alias("row"), cells.alias("cells")).select("row", F.inline("cells"))


def candidate_references(tables: dict[str, DataFrame], max_missing: float = 0.1) -> DataFrame:
    """Pairs of a column and a key column that holds at least ``1 - max_missing`` of its distinct values.

    Whole-number and text columns are compared as exact text; NULL and empty text are no values.  A key column has
    a value in every row and none in two different rows; rows that are equal in all columns count once.

    Each table is read once.  Equal values of a column are merged before they are shuffled, and
    a value then meets itself in other columns as one short list of column
    numbers, so neither a value that fills a third of a table nor a pair of large tables is ever joined row by row.
    """
    names, parts = [], []
    for table, df in tables.items():
        fields = [f.name for f in df.schema.fields if _comparable(f)]
        if fields:
            parts.append(_cells(df, fields, len(names)))
            names += [(table, f) for f in fields]
    if not parts:
        raise ValueError("no table has a whole-number or text column")
    values = checkpoint(reduce(DataFrame.unionByName, parts).groupBy("column", "value").agg(
        (F.min("row") != F.max("row")).alias("repeated")))
    columns = checkpoint(values.groupBy("column").agg(
        F.count_if(F.col("value") != "").alias("n"), (~F.bool_or(F.col("repeated") | (F.col("value") == ""))).alias("is_key")))
    keys = columns.filter("is_key").select(F.col("column").alias("ref"), F.col("n").alias("key_values"))
    holders = values.filter(F.col("value") != "").groupBy("value").agg(F.collect_list("column").alias("columns"))
    shared = (holders.filter(F.size("columns") > 1).groupBy("columns").agg(F.count("*").alias("n"))
              .select("n", "columns", F.explode("columns").alias("column")).select("n", "column", F.explode("columns").alias("ref"))
              .filter("column != ref").groupBy("column", "ref").agg(F.sum("n").alias("common")))
    missing = F.col("n") - F.col("common")
    label = lambda column, part: F.element_at(F.array(*(F.lit(name[part]) for name in names)), F.col(column) + 1)
    return (shared.join(keys, "ref").join(columns.select("column", "n"), "column").filter(missing <= F.col("n") * F.lit(max_missing))
            .select(label("column", 0).alias("table_name"), label("column", 1).alias("column_name"),
                    label("ref", 0).alias("ref_table"), label("ref", 1).alias("ref_column"),
                    F.col("n").alias("distinct_values"), missing.alias("missing_values"), "key_values"))
