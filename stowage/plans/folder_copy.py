"""Copying a folder of spreadsheets and JSON files into target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.plans.copying import copy_tables
from stowage.sinks.target import ParquetTarget
from stowage.sources.lists import read_lists


def copy_folder(spark: SparkSession, folder: str, out: str, required: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Copy every list in ``folder`` to a table of its own under ``out`` and return those tables.

    Each is recounted after it is written; a list whose count differs fails the copy.  A rerun
    replaces lists that have changed.
    """
    root = out.rstrip("/")
    lists = read_lists(spark, folder, required)
    target = ParquetTarget(root)
    if lists:
        copy_tables(lists, {}, target, f"{root}/_copy_state.json")
    return {name: target.read(spark, name) for name in lists if target.exists(spark, name)}


def column_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, type, filled_rows, distinct_values)`` of every column, read in one pass per table.

    Empty text counts as not filled.
    """
    kinds = {"bigint": "number", "int": "number", "double": "number", "timestamp_ntz": "datetime"}
    parts = []
    for name, df in tables.items():
        cells = F.explode(F.array(*(F.struct(
            F.lit(c).alias("column_name"), F.lit(kinds.get(t, t)).alias("type"), F.col(f"`{c}`").cast("string").alias("value")) for c, t in df.dtypes)))
        parts.append(df.select(F.lit(name).alias("table_name"), cells.alias("cell")).select("table_name", "cell.*"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    column = ["table_name", "column_name", "type"]
    return (every.withColumn("value", F.nullif("value", F.lit(""))).groupBy(*column, "value").agg(F.count("value").alias("n"))
            .groupBy(*column).agg(F.sum("n").alias("filled_rows"), F.count("value").alias("distinct_values")))
