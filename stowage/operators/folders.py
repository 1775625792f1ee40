"""Figures of every folder of a file tree, worked out from a flat listing of its files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _folder_of(path: Column) -> Column:
    """``path`` up to, and without, its last slash; empty text if it has none."""
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def _with_parents(folder: Column) -> Column:
    """The folder and all folders above it, the root (empty text) included."""
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("")), above))


def folder_structure(files: DataFrame) -> DataFrame:
    """One row per folder that holds a file at any depth, from ``files(path, size_bytes, mtime)``.

    ``files`` and ``subfolders`` are those directly in a folder; the totals and the latest change
    take in everything below it.  Files are summed per folder before folders are passed on to those above
    them, so what is shuffled follows the number of folders and the root is no hot key.
    An empty listing has no folders.
    """
    own = files.groupBy(_folder_of(F.col("path")).alias("folder")).agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"), F.max("mtime").alias("mtime"))
    above = own.select(F.explode(_with_parents(F.col("folder"))).alias("at"), "folder", "files", "bytes", "mtime")
    totals = above.groupBy(F.col("at").alias("folder")).agg(
        F.sum(F.when(F.col("at") == F.col("folder"), F.col("files")).otherwise(0)).alias("files"),
        F.sum("files").alias("total_files"), F.sum("bytes").alias("total_bytes"), F.max("mtime").alias("last_modified"))
    # Every folder also stands once under its parent, which counts it there.
    here = F.struct("folder", "files", F.lit(0).alias("subfolders"), "total_files", "total_bytes", "last_modified")
    in_parent = F.struct(
        _folder_of(F.col("folder")).alias("folder"), F.lit(0).cast("bigint").alias("files"), F.lit(1).alias("subfolders"),
        F.lit(0).cast("bigint").alias("total_files"), F.lit(None).cast("bigint").alias("total_bytes"),
        F.lit(None).cast(files.schema["mtime"].dataType).alias("last_modified"))
    rows = totals.select(F.explode(F.when(F.col("folder") == "", F.array(here)).otherwise(F.array(here, in_parent))).alias("f")).select("f.*")
    return rows.groupBy("folder").agg(
        F.sum("files").alias("files"), F.sum("subfolders").alias("subfolders"), F.sum("total_files").alias("total_files"),
        F.sum("total_bytes").alias("total_bytes"), F.max("last_modified").alias("last_modified"))
