"""Intermediate tables of one run, and column names that cannot clash with the caller's."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stowage.workspace import scratch_dir


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs the rows it was working on, never
    the steps before.  The folder follows the life of the checkpoint folder.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
