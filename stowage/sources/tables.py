"""Staged tables: one Parquet table per source table inside a folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stowage import hadoop


class MissingTablesError(RuntimeError):
    """Raised when required input tables are absent from a staging folder."""

    def __init__(self, missing: list[str], where: str):
        self.missing = missing
        super().__init__(f"missing input tables in {where}: {', '.join(missing)}")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan of one staged table; columns and filters are pruned at the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def require_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> None:
    """Fail, naming every missing one, unless all ``names`` are staged."""
    missing = [n for n in names if not hadoop.exists(spark, table_path(source_dir, n))]
    if missing:
        raise MissingTablesError(missing, source_dir)


def read_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    names = list(names)
    require_tables(spark, source_dir, names)
    return {n: read_table(spark, source_dir, n) for n in names}
