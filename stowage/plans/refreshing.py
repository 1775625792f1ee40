"""Bringing an earlier copy of tables up to date with their source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from stowage.workspace import checkpoint


class RefreshFailed(RuntimeError):
    """A refreshed table does not hold as many rows as its source."""


def row_changes(source: DataFrame, copy: DataFrame) -> DataFrame:
    """``(id, change, columns)`` for every id, the first column, whose rows differ between two tables of the same columns.

    Values compare exactly, and NULL equals only NULL.  Rows that share an id are copies of one row; if only
    their number differs, the id has changed in no column.  Both sides meet in one shuffle on the id.
    """
    key, *rest = source.columns
    side = lambda df, name: df.select(F.col(f"`{key}`").alias("id"), F.struct(*(F.col(f"`{c}`") for c in source.columns)).alias("row"),
                                      F.lit(name).alias("side"))
    both = side(source, "new").unionByName(side(copy, "old")).groupBy("id").agg(*(
        f(F.when(F.col("side") == s, F.col("row"))).alias(f"{s}{n}") for s in ("new", "old") for f, n in ((F.min, ""), (F.count, "_n"))))
    differing = F.filter(F.array(*(F.when(~F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`")), F.lit(c)) for c in rest)), lambda c: c.isNotNull())
    change = F.when(F.col("old_n") == 0, "added").when(F.col("new_n") == 0, "removed").when(
        (F.size("differing") > 0) | (F.col("new_n") != F.col("old_n")), "changed")
    return (both.withColumn("differing", differing).withColumn("change", change).filter("change is not null")
            .select("id", "change", F.when(F.col("change") == "changed", F.array_join("differing", ",")).alias("columns")))


def refresh_copy(tables: dict[str, DataFrame], copy_dir: str) -> DataFrame:
    """Make the Parquet tables under ``copy_dir`` equal ``tables``; returns every row that was added, changed or removed.

    Only tables that differ are written again, each as a whole, and then recounted.  A table that
    is missing or was left half written by an interrupted run counts as the rows it holds, so the next run completes it.
    """
    found = []
    for name, source in tables.items():
        spark, path = source.sparkSession, f"{copy_dir.rstrip('/')}/{name}"
        source.limit(0).write.mode("append").parquet(path)  # a table that is not there yet is empty
        read = lambda: spark.read.schema(source.schema).parquet(path)
        changes = checkpoint(row_changes(source, read()).select(F.lit(name).alias("table_name"), "*"))
        found.append(changes)
        if not changes.isEmpty():
            source.write.mode("overwrite").parquet(path)
            if read().count() != source.count():
                raise RefreshFailed(f"{name}: the copy and its source differ in their number of rows")
    return reduce(DataFrame.unionByName, found)
