"""Rows that chosen rows refer to, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stowage.workspace import checkpoint


def with_ancestors(chosen: DataFrame, parents: DataFrame) -> DataFrame:
    """The distinct ids of ``chosen(id)`` and of every row above them; ``parents(id, parent)`` has one row per existing id.

    A parent that does not exist brings in nothing, and loops come in whole.  Each round doubles the
    length of the steps, so a chain of depth d takes about log2(d) rounds.
    """
    ids = parents.select("id")
    step = checkpoint(parents.filter(F.col("parent").isNotNull()).join(ids.withColumnRenamed("id", "parent"), "parent", "left_semi")
                      .select("id", F.col("parent").alias("to")))
    found = checkpoint(chosen.select("id").distinct())
    while True:
        new = checkpoint(found.join(step, "id").select(F.col("to").alias("id")).distinct().join(found, "id", "left_anti"))
        if new.isEmpty():
            return found
        found = checkpoint(found.unionByName(new))
        further = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
        step = checkpoint(step.join(further, "to").select("id", F.col("next").alias("to")))
