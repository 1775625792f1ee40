"""Row numbering without a global window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stowage.workspace import checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_row_id(df: DataFrame, order_by: list[str | Column], name: str = "row_id",
                partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order_by`` order, without gaps.

    Rows are range-partitioned on the order and sorted inside each partition;
    each row then takes its partition's offset plus its position.  Only one
    count per partition reaches the driver side of the plan, so the work stays
    spread over the cluster.  The sorted layout is checkpointed so that a
    recomputed task yields the same numbers.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = checkpoint(ranged)
    part = F.shiftrightunsigned(F.col("_pos"), _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, (F.col("_off") + local + 1).cast("bigint")).drop("_pos", "_part", "_off")
