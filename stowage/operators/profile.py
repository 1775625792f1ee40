"""Profiling of staged tables: exact counts and text widths."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T


def table_counts(tables: dict[str, DataFrame], listed=None, copied=()) -> DataFrame:
    """Exact rows per table and whether it takes part in copying and archiving.

    An empty table is excluded.  When the user chose tables (``listed``), only
    those are included, except that a table already copied completely
    (``copied``) stays included even if no longer listed.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    chosen = F.lit(True)
    if listed is not None:
        chosen = F.col("table_name").isin(*listed, *copied) if (listed or copied) else F.lit(False)
    return out.withColumn("include", (F.col("row_count") > 0) & chosen)


def column_widths(tables: dict[str, DataFrame], threshold: int = 4000) -> DataFrame:
    """Longest value of every text column, in characters and in UTF-8 bytes.

    One scan per table measures all its string columns at once; a column that
    is all NULL gives 0.
    """
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        aggs = []
        for c in text_cols:
            col = F.col(f"`{c}`")
            aggs.append(F.coalesce(F.max(F.char_length(col)), F.lit(0)).alias(f"c_{c}"))
            aggs.append(F.coalesce(F.max(F.octet_length(col)), F.lit(0)).alias(f"b_{c}"))
        wide = df.agg(*aggs)
        rows = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`c_{c}`").alias("max_chars"),
                     F.col(f"`b_{c}`").alias("max_bytes"))
            for c in text_cols
        ])
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name",
        F.col("max_chars").cast("int").alias("max_chars"),
        F.col("max_bytes").cast("int").alias("max_bytes"),
        (F.col("max_chars") > threshold).alias("over_4000" if threshold == 4000 else f"over_{threshold}"),
    )
