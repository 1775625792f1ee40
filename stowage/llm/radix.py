"""Exact duplicates by distributed radix partitioning on the bytes of the texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from stowage.llm.storage import free_name, stored

FIRST_DIGIT = 64
_GROWTH = 8


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text_sha256, keep_id, group_size, kept)`` per row of ``docs``; texts are equal when their bytes are.

    Documents are split by their first bytes, the most significant digit.  Groups of one are done; the
    others are split by the next bytes, in digits that grow eightfold, until a
    group holds one document or its texts have ended.  Counts are aggregated before they are
    shuffled, and documents only move to be joined with them, so a group of
    very many copies is spread over tasks: counts are stored first, which lets Spark split
    the join's skewed partitions.

    The row with the smallest key stays; null is the largest.  Of rows that
    repeat both key and text, one stays.  The digest is part of the result and
    tells apart rows with the same key; equality never rests on it.
    """
    body = normalized(F.col(text))
    label = F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key"), F.sha2(body, 256).alias("sha"))
    open_rows = docs.select(label.alias("row"), F.when(F.lit(False), label).alias("lead"), body.cast("binary").alias("rest"))
    width, done = FIRST_DIGIT, []
    while True:
        digit = F.substring("rest", 1, width)
        groups = stored(open_rows.groupBy("lead", digit.alias("digit")).agg(
            F.count("*").alias("size"), F.min("row").alias("first")), "radix-groups")
        split = open_rows.withColumn("digit", digit).alias("r").join(
            groups.alias("g"), F.col("r.lead").eqNullSafe(F.col("g.lead")) & (F.col("r.digit") == F.col("g.digit")))
        ended = (F.col("size") == 1) | (F.octet_length("rest") < width)
        split = stored(split.select(
            "row", F.col("first").alias("lead"), "size", ended.alias("ended"),
            F.when(~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest")), "radix-split")
        done.append(split.filter("ended").select("row", "lead", "size"))
        open_rows = split.filter("not ended").select("row", "lead", "rest")
        if open_rows.isEmpty():
            break
        width *= _GROWTH
    rows = reduce(DataFrame.unionByName, done)
    shape = lambda df, kept: df.select(
        F.col("row.key").alias(key), F.col("row.sha").alias("text_sha256"), F.col("lead.key").alias("keep_id"),
        F.col("size").alias("group_size"), kept.alias("kept"))
    turn = F.row_number().over(Window.partitionBy("row").orderBy("size"))
    return shape(rows.filter("size = 1"), F.lit(True)).unionByName(
        shape(rows.filter("size > 1"), (F.col("row") == F.col("lead")) & (turn == 1)))


def drop_equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that :func:`equal_texts` keeps."""
    groups = stored(equal_texts(docs, key, text), "equal-texts")
    sha, other, other_sha = (free_name(docs, c) for c in ("_sha", "_key", "_other_sha"))
    gone = groups.filter("not kept").select(F.col(key).alias(other), F.col("text_sha256").alias(other_sha),
                                            (F.col("keep_id").eqNullSafe(F.col(key))).alias("_repeat"))
    marked = docs.withColumn(sha, F.sha2(normalized(F.col(text)), 256))
    same = F.col(key).eqNullSafe(F.col(other)) & (F.col(sha) == F.col(other_sha))
    kept = marked.join(gone.filter("not _repeat").hint("merge"), same, "left_anti")
    repeats = gone.filter("_repeat").select(other, other_sha).distinct()
    if repeats.isEmpty():
        return kept.drop(sha)
    once = kept.join(repeats, same, "left_semi").dropDuplicates([key, sha])
    return kept.join(repeats, same, "left_anti").unionByName(once).drop(sha)
