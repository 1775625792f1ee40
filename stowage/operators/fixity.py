"""Fixity of file collections: compare a current listing with a recorded manifest.

A manifest has one row per file: ``path, size_bytes, mtime, sha256``.  Status:

* ``unchanged``: same mtime (the digest is not compared, as it is not recomputed);
* ``touched``: new mtime, same digest (the manifest takes the new mtime);
* ``modified``: new mtime and a different digest;
* ``untracked``: only in the current listing;
* ``missing``: only in the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

FILE_COLUMNS = ("path", "size_bytes", "mtime", "sha256")


def _one_per_path(listing: DataFrame, prefix: str) -> DataFrame:
    # A path listed twice counts once; take the largest entry so the choice is stable.
    best = F.max(F.struct("mtime", "sha256", "size_bytes"))
    return listing.groupBy("path").agg(best.alias("f")).select(
        "path", F.col("f.mtime").alias(f"{prefix}mtime"), F.col("f.sha256").alias(f"{prefix}sha256"),
        F.col("f.size_bytes").alias(f"{prefix}size"))


def verify_fixity(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """``path, status, mtime, sha256, size_bytes`` for every path in either listing."""
    b = _one_per_path(baseline, "b_")
    c = _one_per_path(current, "c_")
    j = b.join(c, "path", "full_outer")
    status = (
        F.when(F.col("b_mtime").isNull(), F.lit("untracked"))
        .when(F.col("c_mtime").isNull(), F.lit("missing"))
        .when(F.col("b_mtime") == F.col("c_mtime"), F.lit("unchanged"))
        .when(F.col("b_sha256") == F.col("c_sha256"), F.lit("touched"))
        .otherwise(F.lit("modified"))
    )
    return j.select(
        "path", status.alias("status"),
        F.coalesce("c_mtime", "b_mtime").alias("mtime"),
        F.coalesce("c_sha256", "b_sha256").alias("sha256"),
        F.coalesce("c_size", "b_size").alias("size_bytes"),
    )


def refreshed_manifest(baseline: DataFrame, fixity: DataFrame, add_untracked: bool = False) -> DataFrame:
    """The manifest after a check: touched files take their new mtime; files
    that changed or vanished keep their recorded state until they are captured
    again, and new files are added only with ``add_untracked``."""
    touched = fixity.filter(F.col("status") == "touched").select("path", F.col("mtime").alias("_new_mtime"))
    recorded = _one_per_path(baseline, "").select(
        "path", F.col("size").alias("size_bytes"), "mtime", "sha256")
    kept = recorded.join(touched, "path", "left").select(
        "path", "size_bytes", F.coalesce("_new_mtime", "mtime").alias("mtime"), "sha256")
    if not add_untracked:
        return kept
    return kept.unionByName(fixity.filter(F.col("status") == "untracked").select(*kept.columns))


def status_counts(fixity: DataFrame, depth: int = 1) -> DataFrame:
    """Files and bytes per collection (the first ``depth`` path parts) and status."""
    collection = F.substring_index(F.col("path"), "/", depth)
    return fixity.groupBy(collection.alias("collection"), "status").agg(
        F.count_distinct("path").cast("bigint").alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"))
