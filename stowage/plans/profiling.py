"""Profiling jobs over the staged membership tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.operators import graph, profile
from stowage.plans.membership_schema import MEMBERSHIP_TABLES
from stowage.sources.tables import read_table, read_tables


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rows per staged table and whether it is included."""
    return profile.table_counts(read_tables(spark, source_dir, MEMBERSHIP_TABLES))


def column_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest value of every text column in characters and bytes."""
    return profile.column_widths(read_tables(spark, source_dir, MEMBERSHIP_TABLES))


def hierarchy_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth of each post in its parent tree (1 for posts without a parent)."""
    posts = read_table(spark, source_dir, "wp_posts")
    root = F.col("post_parent").isNull() | (F.col("post_parent") == 0)
    return graph.tree_levels(posts, "id", "post_parent", root)


# ------------------------------------------------------ results stated in SQL
# The same results in plain SQL over the staged tables, used by the tests.

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) > 0 AS include FROM {t}" for t in MEMBERSHIP_TABLES
)

# Text columns of the staged membership tables.
_TEXT_COLUMNS = (
    ("wp_users", ("user_login", "user_email", "display_name")),
    ("wp_usermeta", ("meta_key", "meta_value")),
    ("wp_mepr_transactions", ("status", "trans_num")),
    ("wp_posts", ("post_type", "post_status", "post_title", "post_content")),
    ("interesse", ("billing_first_name", "billing_last_name", "billing_e_mail", "billing_phone", "customer_id")),
    ("aktive_medlemmer", ("email", "medlemsnummer", "kategori")),
    ("partoutkort", ("billettkjoeper_e_post", "billett_nr", "sesong")),
)

COLUMN_WIDTHS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(coalesce(max(length({c})), 0) AS INTEGER) AS max_chars, "
    f"CAST(coalesce(max(strlen({c})), 0) AS INTEGER) AS max_bytes, "
    f"coalesce(max(length({c})), 0) > 4000 AS over_4000 FROM {t}"
    for t, cols in _TEXT_COLUMNS for c in cols
)

HIERARCHY_ORDER_SQL = """
WITH RECURSIVE levels(id, level) AS (
  SELECT id, 1 FROM wp_posts WHERE post_parent IS NULL OR post_parent = 0
  UNION ALL
  SELECT p.id, l.level + 1 FROM wp_posts p JOIN levels l ON p.post_parent = l.id
  WHERE p.post_parent IS NOT NULL AND p.post_parent <> 0 AND p.post_parent <> p.id
)
SELECT p.id, p.post_parent, CAST(l.level AS INTEGER) AS level
FROM wp_posts p LEFT JOIN levels l ON l.id = p.id
"""
