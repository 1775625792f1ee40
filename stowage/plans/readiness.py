"""Is the membership database fit to archive?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators.keys import key_report, orphan_references as orphan_refs
from stowage.plans.membership_schema import KEY_SPECS
from stowage.sources.tables import read_tables


def archive_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, surplus primary-key rows and orphan rows per keyed membership table.

    A reference value that is NULL, or 0 for a post's parent, means "no parent"
    and passes.
    """
    tables = read_tables(spark, source_dir, KEY_SPECS)
    return key_report(tables, KEY_SPECS)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declared reference of the membership tables: orphan rows and distinct orphan values.

    The drill-down behind the orphan count of the readiness report: which
    reference dangles, and whether many rows share a few missing parents.
    """
    tables = read_tables(spark, source_dir, KEY_SPECS)
    return orphan_refs(tables, KEY_SPECS)


# The reports stated in plain SQL, used by the tests.
ARCHIVE_READINESS_SQL = """
SELECT 'wp_users' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT id) AS surplus_key_rows,
       CAST(0 AS BIGINT) AS orphan_rows FROM wp_users
UNION ALL
SELECT 'wp_usermeta', count(*), count(*) - count(DISTINCT umeta_id),
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id <> 0
                        AND NOT EXISTS (SELECT 1 FROM wp_users u WHERE u.id = m.user_id))
FROM wp_usermeta m
UNION ALL
SELECT 'wp_mepr_transactions', count(*), count(*) - count(DISTINCT id),
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id <> 0
                        AND NOT EXISTS (SELECT 1 FROM wp_users u WHERE u.id = t.user_id))
FROM wp_mepr_transactions t
UNION ALL
SELECT 'wp_posts', count(*), count(*) - count(DISTINCT id),
       count(*) FILTER (WHERE (post_author IS NOT NULL AND post_author <> 0
                               AND NOT EXISTS (SELECT 1 FROM wp_users u WHERE u.id = p.post_author))
                           OR (post_parent IS NOT NULL AND post_parent <> 0
                               AND NOT EXISTS (SELECT 1 FROM wp_posts q WHERE q.id = p.post_parent)))
FROM wp_posts p
UNION ALL
SELECT 'interesse', count(*), count(*) - count(DISTINCT order_id), CAST(0 AS BIGINT) FROM interesse
"""

ORPHAN_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'wp_usermeta' AS table_name, 'user_id' AS columns, 'wp_users' AS ref_table, 'id' AS ref_columns,
         user_id AS v, (SELECT count(*) FROM wp_users u WHERE u.id = m.user_id) AS found
  FROM wp_usermeta m WHERE user_id IS NOT NULL AND user_id <> 0
  UNION ALL
  SELECT 'wp_mepr_transactions', 'user_id', 'wp_users', 'id', user_id,
         (SELECT count(*) FROM wp_users u WHERE u.id = t.user_id)
  FROM wp_mepr_transactions t WHERE user_id IS NOT NULL AND user_id <> 0
  UNION ALL
  SELECT 'wp_posts', 'post_author', 'wp_users', 'id', post_author,
         (SELECT count(*) FROM wp_users u WHERE u.id = p.post_author)
  FROM wp_posts p WHERE post_author IS NOT NULL AND post_author <> 0
  UNION ALL
  SELECT 'wp_posts', 'post_parent', 'wp_posts', 'id', post_parent,
         (SELECT count(*) FROM wp_posts q WHERE q.id = p.post_parent)
  FROM wp_posts p WHERE post_parent IS NOT NULL AND post_parent <> 0
),
keys AS (
  SELECT * FROM (VALUES ('wp_usermeta', 'user_id', 'wp_users', 'id'),
                        ('wp_mepr_transactions', 'user_id', 'wp_users', 'id'),
                        ('wp_posts', 'post_author', 'wp_users', 'id'),
                        ('wp_posts', 'post_parent', 'wp_posts', 'id')) k(table_name, columns, ref_table, ref_columns)
)
SELECT k.table_name, k.columns, k.ref_table, k.ref_columns,
       count(r.v) FILTER (WHERE r.found = 0) AS orphan_rows,
       count(DISTINCT r.v) FILTER (WHERE r.found = 0) AS orphan_values
FROM keys k LEFT JOIN refs r USING (table_name, columns)
GROUP BY ALL
"""
