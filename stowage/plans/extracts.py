"""A part of the membership database cut out as a smaller database of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.operators.extract import with_ancestors
from stowage.plans.copying import copy_tables
from stowage.plans.membership_schema import KEY_SPECS
from stowage.plans.outputs import run_folder
from stowage.sinks.target import ParquetTarget
from stowage.sources.tables import read_tables
from stowage.workspace import checkpoint, job_dir

YEAR = 2022
TABLES = ("wp_users", "wp_usermeta", "wp_mepr_transactions", "wp_posts")


def extract_period(spark: SparkSession, source_dir: str, year: int = YEAR, out: str | None = None) -> DataFrame:
    """Cut one year's payments and posts out, with the accounts, attributes and parent posts they need.

    The extracted tables are written to a new folder under ``out``, parents before children, and
    recounted there; a difference fails the job.  Returns the table and id of every extracted row,
    repeated rows once.
    """
    users, meta, payments, posts = read_tables(spark, source_dir, TABLES).values()
    payments = payments.filter(F.year("created_at") == year)
    parents = posts.select("id", F.nullif("post_parent", F.lit(0)).alias("parent"))
    post_ids = with_ancestors(posts.filter(F.year("post_date") == year).select("id"), parents)
    posts = posts.join(post_ids, "id", "left_semi")
    user_ids = checkpoint(payments.select(F.col("user_id").alias("id")).union(posts.select("post_author")).distinct())
    parts = dict(zip(TABLES, (
        users.join(user_ids, "id", "left_semi"),
        meta.join(users.join(user_ids, "id", "left_semi").select(F.col("id").alias("user_id")), "user_id", "left_semi").select(*meta.columns),
        payments, posts)))
    folder = run_folder(out or job_dir(spark, "extract_period", source_dir))
    copy_tables(parts, KEY_SPECS, ParquetTarget(folder), f"{folder}/_copy_state.json", order=list(TABLES))
    return reduce(DataFrame.unionByName, (
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("id")).distinct() for name, df in parts.items()))


# The same result in plain SQL, used by the tests.
EXTRACT_PERIOD_SQL = f"""
WITH RECURSIVE kept_posts(id) AS (
  SELECT id FROM wp_posts WHERE year(post_date) = {YEAR}
  UNION
  SELECT p.id FROM kept_posts k JOIN wp_posts c ON c.id = k.id JOIN wp_posts p ON p.id = c.post_parent WHERE c.post_parent <> 0
),
payments AS (SELECT * FROM wp_mepr_transactions WHERE year(created_at) = {YEAR}),
kept_users AS (
  SELECT id FROM wp_users WHERE id IN (SELECT user_id FROM payments)
     OR id IN (SELECT post_author FROM wp_posts WHERE id IN (SELECT id FROM kept_posts))
)
SELECT 'wp_users' AS table_name, id FROM kept_users
UNION ALL SELECT 'wp_usermeta', umeta_id FROM wp_usermeta WHERE user_id IN (SELECT id FROM kept_users)
UNION ALL SELECT DISTINCT 'wp_mepr_transactions', id FROM payments
UNION ALL SELECT 'wp_posts', id FROM kept_posts
"""
