"""Streaming jobs over the staged membership tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.sources.tables import read_table, table_path
from stowage.streaming import activity
from stowage.workspace import job_dir


def activity_years_stream(spark: SparkSession, source_dir: str, out: str | None = None,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Yearly activity kept up to date while payments arrive as a stream.

    Payments are read as a file stream (one file per micro-batch); accounts
    are a static table, read once for the result and not for every file.  Returns
    the result after every file that has arrived so far is processed.
    """
    root = out or job_dir(spark, "activity_years_stream", source_dir)
    payments = read_table(spark, source_dir, "wp_mepr_transactions")
    users = read_table(spark, source_dir, "wp_users")
    activity.run(spark, table_path(source_dir, "wp_mepr_transactions"), payments.schema, None, root,
                 max_files_per_trigger)
    return activity.current(spark, root, users)


# The final result stated in plain SQL, used by the tests.
ACTIVITY_YEARS_STREAM_SQL = """
SELECT t.user_id, CAST(year(t.created_at) AS INTEGER) AS year, min(t.created_at) AS first_paid
FROM wp_mepr_transactions t
WHERE t.status = 'complete' AND t.created_at IS NOT NULL
  AND EXISTS (SELECT 1 FROM wp_users u WHERE u.id = t.user_id)
GROUP BY t.user_id, year(t.created_at)
"""
