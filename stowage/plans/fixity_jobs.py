"""Fixity jobs over two staged listings of the same file trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.operators import fixity, folders
from stowage.plans.outputs import replace_table
from stowage.sources.tables import read_table
from stowage.workspace import job_dir


def _listings(spark: SparkSession, source_dir: str):
    snaps = read_table(spark, source_dir, "file_snapshots")
    return snaps.filter(F.col("snapshot") == "baseline"), snaps.filter(F.col("snapshot") == "current")


def verify_fixity(spark: SparkSession, source_dir: str, manifest_out: str | None = None) -> DataFrame:
    """Classify every file and record the refreshed manifest (touched files get their new mtime)."""
    baseline, current = _listings(spark, source_dir)
    checked = replace_table(fixity.verify_fixity(baseline, current),
                            job_dir(spark, "verify_fixity", source_dir) + "/status")
    replace_table(fixity.refreshed_manifest(baseline, checked),
                  manifest_out or job_dir(spark, "verify_fixity", source_dir) + "/manifest")
    return checked.select("path", "status", "mtime", "sha256")


def folder_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files, bytes and latest change of every folder now in the trees; a path listed twice counts with its last row."""
    _, current = _listings(spark, source_dir)
    last = current.groupBy("path").agg(F.max(F.struct("file_row_id", "size_bytes", "mtime")).alias("file"))
    return folders.folder_structure(last.select("path", "file.size_bytes", "file.mtime"))


def capture_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection and status, the number of files and their bytes."""
    baseline, current = _listings(spark, source_dir)
    return fixity.status_counts(fixity.verify_fixity(baseline, current))


# ------------------------------------------------------ results stated in SQL
# The same results in plain SQL over the staged listings, used by the tests.

_FIXITY_SQL = """
WITH b AS (SELECT path, max(mtime) AS mtime, max(sha256) AS sha256, max(size_bytes) AS size_bytes
           FROM file_snapshots WHERE snapshot = 'baseline' GROUP BY path),
c AS (SELECT path, max(mtime) AS mtime, max(sha256) AS sha256, max(size_bytes) AS size_bytes
      FROM file_snapshots WHERE snapshot = 'current' GROUP BY path),
fixity AS (
  SELECT coalesce(c.path, b.path) AS path,
         CASE WHEN b.path IS NULL THEN 'untracked' WHEN c.path IS NULL THEN 'missing'
              WHEN b.mtime = c.mtime THEN 'unchanged' WHEN b.sha256 = c.sha256 THEN 'touched'
              ELSE 'modified' END AS status,
         coalesce(c.mtime, b.mtime) AS mtime, coalesce(c.sha256, b.sha256) AS sha256,
         coalesce(c.size_bytes, b.size_bytes) AS size_bytes
  FROM b FULL OUTER JOIN c ON b.path = c.path
)"""

VERIFY_FIXITY_SQL = _FIXITY_SQL + "\nSELECT path, status, mtime, sha256 FROM fixity\n"

CAPTURE_STATUS_COUNTS_SQL = _FIXITY_SQL + """
SELECT split_part(path, '/', 1) AS collection, status, count(DISTINCT path) AS files,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes
FROM fixity GROUP BY 1, 2
"""

FOLDER_STRUCTURE_SQL = """
WITH files AS (
  SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, size_bytes, mtime FROM file_snapshots WHERE snapshot = 'current'
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY file_row_id DESC) = 1
),
above AS (
  SELECT DISTINCT folder, unnest(list_append(list_transform(range(1, len(string_split(folder, '/')) + 1),
         lambda n: array_to_string(string_split(folder, '/')[1:n], '/')), '')) AS at FROM files
),
totals AS (
  SELECT a.at AS folder, count(*) FILTER (f.folder = a.at) AS files, count(*) AS total_files,
         CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(mtime) AS last_modified
  FROM above a JOIN files f ON f.folder = a.folder GROUP BY a.at
)
SELECT t.folder, t.files, (SELECT count(*) FROM totals s WHERE s.folder <> '' AND regexp_replace(s.folder, '/?[^/]*$', '') = t.folder)
         AS subfolders, t.total_files, t.total_bytes, t.last_modified
FROM totals t
"""
