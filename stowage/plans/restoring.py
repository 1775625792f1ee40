"""Restoring an exported package into typed tables."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage import hadoop
from stowage.operators import validate as V
from stowage.operators.keys import KeySpec, Reference
from stowage.operators.restore import exact_resource, loadable_lines
from stowage.plans.copying import copy_tables, parents_first
from stowage.plans.package_checks import _LINES_SQL, exported
from stowage.sinks.target import JdbcTarget, ParquetTarget
from stowage.workspace import job_dir

QUARANTINE = "rejected_lines"


def key_specs(resources: list[V.Resource], fkeys: list[V.ForeignKey]) -> dict[str, KeySpec]:
    return {r.name: KeySpec(r.primary_key, tuple(
        Reference(k.fields, k.ref_resource or r.name, k.ref_fields) for k in fkeys if k.resource == r.name)) for r in resources}


def restore_package(spark: SparkSession, source_dir: str, out: str | None = None, url: str | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Load the exported lines into typed tables, parents first; returns for every data line whether it was loaded.

    The target is a folder of Parquet tables (``out``) or the database at the JDBC ``url``, where
    primary and foreign keys are declared.  ``constraints.json`` under ``out`` lists all rules the loaded
    rows keep, patterns and enumerations included.  Rejected lines go to the table ``rejected_lines``.
    """
    root = (out or job_dir(spark, "restore_package", source_dir)).rstrip("/")
    lines, resources, fkeys = exported(spark, source_dir)
    keys = key_specs(resources, fkeys)
    by_name = {r.name: r for r in resources}
    order = parents_first([r.name for r in resources], keys)
    marked = loadable_lines(lines, [by_name[n] for n in order], fkeys)
    by_name = {n: exact_resource(marked[n].filter("loaded"), by_name[n]) for n in order}
    tables = {n: marked[n].filter("loaded").select(
        *(V.typed_value(V.cell(i), f).alias(f.name) for i, f in enumerate(by_name[n].fields))) for n in order}
    everything = reduce(DataFrame.unionByName, marked.values())
    target = JdbcTarget(url, properties) if url else ParquetTarget(root)
    copy_tables(tables, keys, target, f"{root}/_restore_state.json", order=order)
    target.write(everything.filter("not loaded").select("resource", "line_no", "line"), QUARANTINE)
    hadoop.write_text(spark, f"{root}/constraints.json", json.dumps(
        {"resources": [asdict(by_name[n]) for n in order], "foreign_keys": [asdict(k) for k in fkeys]}, indent=1, ensure_ascii=False))
    return everything.select("resource", "line_no", "loaded")


# The same result in plain SQL, used by the tests.  Each step drops the lines whose
# parents the step before has dropped; the exported resources are three levels deep.
def _step(n: int) -> str:
    return f""",
found{n} AS (
  SELECT DISTINCT k.constraint_name, k.resource, k.line_no FROM child_keys k
  JOIN parents p ON p.constraint_name = k.constraint_name AND p.key = k.key
  JOIN loaded{n - 1} q ON q.resource = p.resource AND q.line_no = p.line_no
),
lost{n} AS (
  SELECT k.resource, k.line_no FROM (SELECT * FROM child_keys WHERE NOT has_empty) k
  ANTI JOIN found{n} f ON f.constraint_name = k.constraint_name AND f.resource = k.resource AND f.line_no = k.line_no
),
loaded{n} AS (
  SELECT l.resource, l.line_no FROM loaded{n - 1} l ANTI JOIN lost{n} x ON x.resource = l.resource AND x.line_no = l.line_no
)"""


RESTORE_PACKAGE_SQL = _LINES_SQL + """,
own_errors AS (
  SELECT resource, line_no FROM structure_errors UNION SELECT resource, line_no FROM type_errors
  UNION SELECT resource, line_no FROM required_errors UNION SELECT resource, line_no FROM length_errors
  UNION SELECT resource, line_no FROM unique_errors
),
parents AS (
  SELECT p.constraint_name, f.ref_resource AS resource, p.line_no, p.key FROM parent_keys p
  JOIN (SELECT DISTINCT constraint_name, ref_resource FROM fk_fields) f ON f.constraint_name = p.constraint_name
),
loaded0 AS (
  SELECT d.resource, d.line_no FROM data d ANTI JOIN own_errors e ON e.resource = d.resource AND e.line_no = d.line_no
)""" + _step(1) + _step(2) + """
SELECT d.resource, d.line_no, l.line_no IS NOT NULL AS loaded
FROM data d LEFT JOIN loaded2 l ON l.resource = d.resource AND l.line_no = d.line_no
"""
