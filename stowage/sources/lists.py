"""Lists that a folder holds in several files, each read as one table.

A club hands over its member list as a dozen workbooks, an OpenDocument sheet and
a JSON export.  Sheets and files belong to one list if their portable names are
equal without the number at the end.  Columns are matched by their portable names, wherever they
stand in each file; one that a file lacks is NULL there.  The cells of all sheets are read
once, and a column's type comes from all its cells, not from those of one file.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.functions.names import normalize_name_py, scoped_names
from stowage.sources.directory import MissingTables, NotTabular, is_tabular, list_tree
from stowage.sources.json_files import merged, read_json_files
from stowage.sources.workbooks import EMPTY, typed_columns, workbook_cells
from stowage.workspace import checkpoint


def list_name(name: str) -> str:
    """The portable name of a file or sheet without the number at its end; a name that is only a number keeps it.

    Brackets and other signs that database names and paths cannot hold become ``_``.
    """
    name = re.sub(r"[\s_.-]*[0-9]+$", "", name) or name
    return normalize_name_py(re.sub(r"[^\w$]+", "_", name).strip("_") or "list", 1)


def read_lists(spark: SparkSession, path: str, required: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Every list in the folder ``path`` by its name.

    The folder must hold more JSON, workbook and OpenDocument files than others (:class:`NotTabular`), and
    every list in ``required`` (:class:`MissingTables`).
    """
    files = list_tree(spark, path)
    if not is_tabular(files):
        raise NotTabular(f"{path}: {len(files)} files, not mostly tabular")
    found = _sheet_lists(spark, path, [k for k in ("xlsx", "ods") if any(f.lower().endswith("." + k) for f in files)])
    exports: dict[str, list[str]] = {}
    for file in files:
        stem, _, extension = posixpath.basename(file).rpartition(".")
        if extension.lower() == "json":
            exports.setdefault(list_name(stem), []).append(file)
    for name, paths in exports.items():
        df = read_json_files(spark, paths)
        df = df.toDF(*scoped_names([(c, i) for i, c in enumerate(df.columns, start=1)]))
        found[name] = merged(found[name], df) if name in found else df
    missing = [r for r in required if r not in found]
    if missing:
        raise MissingTables(missing)
    return found


def _sheet_lists(spark: SparkSession, path: str, kinds: list[str]) -> dict[str, DataFrame]:
    if not kinds:
        return {}
    cells = workbook_cells(spark, path, kinds[0])
    for kind in kinds[1:]:
        cells = cells.unionByName(workbook_cells(spark, path, kind))
    cells = checkpoint(cells.filter(F.size("cells") > 0))
    sheet = ["file", "sheet", "sheet_pos"]
    headers = cells.groupBy(*sheet).agg(F.min(F.struct("row", "cells")).alias("header")).orderBy("file", "sheet_pos").collect()
    columns: dict[str, list[str]] = {}
    places = []
    for h in headers:  # one row per sheet
        names = scoped_names([(c or f"column_{i}", i) for i, c in enumerate(h.header.cells, start=1)])
        known = columns.setdefault(list_name(h.sheet), [])
        known += [n for n in names if n not in known]
        places.append((h.file, h.sheet_pos, h.header.row, list_name(h.sheet), {n: i for i, n in enumerate(names)}))
    if not places:
        return {}
    layout = spark.createDataFrame(
        [(file, pos, row, name, [at.get(c, -1) for c in columns[name]]) for file, pos, row, name, at in places],
        "file string, sheet_pos int, header_row long, list string, places array<int>")
    # A cell at place -1 is past the start of an array, which gives NULL.
    aligned = checkpoint(cells.join(layout, ["file", "sheet_pos"]).filter("row > header_row").select(
        "list", F.transform("places", lambda i: F.get("cells", i)).alias("cells"),
        F.array_join(F.transform("places", lambda i: F.when(i < 0, F.lit(EMPTY)).otherwise(F.substring("kinds", i + 1, F.lit(1)))), "").alias("kinds")))
    return {name: typed_columns(aligned.filter(F.col("list") == name), names) for name, names in columns.items()}
