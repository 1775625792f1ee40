"""A folder of spreadsheets and JSON files loaded as tables.

A folder is tabular when strictly more than half of its files are ``.json``,
``.xlsx`` or ``.ods`` (any letter case).  Each such file is loaded: JSON as
one table named ``<stem>_<file index>``, workbooks as one table per sheet.
The file index counts files from 1 in path order.  A required name must
match some table ``<name>_<digits>``.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from stowage import hadoop
from stowage.functions.names import normalize_name_py
from stowage.sources.json_files import read_json_file
from stowage.sources.workbooks import read_workbooks

TABULAR = (".json", ".xlsx", ".ods")


class NotTabular(ValueError):
    """The folder is not mostly spreadsheets and JSON files."""


class MissingTables(ValueError):
    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("required tables not found: " + ", ".join(missing))


def list_tree(spark: SparkSession, path: str) -> list[str]:
    """Every file under ``path`` (Hadoop listing, metadata only), sorted."""
    fs, jpath = hadoop._fs(spark, path)
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return sorted(out)


def is_tabular(files: list[str]) -> bool:
    tab = sum(1 for f in files if f.lower().endswith(TABULAR))
    return tab * 2 > len(files)


def ingest_directory(spark: SparkSession, path: str, required: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    files = list_tree(spark, path)
    if not is_tabular(files):
        raise NotTabular(f"{path}: {len(files)} files, not mostly tabular")
    tables: dict[str, DataFrame] = {}
    for index, f in enumerate(files, start=1):
        low = f.lower()
        if low.endswith(".json"):
            stem = posixpath.basename(f).rsplit(".", 1)[0]
            tables[f"{normalize_name_py(stem, index)}_{index}"] = read_json_file(spark, f)
        elif low.endswith((".xlsx", ".ods")):
            for name, df in read_workbooks(spark, f, "xlsx" if low.endswith(".xlsx") else "ods").items():
                tables[f"{name.rsplit('_', 1)[0]}_{index}"] = df
    missing = [r for r in required if not any(re.fullmatch(re.escape(r) + r"_[0-9]+", t) for t in tables)]
    if missing:
        raise MissingTables(missing)
    return tables
