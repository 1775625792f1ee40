"""JSON files read as tables, one per file, named after the file stem.

Both JSON Lines and files holding one top-level array are accepted; a file
whose first non-blank character is '[' is read as an array.
"""

from __future__ import annotations

import json
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from stowage import hadoop
from stowage.workspace import scratch_dir


_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def _starts_with_array(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop._fs(spark, path)
    stream = fs.open(jpath)
    try:
        while True:
            b = stream.read()
            if b < 0:
                return False
            ch = chr(b)
            if not ch.isspace() and b not in _BYTE_ORDER_MARK:
                return ch == "["
    finally:
        stream.close()


def _literal(path: str) -> str:
    """``path`` with the characters that Spark takes for patterns as plain ones, so that ``list [2021].json`` is found."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _columns_of_lines(lines: DataFrame) -> T.StructType:
    """The columns that Spark finds in JSON Lines held as text."""
    spark = lines.sparkSession
    texts = getattr(lines.select("value")._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return T.StructType.fromJson(json.loads(spark._jsparkSession.read().json(texts).schema().json()))


def _read(spark: SparkSession, paths: list[str], multiline: bool) -> DataFrame:
    """Files that all hold lines, or with ``multiline`` all an array."""
    literal = [_literal(p) for p in paths]
    if multiline and literal != paths:
        # Spark takes these paths for patterns once more when it looks for the columns of arrays, so their elements become lines.
        lines = scratch_dir(spark, "json-lines")
        whole = spark.read.text(literal, wholetext=True).select(F.ltrim("value", F.lit("\ufeff")).alias("value"))
        whole.select(F.explode(F.from_json("value", "array<string>"))).write.text(lines)
        return spark.read.json(lines)
    if literal != paths:
        # For each such path Spark would read all files to find the columns of lines, so they are found from the text.
        return spark.read.schema(_columns_of_lines(spark.read.text(literal))).json(literal)
    return spark.read.option("multiLine", multiline).json(literal)


def read_json_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Files of one list as one table; columns that some files lack are NULL there."""
    arrays = {p for p in paths if _starts_with_array(spark, p)}
    parts = [_read(spark, [p for p in paths if (p in arrays) == multiline], multiline)
             for multiline in (False, True) if any((p in arrays) == multiline for p in paths)]
    return parts[0] if len(parts) == 1 else merged(*parts)


def merged(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both.  Columns with numbers on both sides hold numbers; others whose types differ hold text."""
    types = [dict(df.dtypes) for df in (a, b)]
    common = {}
    for c in types[0].keys() & types[1].keys():
        kinds = {t[c] for t in types}
        if len(kinds) > 1:
            common[c] = "double" if kinds <= {"bigint", "double"} else "string"
    a, b = (df.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in common.items()}) for df in (a, b))
    return a.unionByName(b, allowMissingColumns=True)


def read_json_file(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """One JSON file as a DataFrame; ``multiline=None`` detects arrays."""
    if multiline is None:
        multiline = _starts_with_array(spark, path)
    return _read(spark, [path], multiline)


def read_json(spark: SparkSession, path: str, multiline: bool | None = None) -> dict[str, DataFrame]:
    """Every ``.json`` / ``.jsonl`` file directly in ``path`` (or ``path`` itself) as a table."""
    if hadoop.is_file(spark, path):
        files = [path]
    else:
        files = [f for f in hadoop.list_files(spark, path) if f.lower().endswith((".json", ".jsonl"))]
    stems = [posixpath.basename(f).rsplit(".", 1)[0] for f in files]
    tables = {}
    for f in files:
        name = posixpath.basename(f)
        stem = name.rsplit(".", 1)[0]
        # Two files of one stem keep their extensions, so that neither hides the other.
        tables[name if stems.count(stem) > 1 else stem] = read_json_file(spark, f, multiline)
    return tables
