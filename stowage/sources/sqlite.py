"""Tables of a SQLite file read in parallel through a Python data source.

The file is opened read-only.  The table is split into ``rowid`` ranges, one
input partition each, so executors read disjoint slices.  The file must be
reachable at the same path from every executor (shared storage).

SQLite columns may hold values of any type, whatever they are declared as.
``read_sqlite`` therefore looks at the stored values first, and widens a column
that holds more than its declared type can take.

    spark.dataSource.register(SqliteDataSource)
    spark.read.format("stowage_sqlite").option("path", p).option("table", t).load()
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def spark_type(declared: str) -> str:
    """Spark type of a SQLite declared column type, by SQLite's affinity rules."""
    d = (declared or "").upper()
    if "INT" in d:
        return "bigint"
    if any(k in d for k in ("CHAR", "CLOB", "TEXT")):
        return "string"
    if "BLOB" in d:
        return "binary"
    if any(k in d for k in ("REAL", "FLOA", "DOUB")):
        return "double"
    if "BOOL" in d:
        return "boolean"
    return "string"


#: Bits for the storage classes of SQLite values.
INTEGER, REAL, TEXT, BLOB = 1, 2, 4, 8


def stored_type(declared: str, classes: int) -> str:
    """The Spark type that takes all values of a column, given the storage classes that occur in it."""
    if classes & BLOB:
        return "binary"
    if classes & TEXT:
        return "string"
    if classes & REAL and spark_type(declared) in ("bigint", "boolean"):
        return "double"
    return spark_type(declared)


def local_path(path: str) -> str:
    """A plain file-system path for ``path``, which may be a ``file:`` URI."""
    from urllib.parse import unquote, urlparse

    if path.startswith("file:"):
        return unquote(urlparse(path).path)
    return path


def _connect(path: str):
    import sqlite3
    from urllib.parse import quote

    return sqlite3.connect(f"file:{quote(local_path(path))}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


SLICE_BYTES = 64 << 20


class RowidRange(InputPartition):
    def __init__(self, low: int, high: int):
        self.low, self.high = low, high


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.table = options["table"]
        # Without a number given, slices hold about 64 MiB each.
        self.parts = int(options.get("partitions") or 1 + os.path.getsize(local_path(self.path)) // SLICE_BYTES)
        self.columns = [f.name for f in schema or ()]
        self.types = [f.dataType.typeName() for f in schema or ()]

    def partitions(self):
        con = _connect(self.path)
        try:
            low, high = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        finally:
            con.close()
        if low is None:
            return [RowidRange(0, -1)]
        step = max(1, -(-(high - low + 1) // self.parts))
        return [RowidRange(a, min(a + step - 1, high)) for a in range(low, high + 1, step)]

    def read(self, partition: RowidRange):
        cols = ", ".join(_quote(c) for c in self.columns)
        sql = f"SELECT {cols} FROM {_quote(self.table)} WHERE rowid BETWEEN ? AND ? ORDER BY rowid"
        con = _connect(self.path)
        try:
            for row in con.execute(sql, (partition.low, partition.high)):
                yield tuple(_convert(v, t) for v, t in zip(row, self.types))
        finally:
            con.close()


def _convert(v, t: str):
    if v is None:
        return None
    if t == "string":
        return v if isinstance(v, str) else (v.decode("utf-8", "replace") if isinstance(v, bytes) else str(v))
    if t == "long":
        return int(v) if not isinstance(v, bytes) else None
    if t == "double":
        return float(v) if not isinstance(v, bytes) else None
    if t == "binary":
        return bytes(v) if isinstance(v, (bytes, bytearray)) else str(v).encode("utf-8")
    if t == "boolean":
        return bool(v)
    return v


class SqliteDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stowage_sqlite"

    def schema(self):
        return _ddl([(c, spark_type(d)) for c, d in _declared(self.options["path"], self.options["table"])])

    def reader(self, schema):
        return SqliteReader(self.options, schema)


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in columns)


def _declared(path: str, table: str) -> list[tuple[str, str]]:
    con = _connect(path)
    try:
        info = con.execute(f"PRAGMA table_info({_quote(table)})").fetchall()
    finally:
        con.close()
    if not info:
        raise ValueError(f"no table {table!r} in {path}")
    return [(r[1], r[2]) for r in info]


def _storage_classes(spark: SparkSession, path: str, table: str, columns: list[str], partitions: int | None) -> list[int]:
    """Per column, the storage classes that occur; each slice of the table is looked at by its own task."""
    slices = SqliteReader({"path": path, "table": table, "partitions": partitions}, None).partitions()
    found = ", ".join(" + ".join(f"{bit} * max(typeof({_quote(c)}) = '{kind}')" for kind, bit in (
        ("integer", INTEGER), ("real", REAL), ("text", TEXT), ("blob", BLOB))) for c in columns)

    def look(batches):
        import pandas as pd

        for batch in batches:
            con = _connect(path)
            try:
                for low, high in zip(batch["low"].tolist(), batch["high"].tolist()):
                    row = con.execute(f"SELECT {found} FROM {_quote(table)} WHERE rowid BETWEEN ? AND ?", (low, high)).fetchone()
                    yield pd.DataFrame({"at": range(len(row)), "classes": [x or 0 for x in row]})
            finally:
                con.close()

    ranges = spark.createDataFrame([(s.low, s.high) for s in slices], "low long, high long").repartition(len(slices))
    rows = ranges.mapInPandas(look, "at int, classes int").groupBy("at").agg(F.bit_or("classes")).collect()
    return [classes for _, classes in sorted(tuple(r) for r in rows)]


def read_sqlite(spark: SparkSession, path: str, table: str, partitions: int | None = None) -> DataFrame:
    """Scan of ``table`` in the SQLite file at ``path``, in ``partitions`` slices or as many as its size needs."""
    spark.dataSource.register(SqliteDataSource)
    declared = _declared(path, table)
    classes = _storage_classes(spark, path, table, [c for c, _ in declared], partitions)
    schema = _ddl([(c, stored_type(d, k)) for (c, d), k in zip(declared, classes)])
    reader = spark.read.format("stowage_sqlite").schema(schema).option("path", path).option("table", table)
    return (reader.option("partitions", str(partitions)) if partitions else reader).load()


def sqlite_tables(path: str) -> list[str]:
    """Names of the tables in a SQLite file (metadata only)."""
    con = _connect(path)
    try:
        return [r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name")]
    finally:
        con.close()


def read_sqlite_tables(spark: SparkSession, path: str, partitions: int | None = None) -> dict[str, DataFrame]:
    """Every table of the SQLite file at ``path``, by name."""
    return {t: read_sqlite(spark, path, t, partitions) for t in sqlite_tables(path)}
