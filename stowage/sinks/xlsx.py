"""Workbooks (Office Open XML) written by executors, one per result or group.

Rows are numbered in order, and each block of rows that fits a sheet goes to
one task, which streams it into a workbook with inline strings.  The result is a
manifest DataFrame of the files.
"""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from stowage.operators.rows import with_row_id
from stowage.sinks.files import AtomicFile

SHEET_ROW_LIMIT = 1_048_576  # rows per sheet, header included

_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '<Override PartName="/xl/sharedStrings.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
    'Target="styles.xml"/>'
    '<Relationship Id="rId3" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" '
    'Target="sharedStrings.xml"/></Relationships>'
)
#: Style 1 shows a number as date and time, style 2 as a date.
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm:ss"/>'
    '<numFmt numFmtId="165" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
    '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3"><xf numFmtId="0"/>'
    '<xf numFmtId="164" applyNumberFormat="1"/><xf numFmtId="165" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
#: Sheets count days from here; earlier dates than March 1900 are written as text, since programs disagree on them.
_DAY_ZERO, _FIRST_SAFE_DAY = dt.datetime(1899, 12, 30), 61
_SHEET_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
)
_SHEET_TAIL = "</sheetData></worksheet>"
_TEXTS_HEAD = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
               '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">')


@dataclass(frozen=True)
class SharedText:
    """A cell whose text is stored once in the workbook: its place among the shared texts."""

    place: int


def column_letter(i: int) -> str:
    """Spreadsheet column name of 0-based index ``i`` (A, B, ..., Z, AA, ...)."""
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _escape(text: str) -> str:
    text = _ILLEGAL_XML.sub("", text)
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, SharedText):
        return f'<c r="{ref}" t="s"><v>{value.place}</v></c>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, int):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, float):
        if value != value or value in (float("inf"), float("-inf")):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{repr(value)}</v></c>'
    if isinstance(value, dt.date):
        timed = isinstance(value, dt.datetime)
        at = value.replace(tzinfo=None, microsecond=0) if timed else dt.datetime.combine(value, dt.time())
        days = (at - _DAY_ZERO) / dt.timedelta(days=1)
        if days >= _FIRST_SAFE_DAY:
            return f'<c r="{ref}" s="{1 if timed else 2}"><v>{days!r}</v></c>'
        value = at.isoformat(" ") if timed else value.isoformat()
    text = _escape(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _row(r: int, values, letters) -> str:
    cells = "".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(values))
    return f'<row r="{r}">{cells}</row>'


class WorkbookWriter:
    """Streams rows into one single-sheet workbook; rows never pile up in memory.

    Texts that many cells hold may be shared: all of them come before the first row.
    """

    def __init__(self, path: str, columns: list[str], sheet: str = "Sheet1"):
        self.columns, self.shared, self._sheet = columns, 0, None
        self.letters = [column_letter(i) for i in range(len(columns))]
        self.rows = 0
        self._file = AtomicFile(path)
        stream = self._file.__enter__()
        self._zip = zipfile.ZipFile(stream, "w", compression=zipfile.ZIP_DEFLATED)
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/workbook.xml", _WORKBOOK.format(name=_escape(sheet)[:31]))
        self._zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self._zip.writestr("xl/styles.xml", _STYLES)
        self._texts = self._zip.open("xl/sharedStrings.xml", "w", force_zip64=True)
        self._texts.write(_TEXTS_HEAD.encode("utf-8"))

    def share(self, text: str) -> SharedText:
        self._texts.write(f'<si><t xml:space="preserve">{_escape(text)}</t></si>'.encode("utf-8"))
        self.shared += 1
        return SharedText(self.shared - 1)

    def _begin_sheet(self) -> None:
        self._texts.write(b"</sst>")
        self._texts.close()
        self._sheet = self._zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self._sheet.write(_SHEET_HEAD.encode("utf-8"))
        self._sheet.write(_row(1, self.columns, self.letters).encode("utf-8"))

    def add(self, values) -> None:
        if self._sheet is None:
            self._begin_sheet()
        self.rows += 1
        self._sheet.write(_row(self.rows + 1, values, self.letters).encode("utf-8"))

    def close(self) -> int:
        if self._sheet is None:
            self._begin_sheet()
        self._sheet.write(_SHEET_TAIL.encode("utf-8"))
        self._sheet.close()
        self._zip.close()
        self._file.__exit__(None, None, None)
        return self.rows


def write_workbook(path: str, columns: list[str], rows, sheet: str = "Sheet1") -> int:
    """Write one workbook with a header row; returns the number of data rows."""
    w = WorkbookWriter(path, columns, sheet)
    for values in rows:
        w.add(values)
    return w.close()


MANIFEST_SCHEMA = "path string, group_value string, part int, chunk int, rows long"


def write_xlsx(df: DataFrame, path: str, order_by: list[str | Column] | None = None, by: str | None = None,
               partitions: int | None = None, rows_per_sheet: int = SHEET_ROW_LIMIT,
               exclude: tuple[str, ...] = (), sheet: str = "Sheet1", texts: DataFrame | None = None,
               text_columns: Iterable[str] = (), no_text: str | None = None) -> DataFrame:
    """Write ``df`` as workbooks under ``path`` and return their manifest.

    One workbook holds the whole result, or with ``by`` one holds each group;
    only more than ``rows_per_sheet - 1`` rows are split, into workbooks whose name
    order is the row order.  ``order_by`` sorts the rows, and ``exclude`` names columns
    that are used for the layout but not written.  Workbooks are numbered; the
    manifest tells which group each belongs to.

    Long texts that many rows repeat may come as ``texts``, with a number and the text of each: ``text_columns`` hold
    the numbers, and NULL stands for ``no_text``.  Each workbook gets and stores a text once.
    """
    limit, base = rows_per_sheet - 1, path.rstrip("/")
    columns = [c for c in df.columns if c not in exclude]
    order = ([F.col(by)] if by is not None else []) + [F.col(c) if isinstance(c, str) else c for c in order_by or []]
    if not order:
        df, order = df.withColumn("_read", F.monotonically_increasing_id()), [F.col("_read")]
    rows = with_row_id(df, order, "_row", partitions)
    group = F.col(by).cast("string") if by is not None else F.lit(None).cast("string")
    rows = rows.withColumn("_group", group)
    groups = rows.groupBy("_group").agg(F.min("_row").alias("_first"))
    groups = groups.select(F.col("_group").alias("_value"), "_first", F.row_number().over(Window.orderBy("_first")).alias("_number"))
    laid = rows.join(groups, F.col("_group").eqNullSafe(F.col("_value"))).withColumn(
        "_book", F.floor((F.col("_row") - F.col("_first")) / limit).cast("int"))
    tasks = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = laid.select("_number", "_book", "_group", "_row", *(F.col(f"`{c}`") for c in columns)).withColumns(
        {"_text_number": F.lit(None).cast("bigint"), "_text": F.lit(None).cast("string")})
    if texts is not None:
        used = laid.select("_number", "_book", "_group", F.explode(F.array(*text_columns)).alias("_used")).distinct()
        numbered = texts.toDF("_text_number", "_text")
        laid = laid.unionByName(used.join(numbered, F.col("_used") == F.col("_text_number")).drop("_used"), allowMissingColumns=True)
    # Texts have no row number, so they come before the rows of their workbook.
    laid = (laid.repartition(tasks, "_number", "_book").sortWithinPartitions("_number", "_book", F.asc_nulls_first("_row"))
            .select("_number", "_book", "_group", "_text_number", "_text", *(F.col(f"`{c}`") for c in columns)))
    shared_columns = {i for i, c in enumerate(columns) if c in set(text_columns)}

    def write_partition(batches):
        import pyarrow as pa

        out, writer, at = [], None, None
        for batch in batches:
            for number, book, value, text_number, text, *cells in zip(*(c.to_pylist() for c in batch.columns)):
                if (number, book, value) != at:
                    if writer:
                        out.append((name, at[2], at[0], at[1], writer.close()))
                    at, name = (number, book, value), f"{base}/book-{number:05d}-{book:03d}.xlsx"
                    writer, shared = WorkbookWriter(name, columns, sheet), {None: no_text}
                if text_number is not None:
                    shared[text_number] = writer.share(text)
                    continue
                writer.add([shared[v] if i in shared_columns else None if isinstance(v, float) and v != v else v for i, v in enumerate(cells)])
        if writer:
            out.append((name, at[2], at[0], at[1], writer.close()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64()))],
                names=["path", "group_value", "part", "chunk", "rows"])

    return laid.mapInArrow(write_partition, MANIFEST_SCHEMA)
