"""Spreadsheet files (Office Open XML workbooks and OpenDocument spreadsheets)
read as tables: one table per non-empty sheet, first row as header, each
column with the type its cells have.

Executors parse the files (``binaryFile`` rows, one file per row) into rows of
cells; only each sheet's header row reaches the Spark driver.  A column whose
filled cells are all numbers, booleans or dates takes that type; any other is
text, so ``007`` in a text cell keeps its zeros.  A
table is named ``<sheet>_<file index>``, the index counting files from 1 in
path order.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.functions.names import scoped_names
from stowage.workspace import checkpoint

CELL_SCHEMA = "file string, sheet string, sheet_pos int, row long, cells array<string>, kinds string"
#: ``kinds`` has one of these letters per cell.
EMPTY, TEXT, NUMBER, BOOLEAN, DATE = "-snbd"
#: Number formats that every workbook knows and that show a date, or a date and a time.
_DATE_FORMATS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 55), 57, 58}

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Positions of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.parse(z.open("xl/styles.xml")).getroot()
    dated = set(_DATE_FORMATS)
    for f in root.iter(f"{_MAIN}numFmt"):
        shown = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
        number = int(f.get("numFmtId"))
        (dated.add if re.search("[yd]", shown) else dated.discard)(number)
    styles = root.find(f"{_MAIN}cellXfs")
    return {i for i, xf in enumerate(styles if styles is not None else ()) if int(xf.get("numFmtId", "0")) in dated}


def _date_text(serial: str, from_1904: bool) -> str:
    days = float(serial)
    if from_1904:
        start = dt.datetime(1904, 1, 1)
    else:  # day 60 is 29 February 1900, which never was
        start = dt.datetime(1899, 12, 30 if days >= 60 else 31)
    return (start + dt.timedelta(milliseconds=round(days * 86_400_000))).isoformat(" ")


def _plain_text(el) -> str:
    """Text of a string item without its reading aids."""
    return "".join(t.text or "" for t in [*el.findall(f"{_MAIN}t"), *el.findall(f"{_MAIN}r/{_MAIN}t")])


def xlsx_rows(data: bytes):
    """``(sheet name, sheet position, row number, cells, kinds)`` of a workbook, streamed."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            for _, el in ET.iterparse(z.open("xl/sharedStrings.xml")):
                if el.tag == f"{_MAIN}si":
                    shared.append(_plain_text(el))
                    el.clear()
        rels = {}
        if "xl/_rels/workbook.xml.rels" in z.namelist():
            for r in ET.parse(z.open("xl/_rels/workbook.xml.rels")).getroot().iter(f"{_PKG_REL}Relationship"):
                rels[r.get("Id")] = r.get("Target")
        dated = _date_styles(z)
        book = ET.parse(z.open("xl/workbook.xml")).getroot()
        settings = book.find(f"{_MAIN}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")

        def read(c) -> tuple[str | None, str]:
            kind = c.get("t", "n")
            if kind == "inlineStr":
                return "".join(map(_plain_text, c.findall(f"{_MAIN}is"))), TEXT
            value = c.findtext(f"{_MAIN}v")
            if value is None:
                return None, EMPTY
            if kind == "s":
                return shared[int(value)], TEXT
            if kind == "b":
                return ("true" if value == "1" else "false"), BOOLEAN
            if kind == "d":
                return value, DATE
            if kind != "n":
                return value, TEXT
            return (_date_text(value, from_1904), DATE) if int(c.get("s", "0")) in dated else (value, NUMBER)

        for pos, sheet in enumerate(book.iter(f"{_MAIN}sheet"), start=1):
            target = rels.get(sheet.get(f"{_REL}id"), f"worksheets/sheet{pos}.xml").lstrip("/")
            member = target if target.startswith("xl/") else f"xl/{target}"
            for _, el in ET.iterparse(z.open(member)):
                if el.tag != f"{_MAIN}row":
                    continue
                cells: list[tuple[str | None, str]] = []
                for c in el.iter(f"{_MAIN}c"):
                    i = _column_index(c.get("r")) if c.get("r") else len(cells)
                    cells.extend([(None, EMPTY)] * (i + 1 - len(cells)))
                    cells[i] = read(c)
                yield sheet.get("name"), pos, int(el.get("r") or 0), [v for v, _ in cells], "".join(k for _, k in cells)
                el.clear()


def _paragraph(el) -> str:
    """Text of a paragraph, with the spaces, tabs and line breaks that stand as elements."""
    out = [el.text or ""]
    for child in el:
        if child.tag == f"{_TEXT}s":
            out.append(" " * int(child.get(f"{_TEXT}c", "1")))
        elif child.tag == f"{_TEXT}tab":
            out.append("\t")
        elif child.tag == f"{_TEXT}line-break":
            out.append("\n")
        elif child.tag != f"{_OFFICE}annotation":
            out.append(_paragraph(child))
        out.append(child.tail or "")
    return "".join(out)


def _ods_value(c) -> tuple[str | None, str]:
    kind = c.get(f"{_OFFICE}value-type")
    if kind in ("float", "percentage", "currency"):
        return c.get(f"{_OFFICE}value"), NUMBER
    if kind == "date":
        return c.get(f"{_OFFICE}date-value"), DATE
    if kind == "boolean":
        return c.get(f"{_OFFICE}boolean-value"), BOOLEAN
    if kind == "time":
        return c.get(f"{_OFFICE}time-value"), TEXT
    lines = [_paragraph(p) for p in c.findall(f"{_TEXT}p")]  # a comment's paragraphs lie deeper
    return ("\n".join(lines), TEXT) if lines else (None, EMPTY)


def ods_rows(data: bytes):
    """``(sheet name, sheet position, row number, cells, kinds)`` of an OpenDocument spreadsheet.

    Repeated rows and cells are expanded, except trailing empty ones.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        pos = 0
        for event, el in ET.iterparse(z.open("content.xml"), events=("start", "end")):
            if event == "start" and el.tag == f"{_TABLE}table":
                pos += 1
                name, row_no, pending_rows = el.get(f"{_TABLE}name"), 0, 0
            if event != "end":
                continue
            if el.tag == f"{_TABLE}table-row":
                cells: list[str | None] = []
                kinds, pending = "", 0
                for c in el:
                    if c.tag not in (f"{_TABLE}table-cell", f"{_TABLE}covered-table-cell"):
                        continue
                    rep = int(c.get(f"{_TABLE}number-columns-repeated", "1"))
                    value, kind = _ods_value(c)
                    if value is None:
                        pending += rep
                        continue
                    cells.extend([None] * pending + [value] * rep)
                    kinds += EMPTY * pending + kind * rep
                    pending = 0
                rep_rows = int(el.get(f"{_TABLE}number-rows-repeated", "1"))
                if not cells:
                    pending_rows += rep_rows
                else:
                    for _ in range(pending_rows):
                        row_no += 1
                        yield name, pos, row_no, [], ""
                    pending_rows = 0
                    for _ in range(rep_rows):
                        row_no += 1
                        yield name, pos, row_no, list(cells), kinds
                el.clear()


def workbook_cells(spark: SparkSession, path: str, kind: str = "xlsx") -> DataFrame:
    """Rows of cells of every workbook under ``path`` (a file, folder or glob)."""
    parse = {"xlsx": xlsx_rows, "ods": ods_rows}[kind]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*." + "".join(f"[{c}{c.upper()}]" for c in kind))
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def rows(batches):
        import pandas as pd

        columns = ["file", "sheet", "sheet_pos", "row", "cells", "kinds"]
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                out = []
                for row in parse(bytes(content)):
                    out.append((file, *row))
                    if len(out) >= 10000:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=columns)

    return files.mapInPandas(rows, CELL_SCHEMA)


def typed_columns(rows: DataFrame, names: list[str], infer: bool = True) -> DataFrame:
    """The cells of ``rows`` as columns; with ``infer``, each has the one type that all its filled cells have."""
    value = lambda i: F.nullif(F.get("cells", F.lit(i)), F.lit(""))
    kind = lambda i: F.when(value(i).isNotNull(), F.substring("kinds", i + 1, 1))
    if not infer or not names:
        return rows.select(*(value(i).alias(n) for i, n in enumerate(names)))
    found = rows.agg(*(F.struct(
        F.min(kind(i)).alias("first"), F.max(kind(i)).alias("last"),
        F.count(F.when(kind(i) == NUMBER, 1)).alias("numbers"),
        F.count(F.when(kind(i) == NUMBER, value(i).try_cast("bigint"))).alias("whole")) for i in range(len(names)))).first()
    types = {BOOLEAN: "boolean", DATE: "timestamp_ntz"}
    chosen = []
    for f in found:
        if f["first"] != f["last"] or f["first"] in (None, TEXT):
            chosen.append("string")
        else:
            chosen.append(types.get(f["first"]) or ("bigint" if f["whole"] == f["numbers"] else "double"))
    return rows.select(*(value(i).cast(t).alias(n) for i, (n, t) in enumerate(zip(names, chosen))))


def read_workbooks(spark: SparkSession, path: str, kind: str = "xlsx", infer: bool = True) -> dict[str, DataFrame]:
    """One table per non-empty sheet of every workbook under ``path``."""
    cells = checkpoint(workbook_cells(spark, path, kind).filter(F.size("cells") > 0))
    first_rows = cells.groupBy("file", "sheet", "sheet_pos").agg(F.min("row").alias("header_row"))
    headers = cells.join(first_rows, ["file", "sheet", "sheet_pos"]).filter(F.col("row") == F.col("header_row"))
    header_rows = headers.select("file", "sheet", "sheet_pos", "row", "cells").orderBy("file", "sheet_pos").collect()
    file_index = {f: i for i, f in enumerate(sorted({h.file for h in header_rows}), start=1)}
    sheets: dict[str, list[tuple[str, int]]] = {}
    for h in header_rows:
        sheets.setdefault(h.file, []).append((h.sheet, h.sheet_pos))
    # Sheets of a file may differ only in characters that names lose.
    sheet_names = {(f, pos): n for f, found in sheets.items() for (_, pos), n in zip(found, scoped_names(found))}
    tables: dict[str, DataFrame] = {}
    for h in header_rows:
        names = [c if c not in (None, "") else f"column_{i}" for i, c in enumerate(h.cells, start=1)]
        names = scoped_names([(n, i) for i, n in enumerate(names, start=1)])
        body = cells.filter((F.col("file") == h.file) & (F.col("sheet_pos") == h.sheet_pos) & (F.col("row") > h.row))
        tables[f"{sheet_names[h.file, h.sheet_pos]}_{file_index[h.file]}"] = typed_columns(body, names, infer)
    return tables
