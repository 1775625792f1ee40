"""Workbook export: order, groups and the sheet row limit, read back with the workbook reader."""

import zipfile

from pyspark.sql import functions as F

from stowage.sinks.xlsx import write_xlsx
from stowage.sources.workbooks import xlsx_rows


def _rows(path):
    with open(path, "rb") as f:
        return [cells for _, _, _, cells, _ in xlsx_rows(f.read())]


def test_sorted_export_keeps_order_across_workbooks(spark, scratch):
    df = spark.range(0, 500).select((F.col("id") * 37 % 500).alias("k"), F.lit("x").alias("v"))
    manifest = write_xlsx(df, scratch, order_by=[F.desc("k")], partitions=4).collect()
    values = []
    for m in sorted(manifest, key=lambda m: m.path):
        rows = _rows(m.path)
        assert rows[0] == ["k", "v"]
        values += [int(r[0]) for r in rows[1:]]
    assert values == list(range(499, -1, -1))


def test_groups_and_row_limit(spark, scratch):
    df = spark.createDataFrame([(g, i) for g in ("a", "b") for i in range(7)], "g string, i long")
    manifest = write_xlsx(df, scratch, by="g", order_by=["i"], rows_per_sheet=4, exclude=("g",)).collect()
    per_group = {}
    for m in manifest:
        rows = _rows(m.path)
        assert rows[0] == ["i"] and len(rows) - 1 == m.rows <= 3
        per_group.setdefault(m.group_value, []).extend(int(r[0]) for r in rows[1:])
        assert zipfile.is_zipfile(m.path)
    assert {g: sorted(v) for g, v in per_group.items()} == {"a": list(range(7)), "b": list(range(7))}


def test_texts_of_many_rows_are_stored_once(spark, scratch):
    texts = spark.createDataFrame([(7, "a & b " * 500), (8, "unused"), (9, "")], "n long, text string")
    df = spark.range(0, 300).select("id", F.when(F.col("id") % 3 > 0, F.lit(7) + F.col("id") % 3 * 2 - 2).alias("t"))
    [book] = write_xlsx(df, scratch, order_by=["id"], texts=texts, text_columns=["t"], no_text="0").collect()
    rows = _rows(book.path)
    assert rows[0] == ["id", "t"] and book.rows == 300
    assert [r[1] or "" for r in rows[1:]] == ["0", "a & b " * 500, ""] * 100
    with zipfile.ZipFile(book.path) as z:
        assert z.read("xl/sharedStrings.xml").count(b"<si>") == 2
