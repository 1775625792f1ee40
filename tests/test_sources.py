"""Readers on small files built here: JSON, workbooks, OpenDocument, folders, SQLite."""

import datetime as dt
import json
import os
import sqlite3
import zipfile

import pytest

from stowage.sinks.xlsx import write_workbook, write_xlsx
from stowage.sources import directory, json_files, sqlite, workbooks


def test_json_lines_and_arrays_are_one_table_per_file(spark, scratch):
    with open(f"{scratch}/members.json", "w", encoding="utf-8") as f:
        f.write('{"email": "a@x.test", "n": 1}\n{"email": null, "n": 2}\n')
    with open(f"{scratch}/tickets.json", "w", encoding="utf-8") as f:
        json.dump([{"nr": "T1", "pris": 9.5}, {"nr": "T2", "pris": None}], f)
    tables = json_files.read_json(spark, scratch)
    assert sorted(tables) == ["members", "tickets"]
    assert {(r.email, r.n) for r in tables["members"].collect()} == {("a@x.test", 1), (None, 2)}
    assert {r.nr for r in tables["tickets"].collect()} == {"T1", "T2"}


def test_workbook_round_trip_infers_types(spark, scratch):
    first, last = dt.datetime(2022, 1, 2, 3, 4, 5), dt.datetime(2023, 12, 31)
    rows = [("a@x.test", 1, 9.5, first, True), ("b@x.test", 2, 10.0, None, False), ("c æøå", 3, None, last, None)]
    df = spark.createDataFrame(rows, "email string, nr long, pris double, kjoept timestamp_ntz, aktiv boolean")
    write_xlsx(df.coalesce(1), scratch + "/wb").collect()
    tables = workbooks.read_workbooks(spark, scratch + "/wb", "xlsx")
    assert list(tables) == ["sheet1_1"]
    t = tables["sheet1_1"]
    assert [f.dataType.simpleString() for f in t.schema.fields] == ["string", "bigint", "double", "timestamp_ntz",
                                                                    "boolean"]
    assert sorted(r.nr for r in t.collect()) == [1, 2, 3]
    assert {r.kjoept for r in t.collect()} == {first, last, None}


def test_text_cells_stay_text(spark, scratch):
    rows = [("007", "+4791234567", "2022-01-02", "true"), ("8", "22", "2022-01-03", "false")]
    write_workbook(scratch + "/a.xlsx", ["kode", "telefon", "dag", "ja"], rows)
    assert sorted(tuple(r) for r in workbooks.read_workbooks(spark, scratch)["sheet1_1"].collect()) == sorted(rows)


def test_empty_sheets_are_skipped_and_header_only_gives_no_rows(spark, scratch):
    write_workbook(scratch + "/a.xlsx", ["x", "y"], [])
    tables = workbooks.read_workbooks(spark, scratch, "xlsx")
    assert list(tables) == ["sheet1_1"] and tables["sheet1_1"].count() == 0


def _ods(path, rows_xml):
    content = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        '<office:document-content xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0" '
        'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0" '
        'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0">'
        '<office:body><office:spreadsheet><table:table table:name="Ark 1">' + rows_xml +
        '</table:table><table:table table:name="Tom"/></office:spreadsheet></office:body></office:document-content>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("content.xml", content)


def test_ods_expands_repeats_and_skips_trailing_empties(spark, scratch):
    cell = '<table:table-cell office:value-type="string"><text:p>{}</text:p></table:table-cell>'
    num = '<table:table-cell office:value-type="float" office:value="{}"><text:p>{}</text:p></table:table-cell>'
    rows = (
        "<table:table-row>" + cell.format("navn") + cell.format("antall") + "</table:table-row>"
        '<table:table-row table:number-rows-repeated="2">' + cell.format("Blå") + num.format(2, 2) + "</table:table-row>"
        "<table:table-row>" + cell.format("Ø") + '<table:table-cell table:number-columns-repeated="3"/>'
        "</table:table-row>"
        '<table:table-row table:number-rows-repeated="1048000"><table:table-cell '
        'table:number-columns-repeated="1024"/></table:table-row>')
    _ods(scratch + "/x.ods", rows)
    tables = workbooks.read_workbooks(spark, scratch + "/x.ods", "ods")
    assert list(tables) == ["ark_1_1"]
    assert sorted((r.navn, r.antall) for r in tables["ark_1_1"].collect()) == [("Blå", 2), ("Blå", 2), ("Ø", None)]


def test_ods_keeps_spaces_skips_comments_and_keeps_clashing_sheets(spark, scratch):
    row = '<table:table-row><table:table-cell office:value-type="string">{}</table:table-cell></table:table-row>'
    first = row.format("<text:p>navn</text:p>") + row.format(
        "<office:annotation><text:p>kommentar</text:p></office:annotation><text:p>a<text:s text:c=\"2\"/>b<text:tab/>c</text:p>")
    second = row.format("<text:p>navn</text:p>") + row.format("<text:p>007</text:p>")
    _ods(scratch + "/x.ods", first + '</table:table><table:table table:name="Ark-1">' + second)
    tables = workbooks.read_workbooks(spark, scratch, "ods")
    assert {n: t.first().navn for n, t in tables.items()} == {"ark_1_1": "a  b\tc", "ark_1_2_1": "007"}


def test_directory_rule_and_required_tables(spark, scratch):
    os.makedirs(scratch + "/d")
    for name in ("a.JSON", "b.json"):
        with open(f"{scratch}/d/{name}", "w") as f:
            f.write('{"k": 1}\n')
    for name in ("c.txt", "d.csv"):
        open(f"{scratch}/d/{name}", "w").close()
    with pytest.raises(directory.NotTabular):
        directory.ingest_directory(spark, scratch + "/d")
    with open(f"{scratch}/d/e.json", "w") as f:
        f.write('{"k": 2}\n')
    tables = directory.ingest_directory(spark, scratch + "/d", required=("b",))
    assert sorted(tables) == ["a_1", "b_2", "e_5"]
    with pytest.raises(directory.MissingTables):
        directory.ingest_directory(spark, scratch + "/d", required=("missing",))


def test_sqlite_is_read_in_rowid_slices(spark, scratch):
    path = scratch + "/s.sqlite"
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE t (id INTEGER PRIMARY KEY, name TEXT, score REAL, raw BLOB)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)",
                    [(i, f"n{i}" if i % 5 else None, i / 2, bytes([i % 256])) for i in range(1, 101)])
    con.commit()
    con.close()
    df = sqlite.read_sqlite(spark, path, "t", partitions=7)
    assert df.rdd.getNumPartitions() == 7
    rows = sorted(tuple(r) for r in df.collect())
    assert len(rows) == 100 and rows[0] == (1, "n1", 0.5, bytearray(b"\x01")) and rows[4][1] is None


def test_every_sqlite_table_is_read(spark, scratch):
    path = scratch + "/many.sqlite"
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE a (x INTEGER)")
    con.execute("CREATE TABLE b (y TEXT)")
    con.executemany("INSERT INTO a VALUES (?)", [(1,), (2,)])
    con.commit()
    con.close()
    tables = sqlite.read_sqlite_tables(spark, path, partitions=2)
    assert sorted(tables) == ["a", "b"]
    assert tables["a"].count() == 2 and tables["b"].count() == 0


def test_sqlite_values_that_their_declared_type_cannot_take(spark, scratch):
    path = scratch + "/loose.sqlite"
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE t (a INTEGER, b INTEGER, c INTEGER, d REAL)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", [(1, 3.7, "x7", 1), (2, 4, 8, None)])
    con.commit()
    con.close()
    df = sqlite.read_sqlite(spark, path, "t")
    assert [t for _, t in df.dtypes] == ["bigint", "double", "string", "double"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 3.7, "x7", 1.0), (2, 4.0, "8", None)]


def test_each_json_file_with_brackets_in_its_name_is_read_once_for_its_columns(spark, tmp_path):
    paths = []  # the contents, the broken line too, are made up for this test
    for i, rows in enumerate(['{"n": 1, "a": "x"}\n\n{"n": null}\n', '\ufeff{"n": 2.5, "b": [1, 2]}\n', '{"n": 3, "a": 7}\n{"n": 3, "a": 7}\n', "", "no json\n"]):
        (tmp_path / f"list [{i}]").mkdir()
        paths.append(str(tmp_path / f"list [{i}]" / f"{i}.json"))
        (tmp_path / f"list [{i}]" / f"{i}.json").write_text(rows, encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")  # a task for each file
    spark.sparkContext.setJobGroup("columns", "columns of bracketed files")
    try:
        df = json_files.read_json_files(spark, paths)
        tracker = spark.sparkContext.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup("columns") for s in tracker.getJobInfo(job).stageIds}
        assert sum(tracker.getStageInfo(s).numTasks for s in stages) <= len(paths)
    finally:
        spark.sparkContext.setJobGroup("", "")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert df.dtypes == [("_corrupt_record", "string"), ("a", "string"), ("b", "array<bigint>"), ("n", "double")]
    assert sorted(map(str, (tuple(r) for r in df.collect()))) == sorted(map(str, [
        (None, "x", None, 1.0), (None, None, None, None), (None, None, [1, 2], 2.5), (None, "7", None, 3.0), (None, "7", None, 3.0),
        ("no json", None, None, None)]))
