"""Lists spread over files, slices of equal size, joined exports, and reruns after a source was emptied."""

import json
import uuid

import pytest
from stowage.plans.folder_copy import column_contents, copy_folder
from stowage.sinks.xlsx import write_workbook
from stowage.sources.directory import MissingTables, NotTabular


def test_a_list_split_over_files_whose_columns_differ(spark, scratch):
    write_workbook(f"{scratch}/in/a.xlsx", ["Id", "Navn", "Beløp"], [(1, "x", None), (2, " y ", 3)], "Liste 1")
    write_workbook(f"{scratch}/in/b.XLSX", ["Navn", "Id", "Sted"], [("z", 3, "007")], "Liste 2")
    write_workbook(f"{scratch}/in/c.xlsx", ["Beløp", "Id"], [(1.5, 4), (None, 5)], "Liste 3")
    for name, rows in {"medlem [2021]-1": [{"n": 1}], "medlem [2021]-2": [{"n": 2.5, "Ny": "a"}]}.items():
        with open(f"{scratch}/in/{name}.json", "w") as out:
            out.write(json.dumps(rows) if name.endswith("2") else json.dumps(rows[0]))
    got = copy_folder(spark, f"{scratch}/in", f"{scratch}/out", required=("liste",))
    assert set(got) == {"liste", "medlem_2021"}
    liste = got["liste"]
    assert dict(liste.dtypes) == {"id": "bigint", "navn": "string", "beloep": "double", "sted": "string"}
    assert {tuple(r) for r in liste.select("id", "navn", "beloep", "sted").collect()} == {
        (1, "x", None, None), (2, " y ", 3.0, None), (3, "z", None, "007"), (4, None, 1.5, None), (5, None, None, None)}
    assert {tuple(r) for r in got["medlem_2021"].select("n", "ny").collect()} == {(1.0, None), (2.5, "a")}
    contents = {(r.table_name, r.column_name): (r.type, r.filled_rows, r.distinct_values) for r in column_contents(got).collect()}
    assert contents["liste", "beloep"] == ("number", 2, 2) and contents["liste", "sted"] == ("string", 1, 1)
    with pytest.raises(MissingTables, match="tickets"):
        copy_folder(spark, f"{scratch}/in", f"{scratch}/out", required=("tickets",))
    with pytest.raises(NotTabular):
        copy_folder(spark, f"{scratch}/out", f"{scratch}/other")
