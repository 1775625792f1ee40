"""Archives of many rows: files written by all tasks, and validation that moves only lines with wrong keys."""

import os

import pytest

from stowage.operators import validate as V


@pytest.mark.parametrize("few", [V.FEW_KEYS, 1])
def test_repeated_and_dangling_keys_are_all_found(spark, monkeypatch, few):
    monkeypatch.setattr(V, "FEW_KEYS", few)
    rows = [("people", ["id", "1", "2", "2", "3", "3", "3", ""]), ("visits", ["person", "1", "4", "4", "5", "", "3"])]
    lines = spark.createDataFrame([(r, i, x) for r, xs in rows for i, x in enumerate(xs, 1)], "resource string, line_no bigint, line string")
    people, visits = V.Resource("people", (V.Field("id", "integer"),), ("id",)), V.Resource("visits", (V.Field("person", "integer", 0),))
    found = V.all_errors(lines, [people, visits], [V.ForeignKey("visits", ("person",), "people", ("id",))])
    assert sorted((r.resource, r.line_no, r.error, r.value) for r in found.collect()) == [
        ("people", 4, "primary-key", "2"), ("people", 6, "primary-key", "3"), ("people", 7, "primary-key", "3"),
        ("visits", 3, "foreign-key", "4"), ("visits", 4, "foreign-key", "4"), ("visits", 5, "foreign-key", "5")]
