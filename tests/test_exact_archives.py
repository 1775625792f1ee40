"""Archives that give back what was put in, and persons and rows joined over several steps."""

import datetime as dt
from decimal import Decimal

import pytest

from stowage.operators import validate as V
from stowage.operators.extract import with_ancestors
from stowage.operators.folders import folder_structure
from stowage.operators.graph import connected_components
from stowage.operators.restore import exact_resource
from stowage.plans.refreshing import refresh_copy


def test_restored_fields_are_as_wide_as_their_numbers(spark):
    fields = tuple(V.Field(n, t) for n, t in (("a", "integer"), ("b", "integer"), ("c", "number"), ("d", "number"), ("e", "integer")))
    rows = spark.createDataFrame([(["12", "99999999999999999999", "0.5", "12345678901234567.89", "9" * 39],), (["", "1", "1e5", "2", ""],)],
                                 "cells array<string>")
    exact = exact_resource(rows, V.Resource("r", fields))
    assert [(f.type, f.precision, f.scale) for f in exact.fields] == [
        ("integer", None, None), ("integer", 20, 0), ("number", None, None), ("number", 19, 2), ("string", None, None)]
    got = rows.select(*(V.typed_value(V.cell(i), f) for i, f in enumerate(exact.fields))).first()
    assert tuple(got) == (12, Decimal("99999999999999999999"), 0.5, Decimal("12345678901234567.89"), "9" * 39)


def test_ancestors_of_chains_loops_and_missing_parents(spark):
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 41)]
    parents = spark.createDataFrame(chain + [(50, 51), (51, 52), (52, 50), (60, 60), (70, 999)], "id long, parent long")
    chosen = spark.createDataFrame([(30,), (30,), (51,), (60,), (70,)], "id long")
    assert sorted(r.id for r in with_ancestors(chosen, parents).collect()) == [*range(1, 31), 50, 51, 52, 60, 70]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)] + [("z", f"s{i}") for i in range(30)] + [("x", "x")]
    got = dict(connected_components(spark.createDataFrame(links, "a string, b string")).collect())
    assert {got[f"c{i:03}"] for i in range(61)} == {"c000"} and {got[n] for n in ("z", "s0", "s29")} == {"s0"}


def test_folders_with_odd_paths(spark):
    at = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([("top", 1, at), ("/a", 2, at), ("b/c/d", 4, at), ("b//e", 8, None), ("b/c/.f", 0, at)],
                                  "path string, size_bytes long, mtime timestamp_ntz")
    got = {r.folder: tuple(r)[1:5] for r in folder_structure(files).collect()}
    assert got == {"": (2, 1, 5, 15), "b": (0, 2, 3, 12), "b/": (1, 0, 1, 8), "b/c": (2, 0, 2, 4)}
    assert folder_structure(files.limit(0)).count() == 0


def test_a_refreshed_copy_equals_its_source(spark, scratch):
    schema = "id long, name string, note string"
    source = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (2, "b", "x"), (3, "c ", "y"), (None, "n", "n")], schema)
    spark.createDataFrame([(1, "A", ""), (2, "b", "x"), (3, "c ", "y"), (4, "d", "z")], schema).write.parquet(f"{scratch}/t")
    got = sorted(map(tuple, refresh_copy({"t": source}, scratch).collect()), key=str)
    assert got == sorted([("t", 1, "changed", "name,note"), ("t", 2, "changed", ""), ("t", 4, "removed", None), ("t", None, "added", None)], key=str)
    assert sorted(map(str, spark.read.parquet(f"{scratch}/t").collect())) == sorted(map(str, source.collect()))
    assert refresh_copy({"t": source}, scratch).count() == 0
    assert refresh_copy({"new": source}, scratch).count() == 4
