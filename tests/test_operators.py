"""Operators on small tables built here: streaks, duplicates, tiers, graphs, numbering."""

import pytest
from pyspark.sql import functions as F

from stowage.operators import graph, membership as M
from stowage.operators.rows import with_row_id


def test_streaks(spark):
    rows = [(1, y) for y in (2022, 2021, 2019)] + [(2, y) for y in (2021, 2020)] + \
        [(3, y) for y in range(1995, 2024)] + [(4, 2023)]
    years = spark.createDataFrame(rows, "user_id long, year int")
    got = {r.user_id: (r.years, r.consecutive_years) for r in M.year_summary(years).collect()}
    assert got[1] == ("2019,2021,2022", 2)
    assert got[2] == ("2020,2021", 0)
    assert got[3][1] == 21
    assert got[4] == ("2023", 0)


def test_duplicate_groups_are_exact_and_skip_null(spark):
    df = spark.createDataFrame([(1, "a@x"), (2, "a@x"), (3, None), (4, None), (5, "A@x"), (6, "")],
                               "id long, email string")
    got = {r.id: r.email_dupes for r in M.duplicate_groups(df, "id", ["email"]).collect()}
    assert got == {1: "1,2", 2: "1,2", 3: "0", 4: "0", 5: "0", 6: "0"}


def test_duplicate_counts(spark):
    df = spark.createDataFrame([(1, "e"), (2, "e"), (3, "e "), (4, None), (5, None)], "id long, email string")
    got = {r.id: r.duplicates for r in M.duplicate_counts(df, "email").collect()}
    assert got == {1: 2, 2: 2, 3: 0, 4: 0, 5: 0}


def test_tiers(spark):
    req = spark.createDataFrame([(1, "none"), (2, "first"), (3, "both"), (4, "second"), (5, None)],
                                "id long, email string")
    first = spark.createDataFrame([("first",), ("both",), ("both",), (None,)], "e string")
    second = spark.createDataFrame([("both",), ("second",), (None,)], "e string")
    got = {r.id: r.active_member for r in M.membership_tier(req, "email", first, second).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 0, 5: 0}


def test_attributes_multiply_rows(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    meta = spark.createDataFrame([(1, "first_name", "A"), (1, "first_name", "B"), (1, "last_name", "C"),
                                  (2, "other", "x")], "user_id long, meta_key string, meta_value string")
    out = M.attach_attributes(users, meta, ["first_name", "last_name"], key="user_id")
    assert sorted((r.user_id, r.first_name, r.last_name) for r in out.collect()) == \
        [(1, "A", "C"), (1, "B", "C"), (2, None, None)]


def test_levels_of_a_diamond_ignore_self_edges(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcd"], "node string")
    edges = spark.createDataFrame([("b", "a"), ("c", "a"), ("d", "b"), ("d", "c"), ("a", "a")],
                                  "child string, parent string")
    got = {r.node: r.level for r in graph.dependency_levels(nodes, edges).collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": 2}


def test_levels_fail_on_a_cycle(spark):
    nodes = spark.createDataFrame([(n,) for n in "ab"], "node string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "child string, parent string")
    with pytest.raises(graph.CycleError):
        graph.dependency_levels(nodes, edges)


def test_cycles_leave_out_tables_leading_into_them(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "e"), ("f", "g"),
                                   ("g", "f")], "child string, parent string")
    got = {r.node: r.cycle_id for r in graph.find_cycles(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "f": "f", "g": "f"}


def test_tree_levels_deep_chain_loops_and_orphans(spark):
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 151)] + [(200, 999), (201, 201), (300, 301), (301, 300),
                                                                 (302, 300), (400, 0)]
    df = spark.createDataFrame(rows, "id long, parent long")
    root = F.col("parent").isNull() | (F.col("parent") == 0)
    got = {r.id: r.level for r in graph.tree_levels(df, "id", "parent", root).collect()}
    assert [got[i] for i in range(1, 151)] == list(range(1, 151))
    assert got[200] is None and got[201] is None and got[300] is None and got[302] is None
    assert got[400] == 1 and len(got) == len(rows)


def test_component_max_spreads_through_chains(spark):
    values = spark.createDataFrame([("a", 10), ("b", 40), ("c", 20), ("d", 5)], "node string, value int")
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "a string, b string")
    got = {r.node: r.value for r in graph.component_max(values, edges).collect()}
    assert got == {"a": 40, "b": 40, "c": 40}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_row_ids_do_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(parts)
    got = [r.row_id for r in with_row_id(df, ["k"], partitions=parts).orderBy("k").collect()]
    assert got == list(range(1, 1001))


def test_candidate_references(spark):
    from stowage.operators.references import candidate_references

    long = "x" * 100
    parents = spark.createDataFrame([(i, f"{i:02}", long + str(i)) for i in range(20)] + [(3, "03", long + "3")], "id int, code string, note string")
    children = spark.createDataFrame([(str(i % 22), long + str(i % 5), None) for i in range(66)], "parent string, text string, nothing string")
    empty = spark.createDataFrame([], "id bigint")
    got = {tuple(r) for r in candidate_references({"parents": parents, "children": children, "empty": empty}).collect()}
    assert got == {("children", "parent", "parents", "id", 22, 2, 20), ("children", "text", "parents", "note", 5, 0, 20)}
    assert candidate_references({"parents": parents, "children": children}, max_missing=0.05).count() == 1
