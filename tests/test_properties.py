"""Property tests: the Spark forms of the name rule and the level peeling against plain Python."""

from hypothesis import given, settings, strategies as st

from stowage.functions.names import scoped_names
from stowage.operators import graph
from stowage.operators.catalog import normalize_in_scope

# Names built from a few pieces so that collisions, reserved words and long names are common.
PIECES = st.sampled_from(["a", "A", "b", " ", "-", "_", "æ", "Ø", "$", "date", "x" * 14, "1"])
NAMES = st.lists(st.lists(PIECES, min_size=1, max_size=4).map("".join), min_size=1, max_size=12)


@given(NAMES)
@settings(max_examples=15, deadline=None)
def test_set_based_names_equal_the_sequential_rule(spark, names):
    items = [(n, i) for i, n in enumerate(names, start=1)]
    expected = scoped_names(items)
    df = spark.createDataFrame([(n, i, 0) for n, i in items], "name string, idx int, scope int")
    got = {r.idx: r.norm_name for r in normalize_in_scope(df, "name", "idx", ["scope"]).collect()}
    assert [got[i] for _, i in items] == expected


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=20))
@settings(max_examples=8, deadline=None)
def test_levels_put_parents_first(spark, pairs):
    edges = [(f"n{max(a, b)}", f"n{min(a, b)}") for a, b in pairs if a != b]
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(10)], "node string")
    e = spark.createDataFrame(edges, "child string, parent string") if edges else \
        spark.createDataFrame([], "child string, parent string")
    level = {r.node: r.level for r in graph.dependency_levels(nodes, e).collect()}
    assert len(level) == 10
    for child, parent in edges:
        assert level[child] > level[parent]
    for n, lv in level.items():
        parents = [level[p] for c, p in edges if c == n]
        assert lv == (max(parents) + 1 if parents else 0)
