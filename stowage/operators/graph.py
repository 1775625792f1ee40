"""Graph operators on edge DataFrames of any size.

All loops run as Spark jobs; each round is checkpointed to the session's
checkpoint folder so lineage stays short, and only counts reach the driver.

* ``dependency_levels``: level 0 for nodes without parents, else one more than
  the deepest parent (peeling, one round per level).
* ``find_cycles``: nodes on cycles with the smallest member of their strongly
  connected component as id (trimming plus min-label colouring).
* ``tree_levels``: depth of each row of a self-referencing table (pointer
  jumping, about log2(depth) rounds).
* ``component_max``: the largest value over each connected component.
* ``connected_components``: the smallest node of each connected component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stowage import hadoop
from stowage.workspace import checkpoint, scratch_dir


class CycleError(RuntimeError):
    """The dependency graph still has a cycle, so no load order exists."""


def _edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def dependency_levels(nodes: DataFrame, edges: DataFrame, node: str = "node",
                      child: str = "child", parent: str = "parent") -> DataFrame:
    """``(node, level)`` for every node; raises CycleError if parents never run out.

    Self-edges and edges to nodes outside ``nodes`` are ignored.  Each round
    peels the nodes without remaining parents (one level), so the number of
    rounds is the depth of the graph; every round's nodes are checkpointed
    and only counts reach the driver.
    """
    remaining = checkpoint(nodes.select(F.col(node).alias("node")).distinct())
    e = _edges(edges, child, parent)
    e = e.join(remaining.withColumnRenamed("node", "src"), "src", "left_semi")
    e = checkpoint(e.join(remaining.withColumnRenamed("node", "dst"), "dst", "left_semi"))
    left = remaining.count()
    rounds: list[DataFrame] = []
    level = 0
    while left:
        ready = checkpoint(remaining.join(e.select(F.col("src").alias("node")).distinct(), "node", "left_anti"))
        peeled = ready.count()
        if peeled == 0:
            stuck = [r.node for r in remaining.orderBy("node").limit(20).collect()]
            raise CycleError(f"dependency cycle among: {', '.join(map(str, stuck))}")
        rounds.append(ready.select("node", F.lit(level).alias("level")))
        left -= peeled
        if left:
            remaining = checkpoint(remaining.join(ready, "node", "left_anti"))
            e = checkpoint(e.join(ready.withColumnRenamed("node", "dst"), "dst", "left_anti"))
        level += 1
    if not rounds:
        return nodes.select(F.col(node).alias("node"), F.lit(0).alias("level")).limit(0).withColumnRenamed("node", node)
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out.withColumnRenamed("node", node)


def _trim(e: DataFrame) -> DataFrame:
    """Drop edges touching nodes that have no incoming or no outgoing edge."""
    n = e.count()
    while n:
        has_in = e.select(F.col("dst").alias("src")).distinct()
        has_out = e.select(F.col("src").alias("dst")).distinct()
        kept = checkpoint(e.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi"))
        m = kept.count()
        e = kept
        if m == n:
            break
        n = m
    return e


def find_cycles(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """``(node, cycle_id)`` for every node that can reach itself.

    ``cycle_id`` is the smallest node of its strongly connected component.
    Self-edges are ignored.  Each outer round trims nodes that cannot be on a
    cycle, colours every node with the smallest node that reaches it, and
    collects each colour's component by walking edges backwards from its root.
    """
    spark = edges.sparkSession
    e = checkpoint(_edges(edges, src, dst))
    out = scratch_dir(spark, "cycles")
    wrote = False
    while True:
        e = _trim(e)
        if e.isEmpty():
            break
        nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
        color = checkpoint(nodes.withColumn("color", F.col("node")))
        while True:
            incoming = (
                e.join(color.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.min("color").alias("inc"))
            )
            nxt = color.join(incoming, "node", "left").select(
                "node", F.least("color", F.coalesce("inc", "color")).alias("color"),
                (F.col("inc") < F.col("color")).alias("changed"),
            )
            nxt = checkpoint(nxt)
            changed = nxt.filter("changed").count()
            color = nxt.drop("changed")
            if not changed:
                break
        reached = checkpoint(color.filter(F.col("node") == F.col("color")))
        frontier = reached
        while True:
            back = (
                e.join(frontier.withColumnRenamed("node", "dst"), "dst")
                .select(F.col("src").alias("node"), "color")
                .join(color, ["node", "color"], "left_semi")
                .join(reached.select("node"), "node", "left_anti")
                .distinct()
            )
            back = checkpoint(back)
            if back.isEmpty():
                break
            reached = checkpoint(reached.unionByName(back))
            frontier = back
        sizes = reached.groupBy("color").agg(F.count(F.lit(1)).alias("size"))
        members = reached.join(sizes.filter("size >= 2"), "color").select(
            "node", F.col("color").alias("cycle_id"))
        members.write.mode("append").parquet(out)
        wrote = True
        done = reached.select("node")
        e = checkpoint(
            e.join(done.withColumnRenamed("node", "src"), "src", "left_anti")
            .join(done.withColumnRenamed("node", "dst"), "dst", "left_anti")
        )
    if not wrote:
        return edges.select(F.col(src).alias("node"), F.col(src).alias("cycle_id")).limit(0)
    return spark.read.parquet(out)


def tree_levels(df: DataFrame, key: str, parent: str, is_root: Column) -> DataFrame:
    """Depth of every row of a self-referencing table: 1 for roots, else parent + 1.

    Rows whose parent is absent, that are their own parent, that lie on a loop,
    or that descend from such rows get a NULL level; no row is dropped.  Each
    round every unresolved row jumps to its pointer's pointer, so a chain of
    depth d resolves in about log2(d) rounds.  Rows resolved in a round are
    checkpointed once and never rewritten; only unresolved rows are carried
    forward.  The loop ends when a round resolves nothing; whatever is left
    cannot reach a root.
    """
    start = df.select(
        F.col(key).alias("id"), F.col(parent).alias("parent"),
        F.when(is_root, F.lit(None)).otherwise(F.col(parent)).alias("nxt"),
        F.lit(1).alias("acc"),
        F.when(is_root, F.lit(1)).alias("level"),
        is_root.alias("done"),
    )
    start = checkpoint(start)
    done_parts = [start.filter("done")]
    pending = start.filter(~F.col("done"))
    while True:
        known = done_parts[0]
        for d in done_parts[1:]:
            known = known.unionByName(d)
        look = known.unionByName(pending).groupBy(F.col("id").alias("t_id")).agg(
            F.min(F.struct(F.col("done").alias("done"), F.col("level").alias("level"),
                           F.col("nxt").alias("nxt"), F.col("acc").alias("acc"))).alias("t")
        )
        step = pending.join(look, pending["nxt"] == look["t_id"], "left")
        missing = F.col("t_id").isNull()
        target_done = F.col("t.done")
        stepped = checkpoint(step.select(
            "id", "parent",
            F.when(missing | target_done, F.lit(None)).otherwise(F.col("t.nxt")).alias("nxt"),
            F.when(missing | target_done, F.col("acc")).otherwise(F.col("acc") + F.col("t.acc")).alias("acc"),
            F.when(missing, F.lit(None)).when(target_done, F.col("t.level") + F.col("acc")).alias("level"),
            (missing | target_done).alias("done"),
        ))
        resolved = stepped.filter("done")
        if resolved.isEmpty():
            break
        done_parts.append(resolved)
        pending = stepped.filter(~F.col("done"))
    out = done_parts[0]
    for d in done_parts[1:]:
        out = out.unionByName(d)
    out = out.unionByName(pending.withColumn("level", F.lit(None).cast("int")))
    return out.select(F.col("id").alias(key), F.col("parent").alias(parent), F.col("level").cast("int").alias("level"))


def component_max(values: DataFrame, edges: DataFrame, node: str = "node", value: str = "value",
                  a: str = "a", b: str = "b") -> DataFrame:
    """``(node, value)`` with each node's value raised to its connected component's maximum.

    Edges are undirected; the step repeats until no value changes.
    """
    und = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).union(
        edges.select(F.col(b).alias("x"), F.col(a).alias("y"))).distinct()
    und = checkpoint(und)
    ends = und.select(F.col("x").alias("node")).distinct()
    cur = checkpoint(ends.join(values.select(F.col(node).alias("node"), F.col(value).alias("value")), "node", "left")
                     .groupBy("node").agg(F.max("value").alias("value")))
    while True:
        neigh = und.join(cur.withColumnRenamed("node", "x"), "x").groupBy(F.col("y").alias("node")).agg(
            F.max("value").alias("nv"))
        nxt = cur.join(neigh, "node", "left").select(
            "node", F.greatest("value", "nv").alias("value"),
            F.coalesce(F.col("nv") > F.col("value"), F.col("value").isNull() & F.col("nv").isNotNull())
            .alias("changed"))
        nxt = checkpoint(nxt)
        changed = nxt.filter("changed").count()
        cur = nxt.drop("changed")
        if not changed:
            break
    return cur.withColumnRenamed("node", node).withColumnRenamed("value", value)


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs(node, near)`` with the smallest of each node's neighbours and itself as ``low``."""
    low = pairs.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
    return pairs.join(low, "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link to another; a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node it knows.
    That never adds links and shortens long chains fast.  It ends when a round moves nothing.
    """
    known = checkpoint(_edges(links, a, b).select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near")).distinct())
    while True:
        both = known.unionByName(known.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = _to_smallest(both).filter("near > node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        smaller = _to_smallest(larger)
        moved = checkpoint(smaller.select(F.col("near").alias("node"), F.col("low").alias("near"))
                           .unionByName(smaller.select("node", F.col("low").alias("near"))).filter("node != near").distinct())
        same = moved.join(known, ["node", "near"], "left_anti").isEmpty() and moved.count() == known.count()
        known = moved
        if same:
            break
    roots = known.select(F.col("near").alias("node")).distinct()
    return known.select("node", F.col("near").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
