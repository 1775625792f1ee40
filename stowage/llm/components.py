"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stowage.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones
    are.  Links only ever move, so no step makes more of them than there were
    nodes and links, and the number of rounds grows with the logarithm of the
    component's size.  Minimums are aggregated before the shuffle, so a node with very many links costs
    no more than others.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("to"))
        small = (large.join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
                 .unionByName(smallest.select("a", F.col("to").alias("b"))).filter("a != b").distinct())
        links = stored(small, "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
