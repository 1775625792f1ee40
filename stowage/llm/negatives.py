"""Hard negatives for contrastive training, from exact integer scores.

Scores are inner products, worked out by the method of the Four Russians: for
every eight dimensions of an anchor a table holds the sums of all 256 subsets of
its components.  A candidate's components are stored as bit planes, one byte for
eight dimensions, so that each byte looks up a whole sum, and the planes are added up by
shifting.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from stowage.llm.storage import stored

#: Rows that meet in one task.
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 2048, 8192
_CHUNK = 256


def bit_planes(components: np.ndarray, bits: int) -> np.ndarray:
    """Rows of integers as ``bits`` planes in two's complement, eight dimensions to a byte: rows x planes x bytes."""
    planes = components[:, None, :] >> np.arange(bits)[None, :, None] & 1
    return np.packbits(planes.astype(bool), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions the sum of every subset of an anchor's components: groups x 256 x anchors."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    padded[:anchors.shape[1]] = anchors.T
    table = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for i in range(8):
        table[:, 1 << i:2 << i] = table[:, :1 << i] + padded[i::8][:, None]
    return table


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products, candidates x anchors: planes from the sign down, each added after a shift."""
    total = np.zeros((len(planes), table.shape[2]), table.dtype)
    for plane in range(planes.shape[1] - 1, -1, -1):
        total <<= 1
        for group in range(planes.shape[2]):
            looked_up = table[group][planes[:, plane, group]]
            if plane == planes.shape[1] - 1:
                total -= looked_up  # the sign plane counts negative
            else:
                total += looked_up
    return total


def _hits(candidates: pd.DataFrame, anchors: pd.DataFrame, dtype: str, bits: int, most: int) -> pd.DataFrame:
    """For each anchor, and each of its goals if there are any, the ``most`` best candidates of this block.

    Without goals, candidates of the anchor's own label count; otherwise those of others with a score from the goal's
    lowest to its own.
    """
    table = subset_sums(np.stack([np.frombuffer(v, np.int64) for v in anchors["vector"]]).astype(dtype))
    planes = np.stack([np.frombuffer(p, np.uint8) for p in candidates["planes"]]).reshape(len(candidates), bits, -1)
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    goals = list(zip(*anchors["goals"])) if "goals" in anchors else None
    found = []
    for start in range(0, len(candidates), _CHUNK):
        rows = slice(start, start + _CHUNK)
        score = scores(table, planes[rows])
        same = labels[rows, None] == anchor_labels
        if goals is None:
            wanted = [(-1, same & (ids[rows, None] != anchor_ids))]
        else:
            wanted = [(n, ~same & (score >= np.array([g["low"] for g in goal])) & (score <= np.array([g["score"] for g in goal])))
                      for n, goal in enumerate(goals)]
        for n, ok in wanted:
            at, anchor = ok.nonzero()
            found.append(pd.DataFrame({"anchor_id": anchor_ids[anchor], "goal": n, "id": ids[rows][at], "score": score[at, anchor].astype(np.int64)}))
    hits = pd.concat(found).sort_values(["score", "id"], ascending=[False, True])
    return hits.groupby(["anchor_id", "goal"]).head(most)


def mine_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 5, low_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for each anchor and positive.

    An anchor's positives are the ``positives`` best scored other rows of its label.  Their negatives are the best
    scored rows of other labels with at least ``low_percent`` of the positive's score and no more than all of it.  Equal
    scores follow the smaller id.  Each component counts as ``floor(scale * x)``.

    Rows with a null id, label, vector or component, or with one that is not finite, take no part.  Of rows with the
    same id the one with the smallest label, then vector, counts.  Shorter vectors end in zeros.  Anchors are a stated
    share of the rows; they and all rows meet block by block, so no task holds more than one block of each.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = stored(
        vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"),
                       F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
        .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
        .select("id", "row.label", "row.anchor", F.transform("row.vector", lambda x: F.floor(x * float(scale))).alias("vector")),
        "whole-vectors")
    size = whole.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("dimensions"),
                     F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    dimensions = max(size.dimensions or 0, 1)
    bits = max((size.high or 0).bit_length(), (~(size.low or 0)).bit_length()) + 1
    dtype = "int32" if dimensions << 2 * bits < 1 << 31 else "int64"

    def pack(frames):
        for frame in frames:
            components = np.zeros((len(frame), dimensions), np.int64)
            for row, v in zip(components, frame["vector"]):
                row[:len(v)] = v
            yield frame.assign(planes=[p.tobytes() for p in bit_planes(components, bits)], vector=[
                row.tobytes() if anchor else None for row, anchor in zip(components, frame["anchor"])])

    kind = whole.schema
    packed = stored(
        whole.withColumn("row", F.monotonically_increasing_id())
        .mapInPandas(pack, f"id {kind['id'].dataType.simpleString()}, label {kind['label'].dataType.simpleString()}, "
                           "anchor boolean, vector binary, row bigint, planes binary"), "bit-planes")
    blocks_of = lambda n, most: max(1, -(-n // most))
    anchor_blocks, blocks = blocks_of(size.anchors, ANCHORS_AT_ONCE), blocks_of(size.rows, CANDIDATES_AT_ONCE)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = packed.select("id", "label", "planes", F.pmod("row", F.lit(blocks)).cast("int").alias("block"), every(anchor_blocks).alias("anchor_block"))
    anchors = packed.filter("anchor").select("id", "label", "vector", F.pmod("row", F.lit(anchor_blocks)).cast("int").alias("anchor_block"))

    def best(anchors: DataFrame, most: int) -> DataFrame:
        """The best of every block, then the best of those."""
        def work(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            if candidates.empty or anchors.empty:
                return pd.DataFrame({"anchor_id": [], "goal": [], "id": [], "score": []})
            return _hits(candidates, anchors, dtype, bits, most)

        id_type = kind["id"].dataType.simpleString()
        cell = ["anchor_block", "block"]
        hits = candidates.groupBy(*cell).cogroup(anchors.select("*", every(blocks).alias("block")).groupBy(*cell)).applyInPandas(
            work, f"anchor_id {id_type}, goal int, id {id_type}, score bigint")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "id"))
        return hits.withColumn("rank", rank).filter(F.col("rank") <= most)

    # The lowest score is rounded up; written this way, it stays within 64 bits.
    low = F.col("score") - F.floor(F.col("score").cast("decimal(20,0)") * (100 - low_percent) / 100).cast("bigint")
    chosen = stored(best(anchors, positives).select("anchor_id", "rank", F.col("id").alias("positive_id"), "score", low.alias("low")), "positives")
    goals = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score", "low"))).alias("goals"))
    # Anchors with fewer positives get goals that no score meets.
    nothing = F.array_repeat(F.struct(F.lit(0).alias("rank"), F.lit(-1).cast("bigint").alias("score"), F.lit(0).cast("bigint").alias("low")), positives)
    aimed = stored(anchors.join(goals.withColumnRenamed("anchor_id", "id"), "id").withColumn(
        "goals", F.slice(F.concat("goals", nothing), 1, positives)), "anchors-with-goals")
    return best(aimed, negatives).select("anchor_id", (F.col("goal") + 1).alias("goal"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        chosen.select("anchor_id", F.col("rank").alias("goal"), "positive_id", F.col("score").alias("positive_score")), ["anchor_id", "goal"]
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
