"""Near-duplicate documents by 64-bit SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from stowage.llm.components import connected_components
from stowage.llm.storage import free_name, stored

_SHINGLES_AT_ONCE = 200_000


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a whole text as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z lower-cased.  Each
    run of ``shingle_words`` words, repeats included, is hashed (XXH64, seed 42), and a
    bit is set if it is set in over half the hashes.  A shorter text is one
    shingle; a text without words has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - k + 1].tolist()
    ends = ends[k - 1:].tolist()
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part], ends[part])], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int) -> Column:
    """Long column: the SimHash fingerprint of each whole text."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t if isinstance(t, str) else None, shingle_words) for t in texts], dtype="int64")

    return compute(F.col(text) if isinstance(text, str) else text)


def near_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints that differ in at most ``max_distance`` bits.

    Fingerprints are cut into two segments.  Two that are near agree in one of them up to
    ``max_distance // 2`` bits, so that many bits are flipped in each segment
    in all possible ways and looked up among the segments as they are.  The
    complete distance decides inside the join.
    """
    radius = max_distance // 2
    flips = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(32), n)]
    segments = F.array(F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF))
    table = fingerprints.select(F.col("fingerprint").alias("b"), F.posexplode(segments).alias("segment", "value"))
    ball = F.explode(F.array(*(F.col("value").bitwiseXOR(F.lit(x).cast("bigint")) for x in flips)))
    probes = table.select(F.col("b").alias("a"), "segment", ball.alias("value"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (probes.join(table, ["segment", "value"]).filter((F.col("a") < F.col("b")) & near)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` per row of ``docs``: the smallest key reachable over near fingerprints.

    Work on links is done once per distinct fingerprint, so a large group of
    copies costs one.  Rows with a null key get the component of their text, named by the smallest
    key in it, or null if all are null.  Repeated rows come back repeated.
    """
    prints = stored(docs.select(key, fingerprint(text, shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    parts = connected_components(near_fingerprints(distinct, max_distance))
    members = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest key.

    Rows that share a key are one document and stay or go together; a null
    key stays only if its group has no other.
    """
    groups = near_duplicates(docs, shingle_words, max_distance, key, text)
    mark = free_name(docs, "_near_key")
    gone = groups.filter(~F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias(mark)).distinct()
    return docs.join(gone.hint("merge"), F.col(key).eqNullSafe(F.col(mark)), "left_anti")
