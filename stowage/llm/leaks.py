"""Documents that hold benchmark items, found by item-sized windows of text.

Everything here is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stowage.llm.storage import free_name, stored

SHINGLE_WORDS = 5
#: Shingle positions of all items that are sent to every executor (about 100 MB); more are joined by a shuffle.
MAX_BROADCAST_ROWS = 2_000_000
#: Long texts are cut into rows of this many shingles, or as many as the longest item has.
STRETCH_SHINGLES = 4096


def shingle_hashes(text: Column) -> Column:
    """Hashes of all five-word shingles in order; words are runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    shingle = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))
    # The one-element array gives the words a name, so that they are split once and not once per shingle.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE_WORDS, shingle(w)).otherwise(
        F.array().cast("array<bigint>"))))


def _fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each row's ``hashes``: a bit is set if it is set in over half of them."""
    ones = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(1)).alias(f"bit{i}") for i in range(64)]
    counted = windows.select(*keys, F.explode("hashes").alias("hash")).groupBy(*keys).agg(F.count("*").alias("n"), *ones)
    bits = [F.shiftleft((F.col(f"bit{i}") * 2 > F.col("n")).cast("bigint"), i) for i in range(64)]
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
    return counted.select(*keys, bits[0].alias("fingerprint"))


def _blocks(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """One row for each of ``max_distance + 1`` blocks: prints within that distance agree in a block at least."""
    n = max_distance + 1
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    return fingerprints.select("*", F.posexplode(F.array(*blocks)).alias("block", "bits"))


def _cut_windows(texts: DataFrame, anchors: DataFrame, longest: int) -> DataFrame:
    """The shingle hashes of every window that ``anchors`` lays over a text.

    Texts that have anchors are read once more, for the other shingles of their windows.  They are cut into overlapping
    stretches, so that a very long text is many rows.  Copies of a text
    become one row before they meet in a task (a semi join would be moved before that step).  How many texts have anchors grows with the corpus,
    so both sides are shuffled at every size.
    """
    step = max(STRETCH_SHINGLES, longest)
    anchored = anchors.select("a", "b").distinct()
    hashes = (texts.groupBy("a", "b").agg(F.any_value("text").alias("text")).join(anchored.hint("merge"), ["a", "b"])
              .select("a", "b", shingle_hashes(F.col("text")).alias("all")))
    stretches = hashes.select("a", "b", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("all"), F.lit(step)), lambda i: F.slice("all", i, step + longest))).alias("stretch", "part"))
    first = F.greatest("start", F.lit(0))
    return (anchors.withColumn("stretch", F.floor(first / step).cast("int")).join(stretches.hint("merge"), ["a", "b", "stretch"])
            .select("a", "b", "item_row", "start", F.slice(
                "part", first - F.col("stretch") * step + 1, F.col("size") + F.least("start", F.lit(0))).alias("hashes")))


def find_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8, max_distance: int = 21, key: str = "doc_id",
               text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, item_key, similarity, word)``: documents with a passage as similar to an item as ``min_similarity`` or more.

    Windows as long as the item are laid over a document wherever a five-word shingle of
    the item stands in it, aligned on that shingle; all other windows have
    similarity zero.  What lies outside the document is cut off a window, and one that would begin
    before the document is also laid whole at its first word.  Each window has a SimHash fingerprint, which is compared with
    the item's over blocks that cannot miss one within ``max_distance`` bits.
    What is near is verified exactly: shingles weigh as often as they occur,
    and the similarity is the common weight over the joint weight.  ``word`` is where the best window
    starts.  At the default distance, over 99.9 % of windows at similarity 0.8 are
    near, and more of those above.  Similarity 0.8 means some 10 of 64 bits differ, up to 21.  Blocks
    that cannot miss 21 bits are three bits wide at most, and 96 of 100 pairs of unrelated fingerprints agree in
    one of the 22 blocks.  So shingles choose which windows to compare with which item, and
    blocks only discard some of them.

    Texts are looked at once per distinct text.  Null texts and items of
    fewer than five words match nothing; repeated documents and items come
    back once for each distinct key.
    """
    known = stored(
        items.select(F.col(item_key).alias("item"), shingle_hashes(F.col(item_text)).alias("hashes"))
        .filter(F.size("hashes") > 0).withColumn("item_row", F.xxhash64("item", F.col("hashes"))).dropDuplicates(["item_row"]),
        "benchmark-items")
    places = known.select("item_row", F.size("hashes").alias("size"), F.posexplode("hashes").alias("at", "hash"))
    if places.count() <= MAX_BROADCAST_ROWS:
        places = F.broadcast(places)
    texts = docs.filter(F.col(text).isNotNull()).select(
        F.xxhash64(text).alias("a"), F.hash(text).alias("b"), F.col(text).alias("text"))
    spots = texts.select("a", "b", F.posexplode(shingle_hashes(F.col("text"))).alias("position", "hash"))
    start = F.col("position") - F.col("at")
    anchors = stored(
        spots.join(places, "hash").select("a", "b", "item_row", "size", F.explode(
            F.when(start < 0, F.array(start, F.lit(0))).otherwise(F.array(start))).alias("start")).distinct(), "anchors")
    windows = stored(_cut_windows(texts, anchors, longest=known.agg(F.max(F.size("hashes"))).first()[0] or 0), "windows")
    place = ["a", "b", "item_row", "start"]
    item_blocks = _blocks(_fingerprints(known, ["item_row"]), max_distance).withColumnRenamed("fingerprint", "item_print")
    near = (_blocks(_fingerprints(windows, place), max_distance).join(item_blocks, ["item_row", "block", "bits"])
            .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= max_distance)
            .select(*place).distinct())
    count = lambda df, keys, name: df.select(*keys, F.size("hashes").alias(f"{name}_size"), F.explode("hashes").alias("hash")).groupBy(
        *keys, f"{name}_size", "hash").agg(F.count("*").alias(name))
    common = (count(windows.join(near, place, "left_semi"), place, "here").join(count(known, ["item_row"], "there"), ["item_row", "hash"])
              .groupBy(*place, "here_size", "there_size").agg(F.sum(F.least("here", "there")).alias("common")))
    similarity = F.col("common") / (F.col("here_size") + F.col("there_size") - F.col("common"))
    leaks = (common.withColumn("similarity", similarity).filter(F.col("similarity") >= min_similarity)
             .groupBy("a", "b", "item_row").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
             .join(known.select("item_row", "item"), "item_row"))
    return (docs.select(F.col(key), F.xxhash64(text).alias("a"), F.hash(text).alias("b")).join(leaks, ["a", "b"])
            .select(key, F.col("item").alias(item_key), F.col("best.similarity").alias("similarity"),
                    F.greatest(-F.col("best.before"), F.lit(0)).alias("word")).distinct())


def drop_leaked(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` without the documents that :func:`find_leaks` names; documents with a null key stay."""
    mark = free_name(docs, "_leaked")
    leaked = find_leaks(docs, items, key=key, text=text, **settings).select(F.col(key).alias(mark)).distinct()
    return docs.join(leaked.hint("merge"), F.col(key) == F.col(mark), "left_anti")
