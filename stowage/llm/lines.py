"""Removing lines that many sites share: menus, notices and other boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stowage.llm.storage import free_name, stored

#: 2 ** LOG_REGISTERS registers per sketch; the error of an estimate is about 1.04 / sqrt(registers).
LOG_REGISTERS = 10
#: All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _trimmed(line: str | Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE))


def _line_key(line: Column) -> Column:
    """96 bits of hash stand for a line without the white space around it."""
    trimmed = _trimmed(line)
    return F.struct(F.xxhash64(trimmed).alias("a"), F.hash(trimmed).alias("b"))


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def widespread_lines(lines: DataFrame, min_sites: int, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """Keys of the lines found on at least ``min_sites`` distinct sites; ``lines`` has ``line`` and ``site``.

    Each line key has a HyperLogLog sketch of its sites, which merges while
    rows are shuffled.  Estimates further than four standard errors from
    the threshold decide by themselves; the sites of all other lines are
    counted exactly.  A null site counts for no line.
    """
    margin = 4 * 1.04 / 2 ** (log_registers / 2)
    low, high = min(min_sites - 1, int(min_sites * (1 - margin))), max(min_sites + 1, int(min_sites * (1 + margin)) + 1)
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", log_registers)).alias("sites"))
        .filter(F.col("sites") >= max(low, 1)), "line-spread")
    near = spread.filter(F.col("sites") <= high).select("line")
    exact = (lines.filter(F.col("site").isNotNull()).join(near, "line", "left_semi").distinct()
             .groupBy("line").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites))
    return spread.filter(F.col("sites") > high).select("line").unionByName(exact.select("line"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source") -> DataFrame:
    """``docs`` with ``text`` freed of lines that occur on ``min_sites`` or more sites, and ``lines_removed``.

    Lines are compared without the white space around them; blank lines stay.
    A null text stays null.  Copies of a page on many sites make all its lines
    widespread, so remove document copies first.  All rows come back, repeated
    ones too; a column named ``lines_removed`` is replaced.
    """
    key = free_name(docs, "_text_key")
    gone = free_name(docs, "_gone")
    lines = stored(
        # The key comes in a step of its own; next to the exploded lines, Spark would hash the whole text for each of them.
        docs.select(_text_key(F.col(text)).alias("text"), F.col(site).cast("string").alias("site"), F.split(F.col(text), "\n").alias("lines"))
        .select("text", "site", F.posexplode("lines").alias("at", "line"))
        .filter(_trimmed("line") != "").select("text", "site", "at", _line_key(F.col("line")).alias("line")), "lines")
    widespread = widespread_lines(lines.select("line", "site"), min_sites)
    # Copies of a text lose the same lines, so what goes is found once per distinct text.
    by_text = stored(lines.select("text", "at", "line").join(widespread, "line", "left_semi")
                     .groupBy("text").agg(F.sort_array(F.collect_set("at")).alias(gone)).withColumnRenamed("text", key), "lines-by-text")
    # The texts that lose lines grow with the corpus: both sides are shuffled at every size.
    marked = docs.drop("lines_removed").withColumn(key, _text_key(F.col(text))).join(by_text.hint("merge"), key, "left")
    return marked.select(
        *(F.when(F.col(gone).isNull(), F.col(text)).otherwise(_without_lines(F.col(text), F.col(gone))).alias(c) if c == text else F.col(f"`{c}`")
          for c in docs.columns if c != "lines_removed"),
        F.coalesce(F.size(gone), F.lit(0)).alias("lines_removed"))


def _without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the sorted positions ``gone``: the stretches between them, so time is linear in the lines."""
    def between(lines: Column) -> Column:
        ends = F.concat(gone, F.array(F.size(lines)))
        start = lambda i: F.when(i == 0, 0).otherwise(F.get(gone, i - 1) + 1)
        return F.flatten(F.transform(ends, lambda end, i: F.slice(lines, start(i) + 1, end - start(i))))

    # The one-element array gives the lines a name, so that the text is split once and not once per stretch.
    return F.array_join(F.flatten(F.transform(F.array(F.split(text, "\n")), between)), "\n")
