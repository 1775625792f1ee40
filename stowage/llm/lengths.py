"""What any context limit costs a corpus, answered from one histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stowage.llm.storage import stored
from stowage.llm.tokens import TokenizerSpec, token_counts

#: Context limits that are always listed, besides every length that occurs.
COMMON_LIMITS = tuple(2 ** k for k in range(7, 21))
_RANGE = 4096


def length_histogram(docs: DataFrame, tokenizer: TokenizerSpec, text: str = "text") -> DataFrame:
    """``(n_tokens, docs)``: documents by exact encoded length, end id included; a null text counts as empty.

    The histogram is stored, so that the texts are encoded once however often it is read.
    """
    lengths = docs.select(token_counts(text, tokenizer).alias("n_tokens"))
    return stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("docs")), "length-histogram")


def context_limits(histogram: DataFrame, limits: tuple[int, ...] = COMMON_LIMITS) -> DataFrame:
    """One row per context limit: every length that occurs and each of ``limits``.

    - ``docs``: documents of exactly that length
    - ``fitting_docs``, ``fitting_share``: documents no longer than the limit; the smallest limit whose
      share reaches q is the q-quantile of the lengths
    - ``longer_docs``, ``longer_tokens``: documents beyond the limit and all their tokens
    - ``truncated_tokens``: tokens left when every document is cut at the limit
    - ``total_tokens``: tokens of the corpus

    Between two neighbouring rows no document ends, so the counts stay the
    same and ``truncated_tokens`` is linear.  An empty corpus gives rows of zeros
    with a null share.

    Suffix sums run within ranges of 4,096 lengths side by side; only one
    total per range is summed up in a single task.
    """
    spark = histogram.sparkSession
    asked = spark.createDataFrame([(int(x), 0) for x in limits], "n_tokens bigint, docs bigint")
    rows = (histogram.select("n_tokens", "docs").unionByName(asked).groupBy("n_tokens").agg(F.sum("docs").alias("docs"))
            .withColumn("_range", F.floor(F.col("n_tokens") / _RANGE))
            .withColumn("_tokens", F.col("docs") * F.col("n_tokens")))
    ranges = rows.groupBy("_range").agg(F.sum("docs").alias("_d"), F.sum("_tokens").alias("_t"))
    beyond = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select(
        "_range",
        F.coalesce(F.sum("_d").over(beyond), F.lit(0)).alias("_docs_beyond"),
        F.coalesce(F.sum("_t").over(beyond), F.lit(0)).alias("_tokens_beyond"),
        F.sum("_d").over(whole).alias("_all_docs"),
        F.sum("_t").over(whole).alias("total_tokens"))
    longer = Window.partitionBy("_range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(ranges, "_range").select(
        F.col("n_tokens").alias("context_limit"), "docs", "_all_docs", "total_tokens",
        (F.coalesce(F.sum("docs").over(longer), F.lit(0)) + F.col("_docs_beyond")).alias("longer_docs"),
        (F.coalesce(F.sum("_tokens").over(longer), F.lit(0)) + F.col("_tokens_beyond")).alias("longer_tokens"))
    fitting = F.col("_all_docs") - F.col("longer_docs")
    return summed.select(
        "context_limit", "docs", fitting.alias("fitting_docs"),
        F.try_divide(fitting, F.col("_all_docs")).alias("fitting_share"),
        "longer_docs", "longer_tokens",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("context_limit") * F.col("longer_docs"))
        .alias("truncated_tokens"),
        "total_tokens")
