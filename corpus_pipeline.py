"""From raw documents to packed training sequences.

Each stage reads what the one before has written, so a failed run can go on
from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.llm.language import UNDETERMINED, predict_language
from stowage.llm.leaks import drop_leaked
from stowage.llm.queries import language_model, pack_documents
from stowage.llm.radix import drop_equal_texts
from stowage.llm.simhash import drop_near_duplicates
from stowage.llm.storage import free_name, stored

#: Below this probability a text is taken to be in none of the known languages.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters (null and empty texts too) and those whose language the model is unsure of.

    The model learns from the labelled rows of ``docs``; without any, no language is known and no document stays.
    """
    found = free_name(docs, "_language")
    return (docs.withColumn(found, predict_language("text", language_model(docs)))
            .filter((F.col(f"{found}.lang") != UNDETERMINED) & (F.col(f"{found}.score") >= MIN_LANGUAGE_SCORE)).drop(found))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those whose texts differ in white space at most; null counts as empty."""
    return drop_equal_texts(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose fingerprints are linked by three differing bits or fewer."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the staged ``benchmark``; null texts hold none, and an empty benchmark drops nothing."""
    return drop_leaked(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the pieces of all documents in training sequences; an empty text is its end token, and an empty table has no pieces."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the staged ``documents``; returns the pieces in their sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
