"""Corpus jobs over a folder of staged tables, one function ``(spark, source_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.llm.alignment import align_tokens
from stowage.llm.chat import format_threads, read_loss_texts, read_turns
from stowage.llm.classes import score_texts
from stowage.llm.language import LanguageModel, predict_language, train_language_model
from stowage.llm.leaks import find_leaks
from stowage.llm.lengths import context_limits, length_histogram
from stowage.llm.lines import remove_boilerplate
from stowage.llm.packing import pack, token_pieces
from stowage.llm.planes import read_token_files, write_token_files
from stowage.llm.radix import equal_texts
from stowage.llm.simhash import near_duplicates
from stowage.llm.tokens import SPACED_WORDS, WORDS, TokenizerSpec
from stowage.llm.urls import UrlPolicy, UrlRule, judge_urls
from stowage.operators.rows import with_row_id
from stowage.workspace import scratch_dir

BYTE_TOKENIZER = TokenizerSpec("byte_bpe_50k.json", SPACED_WORDS, end_id=2)
WORD_TOKENIZER = TokenizerSpec("word_bpe_49k.json", WORDS, end_id=1)
PLAIN_BYTE_TOKENIZER = TokenizerSpec("byte_bpe_50k.json", SPACED_WORDS, cached_pieces=500_000)
PIECE_TOKENIZER = TokenizerSpec("piece_bpe_32k.model", SPACED_WORDS, cached_pieces=500_000)
SEQUENCE_TOKENS = 1024

PAGE_POLICY = UrlPolicy(rules=(
    UrlRule("org", "/", True), UrlRule("example.org", "/es/", False), UrlRule("example.org", "/en/1", False),
    UrlRule("com", "/fr/", True), UrlRule("com", "/de/", False)))


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages may be crawled, by site rules and a weighted vocabulary."""
    return judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"), PAGE_POLICY).select(
        "page_id", "url_verdict.*")


def held_out() -> F.Column:
    """Documents that no language model may learn from: a third of them, by checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def language_model(documents: DataFrame) -> LanguageModel:
    return train_language_model(documents.filter(~held_out()))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, with a flag for those the model has not learned from."""
    documents = _table(spark, source_dir, "documents")
    found = predict_language("text", language_model(documents)).alias("found")
    return documents.select("doc_id", held_out().alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    return remove_boilerplate(_table(spark, source_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "text", "lines_removed")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations as reply trees without branches, and digest what their turns read back as.

    Turns follow ``turn``; rows that share one follow role, then text.  Rows with a null
    ``conv_id`` are one conversation.
    """
    rows = with_row_id(conversations.select("conv_id", "turn", "role", "text"), ["conv_id", "turn", "role", "text"])
    messages = rows.select(F.col("conv_id").alias("tree"), F.col("row_id").alias("id"), (F.col("row_id") - 1).alias("parent"),
                           "role", "text", F.lit(0.0).alias("score"))
    threads = format_threads(messages).select(
        "tree", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss_texts(F.col("segments")), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return threads.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))


def context_limit_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each context limit keeps and cuts of the documents."""
    return context_limits(length_histogram(_table(spark, source_dir, "documents"), BYTE_TOKENIZER))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place and checksum."""
    folder = scratch_dir(spark, "token-files")
    write_token_files(_table(spark, source_dir, "documents"), WORD_TOKENIZER, folder)
    return read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def equal_text_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies among the documents, and which row of each group stays."""
    return equal_texts(_table(spark, source_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = token_pieces(documents, BYTE_TOKENIZER, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, packed; a null text counts as empty and is only its end token."""
    return pack_documents(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with its similarity and place."""
    return find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie over each other in every document."""
    return align_tokens(_table(spark, source_dir, "documents"), PLAIN_BYTE_TOKENIZER, PIECE_TOKENIZER)


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a class-based model that a seventh of them is kept from."""
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(_table(spark, source_dir, "documents"), ~kept_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
