"""Cleaning and conversion jobs over the staged membership tables: portable
date, time and number text, epoch values, NUL removal, single-line text and
typed attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.functions import coerce, datetime as dtf, numbers, text
from stowage.sources.tables import read_table

# Epoch milliseconds are stored as 11 to 13 ASCII digits.
EPOCH_MILLIS_PATTERN = "^[0-9]{11,13}\\z"


def format_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment timestamps as ``yyyy-MM-dd HH:mm:ss`` text."""
    t = read_table(spark, source_dir, "wp_mepr_transactions")
    return t.select("id", dtf.format_datetime(F.col("created_at")).alias("created_text"),
                    dtf.format_datetime(F.col("expires_at")).alias("expires_text"))


def format_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time of day of each payment as ``HH:mm:ss``."""
    t = read_table(spark, source_dir, "wp_mepr_transactions")
    return t.select("id", dtf.format_time(F.col("created_at")).alias("created_time"))


def format_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment amounts as plain decimal text."""
    t = read_table(spark, source_dir, "wp_mepr_transactions")
    return t.select("id", numbers.plain_number(F.col("amount")).alias("amount_text"))


def epoch_to_datetime(spark: SparkSession, source_dir: str, unit: str = "milliseconds") -> DataFrame:
    """Membership start values stored as epoch numbers, as timestamps."""
    m = read_table(spark, source_dir, "wp_usermeta")
    kept = m.filter((F.col("meta_key") == "member_since") & F.col("meta_value").rlike(EPOCH_MILLIS_PATTERN))
    return kept.select("umeta_id", "user_id", dtf.epoch_to_datetime(F.col("meta_value"), unit).alias("member_since"))


def strip_nul(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute values with every NUL character removed."""
    m = read_table(spark, source_dir, "wp_usermeta")
    return m.select("umeta_id", text.strip_nul(F.col("meta_value")).alias("meta_value"))


def flatten_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute values made single-line for tab-separated export."""
    m = read_table(spark, source_dir, "wp_usermeta")
    return m.select("umeta_id", text.flatten_text(F.col("meta_value")).alias("meta_value"))


def coerce_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newsletter flags as booleans and birth dates as dates."""
    m = read_table(spark, source_dir, "wp_usermeta").filter(F.col("meta_key").isin("newsletter", "birth_date"))
    v = F.col("meta_value")
    is_news = F.col("meta_key") == "newsletter"
    return m.select(
        "umeta_id", "meta_key",
        F.when(is_news, coerce.to_boolean(v)).alias("newsletter"),
        F.when(~is_news, coerce.to_date_iso(v)).alias("birth_date"),
    )


# ------------------------------------------------------ results stated in SQL
# The same results in plain SQL over the staged tables, used by the tests.

FORMAT_DATETIME_SQL = """
SELECT id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text,
       strftime(expires_at, '%Y-%m-%d %H:%M:%S') AS expires_text
FROM wp_mepr_transactions
"""

FORMAT_TIME_SQL = "SELECT id, strftime(created_at, '%H:%M:%S') AS created_time FROM wp_mepr_transactions"

FORMAT_NUMBERS_SQL = """
SELECT id, regexp_replace(CAST(CAST(amount AS DECIMAL(38, 10)) AS VARCHAR), '\\.?0+$', '') AS amount_text
FROM wp_mepr_transactions
"""

EPOCH_TO_DATETIME_SQL = """
SELECT umeta_id, user_id, CAST(epoch_ms(CAST(meta_value AS BIGINT)) AS TIMESTAMP) AS member_since
FROM wp_usermeta
WHERE meta_key = 'member_since' AND regexp_full_match(meta_value, '[0-9]{11,13}')
"""

STRIP_NUL_SQL = "SELECT umeta_id, replace(meta_value, chr(0), '') AS meta_value FROM wp_usermeta"

FLATTEN_TEXT_SQL = """
SELECT umeta_id, regexp_replace(meta_value, '\\r\\n|[\\r\\n\\t\\x00]', ' ', 'g') AS meta_value FROM wp_usermeta
"""

COERCE_VALUES_SQL = """
SELECT umeta_id, meta_key,
       CASE WHEN meta_key = 'newsletter' THEN lower(meta_value) IN ('true', '1', 'yes', 'si', 'y', 's') END
         AS newsletter,
       CASE WHEN meta_key = 'birth_date'
             AND regexp_full_match(meta_value,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?')
            THEN CAST(try_strptime(substr(meta_value, 1, 10), '%Y-%m-%d') AS DATE) END AS birth_date
FROM wp_usermeta WHERE meta_key IN ('newsletter', 'birth_date')
"""
