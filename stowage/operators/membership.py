"""Membership analytics: attributes, yearly activity, streaks, duplicates, tiers.

The operators are generic over column names.  Each aggregates before it joins,
so one hot key (for example a shop till account holding a large share of all
payments) is reduced by map-side partial aggregation and never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from stowage.operators.rows import with_row_id
from stowage.workspace import checkpoint

#: Blocks of rows to which lists of ids are sent once: rows in each, and bytes of lists that they hold in the end.
ROWS_PER_BLOCK, BYTES_PER_BLOCK = 2_000, 64_000_000


def attach_attributes(entities: DataFrame, attrs: DataFrame, names: Iterable[str], key: str = "id",
                      attr_key: str = "user_id", name: str = "meta_key", value: str = "meta_value") -> DataFrame:
    """One left equi-join per attribute of a key-value table.

    A missing attribute gives NULL; an attribute stored several times
    multiplies the entity's rows, as a relational join does.  The attribute
    rows are filtered once and shuffled once on the key, and every join reuses
    that partitioning.
    """
    names = list(names)
    kv = attrs.filter(F.col(name).isin(*names)).select(
        F.col(attr_key).alias("_k"), F.col(name).alias("_name"), F.col(value).alias("_value"))
    out = entities
    for n in names:
        part = kv.filter(F.col("_name") == n).select("_k", F.col("_value").alias(n))
        out = out.join(part, out[key] == part["_k"], "left").drop("_k")
    return out


def pick_attributes(attrs: DataFrame, names: Iterable[str], attr_key: str = "user_id", name: str = "meta_key",
                    value: str = "meta_value", order: str = "umeta_id") -> DataFrame:
    """One value per entity and attribute: the earliest stored (smallest ``order``).

    Returns ``(attr_key, <name>...)`` with one row per entity that has any of
    the attributes.
    """
    names = list(names)
    kv = attrs.filter(F.col(name).isin(*names))
    aggs = [
        F.min_by(F.when(F.col(name) == n, F.col(value)),
                 F.when(F.col(name) == n, F.struct(F.lit(0), F.col(order))).otherwise(F.struct(F.lit(1), F.col(order))))
        .alias(n)
        for n in names
    ]
    return kv.groupBy(attr_key).agg(*aggs)


def activity_years(events: DataFrame, key: str = "user_id", ts: str = "created_at",
                   where: Column | None = None) -> DataFrame:
    """Distinct ``(key, year)`` of the events kept by ``where`` with a timestamp.

    The calendar year is taken from the stored timestamp without a time-zone
    shift.
    """
    kept = events.filter(F.col(ts).isNotNull())
    if where is not None:
        kept = kept.filter(where)
    return kept.select(F.col(key), F.year(F.col(ts)).cast("int").alias("year")).distinct()


def year_summary(years: DataFrame, key: str = "user_id", year: str = "year", anchor: int = 2022,
                 span: int = 21) -> DataFrame:
    """Per key: the comma-joined ascending years and the streak ending at ``anchor``.

    The streak is the largest n <= span such that every year from anchor down
    to anchor - n + 1 occurs; 0 if the anchor year is absent.  It is computed
    as a bitmask aggregate (bit i set when anchor - i occurs), so no window and
    no sort of a key's rows is needed: the streak is the number of trailing
    one bits.
    """
    if not 0 < span < 63:
        raise ValueError("span must be between 1 and 62")
    y = F.col(year)
    offset = F.lit(anchor) - y
    bit = F.when((offset >= 0) & (offset < span), F.pow(F.lit(2), offset).cast("bigint"))
    summary = years.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_set(F.lpad(y.cast("string"), 4, "0"))), ",").alias("years"),
        F.coalesce(F.bit_or(bit), F.lit(0).cast("bigint")).alias("_mask"),
    )
    mask = F.col("_mask")
    lowest_zero = F.bitwise_not(mask).bitwiseAND(mask + 1)
    streak = F.bit_count(mask.bitwiseAND(lowest_zero - 1))
    return summary.select(key, "years", streak.cast("int").alias("consecutive_years"))


def number_duplicate_groups(df: DataFrame, id_col: str, fields: Iterable[str], suffix: str = "_dupes") -> tuple[DataFrame, DataFrame]:
    """``df`` with the number of each row's group per field, NULL where its value is unique or NULL, and the groups.

    Groups have a number ``group``, their ascending ids joined by ',' as ``ids``, and the number of ``rows``.  A list is
    kept once however many rows it belongs to, so both results grow with ``df`` alone; :func:`attach_group_ids` puts
    them together.
    """
    fields = list(fields)
    long = df.select(
        F.col(id_col).alias("_id"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("string").alias("v")) for f in fields]))
        .alias("_kv"),
    ).select("_id", F.col("_kv.f").alias("_f"), F.col("_kv.v").alias("_v"))
    groups = (
        long.filter(F.col("_v").isNotNull())
        .groupBy("_f", "_v")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("_id")).alias("_ids"))
        .filter("rows >= 2")
        .select("_f", "_v", "rows", F.array_join(F.col("_ids").cast("array<string>"), ",").alias("ids"))
    )
    # Numbers follow the order of the lists, so that an id with several rows shows its largest list.
    groups = with_row_id(groups, [F.substring("ids", 1, 200), "_f", "_v"], "group")
    per_id = long.join(groups.select("_f", "_v", "group"), ["_f", "_v"], "left").groupBy("_id").agg(*[
        F.max(F.when(F.col("_f") == f, F.col("group"))).alias(f + suffix) for f in fields
    ])
    return df.join(per_id, df[id_col] == per_id["_id"], "left").drop("_id"), groups.select("group", "ids", "rows")


def attach_group_ids(df: DataFrame, groups: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``df`` with the ids of each group in place of its number in ``columns``, and '0' in place of NULL.

    k rows of a group hold k ids each, which is far more than the groups themselves.  So rows are dealt to blocks, each block
    gets every list it needs once, and the lists are copied to the rows only in the last step, which no shuffle follows.
    """
    columns = list(columns)
    df = checkpoint(df)
    size = groups.agg(F.coalesce(F.sum(F.col("rows") * F.length("ids")), F.lit(0))).first()[0]
    blocks = 1 + df.count() // ROWS_PER_BLOCK + size // BYTES_PER_BLOCK
    # Rows of one group share a block, unless the group fills more than one.
    small = groups.filter(F.col("rows") * F.length("ids") <= BYTES_PER_BLOCK).select(F.col("group").alias("_home"))
    first = F.coalesce(*columns)
    rows = df.withColumn("_first", first).join(small, F.col("_first") == F.col("_home"), "left").drop("_first")
    rows = rows.withColumn("_block", F.pmod(F.coalesce(F.xxhash64("_home"), F.xxhash64(*df.columns)), F.lit(blocks))).drop("_home")
    needed = rows.select("_block", F.explode(F.array(*columns)).alias("group")).filter("group IS NOT NULL").distinct()
    lists = needed.join(groups.select("group", "ids"), "group").groupBy(F.col("_block").alias("_of")).agg(
        F.map_from_entries(F.collect_list(F.struct("group", "ids"))).alias("_lists"))
    joined = rows.join(lists, F.col("_block") == F.col("_of"), "left")
    return joined.select(*[
        F.coalesce(F.try_element_at("_lists", F.col(c)), F.lit("0")).alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns])


def duplicate_groups(df: DataFrame, id_col: str, fields: Iterable[str], suffix: str = "_dupes") -> DataFrame:
    """For each field, the ascending ids of all rows sharing the row's exact value.

    The list includes the row's own id and is joined by ','; it is '0' when the
    value is unique or NULL.
    """
    fields = list(fields)
    return attach_group_ids(*number_duplicate_groups(df, id_col, fields, suffix), [f + suffix for f in fields])


def duplicate_counts(df: DataFrame, key: str, out: str = "duplicates") -> DataFrame:
    """Number of rows sharing the row's exact key when it is 2 or more, else 0."""
    counts = (
        df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        .filter("_n >= 2")
    )
    joined = df.join(counts, df[key] == counts["_v"], "left").drop("_v")
    return joined.withColumn(out, F.coalesce(F.col("_n"), F.lit(0)).cast("int")).drop("_n")


def membership_tier(df: DataFrame, key: str, first: DataFrame, second: DataFrame, out: str = "active_member") -> DataFrame:
    """0 if ``key`` is not in ``first``; 1 if in ``first`` only; 2 if in both.

    ``first`` and ``second`` are one-column DataFrames of keys; repeats in them
    change nothing and NULL matches nothing.
    """
    a = first.select(F.col(first.columns[0]).alias("_a")).filter(F.col("_a").isNotNull()).distinct() \
        .withColumn("_in_a", F.lit(True))
    b = second.select(F.col(second.columns[0]).alias("_b")).filter(F.col("_b").isNotNull()).distinct() \
        .withColumn("_in_b", F.lit(True))
    j = df.join(a, df[key] == a["_a"], "left").join(b, df[key] == b["_b"], "left")
    tier = F.when(F.col("_in_a") & F.col("_in_b"), 2).when(F.col("_in_a"), 1).otherwise(0)
    return j.withColumn(out, tier.cast("int")).drop("_a", "_in_a", "_b", "_in_b")
