"""Yearly activity kept up to date while payments arrive as a stream.

Each micro-batch reduces its payments to ``(user_id, year, first_paid)`` for
completed, dated payments of known accounts, and writes that partial result
to a folder named by the batch id.  A batch replayed after a restart
overwrites its own folder, so progress resumes without loss or double
counting.  The current result is the earliest ``first_paid`` per user and
year over all batches: back-dated rows arriving however late still count and
repeated rows add nothing.  No streaming state is kept; ``compact`` folds the
batch outputs into one table so that readers stop scanning old batches.

The accounts can be given to the stream, which then reads all of them for every
micro-batch, or to ``current``, which reads them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from stowage import hadoop

PAYMENT_COLUMNS = ("user_id", "status", "created_at")


def _of_accounts(rows: DataFrame, users: DataFrame | None) -> DataFrame:
    """The ``rows`` whose ``user_id`` is an account; all of them without ``users``."""
    return rows if users is None else rows.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")


def yearly_first_paid(payments: DataFrame, users: DataFrame | None, status: str = "complete") -> DataFrame:
    """``(user_id, year, first_paid)`` of one batch of payments."""
    kept = payments.filter((F.col("status") == status) & F.col("created_at").isNotNull())
    return _of_accounts(kept, users).groupBy("user_id", F.year("created_at").cast("int").alias("year")).agg(
        F.min("created_at").alias("first_paid"))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single
    file becomes a glob matching just it, since the source lists folders."""
    if hadoop.is_file(spark, path):
        head, _, name = path.rstrip("/").rpartition("/")
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batches/batch_id={batch_id}"


def run(spark: SparkSession, payments_path: str, schema: T.StructType, users: DataFrame | None, root: str,
        max_files_per_trigger: int | None = None) -> None:
    """Process every payment file not yet seen, then stop (an ``availableNow`` run).

    Progress is kept in ``<root>/checkpoint``; a stopped run resumes from it.
    """
    start(spark, payments_path, schema, users, root, max_files_per_trigger).awaitTermination()


def start(spark: SparkSession, payments_path: str, schema: T.StructType, users: DataFrame | None, root: str,
          max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Start the stream and return the running query.

    Without ``processing_time`` it processes what has arrived and stops; with
    it (for example ``"1 minute"``) it keeps running, one micro-batch per
    interval, until stopped.  Either way it resumes from ``<root>/checkpoint``.
    """
    root = root.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(spark, payments_path)).select(*PAYMENT_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        yearly_first_paid(batch, users).write.mode("overwrite").parquet(_batch_dir(root, batch_id))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _latest_compaction(spark: SparkSession, root: str) -> int | None:
    done = [p.rstrip("/").rsplit("=", 1)[-1] for p in hadoop.list_dirs(spark, f"{root}/compacted")
            if hadoop.exists(spark, f"{p}/_SUCCESS")]
    return max((int(v) for v in done if v.isdigit()), default=None)


def current(spark: SparkSession, root: str, users: DataFrame | None = None) -> DataFrame:
    """The yearly activity over every batch processed so far, of the accounts in ``users`` if given.

    Reads the latest compacted table and only the batches after it (the
    batch id is a partition column, so older batches are pruned unread).
    """
    root = root.rstrip("/")
    upto = _latest_compaction(spark, root)
    parts = []
    if hadoop.exists(spark, f"{root}/batches"):
        batches = spark.read.parquet(f"{root}/batches")
        if upto is not None:
            batches = batches.filter(F.col("batch_id") > upto)
        parts.append(batches.select("user_id", "year", "first_paid"))
    if upto is not None:
        parts.append(spark.read.parquet(f"{root}/compacted/upto={upto}").select("user_id", "year", "first_paid"))
    if not parts:
        return spark.createDataFrame([], "user_id bigint, year int, first_paid timestamp_ntz")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if users is not None:
        # One shuffle serves both steps.  A task looks up its share of the accounts, one number each, so no side is sorted.
        out, users = out.repartition("user_id"), users.select("id").hint("shuffle_hash")
    return _of_accounts(out.groupBy("user_id", "year").agg(F.min("first_paid").alias("first_paid")), users)


def compact(spark: SparkSession, root: str) -> int | None:
    """Fold every batch written so far into a new compacted table; returns its batch id.

    Earlier outputs are left in place; readers switch to the new table once
    it is complete.  Safe to run while the stream runs, since the minimum of
    overlapping parts is unchanged.
    """
    root = root.rstrip("/")
    if not hadoop.exists(spark, f"{root}/batches"):
        return None
    ids = spark.read.parquet(f"{root}/batches").agg(F.max("batch_id")).first()[0]
    if ids is None:
        return None
    batches = spark.read.parquet(f"{root}/batches").filter(F.col("batch_id") <= ids)
    upto = _latest_compaction(spark, root)
    if upto is not None:
        batches = batches.filter(F.col("batch_id") > upto)
    parts = [batches.select("user_id", "year", "first_paid")]
    if upto is not None:
        parts.append(spark.read.parquet(f"{root}/compacted/upto={upto}").select("user_id", "year", "first_paid"))
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    merged.groupBy("user_id", "year").agg(F.min("first_paid").alias("first_paid")) \
        .write.mode("overwrite").parquet(f"{root}/compacted/upto={ids}")
    return int(ids)
