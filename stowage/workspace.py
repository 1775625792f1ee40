"""Where jobs keep checkpoints and the tables they write.

Checkpoints and job outputs live in the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private temporary folder, so jobs never fall back to machine-local storage on
a cluster.  ``stowage.output.dir`` overrides where job outputs go.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "stowage.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="stowage-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given."""
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        root = checkpoint_root(spark)
    return root.rstrip("/") + "/stowage-output"


def source_key(path: str) -> str:
    """A short stable name for a source folder, to keep outputs of sources apart."""
    return hashlib.sha256(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source_dir: str | None = None) -> str:
    """Output folder of one job, separate per source folder."""
    base = f"{output_root(spark)}/{job}"
    return f"{base}/{source_key(source_dir)}" if source_dir else base


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for intermediate tables of one run."""
    import uuid

    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"
