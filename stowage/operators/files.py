"""File collections: manifests, tar captures and their contents, one row per file.

* ``file_manifest``: path, size, modification time and digest of every file
  under a root.  The driver lists only the root's first level; each subtree
  is listed and every file hashed by executors, block by block.  Hidden,
  ``_``-prefixed and empty files are included.
* ``pack_files``: the files as uncompressed tar shards, each with its SHA-256,
  written under a capture folder not used before; skipped when the last
  capture still matches the files and its tars still match their checksums.
* ``unpack_files``: members of verified tars as rows, one task per tar;
  members whose path would escape the target are rejected.

File access goes through PyArrow file systems, so local, HDFS and object
store paths behave alike.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage import hadoop
from stowage.sinks.files import AtomicFile, filesystem
from stowage.workspace import checkpoint

BLOCK_SIZE = 65536
MANIFEST_SCHEMA = "path string, size_bytes long, mtime timestamp_ntz, sha256 string"
TAR_SCHEMA = "tar_path string, shard int, files long, bytes long, sha256 string"
MEMBER_SCHEMA = "tar_path string, path string, size_bytes long, content binary, rejected boolean"


def _digest(fs, path: str, algorithm: str = "sha256") -> str:
    h = hashlib.new(algorithm)
    with fs.open_input_stream(path) as f:
        while True:
            block = f.read(BLOCK_SIZE)
            if not block:
                break
            h.update(block)
    return h.hexdigest()


def _listing_roots(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Files directly under ``root`` and its first-level folders (metadata only)."""
    fs, base = filesystem(root)
    import pyarrow.fs as pafs

    infos = fs.get_file_info(pafs.FileSelector(base, recursive=False))
    files = sorted(i.path for i in infos if i.type == pafs.FileType.File)
    dirs = sorted(i.path for i in infos if i.type == pafs.FileType.Directory)
    return files, dirs


def file_manifest(spark: SparkSession, root: str, algorithm: str = "sha256", partitions: int | None = None
                  ) -> DataFrame:
    """``path`` (relative to ``root``), ``size_bytes``, ``mtime`` (whole seconds) and digest of every file.

    The digest column is named ``sha256``; ``algorithm`` may name another
    ``hashlib`` algorithm, recorded by the caller.
    """
    fs, base = filesystem(root)
    base = base.rstrip("/")
    files, dirs = _listing_roots(spark, root)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    seeds = spark.createDataFrame([(d, True) for d in dirs] + [(f, False) for f in files],
                                  "entry string, is_dir boolean")

    def expand(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        lfs, _ = filesystem(root)
        for batch in batches:
            out = []
            for entry, is_dir in zip(batch["entry"], batch["is_dir"]):
                if is_dir:
                    for i in lfs.get_file_info(pafs.FileSelector(entry, recursive=True)):
                        if i.type == pafs.FileType.File:
                            out.append(i.path)
                else:
                    out.append(entry)
            if out:
                yield pd.DataFrame({"file": out})

    listed = seeds.repartition(n, "entry").mapInPandas(expand, "file string")

    def hash_files(batches):
        import datetime as dt

        import pandas as pd

        lfs, _ = filesystem(root)
        for batch in batches:
            rows = []
            for f in batch["file"]:
                info = lfs.get_file_info(f)
                mtime = dt.datetime.fromtimestamp(int(info.mtime_ns // 1_000_000_000), dt.timezone.utc)
                rows.append((posixpath.relpath(f, base), int(info.size), mtime.replace(tzinfo=None),
                             _digest(lfs, f, algorithm)))
            if rows:
                yield pd.DataFrame(rows, columns=["path", "size_bytes", "mtime", "sha256"])

    return listed.repartition(n, "file").mapInPandas(hash_files, MANIFEST_SCHEMA)


def shard_of(path, shards: int):
    """The tar shard a path goes to: a stable hash of the path."""
    return F.pmod(F.xxhash64(path), F.lit(shards)).cast("int")


def _write_tars(manifest: DataFrame, root: str, capture: str, shards: int) -> DataFrame:
    _, base = filesystem(root)
    base = base.rstrip("/")
    laid = (manifest.select("path", shard_of(F.col("path"), shards).alias("shard"))
            .repartition(shards, "shard").sortWithinPartitions("shard", "path"))

    class _Hashing:
        def __init__(self, stream):
            self.stream, self.h, self.n = stream, hashlib.sha256(), 0

        def write(self, data):
            self.h.update(data)
            self.n += len(data)
            return self.stream.write(data)

        def tell(self):
            return self.n

    def pack(batches):
        import tarfile

        import pandas as pd

        lfs, _ = filesystem(root)
        state = {"shard": None, "tar": None, "file": None, "hash": None, "files": 0, "bytes": 0}
        done = []

        def close():
            if state["tar"] is not None:
                state["tar"].close()
                state["file"].__exit__(None, None, None)
                done.append((state["name"], state["shard"], state["files"], state["bytes"],
                             state["hash"].h.hexdigest()))
                state["tar"] = None

        for batch in batches:
            for path, shard in zip(batch["path"], batch["shard"]):
                if shard != state["shard"]:
                    close()
                    name = f"{capture}/part-{int(shard):05d}.tar"
                    af = AtomicFile(name)
                    stream = af.__enter__()
                    state.update(shard=shard, name=name, file=af, hash=_Hashing(stream), files=0, bytes=0)
                    state["tar"] = tarfile.open(fileobj=state["hash"], mode="w|", format=tarfile.PAX_FORMAT)
                full = f"{base}/{path}"
                info = lfs.get_file_info(full)
                member = tarfile.TarInfo(path)
                member.size = int(info.size)
                member.mtime = int(info.mtime_ns // 1_000_000_000)
                with lfs.open_input_stream(full) as src:
                    state["tar"].addfile(member, src)
                state["files"] += 1
                state["bytes"] += int(info.size)
        close()
        if done:
            yield pd.DataFrame(done, columns=["tar_path", "shard", "files", "bytes", "sha256"])

    return laid.mapInPandas(pack, TAR_SCHEMA)


def verify_tars(spark: SparkSession, tars: DataFrame) -> DataFrame:
    """``tars`` with ``intact``: the file exists and its SHA-256 equals the recorded one."""
    def check(batches):
        import pandas as pd

        for batch in batches:
            ok = []
            for path, digest in zip(batch["tar_path"], batch["sha256"]):
                fs, p = filesystem(path)
                try:
                    ok.append(_digest(fs, p) == digest)
                except (FileNotFoundError, OSError):
                    ok.append(False)
            yield batch.assign(intact=ok)

    return tars.repartition(max(1, min(tars.rdd.getNumPartitions(), 64))).mapInPandas(
        check, TAR_SCHEMA + ", intact boolean")


TAR_TARGET_BYTES = 1 << 30


def pack_files(spark: SparkSession, root: str, out: str, shards: int | None = None,
               manifest: DataFrame | None = None, target_bytes: int = TAR_TARGET_BYTES) -> DataFrame:
    """Capture the files under ``root`` as tar shards under ``out``; returns the tar manifest.

    Without ``shards``, there is one shard per ``target_bytes`` of files, so
    each tar (and each task writing one) stays about that size however large
    the tree.

    The last capture is reused when its recorded file manifest equals the
    current one (path, size and digest) and each of its tars is intact.
    Otherwise the files go to a new capture folder; earlier captures are
    never touched.
    """
    out = out.rstrip("/")
    manifest = manifest if manifest is not None else file_manifest(spark, root)
    last = f"{out}/latest.json"
    if hadoop.exists(spark, last):
        prev = json.loads(hadoop.read_text(spark, last))["capture"]
        if hadoop.exists(spark, f"{prev}/_tars/_SUCCESS") and hadoop.exists(spark, f"{prev}/_files/_SUCCESS"):
            old_files = spark.read.parquet(f"{prev}/_files").select("path", "size_bytes", "sha256")
            now = manifest.select("path", "size_bytes", "sha256")
            same = old_files.exceptAll(now).isEmpty() and now.exceptAll(old_files).isEmpty()
            tars = spark.read.parquet(f"{prev}/_tars")
            if same and verify_tars(spark, tars).filter(~F.col("intact")).isEmpty():
                return tars
    capture = f"{out}/capture-{uuid.uuid4().hex[:12]}"
    manifest.write.parquet(f"{capture}/_files")
    files = spark.read.parquet(f"{capture}/_files")
    if shards is None:
        total = files.agg(F.coalesce(F.sum("size_bytes"), F.lit(0))).first()[0]
        shards = max(1, -(-int(total) // target_bytes))
    _write_tars(files, root, capture, shards).write.parquet(f"{capture}/_tars")
    hadoop.write_text(spark, last, json.dumps({"capture": capture}))
    return spark.read.parquet(f"{capture}/_tars")


def _safe_member(name: str) -> bool:
    norm = posixpath.normpath(name)
    return not (name.startswith("/") or norm == ".." or norm.startswith("../") or "\\" in name)


def unpack_files(spark: SparkSession, tars: DataFrame, verify: bool = True) -> DataFrame:
    """Members of the tars as ``(tar_path, path, size_bytes, content, rejected)``.

    With ``verify`` only tars whose checksum matches are read; the job fails
    naming the others.  A member whose path is absolute or climbs out of the
    target is returned with ``rejected`` set and no content; links and other
    non-file members are rejected too.
    """
    if verify:
        checked = verify_tars(spark, tars)
        bad = [r.tar_path for r in checked.filter(~F.col("intact")).select("tar_path").limit(20).collect()]
        if bad:
            raise RuntimeError("tar files failed verification: " + ", ".join(bad))
    paths = tars.select("tar_path")
    n = max(1, paths.count())

    def read(batches):
        import tarfile

        import pandas as pd

        for batch in batches:
            for tar_path in batch["tar_path"]:
                fs, p = filesystem(tar_path)
                rows = []
                with fs.open_input_stream(p) as stream, tarfile.open(fileobj=stream, mode="r|") as tf:
                    for m in tf:
                        if m.isfile() and _safe_member(m.name):
                            data = tf.extractfile(m).read()
                            rows.append((tar_path, m.name, len(data), data, False))
                        else:
                            rows.append((tar_path, m.name, int(m.size), None, True))
                        if len(rows) >= 256:
                            yield pd.DataFrame(rows, columns=["tar_path", "path", "size_bytes", "content",
                                                              "rejected"])
                            rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["tar_path", "path", "size_bytes", "content", "rejected"])

    return paths.repartition(n, "tar_path").mapInPandas(read, MEMBER_SCHEMA)


LISTING_SCHEMA = "path string, size_bytes long, mtime timestamp_ntz"


def file_listing(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """``path``, ``size_bytes`` and ``mtime`` of every file under ``root``, without reading contents."""
    _, base = filesystem(root)
    base = base.rstrip("/")
    files, dirs = _listing_roots(spark, root)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    seeds = spark.createDataFrame([(d, True) for d in dirs] + [(f, False) for f in files],
                                  "entry string, is_dir boolean")

    def expand(batches):
        import datetime as dt

        import pandas as pd
        import pyarrow.fs as pafs

        lfs, _ = filesystem(root)
        for batch in batches:
            rows = []
            for entry, is_dir in zip(batch["entry"], batch["is_dir"]):
                infos = (lfs.get_file_info(pafs.FileSelector(entry, recursive=True)) if is_dir
                         else [lfs.get_file_info(entry)])
                for i in infos:
                    if i.type == pafs.FileType.File:
                        t = dt.datetime.fromtimestamp(int(i.mtime_ns // 1_000_000_000), dt.timezone.utc)
                        rows.append((posixpath.relpath(i.path, base), int(i.size), t.replace(tzinfo=None)))
            if rows:
                yield pd.DataFrame(rows, columns=["path", "size_bytes", "mtime"])

    return seeds.repartition(n, "entry").mapInPandas(expand, LISTING_SCHEMA)


def digests(spark: SparkSession, root: str, paths: DataFrame, algorithm: str = "sha256",
            partitions: int | None = None) -> DataFrame:
    """``(path, size_bytes, sha256)`` of the files at the given relative paths under ``root``; a missing file is an error."""
    _, base = filesystem(root)
    base = base.rstrip("/")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def hash_files(batches):
        import pandas as pd

        lfs, _ = filesystem(root)
        for batch in batches:
            out = [(p, lfs.get_file_info(f"{base}/{p}").size, _digest(lfs, f"{base}/{p}", algorithm)) for p in batch["path"]]
            if out:
                yield pd.DataFrame(out, columns=["path", "size_bytes", "sha256"])

    return paths.select("path").repartition(n, "path").mapInPandas(hash_files, "path string, size_bytes long, sha256 string")


def check_tree(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """Classify the files under ``root`` against a recorded ``manifest``, reading
    only files whose modification time changed.

    Returns ``path, status, mtime, sha256, size_bytes`` as ``verify_fixity``
    does; a file with an unchanged mtime keeps its recorded digest.
    """
    from stowage.operators.fixity import verify_fixity

    listing = file_listing(spark, root)
    recorded = manifest.select("path", F.col("mtime").alias("_old_mtime"), F.col("sha256").alias("_old_sha"))
    joined = listing.join(recorded, "path", "left")
    changed = joined.filter(F.col("_old_mtime").isNull() | (F.col("_old_mtime") != F.col("mtime")))
    fresh = digests(spark, root, changed).select("path", "sha256")
    current = (joined.join(fresh, "path", "left")
               .select("path", "size_bytes", "mtime", F.coalesce("sha256", "_old_sha").alias("sha256")))
    return verify_fixity(manifest, current)


def recheck_tree(spark: SparkSession, root: str, manifest: DataFrame, new_manifest: str) -> DataFrame:
    """:func:`check_tree`, and the manifest for the next check written to the new folder ``new_manifest``:
    touched files with their new time, untracked ones added."""
    from stowage.operators.fixity import refreshed_manifest

    checked = checkpoint(check_tree(spark, root, manifest))
    refreshed_manifest(manifest, checked, add_untracked=True).write.parquet(new_manifest)
    return checked
