"""Small file-system helpers that go through Hadoop, so they work on any
storage Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def uri(spark: SparkSession, path: str) -> str:
    """The encoded address of a file, with one slash after the scheme."""
    fs, jpath = _fs(spark, path)
    return re.sub("^([^:/]+):/+", r"\1:/", fs.makeQualified(jpath).toUri().toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path this library wrote in the current run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def rename(spark: SparkSession, src: str, dst: str, overwrite: bool = False) -> bool:
    """Move ``src`` to ``dst``; with ``overwrite`` an earlier file at ``dst`` is replaced."""
    fs, jsrc = _fs(spark, src)
    jdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if overwrite and fs.exists(jdst) and fs.isFile(jdst):
        fs.delete(jdst, False)
    return bool(fs.rename(jsrc, jdst))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (a descriptor or a marker) in one piece."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file written by :func:`write_text`."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        out = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 65536, False)
        return bytes(out.toByteArray()).decode("utf-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the files directly inside ``path`` (metadata only), sorted."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        if status.isFile():
            name = status.getPath().toString()
            if name.endswith(suffix):
                names.append(name)
    return sorted(names)


def concat_parts(spark: SparkSession, parts: list[str], target: str) -> None:
    """Join ordered part files into one file, which appears under its name only once complete.

    File systems that can concatenate (HDFS) only change their metadata.  On others an executor task copies
    the bytes; the Spark driver never touches them.
    """
    jvm = spark.sparkContext._jvm
    fs, jtarget = _fs(spark, target)
    paths = [p for p in map(jvm.org.apache.hadoop.fs.Path, parts) if fs.getFileStatus(p).getLen() > 0]
    if not paths:
        fs.create(jtarget, True).close()
        return
    joined = paths[0].toString()
    if len(paths) > 1:
        rest = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(paths) - 1)
        for i, p in enumerate(paths[1:]):
            rest[i] = p
        try:
            fs.concat(paths[0], rest)
        except UnsupportedOperationException:
            joined = _join_in_task(spark, [p.toString() for p in paths])
    if not rename(spark, joined, target, overwrite=True):
        raise RuntimeError(f"could not move the joined file to {target}")


def _join_in_task(spark: SparkSession, parts: list[str]) -> str:
    """Copy ``parts`` into one new file beside the first, in one task; returns its path."""
    from stowage.sinks.files import AtomicFile, filesystem

    joined = f"{parts[0].rsplit('/', 1)[0]}/joined-{uuid.uuid4().hex}"
    plain = lambda path: re.sub("^file:/+", "/", path)

    def copy(batches):
        for batch in batches:
            with AtomicFile(plain(joined)) as out:
                for part in parts:
                    fs, path = filesystem(plain(part))
                    with fs.open_input_stream(path) as stream:
                        while block := stream.read(1 << 22):
                            out.write(block)
            yield batch

    spark.range(1, numPartitions=1).mapInArrow(copy, "id bigint").collect()
    return joined


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.isFile(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Folders directly inside ``path`` (metadata only), sorted."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory())
