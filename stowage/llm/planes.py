"""Token ids in binary files: blocks of ids transposed into bit or byte planes, each compressed by itself.

A file holds, one after the other: the compressed planes of each block, the
compressed document index (64-bit keys, then token counts), a JSON footer with the place and size
of everything, the footer's length in eight bytes, and ``IDPLANES``.
The ids of any stretch are read by decompressing only the blocks it touches.

Files are opened through ``pyarrow.fs``, so folders may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from stowage.llm.tokens import TokenizerSpec, encoder

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
_BATCH_BYTES = 16 << 20


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """Plane k has byte k (or bit k) of every 32-bit id."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [octets[:, k].tobytes() for k in range(4)]
    return [np.packbits(row).tobytes() for row in np.unpackbits(octets, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    if len(planes) == 4:
        octets = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    else:
        rows = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p in planes], axis=1)
        octets = np.packbits(rows, axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").ravel()


class PlaneWriter:
    def __init__(self, stream, bits: bool = False, block_ids: int = BLOCK_IDS) -> None:
        import zstandard

        self.out, self.bits, self.block_ids = stream, bits, block_ids
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.at, self.blocks, self.keys, self.counts = 0, [], [], []
        self.rest = np.zeros(0, "<u4")

    def _put(self, data: bytes) -> int:
        packed = self.compress(data)
        self.out.write(packed)
        self.at += len(packed)
        return len(packed)

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append([self.at, len(ids), *[self._put(p) for p in to_planes(ids, self.bits)]])

    def add(self, keys: list[int], documents: list[bytes]) -> None:
        self.keys += keys
        self.counts += [len(d) // 4 for d in documents]
        ids = np.concatenate([self.rest, np.frombuffer(b"".join(documents), "<u4")])
        full = len(ids) - len(ids) % self.block_ids
        for start in range(0, full, self.block_ids):
            self._block(ids[start:start + self.block_ids])
        self.rest = ids[full:].copy()

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        documents = [self.at, len(self.keys), self._put(np.array(self.keys, "<i8").tobytes()),
                     self._put(np.array(self.counts, "<i8").tobytes())]
        footer = json.dumps({"blocks": self.blocks, "block_ids": self.block_ids, "documents": documents}).encode()
        self.out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
        self.out.close()


class PlaneFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str) -> None:
        fs, name = _open(path)
        self.file = fs.open_input_file(name)
        end = self.file.size() - 16
        tail = self.file.read_at(16, end)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a file of id planes, or not complete")
        length = int.from_bytes(tail[:8], "little")
        footer = json.loads(self.file.read_at(length, end - length))
        self.blocks, self.block_ids = footer["blocks"], footer["block_ids"]
        at, _, keys, counts = footer["documents"]
        self.keys = np.frombuffer(self._plain(at, keys), "<i8")
        self.counts = np.frombuffer(self._plain(at + keys, counts), "<i8")
        self.block = lru_cache(maxsize=2)(self._read_block)

    def _plain(self, at: int, size: int) -> bytes:
        import zstandard

        return zstandard.ZstdDecompressor().decompress(self.file.read_at(size, at))

    def _read_block(self, number: int) -> np.ndarray:
        at, n, *sizes = self.blocks[number]
        starts = np.cumsum([at, *sizes[:-1]]).tolist()
        return from_planes([self._plain(a, s) for a, s in zip(starts, sizes)], n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        if stop <= start:
            return np.zeros(0, "<u4")
        first = start // self.block_ids
        parts = [self.block(b) for b in range(first, -(-stop // self.block_ids))]
        joined = np.concatenate(parts) if len(parts) != 1 else parts[0]
        return joined[start - first * self.block_ids:stop - first * self.block_ids]


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, tokenizer: TokenizerSpec, folder: str, key: str = "doc_id", text: str = "text",
                      bits: bool = False) -> DataFrame:
    """Encode every whole text and write the ids in ascending ``key`` order; returns the manifest of the files.

    ``key`` is an integer; null sorts last and is stored as the largest 64-bit integer.  A null text counts as
    empty.  Each task writes the file of one key range under a name of its own,
    and the manifest (``folder``/manifest, one row per file with its place in the order) is committed by Spark. So
    files that a lost or repeated task left behind are never read.
    """
    files = f"{folder.rstrip('/')}/files"
    ranged = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(2 ** 63 - 1)).alias("key"), F.col(text).alias("text"))
    ranged = ranged.repartitionByRange("key").sortWithinPartitions("key", "text")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, name = _open(f"{files}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids")
        writer = None
        for batch in batches:
            if writer is None and len(batch):
                fs.create_dir(name.rpartition("/")[0], recursive=True)
                writer = PlaneWriter(fs.open_output_stream(name), bits)
            keys, group, size = [], [], 0
            texts = [t if isinstance(t, str) else None for t in batch["text"]]
            for k, ids in zip(batch["key"].tolist(), encoder(tokenizer).encode(texts)):
                keys.append(k)
                group.append(ids)
                size += len(ids)
                if size >= _BATCH_BYTES:
                    writer.add(keys, group)
                    keys, group, size = [], [], 0
            if keys:
                writer.add(keys, group)
        if writer:
            writer.close()
            yield pd.DataFrame({"place": [TaskContext.get().partitionId()], "file": [name.rpartition("/")[2]],
                                "docs": [len(writer.keys)], "ids": [sum(writer.counts)]})

    manifest = f"{folder.rstrip('/')}/manifest"
    ranged.mapInPandas(write, "place int, file string, docs bigint, ids bigint").write.parquet(manifest)
    return docs.sparkSession.read.parquet(manifest)


def read_token_files(spark, folder: str) -> DataFrame:
    """``(key, start, ids)`` per document of :func:`write_token_files`, read back; ``start`` counts all ids before it."""
    files = f"{folder.rstrip('/')}/files"
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select(
        "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"].tolist()):
                file, at = PlaneFile(f"{files}/{name}"), 0
                rows, size = [], 0
                for key, n in zip(file.keys.tolist(), file.counts.tolist()):
                    rows.append((key, start + at, file.ids(at, at + n).tobytes()))
                    at, size = at + n, size + 4 * n
                    if size >= _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=["key", "start", "ids"])
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=["key", "start", "ids"])

    return manifest.repartition(max(1, manifest.count())).mapInPandas(read, "key bigint, start bigint, ids binary")
