"""Executor-side file writing with write-then-rename, through PyArrow's file
systems so that local, HDFS and object-store paths behave alike."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs


def filesystem(path: str):
    """``(filesystem, path inside it)`` for a URI or an absolute local path."""
    if "://" not in path:
        return pafs.LocalFileSystem(), os.path.abspath(path)
    return pafs.FileSystem.from_uri(path)


class AtomicFile:
    """A file that appears under its final name only once fully written.

    A retried task writes its own temporary file, so a lost executor never
    leaves a half-written file under the final name.  ``drafts`` is an existing folder for
    the temporary file, by default the file's own.
    """

    def __init__(self, path: str, drafts: str | None = None):
        self.fs, self.path = filesystem(path)
        parent = self.path.rsplit("/", 1)[0]
        if drafts is None:
            self.fs.create_dir(parent, recursive=True)
        self.tmp = f"{filesystem(drafts)[1] if drafts else parent}/.tmp-{uuid.uuid4().hex}"
        self.stream = None

    def __enter__(self):
        self.stream = self.fs.open_output_stream(self.tmp)
        return self.stream

    def __exit__(self, exc_type, exc, tb):
        self.stream.close()
        if exc_type is None:
            self.fs.move(self.tmp, self.path)
        else:
            self.fs.delete_file(self.tmp)
        return False


@contextmanager
def draft_folder(parent: str) -> Iterator[str]:
    """A new folder inside ``parent`` for one task's temporary files, gone at the end.

    Tasks that write many small files to one folder wait for each other whenever a name in it
    changes; with drafts elsewhere each file changes it once.
    """
    path = f"{parent}/.drafts-{uuid.uuid4().hex}"
    fs, inside = filesystem(path)
    fs.create_dir(inside, recursive=True)
    try:
        yield path
    finally:
        fs.delete_dir(inside)
