"""Manifests, fixity, tar captures and unpacking on small file trees built here."""

import io
import json
import os
import tarfile

import pytest

from stowage.operators import files
from stowage.operators.fixity import verify_fixity


def _tree(root):
    entries = {"a/one.txt": b"one", "a/.hidden": b"secret-free text", "_under/x": b"", "b/c/deep æ.txt": "æøå".encode(),
               "top.txt": b"top"}
    for rel, data in entries.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    return entries


def test_manifest_lists_hidden_underscore_and_empty_files(spark, scratch):
    import hashlib

    entries = _tree(scratch + "/t")
    got = {r.path: (r.size_bytes, r.sha256) for r in files.file_manifest(spark, scratch + "/t").collect()}
    assert got == {k: (len(v), hashlib.sha256(v).hexdigest()) for k, v in entries.items()}


def test_fixity_classifies_changes(spark, scratch):
    root = scratch + "/t"
    _tree(root)
    before = files.file_manifest(spark, root).cache()
    before.count()
    os.utime(os.path.join(root, "a/one.txt"), (1_600_000_000, 1_600_000_000))  # touched
    with open(os.path.join(root, "top.txt"), "wb") as f:  # modified
        f.write(b"changed")
    os.utime(os.path.join(root, "top.txt"), (1_600_000_500, 1_600_000_500))
    os.remove(os.path.join(root, "_under/x"))  # missing
    with open(os.path.join(root, "new.txt"), "wb") as f:  # untracked
        f.write(b"n")
    after = files.file_manifest(spark, root)
    status = {r.path: r.status for r in verify_fixity(before, after).collect()}
    assert status == {"a/one.txt": "touched", "top.txt": "modified", "_under/x": "missing", "new.txt": "untracked",
                      "a/.hidden": "unchanged", "b/c/deep æ.txt": "unchanged"}


def test_pack_unpack_round_trip_and_reuse(spark, scratch):
    root = scratch + "/t"
    entries = _tree(root)
    out = scratch + "/captures"
    tars = files.pack_files(spark, root, out, shards=3)
    assert sum(r.files for r in tars.collect()) == len(entries)
    members = {r.path: bytes(r.content) for r in files.unpack_files(spark, tars).collect()}
    assert members == entries
    first = json.load(open(out + "/latest.json"))["capture"]
    files.pack_files(spark, root, out, shards=3)
    assert json.load(open(out + "/latest.json"))["capture"] == first
    # A damaged tar makes the next capture start afresh, leaving the old one alone.
    victim = tars.first().tar_path
    with open(victim, "ab") as f:
        f.write(b"\0")
    files.pack_files(spark, root, out, shards=3)
    assert json.load(open(out + "/latest.json"))["capture"] != first
    assert os.path.exists(victim)
    with pytest.raises(RuntimeError):
        files.unpack_files(spark, tars).collect()


def test_unpack_rejects_escaping_members(spark, scratch):
    path = scratch + "/evil.tar"
    with tarfile.open(path, "w") as tf:
        for name, data in [("ok.txt", b"fine"), ("../escape.txt", b"bad"), ("/abs.txt", b"bad")]:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    tars = spark.createDataFrame([(path, 0, 3, 0, "")], files.TAR_SCHEMA)
    rows = {r.path: (r.rejected, r.content) for r in files.unpack_files(spark, tars, verify=False).collect()}
    assert rows["ok.txt"] == (False, bytearray(b"fine"))
    assert rows["../escape.txt"] == (True, None)
    assert rows["/abs.txt"] == (True, None)


def test_tree_check_reads_only_changed_files(spark, scratch):
    root = scratch + "/t"
    _tree(root)
    manifest = files.file_manifest(spark, root).cache()
    manifest.count()
    os.utime(os.path.join(root, "a/one.txt"), (1_600_000_000, 1_600_000_000))
    with open(os.path.join(root, "top.txt"), "wb") as f:
        f.write(b"changed")
    os.utime(os.path.join(root, "top.txt"), (1_600_000_500, 1_600_000_500))
    # Content changed behind an unchanged mtime is not seen: the file is never read.
    hidden = os.path.join(root, "a/.hidden")
    stamp = os.stat(hidden).st_mtime_ns
    with open(hidden, "wb") as f:
        f.write(b"other bytes")
    os.utime(hidden, ns=(stamp, stamp))
    checked = {r.path: (r.status, r.sha256) for r in files.check_tree(spark, root, manifest).collect()}
    recorded = {r.path: r.sha256 for r in manifest.collect()}
    assert checked["a/one.txt"][0] == "touched" and checked["top.txt"][0] == "modified"
    assert checked["a/.hidden"] == ("unchanged", recorded["a/.hidden"])


def test_refreshed_manifest_keeps_recorded_state(spark):
    import datetime as dt

    from stowage.operators.fixity import refreshed_manifest

    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    base = spark.createDataFrame([("same", 1, t0, "a"), ("touch", 1, t0, "b"), ("edit", 1, t0, "c"),
                                  ("gone", 1, t0, "d")], "path string, size_bytes long, mtime timestamp_ntz, sha256 string")
    cur = spark.createDataFrame([("same", 1, t0, "a"), ("touch", 1, t1, "b"), ("edit", 2, t1, "z"),
                                 ("new", 1, t1, "n")], "path string, size_bytes long, mtime timestamp_ntz, sha256 string")
    fixity = verify_fixity(base, cur)
    got = {r.path: (r.mtime, r.sha256) for r in refreshed_manifest(base, fixity).collect()}
    assert got == {"same": (t0, "a"), "touch": (t1, "b"), "edit": (t0, "c"), "gone": (t0, "d")}
