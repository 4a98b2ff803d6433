"""File listings, header surveys and labelled folders over files that the tests write; their content is made up."""

import gzip
import os
import struct

import numpy as np
import pytest

from scanlake.sources.file_store import list_files
from scanlake.sources.labelled_folders import read_labelled_folders
from scanlake.sources.scan_headers import scan_headers


@pytest.fixture
def write(tmp_path):
    def write(path, content=b""):
        os.makedirs(os.path.dirname(tmp_path / path), exist_ok=True)
        (tmp_path / path).write_bytes(content)
    return write


def test_files_below_a_prefix(spark, tmp_path, write):
    paths = {"d1/a.txt": 3, "d1/_b copy.txt": 0, "d10/deep/er/c": 5, "D1/x": 1, "d2/.hidden": 2, "top%20x": 4, "d1x": 1}
    for path, size in paths.items():
        write(path, b"x" * size)
    (tmp_path / "d3").mkdir()
    for prefix in ("", "d1", "d1/", "d10/deep/e", "d10/deep/er/c", "nothing", "d3"):
        found = {r["path"]: (r["length"], r["modification_time"]) for r in list_files(spark, str(tmp_path), prefix).collect()}
        assert {p: n for p, (n, _) in found.items()} == {p: n for p, n in paths.items() if p.startswith(prefix)}
    assert found == {} and list_files(spark, f"file://{tmp_path}").count() == len(paths)
    with pytest.raises(Exception, match="nowhere"):
        list_files(spark, f"{tmp_path}/nowhere").count()


def header(order="<", dims=(4, 5, 6), spacing=(1.5, 2, 2.5), magic=b"", side=1, rotation=None, matrix=None):
    head = bytearray(352 if magic else 348)
    struct.pack_into(order + "i", head, 0, 348)
    struct.pack_into(f"{order}{len(dims) + 1}h", head, 40, len(dims), *dims)
    struct.pack_into(order + "4f", head, 76, side, *spacing)
    if rotation:
        struct.pack_into(order + "h", head, 252, 1)
        struct.pack_into(order + "6f", head, 256, *rotation)
    if matrix:
        struct.pack_into(order + "h", head, 254, 1)
        struct.pack_into(order + "12f", head, 280, *matrix)
    head[344:344 + len(magic)] = magic
    return bytes(head)


def test_geometry_from_headers_alone(spark, tmp_path, write):
    write("disc1/plain.hdr", header(">", (4, 5, 6, 1)))
    write("x/disc12/turned.nii", header(magic=b"n+1\0", rotation=(0, 0, 0.5 ** 0.5, 10, 20, 30), side=-1))
    os.truncate(tmp_path / "x/disc12/turned.nii", 20 << 30)  # a file that nobody could read whole
    write("disc2/placed.nii.gz", gzip.compress(header(">", magic=b"n+1\0", matrix=(-1.5, 0, 0, 7, 0, -2, 0, 8, 0, 0, 2.5, 9)) + os.urandom(10 ** 6)))
    for name, content in {"zeros.hdr": bytes(100), "empty.nii": b"", "broken.nii.gz": b"no gzip", "flat.hdr": header(dims=(4, 5)), "note.txt": b"x"}.items():
        write(name, content)
    found = {r["path"]: r for r in scan_headers(spark, str(tmp_path)).collect()}
    bad = {"zeros.hdr", "empty.nii", "broken.nii.gz", "flat.hdr"}
    assert {p for p, r in found.items() if not r["readable"]} == bad and len(found) == 7
    assert all(found[p]["error"] and found[p]["dims"] is None and found[p]["disc"] is None for p in bad)
    get = lambda path: [found[path][c] for c in ("disc", "dims", "spacing", "origin", "direction")]
    identity = [1, 0, 0, 0, 1, 0, 0, 0, 1]
    assert get("disc1/plain.hdr") == [1, [4, 5, 6], [1.5, 2, 2.5], [0, 0, 0], identity]
    assert get("disc2/placed.nii.gz") == [2, [4, 5, 6], [1.5, 2, 2.5], [-7, -8, 9], identity]
    # a quarter turn about the third axis, which is mirrored; x and y change sign for axes that point left and back
    assert get("x/disc12/turned.nii")[3] == [-10, -20, 30] and get("x/disc12/turned.nii")[4] == pytest.approx([0, 1, 0, -1, 0, 0, 0, 0, -1], abs=1e-6)


def test_classes_from_folders(spark, tmp_path):
    rng = np.random.default_rng(1)
    volumes = {("young", "a"): rng.normal(size=(2, 3, 4)), ("old", "b"): rng.integers(0, 9, (3, 2, 2)), ("old", "c"): rng.normal(size=(2, 2, 1)) > 0}
    store = tmp_path / "set"
    layouts = [lambda v: np.asfortranarray(v.astype(">f8")), lambda v: v.astype(">i2"), lambda v: v]
    for ((group, scan), volume), layout in zip(volumes.items(), layouts):
        os.makedirs(store / group / scan)
        np.save(store / group / scan / "brain.npy", layout(volume))
    for name, content in {"x": np.array([None]), "y": np.zeros((2, 2)), "z": np.zeros((0, 1, 1)), "w": np.array([[["a"]]])}.items():
        os.makedirs(store / "middle" / name)
        np.save(store / "middle" / name / "brain.npy", content)
    (store / "old" / "b" / "brain.txt").write_text("no array")
    (store / "middle" / "x" / "cut.npy").write_bytes((store / "old" / "b" / "brain.npy").read_bytes()[:-1])
    found = read_labelled_folders(spark, str(store), str(tmp_path / "out")).collect()
    assert len(found) == 4 + 2 + 1
    for r in found:
        volume = volumes[r["class_name"], r["scan_id"]]
        assert r["label"] == ["middle", "old", "young"].index(r["class_name"]) and (r["nx"], r["ny"], r["nz"]) == volume.shape
        assert np.reshape(r["pixels"], volume.shape[:2]).tolist() == volume[:, :, r["z"]].tolist()
    unreadable = spark.read.parquet(str(tmp_path / "out/unreadable")).collect()
    assert len(unreadable) == 5 and all(r["error"] and "/middle/" in r["path"] for r in unreadable)
