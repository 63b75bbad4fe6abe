"""Binary files on whatever storage a path names, from tasks and from the driver program.

Spark reads and writes tables and texts itself. Genotype binaries go through
Arrow's file systems: local and mounted folders, HDFS, S3 and Google storage.
A path on any other storage is an error, never a local file of that name.
"""

from __future__ import annotations

import json
import os
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from cohortkit.session import checkpoint_dir


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, as the cluster understands it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString().rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder that doesn't exist yet, where all nodes can reach it, for output that was given none."""
    shared = checkpoint_dir(spark)
    if not shared:
        raise ValueError("no output folder given and the session names no spark.checkpoint.dir")
    return f"{shared.rstrip('/')}/{kind}-{uuid.uuid4().hex[:12]}"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path, and the path inside it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def save(path: str, content: bytes) -> None:
    """Writes a file under a temporary name first, so that it is never seen in part."""
    store, inside = opened(path)
    store.create_dir(inside.rsplit("/", 1)[0], recursive=True)
    unfinished = f"{inside}.{uuid.uuid4().hex[:8]}.tmp"
    with store.open_output_stream(unfinished) as out:
        out.write(content)
    store.move(unfinished, inside)


def save_piece(path: str, start: int, content: bytes) -> None:
    """Writes the bytes from ``start`` of a file whose other pieces other tasks write at the same time.

    A repeated task writes the same bytes again. Storage without places inside a
    file keeps the piece as a file of its own until :func:`join_pieces`.
    """
    store, inside = opened(path)
    if not isinstance(store, fs.LocalFileSystem):
        return save(f"{path}.{start:020d}.piece", content)
    store.create_dir(inside.rsplit("/", 1)[0], recursive=True)
    file = os.open(inside, os.O_WRONLY | os.O_CREAT, 0o644)
    try:
        while content:
            done = os.pwrite(file, content, start)
            start, content = start + done, content[done:]
    finally:
        os.close(file)


def join_pieces(path: str, starts: list[int]) -> None:
    """Makes one file of the pieces that :func:`save_piece` kept apart, a few megabytes at a time, and deletes them."""
    store, inside = opened(path)
    pieces = [f"{inside}.{start:020d}.piece" for start in sorted(starts)]
    if isinstance(store, fs.LocalFileSystem):
        return
    with store.open_output_stream(inside) as out:
        for piece in pieces:
            with store.open_input_stream(piece) as source:
                while content := source.read(16 << 20):
                    out.write(content)
    for piece in pieces:
        store.delete_file(piece)


def load(path: str, start: int = 0, size: int | None = None) -> bytes:
    store, inside = opened(path)
    with store.open_input_file(inside) as source:
        source.seek(start)
        return source.read(size)


def exists(path: str) -> bool:
    store, inside = opened(path)
    return store.get_file_info(inside).type != fs.FileType.NotFound


def named_like(prefix: str) -> list[str]:
    """Files beside ``prefix`` whose paths start with it."""
    folder, name = prefix.rsplit("/", 1)
    store, inside = opened(folder)
    found = store.get_file_info(fs.FileSelector(inside, allow_not_found=True))
    return sorted(f"{folder}/{f.base_name}" for f in found if f.type == fs.FileType.File and f.base_name.startswith(name))


def read_note(path: str) -> dict | None:
    """A small JSON file, or None without one."""
    return json.loads(load(path)) if exists(path) else None
