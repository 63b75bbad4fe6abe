"""Helpers the corpus operators share: written intermediate tables, hashing and occurrence order."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortkit.session import checkpoint_dir, ship_package

# stands for a null identifier inside an operator; it sorts before every other
NULL_ID = -(2**63)


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, from ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; a cluster
    must name one, because executors cannot see each other's disks.
    """
    folder = checkpoint_dir(spark)
    if folder is None:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every node can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-checkpoint-"))
        folder = checkpoint_dir(spark)
    return folder


def written(df: DataFrame) -> DataFrame:
    """Runs ``df`` once, keeps it as Parquet files in the shared folder and reads them back.

    Later steps start from the files, so neither a second use nor a lost
    executor repeats the work before them.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Deletes the files of a table that :func:`written` made in this run."""
    spark = table.sparkSession
    jvm = spark._jvm
    for folder in {f.rsplit("/", 1)[0] for f in table.inputFiles()}:
        if "/table-" in folder:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def with_workers(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers."""
    ship_package(spark)


_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (the SplitMix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjacent stretches from their hashes; the order matters."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93))


def stretch_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries, by doubling; shorter input gives none."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    out, covered, power, size = None, 0, mixed(words), 1
    while True:
        if length & size:
            if out is None:
                out = power
            else:
                n = len(words) - covered - size + 1
                out = joined_hash(out[:n], power[covered:covered + n])
            covered += size
        if covered == length:
            return out[: len(words) - length + 1]
        power = joined_hash(power[:-size], power[size:])
        size *= 2
