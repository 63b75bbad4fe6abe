"""Binary hard-call files (.bed and fixed-width .pgen) as a Spark data source.

Both formats store one fixed-size record per variant: ``ceil(samples / 4)``
bytes of 2-bit codes, four samples per byte, low bits first.  The reader
splits the variant range into partitions, and each task seeks to its first
record and decodes its records with NumPy into Arrow batches, so a
multi-gigabyte file is decoded by the whole cluster without a single task
reading it all.

Rows come out in the batch layout of ``genotype_row``: ``(variant_idx,
block_id, alt_counts)``, where a batch is a run of SAMPLES_PER_BATCH samples in
file order and null is a missing call.  The genotype operators work on it
unchanged.

Codes: .bed 0 two ALT copies, 1 missing, 2 one ALT copy, 3 no ALT copy;
fixed-width .pgen 0, 1, 2 ALT copies and 3 missing.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cohortkit.session import ship_package
from cohortkit.sources.storage import load, opened, qualified

BED_MAGIC = bytes([0x6C, 0x1B, 0x01])
PGEN_MAGIC = bytes([0x6C, 0x1B, 0x02])
PGEN_HEADER_LEN = 12  # magic, variant count, sample count, one flag byte
SAMPLES_PER_BATCH = 1 << 14
SCHEMA = "variant_idx bigint, block_id bigint, alt_counts array<tinyint>"


def record_bytes(n_samples: int) -> int:
    return (n_samples + 3) // 4


def pgen_header(n_variants: int, n_samples: int, flag: int = 0) -> bytes:
    return PGEN_MAGIC + struct.pack("<II", n_variants, n_samples) + bytes([flag])


class _Range(InputPartition):
    def __init__(self, path: str, start: int, stop: int, first_idx: int):
        self.path, self.start, self.stop, self.first_idx = path, start, stop, first_idx


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.files = json.loads(options["files"])
        self.fmt = options.get("format", "bed")
        self.n_samples = int(options["samples"])
        self.per_part = max(1, int(options.get("variants_per_partition", 4096)))

    def partitions(self):
        return [_Range(path, s, min(s + self.per_part, stop), first_idx)
                for path, start, stop, first_idx in self.files for s in range(start, stop, self.per_part)]

    def read(self, partition: _Range):
        import numpy as np
        import pyarrow as pa

        bpv = record_bytes(self.n_samples)
        offset = len(BED_MAGIC) if self.fmt == "bed" else PGEN_HEADER_LEN
        # code -> ALT count, -1 marks a missing call
        lut = np.array([2, -1, 1, 0] if self.fmt == "bed" else [0, 1, 2, -1], dtype=np.int8)
        shifts = np.array([0, 2, 4, 6], dtype=np.uint8)
        chunk = max(1, (1 << 20) // max(bpv, 1))  # decoding takes about 25 times as much
        store, inside = opened(partition.path)
        with store.open_input_file(inside) as source:
            for s in range(partition.start, partition.stop, chunk):
                n = min(chunk, partition.stop - s)
                source.seek(offset + s * bpv)
                raw = np.frombuffer(source.read(n * bpv), dtype=np.uint8).reshape(n, bpv)
                idx = pa.array(np.arange(s, s + n, dtype=np.int64) + partition.first_idx)
                for first in range(0, self.n_samples, SAMPLES_PER_BATCH):
                    width = min(SAMPLES_PER_BATCH, self.n_samples - first)
                    part = raw[:, first // 4:first // 4 + record_bytes(width)]
                    vals = lut[(part[:, :, None] >> shifts & 3).reshape(n, -1)[:, :width]].ravel()
                    lists = pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), pa.array(vals, mask=vals < 0))
                    yield pa.RecordBatch.from_arrays([idx, pa.array(np.full(n, first // SAMPLES_PER_BATCH)), lists],
                                                     names=["variant_idx", "block_id", "alt_counts"])


class PlinkCallsDataSource(DataSource):
    """``spark.read.format("plink_calls")`` with options ``files`` (a JSON list of
    path, first and end record and number of record 0), ``format`` (bed or pgen),
    ``samples`` and optionally ``variants_per_partition``."""

    @classmethod
    def name(cls):
        return "plink_calls"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Reader(self.options)


def check_magic(path: str, fmt: str) -> tuple[int, int] | None:
    """Validates the header; for .pgen returns ``(variants, samples)`` from it."""
    head = load(path, size=PGEN_HEADER_LEN)
    if fmt == "bed":
        if head[:3] != BED_MAGIC:
            raise ValueError(f"{path}: not a variant-major .bed file")
        return None
    if head[:3] != PGEN_MAGIC:
        raise ValueError(f"{path}: not a fixed-width .pgen file")
    nv, ns = struct.unpack("<II", head[3:11])
    return nv, ns


class CallFiles(NamedTuple):
    """Binary files with the same samples; their variants are numbered on from file to file."""

    files: list[tuple[str, int, int]]  # path, variants, number of the first variant
    fmt: str
    n_samples: int

    def read(self, spark: SparkSession, first: int | None = None, last: int | None = None, variants_per_partition: int = 4096) -> DataFrame:
        """Hard calls, or only those of the variants numbered ``first`` to ``last``; nothing else is read then."""
        wanted = []
        for path, n, first_idx in self.files:
            start = 0 if first is None else max(0, first - first_idx)
            stop = n if last is None else min(n, last - first_idx + 1)
            if start < stop:
                wanted.append((path, start, stop, first_idx))
        if not wanted:  # Spark asks a source without parts to read all of it
            return spark.createDataFrame([], SCHEMA)
        ship_package(spark)
        spark.dataSource.register(PlinkCallsDataSource)
        options = {"files": json.dumps(wanted), "format": self.fmt, "samples": str(self.n_samples), "variants_per_partition": str(variants_per_partition)}
        return spark.read.format("plink_calls").options(**options).load()


def call_files(spark: SparkSession, paths: str | Sequence[str], fmt: str, n_samples: int | None = None,
               n_variants: int | Sequence[int] | None = None, first_idx: int = 0) -> CallFiles:
    """Checks the headers of binary files.

    ``n_variants`` and ``n_samples`` come from the matching text files. A .pgen
    header carries them too, and a header that disagrees is an error.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    expected = [n_variants] * len(paths) if n_variants is None or isinstance(n_variants, int) else list(n_variants)
    files = []
    for path, n in zip([qualified(spark, p) for p in paths], expected, strict=True):
        counts = check_magic(path, fmt) or (n, n_samples)
        if None in counts:
            raise ValueError("variant and sample counts are required for .bed files")
        if counts[0] != (counts[0] if n is None else n) or counts[1] != (counts[1] if n_samples is None else n_samples):
            raise ValueError(f"{path} holds {counts[0]} variants of {counts[1]} samples; its text files say {n} of {n_samples}")
        n_samples = counts[1]
        files.append((path, counts[0], first_idx))
        first_idx += counts[0]
    return CallFiles(files, fmt, n_samples)


def read_calls(spark: SparkSession, paths: str | Sequence[str], fmt: str, n_samples: int | None = None,
               n_variants: int | Sequence[int] | None = None, first_idx: int = 0, variants_per_partition: int = 4096) -> DataFrame:
    """Hard calls of one or more binary files, see :func:`call_files`."""
    return call_files(spark, paths, fmt, n_samples, n_variants, first_idx).read(spark, variants_per_partition=variants_per_partition)
