"""Genotype files as the jobs take them: an array fileset found by its prefix, and shards listed in a manifest.

A manifest has rows ``chr, pgen, pvar, psam`` without a header. Its rows are read
to the driver program to list the files; the cluster reads what is in them.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import materialise
from cohortkit.sources.plink_binary import CallFiles, call_files
from cohortkit.sources.plink_text import in_batches, read_bim, read_fam, read_psam, read_pvar
from cohortkit.sources.storage import named_like, qualified


class FileSource:
    """Variants, samples and calls of genotype files, laid out like the genotype tables."""

    def __init__(self, variants: DataFrame, samples: DataFrame, calls: CallFiles, platform: str):
        self.spark, self._calls = variants.sparkSession, calls
        self._variants, self._samples = (df.withColumn("platform", F.lit(platform)) for df in (variants, in_batches(samples)))

    def variant(self) -> DataFrame:
        return self._variants

    def genotype_sample(self) -> DataFrame:
        return self._samples

    def genotype_row(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Calls, or only those of a range of variant numbers."""
        return self._calls.read(self.spark, first, last)


def array_files(spark: SparkSession, prefix: str) -> FileSource:
    """The one .bed, .bim and .fam whose paths start with ``prefix``; variants are numbered by their .bim line, from 0."""
    found = named_like(qualified(spark, prefix))
    paths = {}
    for end in ("bed", "bim", "fam"):
        matches = [f for f in found if f.endswith(f".{end}")]
        if len(matches) != 1:
            raise ValueError(f"{prefix} must name exactly one .{end} file, not {len(matches)}")
        paths[end] = matches[0]
    variants, samples = materialise(read_bim(spark, paths["bim"]).drop("file_idx")), materialise(read_fam(spark, paths["fam"]))
    return FileSource(variants, samples, call_files(spark, paths["bed"], "bed", samples.count(), variants.count()), "array")


class Shard(NamedTuple):
    chr: str
    pgen: str
    pvar: str
    psam: str


def read_manifest(spark: SparkSession, path: str) -> list[Shard]:
    rows = spark.read.schema("chr string, pgen string, pvar string, psam string").csv(path, header=False).collect()
    return [Shard(*r) for r in rows]


def _variants(spark: SparkSession, shards: list[Shard]) -> DataFrame:
    labels = spark.createDataFrame([(i, s.chr) for i, s in enumerate(shards)], "file_idx int, chr string")
    return read_pvar(spark, [s.pvar for s in shards]).join(F.broadcast(labels), "file_idx")


def _calls(spark: SparkSession, shards: list[Shard], variants: DataFrame, n_samples: int | None = None) -> CallFiles:
    sizes = dict(variants.groupBy("file_idx").count().collect())  # one row per shard
    return call_files(spark, [s.pgen for s in shards], "pgen", n_samples, [sizes.get(i, 0) for i in range(len(shards))])


def manifest_variants(spark: SparkSession, path: str) -> DataFrame:
    """Variants of every shard with ``chr``; ``variant_idx`` is unique across
    shards (manifest order, then file order)."""
    return _variants(spark, read_manifest(spark, path)).drop("file_idx")


def manifest_calls(spark: SparkSession, path: str) -> DataFrame:
    """Hard calls of every shard, numbered like :func:`manifest_variants`; all shards have the same samples in the same order."""
    shards = read_manifest(spark, path)
    return _calls(spark, shards, _variants(spark, shards)).read(spark)


def manifest_sources(spark: SparkSession, path: str) -> dict[str, list[FileSource]]:
    """The sources that hold each chromosome: all shards with the same sample file are one source.

    Shards are ordered by chromosome, so that the variants of one lie in a narrow range of numbers.
    """
    groups: dict[str, list[Shard]] = defaultdict(list)
    for shard in sorted(read_manifest(spark, path)):
        groups[shard.psam].append(shard)
    sources = defaultdict(list)
    for psam, shards in groups.items():
        samples, variants = materialise(read_psam(spark, psam)), materialise(_variants(spark, shards))
        source = FileSource(variants.drop("file_idx", "chr"), samples, _calls(spark, shards, variants, samples.count()), "wgs")
        for chrom in dict.fromkeys(s.chr for s in shards):
            sources[chrom].append(source)
    return dict(sources)
