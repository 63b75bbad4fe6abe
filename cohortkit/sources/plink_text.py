"""Variant and sample text files (.pvar, .bim, .psam, .fam) with file-order ordinals.

Genotype files tie calls to variants and samples only by position, so every
row needs its line number.  ``monotonically_increasing_id`` alone is not a
line number (it jumps between partitions), and numbering in one task would
not scale.  Instead each line is keyed by ``(file index, split start, id)``:
one small aggregation counts lines per input split, a window over those few
rows turns the counts into offsets, and a broadcast join of the offsets
gives every line its global ordinal.  Splits never straddle partitions, so
ids are consecutive inside a split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.sources.plink_binary import SAMPLES_PER_BATCH
from cohortkit.sources.storage import qualified


def _place(path: Column) -> Column:
    """A path without its scheme, the same however it was written."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^([a-z0-9]+:)?/+", "/")


def ordered_lines(spark: SparkSession, paths: Sequence[str], keep: Column | None = None) -> DataFrame:
    """``(file_idx, ordinal, value)``: lines of ``paths`` (in list order) that pass
    ``keep``, numbered from 0 in file order across all files."""
    full = [(i, qualified(spark, p)) for i, p in enumerate(paths)]
    files = spark.createDataFrame(full, "file_idx int, path string").select("file_idx", _place(F.col("path")).alias("place"))
    lines = spark.read.text([p for _, p in full])
    if keep is not None:
        lines = lines.filter(keep)
    lines = lines.select(_place(F.col("_metadata.file_path")).alias("place"), F.col("_metadata.file_block_start").alias("block_start"),
                         F.monotonically_increasing_id().alias("mid"), "value")
    # one row per input split
    splits = lines.groupBy("place", "block_start").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid")).join(
        F.broadcast(files), "place")
    w = Window.orderBy("file_idx", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("place", "file_idx", "block_start", "first_mid", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    return lines.join(F.broadcast(offsets), ["place", "block_start"]).select(
        "file_idx", (F.col("offset") + F.col("mid") - F.col("first_mid")).cast("bigint").alias("ordinal"), "value"
    )


def _headers(spark: SparkSession, paths: Sequence[str], prefix: str) -> DataFrame:
    """``file_idx`` and the upper-case column ``names`` of every file."""
    found = ordered_lines(spark, paths, F.col("value").startswith(prefix) & ~F.col("value").startswith("##"))
    names = F.split(F.upper(F.ltrim("value", F.lit("#"))), "\t").alias("names")
    headers = found.select("file_idx", names)
    if headers.count() != len(paths):
        raise ValueError(f"every file needs one header line starting with {prefix!r}: {', '.join(paths)}")
    return headers


def _named(name: str) -> Column:
    """The field under a header name; null in files without it."""
    at = F.array_position("names", name).cast("int")
    return F.get(F.split("value", "\t"), F.when(at > 0, at - 1))


def read_pvar(spark: SparkSession, paths: str | Sequence[str], first_idx: int = 0) -> DataFrame:
    """Variants of one or more .pvar files, each read by its own header: ``variant_idx``
    (file order, from ``first_idx``), ``file_idx, chrom, pos, id, ref, alt``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = ordered_lines(spark, paths, keep=~F.col("value").startswith("#")).join(F.broadcast(_headers(spark, paths, "#CHROM")), "file_idx")
    return lines.select((F.col("ordinal") + F.lit(first_idx)).alias("variant_idx"), "file_idx", _named("CHROM").alias("chrom"),
                        _named("POS").cast("bigint").alias("pos"), *(_named(c).alias(c.lower()) for c in ("ID", "REF", "ALT")))


def read_bim(spark: SparkSession, paths: str | Sequence[str], first_idx: int = 0) -> DataFrame:
    """Variants of headerless .bim files: chromosome, ID, map position,
    position, allele 1 (ALT) and allele 2 (REF)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = ordered_lines(spark, paths, keep=F.length(F.trim(F.col("value"))) > 0)
    p = F.split(F.trim(F.col("value")), r"\s+")
    return lines.select(
        (F.col("ordinal") + F.lit(first_idx)).alias("variant_idx"), "file_idx",
        p[0].alias("chrom"), p[3].cast("bigint").alias("pos"), p[1].alias("id"),
        p[5].alias("ref"), p[4].alias("alt"), p[2].cast("double").alias("cm"),
    )


def read_psam(spark: SparkSession, path: str) -> DataFrame:
    """Samples of a .psam file (``#IID SEX`` or ``#FID IID ...`` header): ``sample_idx``
    in file order and ``fid, iid, father, mother, sex``."""
    lines = ordered_lines(spark, [path], keep=~F.col("value").startswith("#")).join(F.broadcast(_headers(spark, [path], "#")), "file_idx")
    unknown = F.lit("0")
    return lines.select(
        F.col("ordinal").alias("sample_idx"), F.coalesce(_named("FID"), _named("IID")).alias("fid"), _named("IID").alias("iid"),
        F.coalesce(_named("PAT"), unknown).alias("father"), F.coalesce(_named("MAT"), unknown).alias("mother"),
        _sex(F.coalesce(_named("SEX"), unknown)).alias("sex"))


def read_fam(spark: SparkSession, path: str) -> DataFrame:
    """Samples of a headerless .fam file: FID, IID, father, mother, sex, phenotype."""
    lines = ordered_lines(spark, [path], keep=F.length(F.trim(F.col("value"))) > 0)
    p = F.split(F.trim(F.col("value")), r"\s+")
    return lines.select(
        F.col("ordinal").alias("sample_idx"),
        p[0].alias("fid"), p[1].alias("iid"), p[2].alias("father"), p[3].alias("mother"),
        _sex(p[4]).alias("sex"), p[5].alias("phenotype"),
    )


def _sex(text: Column) -> Column:
    """1 male, 2 female, 0 unknown (``NA`` and anything else)."""
    return F.when(text.isin("1", "2"), text.cast("int")).otherwise(F.lit(0))


def in_batches(samples: DataFrame) -> DataFrame:
    """Sample rows of one file with the batch and slot that the binary reader gives their calls."""
    slot = F.pmod("sample_idx", F.lit(SAMPLES_PER_BATCH)).cast("int")
    return samples.withColumn("block_id", F.floor(F.col("sample_idx") / SAMPLES_PER_BATCH)).withColumn("slot", slot)
