"""Genotype operators: cohort subsetting, allele filters, counts, QC and packing.

Layout.  Hard calls are stored one row per (variant, sample batch):
``genotype_row(variant_idx, block_id, alt_counts array<tinyint>)`` where
element ``slot`` belongs to the sample at ``(block_id, slot)``.  At biobank
scale (about 450,000 variants by 100,000+ samples) the long form would be
tens of billions of rows, so the counting never materialises it in a
shuffle:

* the kept samples become one small *mask* row per batch (an array of slot,
  sample and role), broadcast after a size check;
* each genotype row is read at the kept slots of its batch and
  folded straight into per-variant counters by a partial hash aggregate in
  the same code-generated stage; only one small row per variant and task
  crosses the shuffle.

The long form is produced only where it is the requested output (the QC
call tables), and then only for kept variants and kept samples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.expressions import canonical_variant_id, is_autosome, is_biallelic, is_snp
from cohortkit.functions.hwe import hwe_udf, x_hwe_udf
from cohortkit.operators.sizing import MAX_BROADCAST_BYTES, broadcast_if_small
from cohortkit.session import ship_package
from cohortkit.study import QCThresholds

MASK_ENTRY_BYTES = 32  # one kept sample in a batch mask


# ---------------------------------------------------------------- samples
def keep_samples(samples: DataFrame, cohort_ids: DataFrame) -> DataFrame:
    """Samples whose ``iid`` is the decimal text of a cohort IID (repeats do not
    repeat samples).  The ID list is broadcast after a size check."""
    ids = cohort_ids.select(F.col("IID").cast("string").alias("iid")).distinct()
    return samples.join(broadcast_if_small(ids), "iid", "left_semi")


def is_founder(father: Column, mother: Column) -> Column:
    return (father == F.lit("0")) & (mother == F.lit("0"))


def batch_masks(kept: DataFrame, *labels: str) -> DataFrame:
    """One row per batch with kept samples: ``kept``, an array in slot order of
    ``slot``, ``sample_idx``, ``founder``, ``sex`` and any further ``labels``.
    A group is one batch, whose size the file layout bounds."""
    entry = F.struct("slot", "sample_idx", is_founder(F.col("father"), F.col("mother")).alias("founder"), "sex", *labels)
    return kept.groupBy("block_id").agg(F.sort_array(F.collect_list(entry)).alias("kept"))


class Masks:
    """Batch masks of a set of kept samples, built and measured once and
    shared by every counting, long-form and packing step.

    Rows always meet the masks on ``block_id``; the measured size decides only
    whether the masks are broadcast.
    """

    def __init__(self, kept: DataFrame, *labels: str, max_bytes: int = MAX_BROADCAST_BYTES):
        from pyspark import StorageLevel

        self.df = batch_masks(kept, *labels).persist(StorageLevel.MEMORY_AND_DISK)
        self.small = (self.df.agg(F.sum(F.size("kept"))).first()[0] or 0) * MASK_ENTRY_BYTES <= max_bytes

    def for_join(self, df: DataFrame | None = None) -> DataFrame:
        d = self.df if df is None else df
        return F.broadcast(d) if self.small else d


def kept_calls(rows: DataFrame, masks: Masks, *columns: str) -> DataFrame:
    """``variant_idx``, ``columns`` of ``rows``, the mask entry ``k`` and ``alt_count`` of every kept sample.

    A call array that is null or shorter than its batch gives missing calls.
    """
    entries = rows.join(masks.for_join(), "block_id").select("variant_idx", *columns, "alt_counts", F.explode("kept").alias("k"))
    return entries.select("variant_idx", *columns, "k", F.get("alt_counts", F.col("k.slot")).alias("alt_count"))


def _genotypes(prefix: str, among: Column) -> dict[str, Column]:
    c = F.col("alt_count")
    return {f"{prefix}{name}": F.count_if(among & (c == copies)) for name, copies in (("hom_ref", 0), ("het", 1), ("hom_alt", 2))}


def genotype_counts(variants: DataFrame, rows: DataFrame, kept: DataFrame, masks: Masks | None = None,
                    by_sex: bool = False) -> DataFrame:
    """Per variant over kept samples of its platform: samples, missing, genotype
    counts, and founder genotype counts of non-missing calls.

    ``n_missing`` is ``n_samples`` minus the non-missing calls found, so a
    sample whose batch row is absent counts as missing. ``by_sex`` adds, from the
    same pass, ``n_females``, ``females_called`` and the genotype counts of
    ``female_`` and ``male_`` founders.
    """
    founder, sex = F.col("k.founder"), F.col("k.sex")
    counters = _genotypes("n_", F.lit(True)) | _genotypes("founder_", founder)
    totals = {"n_samples": F.count(F.lit(1))}
    if by_sex:
        counters |= _genotypes("female_", founder & (sex == 2)) | _genotypes("male_", founder & (sex == 1))
        counters["females_called"] = F.count_if((sex == 2) & F.col("alt_count").isNotNull())
        totals["n_females"] = F.count_if(F.col("sex") == 2)
    per_variant = kept_calls(rows, masks or Masks(kept)).groupBy("variant_idx").agg(*(c.alias(n) for n, c in counters.items()))
    per_platform = kept.groupBy("platform").agg(*(c.alias(n) for n, c in totals.items()))  # one row per platform
    out = variants.select("variant_idx", "platform").join(F.broadcast(per_platform), "platform", "left").join(
        per_variant, "variant_idx", "left").na.fill(0)
    first, *others = totals
    return out.select(
        "variant_idx", first,
        (F.col("n_samples") - F.col("n_hom_ref") - F.col("n_het") - F.col("n_hom_alt")).alias("n_missing"),
        *counters, *others,
    )


# ---------------------------------------------------------------- QC statistics
def missing_rate(counts: DataFrame) -> Column:
    return F.try_divide(F.col("n_missing").cast("double"), F.col("n_samples").cast("double"))


def founder_allele_counts() -> tuple[Column, Column]:
    alt = 2 * F.col("founder_hom_alt") + F.col("founder_het")
    ref = 2 * F.col("founder_hom_ref") + F.col("founder_het")
    return ref, alt


def minor_allele_frequency() -> Column:
    """Smaller allele count over all founder alleles; null without founder calls."""
    ref, alt = founder_allele_counts()
    return F.try_divide(F.least(ref, alt).cast("double"), (ref + alt).cast("double"))


def with_hwe(counts: DataFrame) -> DataFrame:
    """Adds ``hwe_p`` and ``neg_log10_p`` from founder counts (Arrow-batched UDF)."""
    ship_package(counts.sparkSession)
    h = hwe_udf(F.col("founder_hom_ref"), F.col("founder_het"), F.col("founder_hom_alt"))
    return counts.withColumn("_hwe", h).withColumn("hwe_p", F.col("_hwe.hwe_p")).withColumn(
        "neg_log10_p", F.col("_hwe.neg_log10_p")
    ).drop("_hwe")


def qc_report(counts: DataFrame, limits: QCThresholds = QCThresholds()) -> DataFrame:
    """Statistics and pass flags of the three variant filters."""
    stats = with_hwe(counts).select(
        "variant_idx",
        missing_rate(counts).alias("missing_rate"),
        minor_allele_frequency().alias("maf"),
        "hwe_p",
    )
    return with_pass_flags(stats, limits)


def with_pass_flags(stats: DataFrame, limits: QCThresholds) -> DataFrame:
    """Adds whether each variant passes the limits; an undefined rate or frequency fails."""
    pm = F.coalesce(F.col("missing_rate") <= F.lit(limits.max_missing_rate), F.lit(False))
    pf = F.coalesce(F.col("maf") >= F.lit(limits.min_maf), F.lit(False))
    ph = F.col("hwe_p") >= F.lit(limits.min_hwe_p)
    return stats.select("*", pm.alias("pass_missingness"), pf.alias("pass_maf"), ph.alias("pass_hwe"), (pm & pf & ph).alias("pass_all"))


# ---------------------------------------------------------------- variant filters
def biallelic(variants: DataFrame) -> DataFrame:
    return variants.filter(is_biallelic(F.col("alt")))


def snps(variants: DataFrame) -> DataFrame:
    return variants.filter(is_snp(F.col("ref"), F.col("alt")))


def with_canonical_ids(variants: DataFrame) -> DataFrame:
    return variants.withColumn("id", canonical_variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")))


def autosomal(variants: DataFrame) -> DataFrame:
    return variants.filter(is_autosome(F.col("chrom")))


# ---------------------------------------------------------------- long form
def long_calls(rows: DataFrame, kept: DataFrame, kept_variants: DataFrame, masks: Masks | None = None) -> DataFrame:
    """``(variant_idx, sample_idx, alt_count)`` for every pair of a kept variant and a kept sample.

    Calls are read where they lie. Batches without a row for a variant are found
    from the two key columns alone, and their samples get missing calls.
    """
    masks = masks or Masks(kept)
    variants = kept_variants.select("variant_idx").distinct()
    rows = rows.join(broadcast_if_small(variants), "variant_idx", "left_semi")
    called = kept_calls(rows, masks).select("variant_idx", "k.sample_idx", F.col("alt_count").cast("tinyint").alias("alt_count"))
    batches = kept.agg(F.collect_set("block_id")).scalar()  # one entry per batch of samples
    present = rows.groupBy("variant_idx").agg(F.collect_set("block_id").alias("present"))
    absent = variants.join(present, "variant_idx", "left").select(
        "variant_idx", F.explode(F.array_except(batches, F.coalesce("present", F.array().cast("array<bigint>")))).alias("block_id"))
    uncalled = absent.join(masks.for_join(), "block_id").select("variant_idx", F.explode("kept").alias("k")).select(
        "variant_idx", "k.sample_idx", F.lit(None).cast("tinyint").alias("alt_count"))
    return called.unionByName(uncalled)


# ---------------------------------------------------------------- packing
BED_CODES = {0: 3, 1: 2, 2: 0}  # ALT copies -> .bed 2-bit code; missing is 1
PGEN_CODES = {0: 0, 1: 1, 2: 2}  # ALT copies -> fixed-width .pgen code; missing is 3
BED_MISSING, PGEN_MISSING = 1, 3


def _packed(codes: np.ndarray) -> bytes:
    """2-bit codes, four per byte, low bits first; unused bits of the last byte are zero."""
    padded = np.zeros(-(-len(codes) // 4) * 4, np.uint8)
    padded[:len(codes)] = codes
    return (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8).tobytes()


def unpacked(records: list[bytes], n_samples: int) -> np.ndarray:
    """The 2-bit codes of equally long records, a row each."""
    bytes_of = np.frombuffer(b"".join(records), np.uint8).reshape(len(records), -(-n_samples // 4))
    return (bytes_of[:, :, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).reshape(len(records), -1)[:, :n_samples]


def _batch_starts(samples: DataFrame) -> DataFrame:
    """``block_id`` and ``first``, the place of its first sample in a record; one row per batch."""
    batches = samples.groupBy("block_id").agg(F.count(F.lit(1)).alias("n"))
    return batches.select("block_id", (F.sum("n").over(Window.orderBy("block_id")) - F.col("n")).alias("first"))


def record_places(samples: DataFrame, masks: Masks) -> DataFrame:
    """``sample_idx`` and ``place``, where :func:`packed` puts its calls in every record."""
    return masks.df.join(_batch_starts(samples), "block_id").select("first", F.posexplode("kept").alias("at", "k")).select(
        "k.sample_idx", (F.col("first") + F.col("at")).alias("place"))


def packed_records(rows: DataFrame, samples: DataFrame, fmt: str, masks: Masks | None = None,
                   variants: DataFrame | None = None) -> DataFrame:
    """:func:`packed` with the size of each record and its bytes as hex: ``(variant_idx, n_bytes, record_hex)``."""
    return packed(rows, samples, fmt, masks, variants).select(
        "variant_idx", F.length("record").alias("n_bytes"), F.lower(F.hex("record")).alias("record_hex"))


def packed(rows: DataFrame, samples: DataFrame, fmt: str, masks: Masks | None = None, variants: DataFrame | None = None) -> DataFrame:
    """``(variant_idx, record)`` for every row of ``variants`` (default: those with rows).

    Each batch row is packed where it lies, with its place in the record in
    front, and only packed bytes are shuffled. A sample whose batch row is
    absent has a missing call, so every record has the full length.
    """
    ship_package(rows.sparkSession)
    codes, missing = (BED_CODES, BED_MISSING) if fmt == "bed" else (PGEN_CODES, PGEN_MISSING)
    code_of = np.array([codes[0], codes[1], codes[2], missing], np.uint8)
    masks = masks or Masks(samples)
    n_samples = samples.count()
    places = masks.df.select("block_id", F.col("kept.slot").alias("slots")).join(_batch_starts(samples), "block_id")

    # Arrow hands over calls of one byte each; as pandas columns they would take eight
    @F.arrow_udf("binary")
    def part(calls: pa.Array, slots: pa.Array, first: pa.Array) -> pa.Array:
        out = []
        for call, kept, start in zip(calls, slots, first.to_pylist()):
            kept = kept.values.to_numpy()
            known = np.full(max(len(call) if call.is_valid else 0, kept.max() + 1), 3, np.int8)
            if call.is_valid:
                known[:len(call)] = call.values.fill_null(3).to_numpy()
            out.append(np.array([start, len(kept)], "<i8").tobytes() + _packed(code_of[known[kept]]))
        return pa.array(out, pa.binary())

    @F.arrow_udf("binary")
    def record(parts: pa.Array) -> pa.Array:
        out = []
        for own in parts:
            full = np.full(n_samples, missing, np.uint8)
            for p in own.values if own.is_valid else ():
                start, n = np.frombuffer(p.as_buffer(), "<i8", 2)
                packed = np.frombuffer(p.as_buffer(), np.uint8, offset=16)
                full[start:start + n] = (packed[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).ravel()[:n]
            out.append(_packed(full))
        return pa.array(out, pa.binary())

    per_variant = rows.join(masks.for_join(places), "block_id").select(
        "variant_idx", part("alt_counts", "slots", "first").alias("part")
    ).groupBy("variant_idx").agg(F.collect_list("part").alias("parts"))
    if variants is not None:
        per_variant = variants.select("variant_idx").join(per_variant, "variant_idx", "left")
    return per_variant.select("variant_idx", record("parts").alias("record"))


# ---------------------------------------------------------------- sex chromosomes
def chrom_class(chrom: Column) -> Column:
    """``auto``, ``X``, ``Y``, ``MT`` or ``other``: pseudo-autosomal and unplaced (chr prefix and case ignored)."""
    c = F.upper(F.regexp_replace(chrom, r"^(?i)chr", ""))
    return (
        F.when(is_autosome(chrom), F.lit("auto"))
        .when(c.isin("X", "23"), F.lit("X"))
        .when(c.isin("Y", "24"), F.lit("Y"))
        .when(c.isin("MT", "M", "26"), F.lit("MT"))
        .otherwise(F.lit("other"))
    )


def x_hwe(counts: DataFrame) -> DataFrame:
    """``variant_idx, n_females, n_males, hwe_p`` over the founders of X variants, from counts by sex.

    Heterozygous calls of males and people of unknown sex do not count.
    """
    ship_package(counts.sparkSession)
    females, males = ["female_hom_ref", "female_het", "female_hom_alt"], ["male_hom_ref", "male_hom_alt"]
    return counts.select("variant_idx", sum(map(F.col, females)).alias("n_females"), sum(map(F.col, males)).alias("n_males"),
                         x_hwe_udf(*females, *males).alias("hwe_p"))


def sex_chromosome_qc(variants: DataFrame, counts: DataFrame, limits: QCThresholds = QCThresholds()) -> DataFrame:
    """Ploidy-aware QC of non-autosomal variants, from counts by sex.

    * X: founder males carry one allele (their heterozygous calls are ignored),
      everyone else two; the Hardy-Weinberg test uses females and males.
    * Y: females are left out, of missing rates too; all others carry one
      allele; no Hardy-Weinberg test.
    * MT: one allele for everyone; no Hardy-Weinberg test.
    * Pseudo-autosomal and unplaced variants: as autosomes.
    """
    c = variants.select("variant_idx", "chrom", chrom_class(F.col("chrom")).alias("cls")).where("cls != 'auto'").join(counts, "variant_idx")
    on_x = x_hwe(c.where("cls = 'X'")).select("variant_idx", F.col("hwe_p").alias("x_hwe_p"))
    c = with_hwe(c).join(on_x, "variant_idx", "left")
    cls = F.col("cls")

    def alleles(allele: str) -> Column:
        everyone, females, males = (F.col(f"{who}_{allele}") for who in ("founder", "female", "male"))
        return (F.when(cls == "X", 2 * everyone - males + F.col("founder_het") - F.col("male_het"))
                .when(cls == "Y", everyone - females)
                .when(cls == "MT", everyone)
                .otherwise(2 * everyone + F.col("founder_het")))

    ref, alt = alleles("hom_ref"), alleles("hom_alt")
    females_missing = F.col("n_females") - F.col("females_called")
    missing = F.when(cls == "Y", F.try_divide(F.col("n_missing") - females_missing, F.col("n_samples") - F.col("n_females"))).otherwise(missing_rate(c))
    hwe = F.when(cls == "X", F.col("x_hwe_p")).when(cls.isin("Y", "MT"), 1.0).otherwise(F.col("hwe_p"))
    stats = c.select("variant_idx", "chrom", missing.alias("missing_rate"), F.try_divide(F.least(ref, alt), ref + alt).alias("maf"), hwe.alias("hwe_p"))
    return with_pass_flags(stats, limits)
