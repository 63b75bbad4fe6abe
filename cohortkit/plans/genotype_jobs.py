"""Genotype jobs: cohort-gated sequencing and array QC, and genotype reports.

Each public function takes ``(spark, root)`` and returns a DataFrame.  The
cohort ID list gates both QC jobs; it is computed once per job and its
lineage is cut (checkpoint in the cluster's checkpoint folder when one is
set, else a persisted copy), so the health-record pipeline is not re-run for
every use of the kept samples.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import study as st
from cohortkit.functions.expressions import canonical_variant_id, is_biallelic, is_snp
from cohortkit.operators import genotypes as gt
from cohortkit.operators.cohort import ancestry_join
from cohortkit.operators.components import principal_components
from cohortkit.operators.genotype_reports import concordance, group_frequencies, sample_report
from cohortkit.operators.sizing import broadcast_if_small
from cohortkit.plans.cohort import CohortPlan
from cohortkit.session import materialise
from cohortkit.sources.manifest import FileSource
from cohortkit.sources.tables import TableSource

ARRAY, WGS = "array", "wgs"


class GenotypePlan:
    def __init__(self, src: TableSource | FileSource, cohort_ids: DataFrame | None = None,
                 limits: st.QCThresholds | None = None, study: st.Study = st.DEFAULT_STUDY, as_of=None):
        self.src = src
        self.spark: SparkSession = src.spark
        self.limits = limits or study.qc
        self._ids = cohort_ids
        self._study = study
        self._as_of = as_of

    @cached_property
    def cohort_ids(self) -> DataFrame:
        ids = self._ids if self._ids is not None else CohortPlan(self.src, self._study, self._as_of).sample_ids()
        return materialise(ids.select(F.col("IID").cast("bigint").alias("IID")))

    @cached_property
    def variants(self) -> DataFrame:
        return self.src.variant()

    def platform_variants(self, platform: str) -> DataFrame:
        return self.variants.filter(F.col("platform") == platform)

    @cached_property
    def samples(self) -> DataFrame:
        return self.src.genotype_sample()

    @cached_property
    def rows(self) -> DataFrame:
        return self.src.genotype_row()

    @cached_property
    def kept_samples(self) -> DataFrame:
        return gt.keep_samples(self.samples, self.cohort_ids)

    @cached_property
    def masks(self) -> gt.Masks:
        """Batch masks of all kept samples (batches belong to one platform, so
        one mask table serves both)."""
        return gt.Masks(self.kept_samples)

    def kept_of(self, platform: str, require: bool = False) -> DataFrame:
        kept = self.kept_samples.filter(F.col("platform") == platform)
        if require and kept.limit(1).count() == 0:
            raise ValueError(f"the cohort keeps no {platform} samples; QC needs at least one")
        return kept

    # ------------------------------------------------------------ counts and QC
    @cached_property
    def counts(self) -> DataFrame:
        """Per-variant counts, kept once: every QC statistic reads them."""
        return gt.genotype_counts(self.variants, self.rows, self.kept_samples, self.masks).persist(
            StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def array_counts(self) -> DataFrame:
        """Counts of array variants, by sex too: one pass over array rows serves every array QC rule."""
        array = self.platform_variants(ARRAY)
        rows = self.rows.join(broadcast_if_small(array.select("variant_idx")), "variant_idx", "left_semi")
        return gt.genotype_counts(array, rows, self.kept_of(ARRAY, require=True), self.masks, by_sex=True).persist(
            StorageLevel.MEMORY_AND_DISK)

    def array_autosomal_counts(self) -> DataFrame:
        return self.array_counts.join(gt.autosomal(self.platform_variants(ARRAY)).select("variant_idx"), "variant_idx", "left_semi")

    def qc_report(self) -> DataFrame:
        return gt.qc_report(self.array_autosomal_counts(), self.limits)

    def sex_chromosome_report(self) -> DataFrame:
        return gt.sex_chromosome_qc(self.platform_variants(ARRAY), self.array_counts, self.limits)

    @cached_property
    def array_passing(self) -> DataFrame:
        """IDs of array variants kept by QC: autosomes by the three filters,
        X, Y and MT by the ploidy-aware rules.  Kept once (one small row per
        kept variant): the variant, sample, call and packed outputs all read it."""
        auto = self.qc_report().filter("pass_all").select("variant_idx")
        sex = self.sex_chromosome_report().filter("pass_all").select("variant_idx")
        return materialise(auto.unionByName(sex))

    def array_qc_variants(self) -> DataFrame:
        cols = ["variant_idx", "chrom", "pos", "id", "ref", "alt"]
        return self.platform_variants(ARRAY).join(self.array_passing, "variant_idx", "left_semi").select(*cols)

    def array_qc_samples(self) -> DataFrame:
        return self.kept_of(ARRAY).select(
            "sample_idx", F.col("iid").alias("FID"), F.col("iid").alias("IID"), "father", "mother", "sex"
        )

    def array_qc_calls(self) -> DataFrame:
        return gt.long_calls(self.rows, self.kept_of(ARRAY), self.array_qc_variants(), self.masks)

    def components(self, k: int = 20) -> DataFrame:
        """Principal components of array samples over the autosomal variants that pass QC."""
        passing = self.qc_report().where("pass_all").select("variant_idx")
        ref, alt = gt.founder_allele_counts()
        frequencies = self.array_counts.join(passing, "variant_idx", "left_semi").select("variant_idx", F.try_divide(alt, ref + alt).alias("p"))
        return principal_components(self.rows, frequencies.where("p > 0 and p < 1"), gt.Masks(self.kept_of(ARRAY)), k)

    # ------------------------------------------------------------ sequencing
    def sequence_qc_variants(self) -> DataFrame:
        v = gt.snps(gt.biallelic(self.platform_variants(WGS)))
        return gt.with_canonical_ids(v).select("variant_idx", "chrom", "pos", "id", "ref", "alt")

    def sequence_qc_samples(self) -> DataFrame:
        return self.kept_of(WGS).select(
            "sample_idx", F.col("iid").alias("FID"), F.col("iid").alias("IID"), F.col("sex").alias("SEX")
        )

    def sequence_qc_calls(self) -> DataFrame:
        return gt.long_calls(self.rows, self.kept_of(WGS), self.sequence_qc_variants(), self.masks)


def genotype_plan(spark: SparkSession, root: str, **kw) -> GenotypePlan:
    return GenotypePlan(TableSource(spark, root), **kw)


# ---------------------------------------------------------------- jobs
def keep_samples(spark: SparkSession, root: str) -> DataFrame:
    return genotype_plan(spark, root).kept_samples.select("sample_idx", "platform", "block_id", "slot", "iid")


def _wgs(spark, root):
    return TableSource(spark, root).variant().filter(F.col("platform") == WGS)


def biallelic_filter(spark: SparkSession, root: str) -> DataFrame:
    return gt.biallelic(_wgs(spark, root)).select("variant_idx", "chrom", "pos", "ref", "alt")


def snp_filter(spark: SparkSession, root: str) -> DataFrame:
    return gt.snps(_wgs(spark, root)).select("variant_idx", "chrom", "pos", "ref", "alt")


def variant_ids(spark: SparkSession, root: str) -> DataFrame:
    v = _wgs(spark, root)
    return v.select("variant_idx", canonical_variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("new_id"))


def genotype_counts(spark: SparkSession, root: str) -> DataFrame:
    return genotype_plan(spark, root).counts


def missingness_filter(spark: SparkSession, root: str, limit: float = 0.02) -> DataFrame:
    p = genotype_plan(spark, root, limits=st.QCThresholds(max_missing_rate=limit))
    reports = p.qc_report().unionByName(p.sex_chromosome_report().drop("chrom"))
    return reports.where("pass_missingness").select("variant_idx", "missing_rate")


def maf_filter(spark: SparkSession, root: str, limit: float = 0.01) -> DataFrame:
    p = genotype_plan(spark, root)
    return (
        p.array_autosomal_counts().select("variant_idx", gt.minor_allele_frequency().alias("maf"))
        .filter(F.col("maf") >= F.lit(limit))
    )


def hwe_exact_test(spark: SparkSession, root: str) -> DataFrame:
    p = genotype_plan(spark, root)
    c = gt.with_hwe(p.array_autosomal_counts())
    return c.select(
        "variant_idx",
        (F.col("founder_hom_ref") + F.col("founder_het") + F.col("founder_hom_alt")).alias("n_calls"),
        "hwe_p", "neg_log10_p",
    )


def hwe_filter(spark: SparkSession, root: str, limit: float = 1e-30) -> DataFrame:
    return hwe_exact_test(spark, root).filter(F.col("hwe_p") >= F.lit(limit)).select("variant_idx")


def variant_qc_report(spark: SparkSession, root: str) -> DataFrame:
    return genotype_plan(spark, root).qc_report()


def sex_chromosome_qc(spark: SparkSession, root: str) -> DataFrame:
    return genotype_plan(spark, root).sex_chromosome_report()


def array_qc_x_hwe(spark: SparkSession, root: str) -> DataFrame:
    """Exact Hardy-Weinberg test of X variants over female and male founders."""
    p = genotype_plan(spark, root)
    on_x = p.platform_variants(ARRAY).where(gt.chrom_class(F.col("chrom")) == "X").select("variant_idx")
    return gt.x_hwe(p.array_counts.join(on_x, "variant_idx", "left_semi"))


def array_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing calls, inbreeding and X heterozygosity of every cohort member's array sample."""
    p = genotype_plan(spark, root)
    passing = p.qc_report().where("pass_all").select("variant_idx")
    on_x = p.platform_variants(ARRAY).where(gt.chrom_class(F.col("chrom")) == "X").select("variant_idx")
    return sample_report(p.rows, p.kept_of(ARRAY), p.array_counts.join(passing, "variant_idx", "left_semi"), on_x, p.masks)


def genotype_pca(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Principal components of the cohort's array samples over the autosomal variants that pass QC."""
    return genotype_plan(spark, root).components(k)


def gwas_variants_by_ancestry(spark: SparkSession, root: str, min_maf: float = 0.005) -> DataFrame:
    """Allele frequency of each sequencing variant within each superpopulation of the cohort."""
    src = TableSource(spark, root)
    plan = CohortPlan(src)  # phenotypes never add or drop covariate rows, so no event is read
    people = ancestry_join(plan.eligible.select("person_id"), plan.ancestry)
    cohort = materialise(people.select(F.col("person_id").alias("IID"), "SUPERPOPULATION").distinct())
    p = GenotypePlan(src, cohort_ids=cohort)
    return group_frequencies(p.rows, p.kept_of(WGS), p.sequence_qc_variants(), cohort, "SUPERPOPULATION", min_maf)


def platform_concordance(spark: SparkSession, root: str) -> DataFrame:
    """How often each person's array and sequencing calls agree at shared sites."""
    p = genotype_plan(spark, root)
    return concordance(p.rows, *((p.platform_variants(x), p.samples.where(F.col("platform") == x)) for x in (ARRAY, WGS)))


def array_qc_summary(spark: SparkSession, root: str) -> DataFrame:
    p = genotype_plan(spark, root)
    rep = p.qc_report().agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.count_if(~F.col("pass_missingness")).alias("fail_missingness"),
        F.count_if(~F.col("pass_maf")).alias("fail_maf"),
        F.count_if(~F.col("pass_hwe")).alias("fail_hwe"),
        F.count_if(F.col("pass_all")).alias("pass_all"),
    )
    kept = p.kept_of(ARRAY).agg(
        F.count(F.lit(1)).alias("n_kept_samples"),
        F.count_if(gt.is_founder(F.col("father"), F.col("mother"))).alias("n_founders"),
    )
    n_kept, n_founders = kept.first()
    return rep.select("*", F.lit(int(n_kept)).cast("bigint").alias("n_kept_samples"),
                      F.lit(int(n_founders)).cast("bigint").alias("n_founders"))


def array_qc(spark: SparkSession, root: str, max_missing_rate: float = 0.02, min_maf: float = 0.01,
             min_hwe_p: float = 1e-30) -> DataFrame:
    limits = st.QCThresholds(max_missing_rate, min_maf, min_hwe_p)
    return genotype_plan(spark, root, limits=limits).array_qc_variants()


def array_qc_samples(spark: SparkSession, root: str) -> DataFrame:
    return genotype_plan(spark, root).array_qc_samples()


def array_qc_calls(spark: SparkSession, root: str) -> DataFrame:
    return genotype_plan(spark, root).array_qc_calls()


def sequence_qc(spark: SparkSession, root: str) -> DataFrame:
    return genotype_plan(spark, root).sequence_qc_variants()


def sequence_qc_samples(spark: SparkSession, root: str) -> DataFrame:
    return genotype_plan(spark, root).sequence_qc_samples()


def sequence_qc_calls(spark: SparkSession, root: str) -> DataFrame:
    return genotype_plan(spark, root).sequence_qc_calls()


def sequence_qc_by_chromosome(spark: SparkSession, root: str) -> DataFrame:
    v = _wgs(spark, root)
    bi = is_biallelic(F.col("alt"))
    kept = bi & is_snp(F.col("ref"), F.col("alt"))
    new_id = canonical_variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt"))
    per_id = (
        v.filter(kept).groupBy("chrom", new_id.alias("new_id")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("chrom").agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("n_new_id_repeats"))
    )
    base = v.groupBy("chrom").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.count_if(bi).alias("n_biallelic"),
        F.count_if(kept).alias("n_kept"),
    )
    return base.join(per_id, "chrom", "left").select(
        "chrom", "n_variants", "n_biallelic", "n_kept",
        F.coalesce(F.col("n_new_id_repeats"), F.lit(0)).cast("bigint").alias("n_new_id_repeats"),
    )


def _encode(spark, root, platform, fmt):
    src = TableSource(spark, root)
    samples = src.genotype_sample().filter(F.col("platform") == platform)
    variants = src.variant().filter(F.col("platform") == platform).select("variant_idx")
    rows = src.genotype_row().join(variants, "variant_idx", "left_semi")
    return gt.packed_records(rows, samples, fmt, variants=variants)


def array_bed_encode(spark: SparkSession, root: str) -> DataFrame:
    return _encode(spark, root, ARRAY, "bed")


def pgen_encode(spark: SparkSession, root: str) -> DataFrame:
    return _encode(spark, root, WGS, "pgen")


def approx_allele_frequency(spark: SparkSession, root: str) -> DataFrame:
    """ALT frequency of every sequencing variant over all sequencing samples.

    The exact value comes out of the same single counting pass (map-side
    partial counts), so it is used as the estimate.
    """
    src = TableSource(spark, root)
    samples = src.genotype_sample().filter(F.col("platform") == WGS)
    variants = src.variant().filter(F.col("platform") == WGS)
    c = gt.genotype_counts(variants, src.genotype_row().join(variants.select("variant_idx"), "variant_idx", "left_semi"), samples)
    called = c["n_hom_ref"] + c["n_het"] + c["n_hom_alt"]
    alt = 2 * c["n_hom_alt"] + c["n_het"]
    return c.select("variant_idx", F.try_divide(alt.cast("double"), (2 * called).cast("double")).alias("alt_freq_est"))


def cohort_genotype_coverage(spark: SparkSession, root: str) -> DataFrame:
    p = genotype_plan(spark, root)
    ids = p.cohort_ids.select(F.col("IID").cast("string").alias("iid")).distinct()
    n_cohort = ids.count()
    s = p.samples.select("platform", "iid")
    with_sample = s.join(ids, "iid").select("platform", "iid").distinct().groupBy("platform").agg(
        F.count(F.lit(1)).alias("n_with_sample")
    )
    outside = s.join(ids, "iid", "left_anti").groupBy("platform").agg(F.count(F.lit(1)).alias("n_samples_outside"))
    plats = spark.createDataFrame([(ARRAY,), (WGS,)], "platform string")
    return plats.join(with_sample, "platform", "left").join(outside, "platform", "left").select(
        "platform",
        F.lit(n_cohort).cast("bigint").alias("n_cohort"),
        F.coalesce("n_with_sample", F.lit(0)).cast("bigint").alias("n_with_sample"),
        F.coalesce("n_samples_outside", F.lit(0)).cast("bigint").alias("n_samples_outside"),
    )


def sample_person_mismatch(spark: SparkSession, root: str) -> DataFrame:
    src = TableSource(spark, root)
    people = src.person().select(F.col("person_id").cast("string").alias("iid"), "sex_at_birth", F.lit(True).alias("_p"))
    s = src.genotype_sample().select("sample_idx", "iid", "sex").join(people, "iid", "left")
    reason = (
        F.when(F.col("_p").isNull(), F.lit("no_person"))
        .when(((F.col("sex_at_birth") == "Male") & (F.col("sex") == 2))
              | ((F.col("sex_at_birth") == "Female") & (F.col("sex") == 1)), F.lit("sex_mismatch"))
    )
    return s.select("sample_idx", reason.alias("reason")).filter(F.col("reason").isNotNull()).distinct()


def variant_validation(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window

    site = Window.partitionBy("platform", "chrom", "pos", "ref", "alt")
    v = TableSource(spark, root).variant().withColumn("_site_n", F.count(F.lit(1)).over(site))
    parts = F.split(F.col("alt"), ",")
    reasons = F.array(
        F.when(F.col("alt").contains(","), F.lit("multi_allelic")),
        F.when(F.col("alt").isin(".", "0"), F.lit("missing_alt")),
        F.when((F.length("ref") > 1) | F.exists(parts, lambda a: F.length(a) > 1), F.lit("not_snp")),
        F.when(F.col("alt") == "*", F.lit("star_allele")),
        F.when(F.col("_site_n") > 1, F.lit("repeated_site")),
    )
    return v.select("variant_idx", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")).distinct()
