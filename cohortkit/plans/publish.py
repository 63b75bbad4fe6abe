"""End-to-end study run: covariates, then both genotype QC jobs, published as files.

Layout under ``out``::

    covariates/<attempt>/{covariates,by_superpopulation}/        tab-separated text
    imputed_genotypes/chr<N>/<attempt>/<part>/                   .pgen, .pvar and .psam files
    array_genotypes/<attempt>/arrays.qced                        .bed, .bim and .fam
    work/<attempt>/iids/                                         the cohort ID list, not published

Each of ``covariates``, every chromosome and ``array_genotypes`` gets a
``_COMPLETE`` note as soon as it is finished, which names the finished attempt
and its row counts. A rerun skips what has a note and writes the rest into new
attempts, so half-written files are never read. Both QC jobs read the cohort
IDs back from the written list, so they start only after the cohort is complete.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import study as st
from cohortkit.operators import genotypes as gt
from cohortkit.plans.cohort import CohortPlan
from cohortkit.plans.genotype_jobs import ARRAY, WGS, GenotypePlan
from cohortkit.session import materialise, ship_package
from cohortkit.sources import sinks
from cohortkit.sources.ancestry import read_ancestry_tsv
from cohortkit.sources.manifest import array_files, manifest_sources
from cohortkit.sources.storage import new_folder, qualified, read_note, save
from cohortkit.sources.tables import TableSource

AT_ONCE = 4  # chromosomes written side by side, so that one's last tasks do not leave the cluster idle


def once(folder: str, write: Callable[[str], dict]) -> dict:
    """The note of a finished output; without one, ``write`` makes it in a new attempt folder."""
    note = f"{folder}/_COMPLETE"
    done = read_note(note)
    if done is None:
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        done = {"attempt": attempt, "rows": write(f"{folder}/{attempt}")}
        save(note, json.dumps(done).encode())
    return done


def chrom_label(chrom: str) -> str:
    return chrom.removeprefix("chr")


# ---------------------------------------------------------------- cohort
def write_cohort(plan: CohortPlan, out: str) -> dict:
    def write(folder: str) -> dict:
        cov = materialise(plan.covariates(drop_empty=True))
        sinks.write_covariates(cov, f"{folder}/covariates")
        sinks.write_covariates_by_group(cov, f"{folder}/by_superpopulation")
        ids = f"{out}/work/{folder.rsplit('/', 1)[1]}/iids"
        sinks.write_ids(cov, ids)
        return {"covariates": cov.count(), "ids": ids}

    return once(f"{out}/covariates", write)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").cast("bigint").alias("IID"))


# ---------------------------------------------------------------- genotypes
def _samples(gp: GenotypePlan, platform: str) -> DataFrame:
    """Kept samples as the written sample files have them: the family ID is the individual's."""
    return materialise(gp.kept_of(platform, require=True).withColumns({"FID": F.col("iid"), "IID": F.col("iid")}))


def _write_genotypes(gp: GenotypePlan, samples: DataFrame, variants: DataFrame, folder: str, fmt: str) -> DataFrame:
    variants = materialise(variants)
    low, high = variants.agg(F.coalesce(F.min("variant_idx"), F.lit(0)), F.coalesce(F.max("variant_idx"), F.lit(-1))).first()
    rows = gp.src.genotype_row(low, high).join(variants.select("variant_idx"), "variant_idx", "left_semi")
    return sinks.write_fileset(variants, gt.packed(rows, samples, fmt, gp.masks, variants), samples, folder, fmt, by_chromosome=fmt == "pgen",
                               name="arrays.qced" if fmt == "bed" else None)


def table_chromosomes(gp: GenotypePlan) -> dict[str, list[GenotypePlan]]:
    """Chromosomes of the sequencing variants (a few dozen values), all read from the same tables."""
    return {chrom_label(r[0]): [gp] for r in gp.platform_variants(WGS).select("chrom").distinct().collect()}


def write_sequence_qc(chromosomes: dict[str, list[GenotypePlan]], out: str) -> dict[str, dict]:
    """Kept variants, samples and calls of every chromosome (without ``chr``), each from one or more sources.

    Finished chromosomes are skipped; the others are noted as each one ends.
    """
    samples = {}
    for gp in {gp for plans in chromosomes.values() for gp in plans}:
        ship_package(gp.spark)
        samples[gp] = _samples(gp, WGS)
        gp.masks  # like the package, made ready once, before threads share it

    def write_chromosome(chrom: str) -> dict:
        def write(folder: str) -> dict:
            parts, n_variants = [], 0
            for i, gp in enumerate(chromosomes[chrom]):
                variants = gp.sequence_qc_variants().where(F.regexp_replace("chrom", "^chr", "") == chrom)
                n_variants += _write_genotypes(gp, samples[gp], variants, f"{folder}/{i}", "pgen").count()
                parts.append(f"{folder}/{i}")
            n_samples = samples[chromosomes[chrom][0]].count()
            return {"variants": n_variants, "samples": n_samples, "calls": n_variants * n_samples, "parts": parts}

        return once(f"{out}/imputed_genotypes/chr{chrom}", write)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return dict(zip(chromosomes, pool.map(write_chromosome, chromosomes)))


def sequence_index(spark: SparkSession, done: dict[str, dict]) -> DataFrame:
    """The written variants of finished chromosomes, with the counts of their written calls."""
    columns = spark.createDataFrame([], "variant_idx bigint, chrom string, pos bigint, id string, ref string, alt string").schema
    return sinks.read_index(spark, [p for note in done.values() for p in note["rows"]["parts"]], columns)


def write_array_qc(gp: GenotypePlan, out: str) -> dict:
    def write(folder: str) -> dict:
        passing = gp.platform_variants(ARRAY).join(gp.array_passing, "variant_idx", "left_semi")
        samples = _samples(gp, ARRAY)
        n_variants, n_samples = _write_genotypes(gp, samples, passing, folder, "bed").count(), samples.count()
        return {"variants": n_variants, "samples": n_samples, "calls": n_variants * n_samples, "folder": folder}

    return once(f"{out}/array_genotypes", write)


# ---------------------------------------------------------------- QC straight from files
CALL_COUNTS = ("n_missing", "n_hom_ref", "n_het", "n_hom_alt")


def array_qc_from_files(spark: SparkSession, prefix: str, cohort_ids: DataFrame, out: str, limits: st.QCThresholds | None = None) -> DataFrame:
    """Array QC of the fileset that ``prefix`` names, written under the new folder ``out``; one row per variant written."""
    gp = GenotypePlan(array_files(spark, prefix), cohort_ids, limits)
    passing = gp.platform_variants(ARRAY).join(gp.array_passing, "variant_idx", "left_semi")
    index = _write_genotypes(gp, _samples(gp, ARRAY), passing, f"{qualified(spark, out)}/array_genotypes", "bed")
    return index.select(F.col("variant_idx").alias("bim_line"), "chrom", "pos", "id", "ref", "alt", "n_samples", *CALL_COUNTS)


def manifest_chromosomes(spark: SparkSession, manifest: str, cohort_ids: DataFrame) -> dict[str, list[GenotypePlan]]:
    """Chromosomes that a manifest lists, each with the plans over its shards."""
    sources = manifest_sources(spark, manifest)
    plan_of = {s: GenotypePlan(s, cohort_ids) for held in sources.values() for s in held}
    return {chrom_label(chrom): [plan_of[s] for s in held] for chrom, held in sources.items()}


def sequence_qc_from_manifest(spark: SparkSession, manifest: str, cohort_ids: DataFrame, out: str) -> DataFrame:
    """Sequencing QC of every shard in a manifest, written under ``out``; one row per chromosome of the manifest."""
    plans = manifest_chromosomes(spark, manifest, materialise(cohort_ids))
    done = write_sequence_qc(plans, qualified(spark, out))
    label = F.regexp_replace("chrom", "^chr", "").alias("chrom")
    given = Counter()  # a few dozen chromosomes
    for gp in {gp for held in plans.values() for gp in held}:
        given.update(dict(gp.variants.groupBy(label).count().collect()))
    sizes = [(chrom, given[chrom], note["rows"]["samples"]) for chrom, note in done.items()]
    written = sequence_index(spark, done).groupBy(label).agg(
        F.count(F.lit(1)).alias("n_variants"), *(F.sum(c).alias(c) for c in CALL_COUNTS))
    return spark.createDataFrame(sizes, "chrom string, n_variants_in bigint, n_samples bigint").join(written, "chrom", "left").na.fill(0).select(
        "chrom", "n_variants_in", "n_variants", "n_samples", *CALL_COUNTS)


# ---------------------------------------------------------------- the study
def same_parameters(out: str, parameters: dict) -> None:
    """Notes what a study folder was started with; a rerun with anything else is refused."""
    path = f"{out}/parameters.json"
    if (before := read_note(path)) is None:
        save(path, json.dumps(parameters).encode())
    elif before != parameters:
        raise ValueError(f"{out} holds a study with other parameters (see {path}); choose another folder")


def run_study(spark: SparkSession, root: str, out: str, study: st.Study = st.DEFAULT_STUDY, as_of=None,
              catalog: bool = False, ancestry: DataFrame | None = None) -> DataFrame:
    """Cohort first, then sequencing and array QC gated by its ID list.
    Returns one row per published dataset with its row count."""
    out = qualified(spark, out)
    same_parameters(out, {"tables": root, "as of": str(as_of), "own ancestry": ancestry is not None, "study": str(study)})
    src = TableSource(spark, root, catalog=catalog)
    cohort = write_cohort(CohortPlan(src, study, as_of, ancestry=ancestry), out)["rows"]
    gp = GenotypePlan(src, cohort_ids=read_ids(spark, cohort["ids"]), limits=study.qc)
    chromosomes = [note["rows"] for note in write_sequence_qc(table_chromosomes(gp), out).values()]
    array = write_array_qc(gp, out)["rows"]
    counts = [
        ("covariates", cohort["covariates"]),
        ("sequence_variants", sum(c["variants"] for c in chromosomes)),
        ("sequence_samples", max((c["samples"] for c in chromosomes), default=0)),
        ("sequence_calls", sum(c["calls"] for c in chromosomes)),
        *((f"array_{what}", array[what]) for what in ("variants", "samples", "calls")),
    ]
    return spark.createDataFrame(counts, "dataset string, n_rows bigint")


def run_study_from_sources(spark: SparkSession, database: str, ancestry_file: str, manifest: str, arrays: str, out: str,
                           study: st.Study = st.DEFAULT_STUDY, as_of=None) -> DataFrame:
    """The study over a clinical database, an ancestry text file, a manifest of sequencing shards and an array path prefix.

    ``study`` holds the day window and the QC limits. Returns one row per
    written dataset: ``folder``, ``chrom`` (``all`` where it spans them) and the
    numbers of variants, sample rows and, among these, cases of any phenotype.
    """
    out = qualified(spark, out)
    same_parameters(out, {"database": database, "ancestry": ancestry_file, "manifest": manifest, "arrays": arrays,
                          "as of": str(as_of), "study": str(study)})
    src = TableSource(spark, database, catalog=True)
    cohort = write_cohort(CohortPlan(src, study, as_of, ancestry=read_ancestry_tsv(spark, ancestry_file)), out)
    ids = read_ids(spark, cohort["rows"]["ids"])
    chromosomes = manifest_chromosomes(spark, manifest, ids)
    sequences = write_sequence_qc(chromosomes, out)
    gp = GenotypePlan(array_files(spark, arrays), ids, study.qc)
    array = write_array_qc(gp, out)["rows"]

    written = spark.read.csv(f"{out}/covariates/{cohort['attempt']}/covariates", sep="\t", header=True, nullValue="NA")
    is_case = F.greatest(*(F.col(c) == "1" for c in study.phenotype_labels if c in written.columns), F.lit(False), F.lit(False))
    cases = materialise(written.where(is_case).select("IID"))

    def n_cases(people: DataFrame) -> int:
        return people.join(cases.select(F.col("IID").alias("iid")), "iid", "left_semi").count()

    sequenced = {gp: n_cases(gp.kept_of(WGS)) for gp in {held[0] for held in chromosomes.values()}}
    counts = [("covariates", "all", None, cohort["rows"]["covariates"], cases.count()),
              *(("imputed_genotypes", chrom, note["rows"]["variants"], note["rows"]["samples"], sequenced[chromosomes[chrom][0]])
                for chrom, note in sequences.items()),
              ("array_genotypes", "all", array["variants"], array["samples"], n_cases(gp.kept_of(ARRAY)))]
    return spark.createDataFrame(counts, "folder string, chrom string, n_variants bigint, n_samples bigint, n_cases bigint")


def study_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The study run with default parameters, writing under ``out`` or under
    a fresh folder in the session's checkpoint folder."""
    return run_study(spark, root, out or new_folder(spark, "study"))
