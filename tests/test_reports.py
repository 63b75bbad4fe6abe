"""Approximate jobs against exact values, QC thresholds on built fixtures, and plan shape."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from cohortkit import schemas
from cohortkit.functions.hwe import hwe_p, x_hwe_log_p
from cohortkit.operators import genotypes as gt
from cohortkit.operators.ancestry_model import labelled_people
from cohortkit.plans import cohort_jobs as cj
from cohortkit.plans import genotype_jobs as gj
from cohortkit.plans.cohort import CohortPlan
from cohortkit.sources.tables import TableSource
from cohortkit.study import QCThresholds
from conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return sf_dir(request.param)


def test_approx_concept_prevalence_within_five_percent(spark, root):
    est = {(r.domain, r.concept_id): r.n_people_est for r in cj.approx_concept_prevalence(spark, root).collect()}
    exact = {(r.domain, r.concept_id): r.n_people for r in cj.concept_prevalence(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_onset_quartiles_rank_bound(spark, root):
    ages = {}
    for r in cj.condition_onset_age(spark, root).filter("onset_age is not null").collect():
        ages.setdefault(r.condition, []).append(r.onset_age)
    got = {r.condition: r for r in cj.approx_onset_age_quantiles(spark, root).collect()}
    assert got.keys() == ages.keys()
    for cond, vals in ages.items():
        vals.sort()
        n = len(vals)
        assert got[cond].n == n
        for q, v in ((0.25, got[cond].q25), (0.5, got[cond].q50), (0.75, got[cond].q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_allele_frequency(spark, root):
    counts = {r.variant_idx: r for r in gj.genotype_counts(spark, root).collect()}
    src = gj.TableSource(spark, root)
    samples = src.genotype_sample().filter("platform = 'wgs'")
    wgs = src.variant().filter("platform = 'wgs'")
    exact = {r.variant_idx: r for r in gt.genotype_counts(wgs, src.genotype_row(), samples).collect()}
    assert counts  # the cohort-restricted counts exist too
    for r in gj.approx_allele_frequency(spark, root).collect():
        c = exact[r.variant_idx]
        called = c.n_hom_ref + c.n_het + c.n_hom_alt
        want = None if called == 0 else (2 * c.n_hom_alt + c.n_het) / (2 * called)
        if want is None or want == 0:
            assert r.alt_freq_est == want
        else:
            assert abs(r.alt_freq_est - want) <= 0.05 * want


@pytest.fixture(scope="module")
def qc_root(spark, tmp_path_factory):
    """100 made-up founders in one batch and variants at the QC limits."""
    root = str(tmp_path_factory.mktemp("qc"))
    n = 100
    samples = [(i, "array", 7, i, "0", str(1000 + i), "0", "0", 1 + i % 2) for i in range(n)]
    variants, rows = [], []

    def add(idx, chrom, calls):
        variants.append((idx, "array", chrom, 1000 + idx, f"v{idx}", "A", "G", 0.0))
        rows.append((idx, 7, calls))

    add(1, "1", [None] * 2 + [0] * 98)          # 2 missing of 100: passes missingness
    add(2, "1", [None] * 3 + [0] * 97)          # 3 missing: fails
    add(3, "1", [1, 1] + [0] * 98)              # 2 minor alleles of 200: passes MAF
    add(4, "1", [1] + [0] * 99)                 # 1 minor allele: fails
    add(5, "1", [2, 2] + [2] * 0 + [2] * 96 + [1, 1])   # ALT is the common allele; 2 REF alleles pass
    add(6, "1", [0] * 50 + [2] * 50)            # no hets, HWE p ~ 1.1e-30: passes narrowly
    add(7, "1", [0] * n)                        # monomorphic: MAF 0 fails
    for name, data in (("genotype_sample", samples), ("variant", variants), ("genotype_row", rows)):
        spark.createDataFrame(data, schemas.TABLE_SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_qc_limits(spark, qc_root):
    src = gj.TableSource(spark, qc_root)
    kept = src.genotype_sample()
    counts = gt.genotype_counts(src.variant(), src.genotype_row(), kept)
    rep = {r.variant_idx: r for r in gt.qc_report(counts, QCThresholds()).collect()}
    assert rep[1].pass_missingness and not rep[2].pass_missingness
    assert rep[3].pass_maf and not rep[4].pass_maf
    assert rep[5].pass_maf and rep[5].maf == pytest.approx(0.01)
    assert rep[6].pass_hwe and rep[6].hwe_p == pytest.approx(1.114224180581451e-30, rel=1e-9)
    assert not rep[7].pass_maf


def test_swapping_ref_and_alt_keeps_maf_and_hwe(spark, qc_root):
    src = gj.TableSource(spark, qc_root)
    flipped = src.genotype_row().select(
        "variant_idx", "block_id", F.transform("alt_counts", lambda c: (F.lit(2) - c).cast("tinyint")).alias("alt_counts")
    )
    kept = src.genotype_sample()
    a = {r.variant_idx: r for r in gt.qc_report(gt.genotype_counts(src.variant(), src.genotype_row(), kept)).collect()}
    b = {r.variant_idx: r for r in gt.qc_report(gt.genotype_counts(src.variant(), flipped, kept)).collect()}
    for k in a:
        assert a[k].maf == b[k].maf and a[k].hwe_p == pytest.approx(b[k].hwe_p, rel=1e-12)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_plan_has_no_cartesian_or_python(spark):
    plan = _plan(cj.cohort_covariates(spark, sf_dir("sf0.001"), as_of="2025-01-01"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_cohort_reads_each_event_table_once(spark):
    read = []

    class Noting(TableSource):
        def read(self, name):
            read.append(name)
            return super().read(name)

    CohortPlan(Noting(spark, sf_dir("sf0.001")), as_of="2025-01-01").covariates()
    assert sorted(n for n in read if n.endswith("_occurrence")) == [
        "condition_occurrence", "observation_occurrence", "procedure_occurrence", "visit_occurrence"]


def test_ancestry_of_held_out_people(spark):
    root = sf_dir("sf0.01")
    people = labelled_people(TableSource(spark, root).ancestry_prediction()).where("research_id % 5 = 0")
    both = people.join(cj.ancestry_classifier(spark, root), "research_id", "full").select("label", "predicted").collect()
    assert len(both) == people.count() > 50
    assert sum(r.label == r.predicted for r in both) >= 0.95 * len(both)


def test_array_counting_reads_array_rows_once(spark):
    """Rows are narrowed to array variants before any call is read, and calls never cross the shuffle."""
    counts = gj.genotype_plan(spark, sf_dir("sf0.001")).array_counts
    plan = counts._jdf.queryExecution().withCachedData().toString()
    scans = re.findall(r"FileScan parquet \[([^]]*)\]", plan)
    assert sum("alt_counts" in scan for scan in scans) == 1
    generate = plan.index("Generate explode(kept")  # plans print from the top down
    assert plan.rindex("Exchange", 0, generate) < plan.rindex("partial_count", 0, generate)
    assert "LeftSemi" in plan[generate:plan.index("alt_counts", plan.index("FileScan parquet", generate))]


def test_every_kept_pair_has_a_call(spark):
    """Absent rows, null and short call arrays give missing calls."""
    samples = spark.createDataFrame(
        [(i, "array", b, s, "0", "0", 0) for i, (b, s) in enumerate([(0, 0), (0, 1), (1, 0), (1, 1)])],
        "sample_idx long, platform string, block_id long, slot int, father string, mother string, sex int")
    rows = spark.createDataFrame([(1, 0, [0, 1]), (1, 1, [2]), (2, 1, None), (9, 0, [1, 1])],
                                 "variant_idx long, block_id long, alt_counts array<tinyint>")
    variants = spark.createDataFrame([(1, "array"), (2, "array"), (3, "array")], "variant_idx long, platform string")
    got = {(r.variant_idx, r.sample_idx): r.alt_count for r in gt.long_calls(rows, samples, variants).collect()}
    calls = {(1, 0): 0, (1, 1): 1, (1, 2): 2}
    assert got == {(v, s): calls.get((v, s)) for v in (1, 2, 3) for s in range(4)}
    missing = {r.variant_idx: r.n_missing for r in gt.genotype_counts(variants, rows, samples).collect()}
    assert missing == {1: 1, 2: 4, 3: 4}


def test_validated_events_split(spark, scratch_dir):
    root = sf_dir("sf0.001")
    paths = cj.write_validated_events(spark, root, os.path.join(scratch_dir, "validated"))
    clean = spark.read.parquet(paths["clean"])
    quarantine = spark.read.parquet(paths["quarantine"])
    assert clean.count() + quarantine.count() == cj.clinical_scan(spark, root).count()
    flagged = {(r.domain, r.occurrence_id) for r in cj.clinical_event_validation(spark, root).collect()}
    assert {(r.domain, r.occurrence_id) for r in quarantine.collect()} == flagged


@pytest.fixture(scope="module")
def sex_root(spark, tmp_path_factory):
    """Made-up samples: 40 males (slots 0-39), 58 females and 2 of unknown sex, all founders."""
    root = str(tmp_path_factory.mktemp("sexqc"))
    samples = [(i, "array", 3, i, "0", str(i), "0", "0", 1 if i < 40 else 2 if i < 98 else 0) for i in range(100)]
    variants = [(1, "array", "X", 10, "x1", "A", "G", 0.0), (2, "array", "Y", 20, "y1", "A", "G", 0.0),
                (3, "array", "MT", 30, "m1", "A", "G", 0.0), (4, "array", "XY", 40, "p1", "A", "G", 0.0),
                (5, "array", "0", 0, "u1", "A", "G", 0.0)]
    x_calls = [2] * 10 + [1] * 5 + [0] * 25 + [1] * 20 + [0] * 40   # five male hets are ignored
    y_calls = [2] * 20 + [0] * 20 + [None] * 60                       # females missing on Y
    mt_calls = [2] * 30 + [0] * 70
    rows = [(1, 3, x_calls), (2, 3, y_calls), (3, 3, mt_calls), (4, 3, [1] * 100), (5, 3, [1] * 100)]
    for name, data in (("genotype_sample", samples), ("variant", variants), ("genotype_row", rows)):
        spark.createDataFrame(data, schemas.TABLE_SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_sex_chromosome_ploidy(spark, sex_root):
    src = gj.TableSource(spark, sex_root)
    counts = gt.genotype_counts(src.variant(), src.genotype_row(), src.genotype_sample(), by_sex=True)
    rep = {r.chrom: r for r in gt.sex_chromosome_qc(src.variant(), counts).collect()}
    # X: males haploid (10 ALT, 25 REF; hets ignored), all others diploid (2 of unknown sex; 20 ALT, 100 REF)
    assert rep["X"].maf == pytest.approx(30 / 155)
    assert rep["X"].missing_rate == 0.0
    # over 58 females (20 het) and 35 males
    assert rep["X"].hwe_p == pytest.approx(math.exp(x_hwe_log_p(38, 20, 0, 25, 10)))
    # Y: females are left out, so their missing calls do not fail it; unknown sex counts
    assert rep["Y"].missing_rate == pytest.approx(2 / 42) and rep["Y"].maf == pytest.approx(0.5)
    # MT: haploid for everyone, no HWE test
    assert rep["MT"].maf == pytest.approx(0.3) and rep["MT"].hwe_p == 1.0
    # pseudo-autosomal and unplaced: diploid for everyone, with the autosomal test
    for chrom in ("XY", "0"):
        assert rep[chrom].maf == 0.5 and rep[chrom].hwe_p == pytest.approx(hwe_p(0, 100, 0))


def test_episode_gap_edges(spark):
    import datetime as dt

    from cohortkit.operators import reports as rp

    # made-up severe times of one person: gaps of exactly 7 days stay together
    b, d = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(days=1)
    rows = [("visit", 1, b), ("condition", 1, b), ("visit", 1, b + 7 * d),
            ("visit", 1, b + 14 * d + dt.timedelta(seconds=1)), ("procedure", 1, b + 60 * d),
            ("visit", 1, b + 67 * d), ("visit", 1, None)]
    df = spark.createDataFrame(rows, "source string, person_id bigint, severe_ts timestamp")
    got = sorted((r.episode_start, r.n_events, r.n_sources) for r in rp.severe_episodes(df).collect())
    assert [(x[1], x[2]) for x in got] == [(3, 2), (1, 1), (2, 2)]
