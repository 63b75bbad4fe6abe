"""Every job with a plain-SQL statement agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from cohortkit.plans import cohort_jobs as cj
from cohortkit.plans import genotype_jobs as gj
from cohortkit.plans import sql_statements as rs
from compare import assert_same
from conftest import duck, sf_dir

CASES = {
    "clinical_scan": (cj.clinical_scan, rs.CLINICAL_SCAN),
    "ancestry_scan": (cj.ancestry_scan, rs.ANCESTRY_SCAN),
    "concept_expansion": (cj.concept_expansion, rs.CONCEPT_EXPANSION),
    "concept_events": (cj.concept_events, rs.CONCEPT_EVENTS),
    "labelled_conditions": (cj.labelled_conditions, rs.LABELLED_CONDITIONS),
    "severe_conditions": (cj.severe_conditions, rs.severe_source("condition")),
    "severe_procedures": (cj.severe_procedures, rs.severe_source("procedure")),
    "severe_observations": (cj.severe_observations, rs.severe_source("observation")),
    "severe_visits": (cj.severe_visits, rs.severe_source("visit")),
    "severe_events": (cj.severe_events, rs.SEVERE_EVENTS),
    "severe_persons": (cj.severe_persons, rs.SEVERE_PERSONS),
    "temporal_overlap": (cj.temporal_overlap, rs.TEMPORAL_OVERLAP),
    "case_pairs": (cj.case_pairs, rs.CASE_PAIRS),
    "condition_onset_age": (cj.condition_onset_age, rs.CONDITION_ONSET_AGE),
    "person_onset_age": (cj.person_onset_age, rs.PERSON_ONSET_AGE),
    "observed_phenotypes": (cj.observed_phenotypes, rs.OBSERVED_PHENOTYPES),
    "eligible_persons": (cj.eligible_persons, rs.ELIGIBLE_PERSONS),
    "severe_flag": (cj.severe_flag, rs.SEVERE_FLAG),
    "phenotype_status": (cj.phenotype_status, rs.PHENOTYPE_STATUS),
    "ancestry_join": (cj.ancestry_join, rs.ANCESTRY_JOIN),
    "cohort_covariates_all_phenotypes": (cj.cohort_covariates_all_phenotypes, rs.COHORT_COVARIATES),
    "cohort_sample_ids": (cj.cohort_sample_ids, rs.COHORT_SAMPLE_IDS),
    "gwas_covariates": (cj.gwas_covariates, rs.GWAS_COVARIATES),
    "covariates_by_ancestry": (cj.covariates_by_ancestry, rs.COVARIATES_BY_ANCESTRY),
    "cohort_summary": (cj.cohort_summary, rs.COHORT_SUMMARY),
    "phenotype_by_ancestry": (cj.phenotype_by_ancestry, rs.PHENOTYPE_BY_ANCESTRY),
    "phenotype_cooccurrence": (cj.phenotype_cooccurrence, rs.PHENOTYPE_COOCCURRENCE),
    "window_sensitivity": (cj.window_sensitivity, rs.WINDOW_SENSITIVITY),
    "first_severe_event": (cj.first_severe_event, rs.FIRST_SEVERE_EVENT),
    "conditions_after_severe_illness": (cj.conditions_after_severe_illness, rs.CONDITIONS_AFTER_SEVERE_ILLNESS),
    "cohort_attrition": (cj.cohort_attrition, rs.COHORT_ATTRITION),
    "ancestry_conflicts": (cj.ancestry_conflicts, rs.ANCESTRY_CONFLICTS),
    "concept_prevalence": (cj.concept_prevalence, rs.CONCEPT_PREVALENCE),
    "event_counts_by_year": (cj.event_counts_by_year, rs.EVENT_COUNTS_BY_YEAR),
    "duplicate_event_report": (cj.duplicate_event_report, rs.DUPLICATE_EVENT_REPORT),
    "keep_samples": (gj.keep_samples, rs.KEEP_SAMPLES),
    "genotype_counts": (gj.genotype_counts, rs.GENOTYPE_COUNTS),
    "maf_filter": (gj.maf_filter, rs.MAF_FILTER),
    "array_qc_samples": (gj.array_qc_samples, rs.ARRAY_QC_SAMPLES),
    "sequence_qc": (gj.sequence_qc, rs.SEQUENCE_QC),
    "sequence_qc_samples": (gj.sequence_qc_samples, rs.SEQUENCE_QC_SAMPLES),
    "sequence_qc_calls": (gj.sequence_qc_calls, rs.SEQUENCE_QC_CALLS),
    "biallelic_filter": (gj.biallelic_filter, rs.BIALLELIC_FILTER),
    "snp_filter": (gj.snp_filter, rs.SNP_FILTER),
    "variant_ids": (gj.variant_ids, rs.VARIANT_IDS),
    "sequence_qc_by_chromosome": (gj.sequence_qc_by_chromosome, rs.SEQUENCE_QC_BY_CHROMOSOME),
    "cohort_genotype_coverage": (gj.cohort_genotype_coverage, rs.COHORT_GENOTYPE_COVERAGE),
    "sample_person_mismatch": (gj.sample_person_mismatch, rs.SAMPLE_PERSON_MISMATCH),
    "variant_validation": (gj.variant_validation, rs.VARIANT_VALIDATION),
    "hwe_filter": (gj.hwe_filter, rs.HWE_FILTER),
    "variant_qc_report": (gj.variant_qc_report, rs.VARIANT_QC_REPORT),
    "array_qc_summary": (gj.array_qc_summary, rs.ARRAY_QC_SUMMARY),
    "clinical_event_validation": (cj.clinical_event_validation, rs.CLINICAL_EVENT_VALIDATION),
    "array_sample_report": (gj.array_sample_report, rs.ARRAY_SAMPLE_REPORT),
    "gwas_variants_by_ancestry": (gj.gwas_variants_by_ancestry, rs.GWAS_VARIANTS_BY_ANCESTRY),
    "platform_concordance": (gj.platform_concordance, rs.PLATFORM_CONCORDANCE),
    "case_comorbidities": (cj.case_comorbidities, rs.CASE_COMORBIDITIES),
    "severe_episodes": (cj.severe_episodes, rs.SEVERE_EPISODES),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = sf_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    root, con = tables
    fn, sql = CASES[name]
    assert_same(fn(spark, root), con, sql)


def test_missingness_without_y(spark, tables):
    root, con = tables
    df = gj.missingness_filter(spark, root)
    y = gj.TableSource(spark, root).variant().filter("chrom = 'Y'").select("variant_idx")
    assert_same(df.join(y, "variant_idx", "left_anti"), con, rs.MISSINGNESS_FILTER_NO_Y)


def _autosomal_array(spark, root):
    from pyspark.sql import functions as F

    return gj.TableSource(spark, root).variant().filter("platform = 'array'").filter(
        F.col("chrom").rlike("^([1-9]|1[0-9]|2[0-2])$")).select("variant_idx")


def test_hwe_exact_test(spark, tables):
    from pyspark.sql import functions as F

    root, con = tables
    df = gj.hwe_exact_test(spark, root).select("variant_idx", "n_calls", "hwe_p", F.round("neg_log10_p", 6))
    sql = rs.HWE_EXACT_TEST.replace("-log10(f.hwe_p) AS neg_log10_p", "round(-log10(f.hwe_p), 6) AS neg_log10_p")
    assert_same(df, con, sql)


def test_array_qc_autosomes(spark, tables):
    root, con = tables
    auto = _autosomal_array(spark, root)
    assert_same(gj.array_qc(spark, root).join(auto, "variant_idx", "left_semi"), con, rs.ARRAY_QC_AUTOSOMAL)


def test_array_qc_calls_autosomes(spark, tables):
    root, con = tables
    auto = _autosomal_array(spark, root)
    assert_same(gj.array_qc_calls(spark, root).join(auto, "variant_idx", "left_semi"), con, rs.ARRAY_QC_CALLS_AUTOSOMAL)


@pytest.mark.parametrize("name", ["eligible_persons", "event_counts_by_year", "cohort_covariates_all_phenotypes"])
def test_independent_of_session_time_zone(spark, name):
    root = sf_dir("sf0.001")
    con = duck(root)
    fn, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same(fn(spark, root), con, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
