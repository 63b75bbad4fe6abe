"""Cohort-side jobs, each a function of ``(spark, root)`` returning a DataFrame.

``root`` is a folder with one Parquet dataset per study table.  Parameters
with defaults follow the default study; ``as_of`` defaults to today (UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import study as st
from cohortkit.operators import cohort as co
from cohortkit.operators import reports as rp
from cohortkit.operators import temporal as tm
from cohortkit.operators.ancestry_model import labelled_people, predict_held_out
from cohortkit.operators.concepts import concept_events as _concept_events
from cohortkit.operators.followup import new_conditions
from cohortkit.operators.matching import match_controls, people_with_features
from cohortkit.plans.cohort import CohortPlan, cohort_plan
from cohortkit.sources.ancestry import ancestry_pairs
from cohortkit.sources.clinical import clinical_scan as _clinical_scan
from cohortkit.sources.clinical import domain_events
from cohortkit.sources.sinks import write_covariates_by_group
from cohortkit.sources.storage import new_folder
from cohortkit.sources.tables import TableSource

LABELS = st.DEFAULT_STUDY.phenotype_labels


# ------------------------------------------------------------------ scans
def clinical_scan(spark: SparkSession, root: str) -> DataFrame:
    return _clinical_scan(TableSource(spark, root))


def ancestry_scan(spark: SparkSession, root: str) -> DataFrame:
    return ancestry_pairs(TableSource(spark, root).ancestry_prediction())


# ------------------------------------------------------------------ concepts
def concept_expansion(spark: SparkSession, root: str) -> DataFrame:
    return cohort_plan(spark, root).expansion


def concept_events(spark: SparkSession, root: str) -> DataFrame:
    p = cohort_plan(spark, root)
    exp = p.expansion
    return _concept_events(p.src, exp, p.concepts_small)


def labelled_conditions(spark: SparkSession, root: str) -> DataFrame:
    return cohort_plan(spark, root).labelled


def _severe_of(spark, root, source):
    return (
        cohort_plan(spark, root).severe_events.filter(F.col("source") == source).select("person_id", "severe_ts")
    )


def severe_conditions(spark: SparkSession, root: str) -> DataFrame:
    return _severe_of(spark, root, "condition")


def severe_procedures(spark: SparkSession, root: str) -> DataFrame:
    return _severe_of(spark, root, "procedure")


def severe_observations(spark: SparkSession, root: str) -> DataFrame:
    return _severe_of(spark, root, "observation")


def severe_visits(spark: SparkSession, root: str) -> DataFrame:
    return _severe_of(spark, root, "visit")


def severe_events(spark: SparkSession, root: str) -> DataFrame:
    return cohort_plan(spark, root).severe_events


def severe_persons(spark: SparkSession, root: str) -> DataFrame:
    return cohort_plan(spark, root).severe_persons


# ------------------------------------------------------------------ matching
def temporal_overlap(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return cohort_plan(spark, root, days=days).overlap


def case_pairs(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return cohort_plan(spark, root, days=days).case_pairs


def condition_onset_age(spark: SparkSession, root: str) -> DataFrame:
    return tm.condition_onset_age(cohort_plan(spark, root).overlap)


def person_onset_age(spark: SparkSession, root: str) -> DataFrame:
    return tm.person_onset_age(cohort_plan(spark, root).overlap)


def observed_phenotypes(spark: SparkSession, root: str) -> DataFrame:
    return cohort_plan(spark, root).case_pairs.select("condition").distinct()


# ------------------------------------------------------------------ people
def eligible_persons(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cohort_plan(spark, root, as_of=as_of).eligible


def severe_flag(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    p = cohort_plan(spark, root, as_of=as_of)
    return co.severe_flag(p.eligible.select("person_id"), p.severe_persons)


def phenotype_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    p = cohort_plan(spark, root, as_of=as_of)
    return co.phenotype_status(p.eligible, p.case_pairs, p.severe_persons, p.study.phenotype_labels)


def ancestry_join(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    p = cohort_plan(spark, root, as_of=as_of)
    return co.ancestry_join(p.eligible, p.ancestry).select("person_id", "AGE", "SEX_AT_BIRTH", "SUPERPOPULATION")


# ------------------------------------------------------------------ covariates
def cohort_covariates(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    return cohort_plan(spark, root, as_of=as_of, days=days).covariates(drop_empty=True)


def cohort_covariates_all_phenotypes(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    return cohort_plan(spark, root, as_of=as_of, days=days).covariates(drop_empty=False)


def ancestry_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted superpopulation of every fifth labelled person, learnt from the others."""
    people = labelled_people(TableSource(spark, root).ancestry_prediction())
    return predict_held_out(people, F.col("research_id") % 5 == 0)


def matched_controls(spark: SparkSession, root: str, as_of=None, k: int = 4) -> DataFrame:
    """Each case's ``k`` nearest unused controls of the same sex, by age and then by ancestry components."""
    p = cohort_plan(spark, root, as_of=as_of)
    people = people_with_features(p.covariates_all_phenotypes(), p.src.ancestry_prediction(), LABELS)
    return match_controls(people, LABELS, k)


def cohort_sample_ids(spark: SparkSession, root: str) -> DataFrame:
    return cohort_plan(spark, root).sample_ids()


def gwas_covariates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rp.gwas_covariates(cohort_plan(spark, root, as_of=as_of).covariates(drop_empty=True))


def covariates_by_ancestry(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Writes one covariate table per superpopulation under the new folder ``out``; returns how many rows each holds.

    Without ``out`` a folder is made beside the checkpoints.
    """
    out = out or new_folder(spark, "covariates")
    covariates = cohort_plan(spark, root, as_of=as_of).covariates(drop_empty=True)
    write_covariates_by_group(covariates, out)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in covariates.schema)
    written = spark.read.schema(f"{columns}, group string").csv(out, sep="\t", header=True, nullValue="NA")
    return written.groupBy(F.col("group").alias("SUPERPOPULATION")).agg(F.count(F.lit(1)).alias("n_rows"))


# ------------------------------------------------------------------ reports
def cohort_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    p = cohort_plan(spark, root, as_of=as_of)
    return rp.cohort_summary(p.covariates(drop_empty=False), p.study.phenotype_labels)


def phenotype_by_ancestry(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    p = cohort_plan(spark, root, as_of=as_of)
    return rp.phenotype_by_ancestry(p.covariates(drop_empty=False), p.study.phenotype_labels)


def phenotype_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    p = cohort_plan(spark, root)
    return rp.phenotype_cooccurrence(p.case_pairs, p.study.phenotype_labels)


def case_comorbidities(spark: SparkSession, root: str) -> DataFrame:
    """How often each condition is recorded among cases and controls of each phenotype."""
    p = cohort_plan(spark, root)
    return rp.case_comorbidities(p.covariates(drop_empty=False), p.src.read("condition_occurrence"), p.src.concept_ancestor(),
                                 p.study.phenotype_labels)


def window_sensitivity(spark: SparkSession, root: str, max_days: int = 30) -> DataFrame:
    p = cohort_plan(spark, root)
    return rp.window_sensitivity(p.labelled, p.severe_events, max_days)


def first_severe_event(spark: SparkSession, root: str) -> DataFrame:
    return rp.first_severe_event(cohort_plan(spark, root).severe_events)


def conditions_after_severe_illness(spark: SparkSession, root: str) -> DataFrame:
    """How soon and how often each condition first appears after a person's first severe event."""
    p = cohort_plan(spark, root)
    starts = rp.first_severe_event(p.severe_events).select("person_id", F.col("first_severe_ts").alias("start"))
    last_seen = _clinical_scan(p.src).groupBy("person_id").agg(F.max("event_ts").alias("last_ts"))
    return new_conditions(starts, last_seen, domain_events(p.src, "condition"), p.src.concept_ancestor())


def severe_episodes(spark: SparkSession, root: str, gap_days: int = 7) -> DataFrame:
    return rp.severe_episodes(cohort_plan(spark, root).severe_events, gap_days)


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    src = TableSource(spark, root)
    return rp.cohort_attrition(src.person(), src.ancestry_prediction())


def ancestry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return rp.ancestry_conflicts(TableSource(spark, root).ancestry_prediction())


def concept_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return rp.concept_prevalence(clinical_scan(spark, root))


def approx_concept_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return rp.approx_concept_prevalence(clinical_scan(spark, root))


def event_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return rp.event_counts_by_year(clinical_scan(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.duplicate_event_report(clinical_scan(spark, root))


def _visit_ends(src: TableSource) -> DataFrame:
    return src.read("visit_occurrence").select(
        F.col("visit_occurrence_id").alias("occurrence_id"),
        "visit_end_datetime",
        F.col("visit_start_datetime").alias("event_ts_v"),
    )


def clinical_event_validation(spark: SparkSession, root: str) -> DataFrame:
    src = TableSource(spark, root)
    return rp.validation_reasons(_clinical_scan(src), src.person(), src.concept(), _visit_ends(src))


def approx_onset_age_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of onset age per phenotype (Greenwald-Khanna sketches)."""
    ages = tm.condition_onset_age(cohort_plan(spark, root).overlap).filter(F.col("onset_age").isNotNull())
    q = F.percentile_approx("onset_age", [0.25, 0.5, 0.75], accuracy)
    return ages.groupBy("condition").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "condition", "n",
        F.col("q")[0].cast("bigint").alias("q25"),
        F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )


def plan_for(spark: SparkSession, root: str, **kw) -> CohortPlan:
    return cohort_plan(spark, root, **kw)


def write_validated_events(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Writes the event rows split by the validation rules: ``clean`` (no
    reason) and ``quarantine`` (with a sorted ``reasons`` array), as Parquet.
    Quarantine only sets rows aside for review: cohort building still reads
    the full tables, so a severe event without a time still excludes a person."""
    src = TableSource(spark, root)
    events = _clinical_scan(src)
    reasons = rp.validation_reasons(events, src.person(), src.concept(), _visit_ends(src))
    clean, quarantined = rp.quarantine_split(events, reasons)
    paths = {"clean": f"{out.rstrip('/')}/clean", "quarantine": f"{out.rstrip('/')}/quarantine"}
    clean.write.mode("errorifexists").partitionBy("domain").parquet(paths["clean"])
    quarantined.write.mode("errorifexists").partitionBy("domain").parquet(paths["quarantine"])
    return paths
