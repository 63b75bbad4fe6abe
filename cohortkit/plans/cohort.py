"""The cohort job: case/control covariates of critical-illness phenotypes.

``CohortPlan`` declares the whole job as one lazy Spark plan over a table
source:

1. expand the study concept sets through the hierarchy;
2. union the four severe sources into ``(source, person, time)``;
3. semi-join phenotype events to severe times of the same person within the
   day window (a bucketed band join, see :mod:`cohortkit.operators.temporal`);
4. aggregate per person to case flags and onset age;
5. left-join flags and the severe marker to eligible people;
6. join ancestry and project the covariate columns.

Every intermediate is a property, so reports reuse the same plan pieces.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import study as st
from cohortkit.operators import cohort as co
from cohortkit.operators import concepts as cc
from cohortkit.operators import temporal as tm
from cohortkit.operators.sizing import MAX_BROADCAST_BYTES, row_bytes
from cohortkit.sources.ancestry import ancestry_pairs
from cohortkit.sources.tables import TableSource


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


class CohortPlan:
    def __init__(
        self,
        src: TableSource,
        study: st.Study = st.DEFAULT_STUDY,
        as_of: dt.date | str | None = None,
        days: int | None = None,
        ancestry: DataFrame | None = None,
    ):
        self.src = src
        self.spark: SparkSession = src.spark
        self.study = study
        self.as_of = as_of if as_of is not None else today_utc()
        self.days = study.days_threshold if days is None else days
        self._ancestry_override = ancestry

    # concept sets and events
    @cached_property
    def expansion(self) -> DataFrame:
        """The expanded concept sets, kept and measured once per plan: every
        match against a subset of it is then broadcast (or not) without
        another counting job."""
        exp = cc.concept_expansion(self.spark, self.src.concept_ancestor(), self.study)
        exp = exp.persist(StorageLevel.MEMORY_AND_DISK)
        self.concepts_small = exp.count() * row_bytes(exp) <= MAX_BROADCAST_BYTES
        return exp

    @cached_property
    def conditions(self) -> DataFrame:
        """Condition events of any phenotype or severe set, kept once: the
        largest event table is scanned once for both."""
        exp = self.expansion
        return cc.study_conditions(self.src, exp, self.concepts_small).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def labelled(self) -> DataFrame:
        return cc.labelled_conditions(self.src, self.expansion, conditions=self.conditions)

    @cached_property
    def severe_events(self) -> DataFrame:
        """Severe events of the four sources, kept once: the band join, the
        severe-person set and the reports all read them, and they are a small
        share of all events, so the event tables are scanned for them once."""
        exp = self.expansion
        return cc.severe_events(self.src, exp, self.study, self.concepts_small, self.conditions).persist(
            StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def severe_persons(self) -> DataFrame:
        return cc.severe_persons(self.severe_events)

    # matching
    @cached_property
    def overlap(self) -> DataFrame:
        return tm.temporal_overlap(self.labelled, self.severe_events, self.days)

    @cached_property
    def case_pairs(self) -> DataFrame:
        return tm.case_pairs(self.overlap)

    @cached_property
    def case_summary(self) -> DataFrame:
        return co.case_summary(self.overlap, self.study.phenotype_labels)

    # people
    @cached_property
    def eligible(self) -> DataFrame:
        return co.eligible_persons(self.src.person(), self.as_of)

    @cached_property
    def ancestry(self) -> DataFrame:
        preds = self._ancestry_override if self._ancestry_override is not None else self.src.ancestry_prediction()
        return ancestry_pairs(preds)

    @cached_property
    def kept_case_summary(self) -> DataFrame:
        """The case summary kept for reuse: one small row per case person,
        read once to find the observed phenotypes and once to build the table."""
        return self.case_summary.persist(StorageLevel.MEMORY_AND_DISK)

    def observed_phenotypes(self) -> tuple[str, ...]:
        """Labels with at least one case, in configured order (one aggregate row)."""
        labels = self.study.phenotype_labels
        row = self.kept_case_summary.agg(*[F.max(F.col(lab)).alias(lab) for lab in labels]).first()
        return tuple(lab for lab in labels if row[lab] == 1)

    def covariates(self, drop_empty: bool = True) -> DataFrame:
        """The covariate table.

        ``drop_empty=True`` keeps only phenotype columns that have a case
        somewhere (eligible or not); ``False`` keeps every configured column
        in configured order.
        """
        labels = self.study.phenotype_labels
        if drop_empty:
            columns, cases = self.observed_phenotypes(), self.kept_case_summary
        else:
            columns, cases = labels, self.case_summary
        return co.assemble_covariates(self.eligible, cases, self.severe_persons, self.ancestry, labels, columns)

    def covariates_all_phenotypes(self) -> DataFrame:
        return self.covariates(drop_empty=False)

    def sample_ids(self) -> DataFrame:
        """The cohort ID list: one IID per covariate row.

        Phenotype labels never add or drop covariate rows, so the list needs
        only eligibility and ancestry, not the event matching."""
        return co.ancestry_join(self.eligible.select("person_id"), self.ancestry).select(
            F.col("person_id").alias("IID")
        )


def cohort_plan(spark: SparkSession, root: str, as_of=None, days: int | None = None,
                study: st.Study = st.DEFAULT_STUDY) -> CohortPlan:
    return CohortPlan(TableSource(spark, root), study=study, as_of=as_of, days=days)
