"""From matches to the covariate table.

Everything here is keyed by ``person_id``: the case flags and onset age come
out of one aggregation by person, the severe marker out of a distinct by
person, so the joins that assemble the cohort meet inputs that are already
hash-partitioned on the join key and add no extra exchange for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.expressions import calendar_age, sex_code, sex_is_concordant


def eligible_persons(person: DataFrame, as_of: dt.date | str) -> DataFrame:
    """People with health records and concordant sex, with calendar age and sex code."""
    return person.filter(
        F.coalesce(F.col("has_ehr_data"), F.lit(False)) & sex_is_concordant(F.col("sex_at_birth"), F.col("gender"))
    ).select(
        "person_id",
        calendar_age(F.col("date_of_birth"), as_of).alias("AGE"),
        sex_code(F.col("sex_at_birth")).alias("SEX_AT_BIRTH"),
    )


def case_summary(overlap: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """One row per case person: a 1/null flag per phenotype and the onset age.

    One aggregation replaces a pivot plus one join per phenotype.
    """
    flags = [F.max(F.when(F.col("condition") == F.lit(lab), F.lit(1))).alias(lab) for lab in labels]
    return overlap.groupBy("person_id").agg(F.min("age_at_event").alias("onset_age"), *flags)


def severe_flag(persons: DataFrame, severe_people: DataFrame) -> DataFrame:
    """``is_severe`` per person: any severe event at any time."""
    marked = severe_people.select("person_id", F.lit(True).alias("_severe"))
    return persons.join(marked, "person_id", "left").withColumn(
        "is_severe", F.coalesce(F.col("_severe"), F.lit(False))
    ).drop("_severe")


def phenotype_value(case_flag, is_severe) -> F.Column:
    """Case 1; severe but not a case null; anyone else 0."""
    return F.when(case_flag == F.lit(1), F.lit(1)).when(~is_severe, F.lit(0)).cast("int")


def phenotype_status(eligible: DataFrame, pairs: DataFrame, severe_people: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Long form: one row per eligible person and phenotype label."""
    lab = eligible.select("person_id", F.explode(F.array(*[F.lit(x) for x in labels])).alias("condition"))
    flagged = severe_flag(lab, severe_people)
    cases = pairs.select("person_id", "condition", F.lit(1).alias("_case"))
    return flagged.join(cases, ["person_id", "condition"], "left").select(
        "person_id", "condition", phenotype_value(F.col("_case"), F.col("is_severe")).alias("status")
    )


def ancestry_join(persons: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Adds ``SUPERPOPULATION``; people without an ancestry row drop out and a
    repeated research ID repeats the person."""
    return persons.join(ancestry, "person_id", "inner")


def assemble_covariates(
    eligible: DataFrame,
    cases: DataFrame,
    severe_people: DataFrame,
    ancestry: DataFrame,
    labels: tuple[str, ...],
    columns: tuple[str, ...],
) -> DataFrame:
    """The covariate table ``FID, IID, AGE, SEX_AT_BIRTH, <columns>, SUPERPOPULATION``.

    ``labels`` are the flags present in ``cases``; ``columns`` the phenotype
    columns to emit.  AGE is the onset age for anybody who is a case of any
    phenotype (null when all matched ages are null), else the calendar age.
    """
    c = cases.withColumn("_is_case", F.lit(True))
    flagged = severe_flag(eligible, severe_people).join(c, "person_id", "left")
    is_case = F.coalesce(F.col("_is_case"), F.lit(False))
    pheno = [
        phenotype_value(F.col(lab) if lab in labels else F.lit(None), F.col("is_severe")).alias(lab)
        for lab in columns
    ]
    persons = flagged.select(
        "person_id",
        F.when(is_case, F.col("onset_age")).otherwise(F.col("AGE")).cast("bigint").alias("AGE"),
        "SEX_AT_BIRTH",
        *pheno,
    )
    return ancestry_join(persons, ancestry).select(
        F.col("person_id").alias("FID"),
        F.col("person_id").alias("IID"),
        "AGE",
        "SEX_AT_BIRTH",
        *columns,
        "SUPERPOPULATION",
    )
