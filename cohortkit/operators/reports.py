"""Run reports and data checks over the event tables and the cohort.

These are what a data team looks at before and after a cohort build: how
much repeats, which rows are impossible, how the cohort thins out, and how the
day window drives the case count.  All are distributed aggregations; none
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.expressions import MICROS_PER_DAY, epoch_micros, sex_is_concordant, utc_date
from cohortkit.operators.sizing import broadcast_if_small


def _stack(labels: tuple[str, ...], value_cols: tuple[str, ...], name: str = "condition", value: str = "value"):
    """Unpivot ``value_cols`` into ``(name, value)`` rows (a generator, not a join)."""
    pairs = ", ".join(f"'{lab}', `{col}`" for lab, col in zip(labels, value_cols))
    return F.expr(f"stack({len(labels)}, {pairs}) as ({name}, {value})")


# ---------------------------------------------------------------- event tables
def concept_prevalence(events: DataFrame) -> DataFrame:
    """Per (domain, concept): distinct events and people, first and last time."""
    return events.groupBy("domain", "concept_id").agg(
        F.countDistinct("occurrence_id").alias("n_events"),
        F.countDistinct("person_id").alias("n_people"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def approx_concept_prevalence(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketched number of distinct people per (domain, concept).

    One pass with map-side partial sketches; no exact distinct shuffle. The
    sketch lists its first entries, so small groups come out near exact.
    """
    return events.groupBy("domain", "concept_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_k)).cast("double").alias("n_people_est")
    )


def event_counts_by_year(events: DataFrame) -> DataFrame:
    """Per (domain, UTC calendar year): distinct events and people; null year for null times."""
    return events.groupBy("domain", F.year(utc_date(F.col("event_ts"))).alias("year")).agg(
        F.countDistinct("occurrence_id").alias("n_events"),
        F.countDistinct("person_id").alias("n_people"),
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per domain: rows, distinct IDs, repeated rows and IDs that occur more than once."""
    per_id = events.groupBy("domain", "occurrence_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("domain").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.count_if(F.col("n") > 1).alias("n_repeated_ids"),
    )


def validation_reasons(events: DataFrame, person: DataFrame, concept: DataFrame, visit_end: DataFrame) -> DataFrame:
    """Distinct ``(domain, occurrence_id, reason)`` for every rule a row breaks.

    ``visit_end`` holds ``(occurrence_id, visit_end_datetime)`` of visit rows.
    The person and concept lookups are left joins on their keys; both are
    dimension tables, so each is broadcast after its size is checked and the
    event tables are not shuffled for them (above the limit they are).
    """
    people = broadcast_if_small(person.select(
        F.col("person_id").alias("_pid"), F.col("date_of_birth").alias("_dob"), F.lit(True).alias("_known_person")))
    concepts = broadcast_if_small(
        concept.select(F.col("concept_id").alias("_cid"), F.lit(True).alias("_known_concept")).distinct())
    ends = visit_end.select(
        F.lit("visit").alias("_vdomain"), F.col("occurrence_id").alias("_vid"), "visit_end_datetime", "event_ts_v"
    )
    ev = (
        events.join(people, F.col("person_id") == F.col("_pid"), "left")
        .join(concepts, F.col("concept_id") == F.col("_cid"), "left")
    )
    reasons = F.array(
        F.when(F.col("event_ts").isNull(), F.lit("null_time")),
        F.when(F.col("_known_person").isNull(), F.lit("unknown_person")),
        F.when(F.col("_known_concept").isNull(), F.lit("unknown_concept")),
        F.when(F.col("_dob").isNotNull() & (F.col("event_ts") < F.col("_dob")), F.lit("before_birth")),
    )
    base = ev.select("domain", "occurrence_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    end_rows = ends.filter(F.col("visit_end_datetime") < F.col("event_ts_v")).select(
        F.col("_vdomain").alias("domain"), F.col("_vid").alias("occurrence_id"), F.lit("end_before_start").alias("reason")
    )
    return base.unionByName(end_rows).distinct()


def quarantine_split(events: DataFrame, reasons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: clean rows have no reason; quarantined rows carry
    their reasons as a sorted array.  Quarantine only sets rows aside for
    review; cohort rules still read the full tables."""
    per_row = reasons.groupBy("domain", "occurrence_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    clean = events.join(per_row, ["domain", "occurrence_id"], "left_anti")
    quarantined = events.join(per_row, ["domain", "occurrence_id"], "inner")
    return clean, quarantined


# ---------------------------------------------------------------- severe events
def first_severe_event(severe: DataFrame) -> DataFrame:
    """Earliest timed severe event per person and the sources seen at that time."""
    at_time = (
        severe.filter(F.col("severe_ts").isNotNull())
        .groupBy("person_id", "severe_ts")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"))
    )
    first = at_time.groupBy("person_id").agg(F.min(F.struct("severe_ts", "sources")).alias("f"))
    return first.select("person_id", F.col("f.severe_ts").alias("first_severe_ts"), F.col("f.sources").alias("sources"))


EPISODE_BUCKET_DAYS = 30


def severe_episodes(severe: DataFrame, gap_days: int = 7, bucket_days: int = EPISODE_BUCKET_DAYS) -> DataFrame:
    """Splits each person's severe times into episodes; a gap above ``gap_days``
    days starts a new one (exactly ``gap_days`` stays in the episode).

    No step puts all of one person's events in one task:

    1. a time starts an episode when no other time of the person lies in
       ``[t - gap, t)``, found by a band semi-join keyed by ``(person, gap bucket)``;
    2. a time's episode number is the count of starts up to it: starts in
       earlier ``bucket_days`` buckets (a running sum over one row per person
       and bucket, so bounded by the time span, not the event count) plus
       starts earlier in its own bucket (a running sum within the bucket);
    3. one aggregation by ``(person, episode)`` with map-side partials.
    """
    timed = severe.filter(F.col("severe_ts").isNotNull()).select("source", "person_id", "severe_ts").distinct()
    times = timed.select("person_id", "severe_ts").distinct()
    us = epoch_micros(F.col("severe_ts"))
    if gap_days > 0:
        width = int(gap_days) * MICROS_PER_DAY
        probe = times.select(
            "person_id", "severe_ts",
            F.explode(F.sequence(F.floor((us - F.lit(width)) / F.lit(width)).cast("bigint"),
                                 F.floor(us / F.lit(width)).cast("bigint"))).alias("_b"),
        )
        others = times.select(
            F.col("person_id").alias("_o_person"), F.col("severe_ts").alias("_o_ts"),
            F.floor(epoch_micros(F.col("severe_ts")) / F.lit(width)).cast("bigint").alias("_o_b"),
        )
        has_prev = probe.join(
            others,
            (F.col("person_id") == F.col("_o_person")) & (F.col("_b") == F.col("_o_b"))
            & (F.col("_o_ts") < F.col("severe_ts"))
            & (F.col("_o_ts") >= F.col("severe_ts") - F.make_dt_interval(F.lit(int(gap_days)))),
            "left_semi",
        ).select("person_id", "severe_ts", F.lit(True).alias("_has_prev")).distinct()
        flagged = times.join(has_prev, ["person_id", "severe_ts"], "left").select(
            "person_id", "severe_ts", F.when(F.col("_has_prev").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_start")
        )
    else:
        flagged = times.withColumn("is_start", F.lit(1))
    flagged = flagged.withColumn("mb", F.floor(us / F.lit(int(bucket_days) * MICROS_PER_DAY)).cast("bigint"))
    per_bucket = flagged.groupBy("person_id", "mb").agg(F.sum("is_start").alias("n_starts"))
    before = per_bucket.select(
        "person_id", "mb",
        F.coalesce(F.sum("n_starts").over(
            Window.partitionBy("person_id").orderBy("mb").rowsBetween(Window.unboundedPreceding, -1)
        ), F.lit(0)).alias("starts_before"),
    )
    within = Window.partitionBy("person_id", "mb").orderBy("severe_ts").rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("k", F.sum("is_start").over(within)).join(before, ["person_id", "mb"]).select(
        "person_id", "severe_ts", (F.col("starts_before") + F.col("k")).alias("episode")
    )
    return timed.join(numbered, ["person_id", "severe_ts"]).groupBy("person_id", "episode").agg(
        F.min("severe_ts").alias("episode_start"),
        F.max("severe_ts").alias("episode_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("source").alias("n_sources"),
    ).drop("episode")


# ---------------------------------------------------------------- cohort
def window_sensitivity(labelled: DataFrame, severe: DataFrame, max_days: int = 30) -> DataFrame:
    """Case pairs and case people for every day threshold 1..max_days.

    A phenotype event at ``c`` first matches at threshold ``|d| + 1``, where
    ``d`` is the floored day gap to its nearest severe time, which is either
    the latest one at or before ``c`` or the earliest one after it.  Both
    are found by as-of lookups without pairing events: severe times are
    copied into their own and the neighbouring ``max_days``-day buckets, and
    windows partitioned by ``(person, bucket)`` carry the last severe time
    forward and the next one backward.  The counts for every threshold are
    then cumulative sums over ``max_days`` numbers.
    """
    width = max_days * MICROS_PER_DAY
    bucket = F.floor(epoch_micros(F.col("ts")) / F.lit(width)).cast("bigint")
    times = severe.filter(F.col("severe_ts").isNotNull()).select("person_id", F.col("severe_ts").alias("ts")).distinct()
    # bucket - 1 serves lookups forward in time, bucket + 1 lookups backward
    sev = times.select(
        "person_id", "ts", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("condition"),
        F.explode(F.array(
            F.struct((bucket - 1).alias("b"), F.lit(False).alias("back"), F.lit(True).alias("fwd")),
            F.struct(bucket.alias("b"), F.lit(True).alias("back"), F.lit(True).alias("fwd")),
            F.struct((bucket + 1).alias("b"), F.lit(True).alias("back"), F.lit(False).alias("fwd")),
        )).alias("r"),
    ).select("person_id", "ts", "kind", "condition", F.col("r.b").alias("b"), F.col("r.back").alias("back"),
             F.col("r.fwd").alias("fwd"))
    cond = labelled.filter(F.col("event_ts").isNotNull()).select(
        "person_id", F.col("event_ts").alias("ts"), F.lit(1).alias("kind"), "condition",
    ).withColumn("b", bucket).withColumn("back", F.lit(False)).withColumn("fwd", F.lit(False))
    both = sev.unionByName(cond)
    # both frames run from a partition's start, so each is one pass over it
    upto = (Window.unboundedPreceding, Window.currentRow)
    part = Window.partitionBy("person_id", "b")
    before = F.last(F.when(F.col("back"), F.col("ts")), ignorenulls=True).over(
        part.orderBy("ts", "kind").rowsBetween(*upto))
    after = F.last(F.when(F.col("fwd"), F.col("ts")), ignorenulls=True).over(
        part.orderBy(F.desc("ts"), F.desc("kind")).rowsBetween(*upto))
    looked = both.select("person_id", "condition", "kind", "ts", before.alias("s_before"), after.alias("s_after"))
    day = F.lit(MICROS_PER_DAY)
    d_before = F.floor((epoch_micros(F.col("ts")) - epoch_micros(F.col("s_before"))) / day)
    d_after = -F.floor((epoch_micros(F.col("ts")) - epoch_micros(F.col("s_after"))) / day)
    first_match = (F.least(d_before, d_after) + 1).cast("bigint")
    per_event = looked.filter(F.col("kind") == 1).select("person_id", "condition", first_match.alias("min_days"))
    per_pair = per_event.filter(F.col("min_days") <= max_days).groupBy("person_id", "condition").agg(
        F.min("min_days").alias("min_days")
    )
    per_person = per_pair.groupBy("person_id").agg(F.min("min_days").alias("min_days"))
    pair_hist = per_pair.groupBy("min_days").agg(F.count(F.lit(1)).alias("n_pairs"))
    person_hist = per_person.groupBy("min_days").agg(F.count(F.lit(1)).alias("n_people"))
    spark = labelled.sparkSession
    days = spark.range(1, max_days + 1).select(F.col("id").cast("int").alias("days"))
    hist = (
        days.join(F.broadcast(pair_hist), F.col("days") == F.col("min_days"), "left").drop("min_days")
        .join(F.broadcast(person_hist), F.col("days") == F.col("min_days"), "left").drop("min_days")
    )
    w = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select(
        "days",
        F.sum(F.coalesce("n_pairs", F.lit(0))).over(w).cast("bigint").alias("n_case_pairs"),
        F.sum(F.coalesce("n_people", F.lit(0))).over(w).cast("bigint").alias("n_case_people"),
    )


def phenotype_cooccurrence(pairs: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """People who are cases of both phenotypes, for every unordered label pair."""
    combos = [(a, b) for i, a in enumerate(sorted(labels)) for b in sorted(labels)[i + 1:]]
    per_person = pairs.groupBy("person_id").agg(F.collect_set("condition").alias("c"))
    counts = per_person.agg(*[
        F.count_if(F.array_contains("c", a) & F.array_contains("c", b)).alias(f"p{i}")
        for i, (a, b) in enumerate(combos)
    ])
    rows = ", ".join(f"'{a}', '{b}', p{i}" for i, (a, b) in enumerate(combos))
    return counts.select(F.expr(f"stack({len(combos)}, {rows}) as (condition_a, condition_b, n_people)")).select(
        "condition_a", "condition_b", F.col("n_people").cast("bigint")
    )


def cohort_attrition(person: DataFrame, ancestry_ids: DataFrame) -> DataFrame:
    """The first reason each person is not in the covariates, null when they are."""
    has_anc = ancestry_ids.select(F.col("research_id").alias("person_id")).distinct().withColumn("_anc", F.lit(True))
    p = person.select("person_id", "has_ehr_data", "sex_at_birth", "gender").join(has_anc, "person_id", "left")
    reason = (
        F.when(~F.coalesce(F.col("has_ehr_data"), F.lit(False)), F.lit("no_ehr"))
        .when(~sex_is_concordant(F.col("sex_at_birth"), F.col("gender")), F.lit("discordant_sex"))
        .when(F.col("_anc").isNull(), F.lit("no_ancestry"))
    )
    return p.select("person_id", reason.alias("reason"))


def ancestry_conflicts(predictions: DataFrame) -> DataFrame:
    """Research IDs with more than one ancestry row, with their distinct labels."""
    up = F.upper(F.col("ancestry_pred"))
    return (
        predictions.groupBy("research_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(up).alias("n_labels"),
            F.array_sort(F.collect_set(up)).alias("labels"),
        )
        .filter(F.col("n_rows") > 1)
    )


def phenotype_long(covariates: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """``(IID, SUPERPOPULATION, condition, value)`` rows of a covariate table."""
    return covariates.select("IID", "SUPERPOPULATION", _stack(labels, labels))


def cohort_summary(covariates: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Cases, controls and excluded people per phenotype over distinct IIDs."""
    people = covariates.select("IID", *labels).distinct()
    long = people.select("IID", _stack(labels, labels))
    return long.groupBy("condition").agg(
        F.count_if(F.col("value") == 1).alias("n_case"),
        F.count_if(F.col("value") == 0).alias("n_control"),
        F.count_if(F.col("value").isNull()).alias("n_excluded"),
        F.count(F.lit(1)).alias("n_people"),
    )


def phenotype_by_ancestry(covariates: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Distinct cases, controls and excluded per superpopulation and phenotype."""
    long = phenotype_long(covariates, labels).distinct()
    return long.groupBy("SUPERPOPULATION", "condition").agg(
        F.count_if(F.col("value") == 1).alias("n_case"),
        F.count_if(F.col("value") == 0).alias("n_control"),
        F.count_if(F.col("value").isNull()).alias("n_excluded"),
    )


def gwas_covariates(covariates: DataFrame) -> DataFrame:
    """Age, sex and their interaction terms for the association study."""
    return covariates.select(
        "FID", "IID", "AGE", "SEX_AT_BIRTH",
        (F.col("AGE") * F.col("AGE")).cast("bigint").alias("AGE_x_AGE"),
        (F.col("AGE") * F.col("SEX_AT_BIRTH")).cast("bigint").alias("AGE_x_SEX_AT_BIRTH"),
        "SUPERPOPULATION",
    )


def case_comorbidities(covariates: DataFrame, conditions: DataFrame, ancestors: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Per phenotype and concept: cases and controls with a record of it or of a subtype, and the odds ratio.

    People count once however often they or the record repeat. All phenotypes
    are counted in one pass; the odds ratio is null without a divisor.
    """
    people = covariates.select(F.col("IID").alias("person_id"), *labels).distinct()
    recorded = conditions.select("person_id", F.col("condition_concept_id").alias("concept_id")).distinct()
    wider = ancestors.select(F.col("descendant_concept_id").alias("concept_id"), F.col("ancestor_concept_id").alias("wider"))
    above = recorded.join(broadcast_if_small(wider), "concept_id").select("person_id", F.col("wider").alias("concept_id"))
    has = recorded.unionByName(above).distinct().join(people, "person_id")
    groups = [(f"{kind}_{i}", F.count_if(F.col(f"`{label}`") == value)) for i, label in enumerate(labels)
              for kind, value in (("cases", 1), ("controls", 0))]
    totals = people.agg(*(c.alias(n) for n, c in groups)).first()
    per_concept = has.groupBy("concept_id").agg(*(c.alias(n) for n, c in groups))
    rows = F.array(*(F.struct(
        F.lit(label).alias("condition"), F.col(f"cases_{i}").alias("n_cases_with"), F.lit(totals[f"cases_{i}"]).cast("bigint").alias("n_cases"),
        F.col(f"controls_{i}").alias("n_controls_with"), F.lit(totals[f"controls_{i}"]).cast("bigint").alias("n_controls"),
    ) for i, label in enumerate(labels)))
    odds = F.try_divide(F.col("n_cases_with").cast("double") * (F.col("n_controls") - F.col("n_controls_with")),
                        F.col("n_controls_with").cast("double") * (F.col("n_cases") - F.col("n_cases_with")))
    counts = ["n_cases_with", "n_cases", "n_controls_with", "n_controls"]
    return per_concept.select("concept_id", F.explode(rows).alias("r")).where("r.n_cases_with + r.n_controls_with > 0").select(
        "r.condition", "concept_id", *(f"r.{c}" for c in counts)).withColumn("odds_ratio", odds)
