"""Concept sets: expansion through the hierarchy and matching against events.

``concept_expansion`` turns the study seeds into ``(role, seed_id,
concept_id, label)`` rows.  A seed always stands for itself, and for roles with
``include_descendants`` also for every descendant in the ``concept_ancestor``
closure.  A concept under two seeds appears once per seed, which is how an
event can count for two phenotypes.

The expanded set is small next to the event tables, so it is broadcast after
its size is checked; the event tables are never shuffled for the match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit import study as st
from cohortkit.operators.sizing import broadcast_if_small
from cohortkit.sources.clinical import domain_events
from cohortkit.sources.tables import TableSource

SEED_SCHEMA = T.StructType([
    T.StructField("role", T.StringType(), False),
    T.StructField("seed_id", T.LongType(), False),
    T.StructField("label", T.StringType(), True),
    T.StructField("include_descendants", T.BooleanType(), False),
])


def seed_frame(spark: SparkSession, study: st.Study = st.DEFAULT_STUDY) -> DataFrame:
    """The study seeds as a local relation (its size is fixed by the study)."""
    return spark.createDataFrame(study.seed_rows(), SEED_SCHEMA)


def concept_expansion(spark: SparkSession, concept_ancestor: DataFrame, study: st.Study = st.DEFAULT_STUDY) -> DataFrame:
    """``(role, seed_id, concept_id, label)``, one row per distinct triple."""
    seeds = seed_frame(spark, study)
    expandable_ids = sorted({s for cs in study.concept_sets if cs.include_descendants for s in cs.ids})
    descendants = (
        concept_ancestor.filter(F.col("ancestor_concept_id").isin(expandable_ids))
        .select(F.col("ancestor_concept_id").alias("seed_id"), F.col("descendant_concept_id").alias("concept_id"))
        .join(F.broadcast(seeds.filter("include_descendants")), "seed_id")
        .select("role", "seed_id", "concept_id", "label")
    )
    themselves = seeds.select("role", "seed_id", F.col("seed_id").alias("concept_id"), "label")
    return descendants.unionByName(themselves).distinct()


def role_concepts(expansion: DataFrame, roles: tuple[str, ...]) -> DataFrame:
    return expansion.filter(F.col("role").isin(list(roles)))


def match_events(events: DataFrame, concepts: DataFrame, small: bool | None = None) -> DataFrame:
    """Inner join of events to a concept set on ``concept_id``.

    ``small`` tells whether the set may be broadcast; None measures it.
    """
    if small is None:
        concepts = broadcast_if_small(concepts)
    return events.join(F.broadcast(concepts) if small else concepts, "concept_id")


def concept_events(src: TableSource, expansion: DataFrame, small: bool | None = None) -> DataFrame:
    """Condition events against the phenotype and severe-condition sets and
    procedure events against the severe-procedure sets; one distinct row per
    event value and seed."""
    cols = ["role", "seed_id", "person_id", "concept_id", "event_ts", "age_at_event"]
    cond = match_events(
        domain_events(src, "condition"),
        role_concepts(expansion, (st.PHENOTYPE, st.SEVERE_CONDITION)).select("concept_id", "role", "seed_id"), small,
    ).select(*cols)
    proc = match_events(
        domain_events(src, "procedure"),
        role_concepts(expansion, (st.SEVERE_PROCEDURE,)).select("concept_id", "role", "seed_id"), small,
    ).select(*cols)
    return cond.unionByName(proc).distinct()


def study_conditions(src: TableSource, expansion: DataFrame, small: bool | None = None) -> DataFrame:
    """Condition events in a phenotype set or the severe set, with ``role`` and ``label``; an event can have several."""
    concepts = role_concepts(expansion, (st.PHENOTYPE, st.SEVERE_CONDITION)).select("concept_id", "role", "label").distinct()
    return match_events(domain_events(src, "condition"), concepts, small).select(
        "role", "label", "person_id", "concept_id", "event_ts", "age_at_event")


def labelled_conditions(src: TableSource, expansion: DataFrame, small: bool | None = None, conditions: DataFrame | None = None) -> DataFrame:
    """Condition events of each phenotype with its label; one row per distinct
    ``(person_id, condition, concept_id, event_ts, age_at_event)``.

    ``conditions`` takes what :func:`study_conditions` found before."""
    found = conditions if conditions is not None else study_conditions(src, expansion, small)
    return found.where(F.col("role") == st.PHENOTYPE).select(
        "person_id", F.col("label").alias("condition"), "concept_id", "event_ts", "age_at_event").distinct()


def severe_source(src: TableSource, expansion: DataFrame, source: str, small: bool | None = None) -> DataFrame:
    """Distinct ``(person_id, severe_ts)`` of one severe source; null times kept."""
    role = {
        "condition": st.SEVERE_CONDITION,
        "procedure": st.SEVERE_PROCEDURE,
        "observation": st.SEVERE_OBSERVATION,
        "visit": st.SEVERE_VISIT,
    }[source]
    concepts = role_concepts(expansion, (role,)).select("concept_id").distinct()
    return (
        match_events(domain_events(src, source), concepts, small)
        .select("person_id", F.col("event_ts").alias("severe_ts"))
        .distinct()
    )


def severe_exact(src: TableSource, source: str, ids: tuple[int, ...]) -> DataFrame:
    """A severe source matched on exact IDs only (an ``IN`` list pushed into the scan)."""
    return (
        domain_events(src, source)
        .filter(F.col("concept_id").isin(list(ids)))
        .select("person_id", F.col("event_ts").alias("severe_ts"))
        .distinct()
    )


def severe_events(src: TableSource, expansion: DataFrame, study: st.Study = st.DEFAULT_STUDY,
                  small: bool | None = None, conditions: DataFrame | None = None) -> DataFrame:
    """Union of the four severe sources tagged with ``source``; one row per
    distinct ``(source, person_id, severe_ts)``.

    ``conditions`` takes what :func:`study_conditions` found before."""
    frames = []
    for source, cs in zip(st.SEVERE_SOURCES, study.concept_sets[1:]):
        if source == "condition" and conditions is not None:
            df = conditions.where(F.col("role") == st.SEVERE_CONDITION).select("person_id", F.col("event_ts").alias("severe_ts")).distinct()
        elif cs.include_descendants:
            df = severe_source(src, expansion, source, small)
        else:
            df = severe_exact(src, source, cs.ids)
        frames.append(df.select(F.lit(source).alias("source"), "person_id", "severe_ts"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def severe_persons(severe: DataFrame) -> DataFrame:
    """Everyone with a severe event at any time, null time included."""
    return severe.select("person_id").distinct()
