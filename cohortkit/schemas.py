"""Explicit schemas of the source tables and of the tables the jobs publish.

Sources are always read with these schemas, never inferred, so a stray file
cannot change a column type half way through a run.
"""

from pyspark.sql import types as T

L, I, S, TS, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BooleanType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PERSON = _struct(
    ("person_id", L), ("date_of_birth", TS), ("sex_at_birth", S), ("gender", S), ("has_ehr_data", B)
)
CONDITION_OCCURRENCE = _struct(
    ("condition_occurrence_id", L), ("person_id", L), ("condition_concept_id", L),
    ("condition_start_datetime", TS), ("age_at_occurrence", L), ("standard_concept_name", S),
)
PROCEDURE_OCCURRENCE = _struct(
    ("procedure_occurrence_id", L), ("person_id", L), ("procedure_concept_id", L),
    ("procedure_datetime", TS), ("age_at_occurrence", L), ("standard_concept_name", S),
)
OBSERVATION_OCCURRENCE = _struct(
    ("observation_id", L), ("person_id", L), ("observation_concept_id", L),
    ("observation_datetime", TS), ("value_as_string", S), ("standard_concept_name", S),
)
VISIT_OCCURRENCE = _struct(
    ("visit_occurrence_id", L), ("person_id", L), ("visit_concept_id", L),
    ("visit_start_datetime", TS), ("visit_end_datetime", TS), ("standard_concept_name", S),
)
CONCEPT = _struct(
    ("concept_id", L), ("concept_name", S), ("domain_id", S), ("vocabulary_id", S),
    ("concept_code", S), ("standard_concept", S),
)
CONCEPT_ANCESTOR = _struct(
    ("ancestor_concept_id", L), ("descendant_concept_id", L),
    ("min_levels_of_separation", I), ("max_levels_of_separation", I),
)
ANCESTRY_PREDICTION = _struct(
    ("research_id", L), ("ancestry_pred", S), ("ancestry_pred_other", S),
    ("pca_features", T.ArrayType(D)), ("probabilities", T.ArrayType(D)),
)
VARIANT = _struct(
    ("variant_idx", L), ("platform", S), ("chrom", S), ("pos", L), ("id", S), ("ref", S), ("alt", S), ("cm", D)
)
GENOTYPE_SAMPLE = _struct(
    ("sample_idx", L), ("platform", S), ("block_id", L), ("slot", I), ("fid", S), ("iid", S),
    ("father", S), ("mother", S), ("sex", I),
)
GENOTYPE_ROW = _struct(("variant_idx", L), ("block_id", L), ("alt_counts", T.ArrayType(T.ByteType())))

TABLE_SCHEMAS = {
    "person": PERSON,
    "condition_occurrence": CONDITION_OCCURRENCE,
    "procedure_occurrence": PROCEDURE_OCCURRENCE,
    "observation_occurrence": OBSERVATION_OCCURRENCE,
    "visit_occurrence": VISIT_OCCURRENCE,
    "concept": CONCEPT,
    "concept_ancestor": CONCEPT_ANCESTOR,
    "ancestry_prediction": ANCESTRY_PREDICTION,
    "variant": VARIANT,
    "genotype_sample": GENOTYPE_SAMPLE,
    "genotype_row": GENOTYPE_ROW,
}

# The long event table every clinical operator works on.
CLINICAL_EVENT = _struct(
    ("domain", S), ("occurrence_id", L), ("person_id", L), ("concept_id", L), ("event_ts", TS), ("age_at_event", L)
)
