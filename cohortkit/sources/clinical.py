"""The four event tables as one long event table.

Each domain keeps its own ID, person, concept and time columns; the scan maps
them to ``(domain, occurrence_id, person_id, concept_id, event_ts,
age_at_event)``.  Observation and visit rows carry no age.  Filters on
``domain`` or ``concept_id`` applied later are pushed into each branch of the
union and from there into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.tables import TableSource

# domain -> (table, id column, concept column, time column, age column or None)
DOMAIN_COLUMNS = {
    "condition": ("condition_occurrence", "condition_occurrence_id", "condition_concept_id",
                  "condition_start_datetime", "age_at_occurrence"),
    "procedure": ("procedure_occurrence", "procedure_occurrence_id", "procedure_concept_id",
                  "procedure_datetime", "age_at_occurrence"),
    "observation": ("observation_occurrence", "observation_id", "observation_concept_id",
                    "observation_datetime", None),
    "visit": ("visit_occurrence", "visit_occurrence_id", "visit_concept_id", "visit_start_datetime", None),
}
DOMAINS = tuple(DOMAIN_COLUMNS)


def domain_events(src: TableSource, domain: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One domain in the common event layout; ``extra`` source columns pass through."""
    table, id_col, concept_col, ts_col, age_col = DOMAIN_COLUMNS[domain]
    df = src.read(table)
    age: Column = F.col(age_col) if age_col else F.lit(None).cast("bigint")
    return df.select(
        F.lit(domain).alias("domain"),
        F.col(id_col).alias("occurrence_id"),
        F.col("person_id"),
        F.col(concept_col).alias("concept_id"),
        F.col(ts_col).alias("event_ts"),
        age.alias("age_at_event"),
        *[F.col(c) for c in extra],
    )


def clinical_scan(src: TableSource, domains: tuple[str, ...] = DOMAINS) -> DataFrame:
    """All event rows of the given domains, repeated rows kept."""
    frames = [domain_events(src, d) for d in domains]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
