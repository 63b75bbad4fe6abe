"""Matching phenotype events to severe events of the same person in time.

A phenotype event at time ``c`` matches a severe event at ``s`` when the gap
``c - s`` floored to whole days has absolute value below ``N``, that is
``c - N days < s <= c + (N - 1) days``.  The window is deliberately
asymmetric; ``N <= 0`` matches nothing.

Spark has no range index, so a plain ``person_id`` join with the window as a
residual condition compares every pair of one person's events, and a person
with many events becomes one huge task.  We add a time bucket of ``N`` days
to the join key: every phenotype event gets the one bucket of its own time,
and every severe event is copied to the (at most three) buckets that a
matching phenotype time can fall into.  The join key ``(person_id, bucket)``
then bounds each group by the events of one person within a few days, and
adaptive execution can still split a hot key.  The phenotype side is never
copied, so the left semi join returns each matching phenotype row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.expressions import MICROS_PER_DAY, epoch_micros, within_day_window


def _bucket(us, width):
    return F.floor(us / F.lit(width)).cast("bigint")


def temporal_overlap(labelled: DataFrame, severe: DataFrame, days: int = 7) -> DataFrame:
    """Rows of ``labelled`` with at least one severe event of the same person
    inside the day window; columns of ``labelled`` unchanged."""
    cols = labelled.columns
    if days <= 0:
        return labelled.filter(F.lit(False))
    width = days * MICROS_PER_DAY
    times = (
        severe.filter(F.col("severe_ts").isNotNull())
        .select(F.col("person_id").alias("s_person_id"), "severe_ts")
        .distinct()
    )
    s_us = epoch_micros(F.col("severe_ts"))
    low = _bucket(s_us - F.lit((days - 1) * MICROS_PER_DAY), width)
    high = _bucket(s_us + F.lit(width), width)
    severe_b = times.select(
        "s_person_id", "severe_ts", F.explode(F.sequence(low, high)).alias("s_bucket")
    )
    cond = labelled.filter(F.col("event_ts").isNotNull()).withColumn(
        "c_bucket", _bucket(epoch_micros(F.col("event_ts")), width)
    )
    on = (
        (F.col("person_id") == F.col("s_person_id"))
        & (F.col("c_bucket") == F.col("s_bucket"))
        & within_day_window(F.col("event_ts"), F.col("severe_ts"), days)
    )
    return cond.join(severe_b, on, "left_semi").select(*cols)


def case_pairs(overlap: DataFrame) -> DataFrame:
    """Distinct ``(person_id, condition)``: who is a case of which phenotype."""
    return overlap.select("person_id", "condition").distinct()


def condition_onset_age(overlap: DataFrame) -> DataFrame:
    """Earliest matched age per case and phenotype; nulls skipped."""
    return overlap.groupBy("person_id", "condition").agg(F.min("age_at_event").alias("onset_age"))


def person_onset_age(overlap: DataFrame) -> DataFrame:
    """Earliest matched age per case person across phenotypes."""
    return overlap.groupBy("person_id").agg(F.min("age_at_event").alias("onset_age"))
