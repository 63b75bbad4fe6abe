"""What happens to people after a starting event, allowing for unequal follow-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.expressions import MICROS_PER_DAY, epoch_micros
from cohortkit.operators.sizing import broadcast_if_small


def _days_since_start(ts: Column) -> Column:
    return F.floor((epoch_micros(ts) - epoch_micros(F.col("start"))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def new_conditions(starts: DataFrame, last_seen: DataFrame, conditions: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Per concept and day after ``start``: people with their first record of it, people at risk, and the cumulative incidence.

    ``starts`` has one row per person (``person_id, start``) and ``last_seen`` the
    end of their follow-up (``person_id, last_ts``), not before the start.
    ``conditions`` (``person_id, concept_id, event_ts``) also count for every
    ancestor of their concept. Whoever has a concept at or before the start is
    never at risk of it. Rows without a concept or a time, and repeated rows, change nothing.

    Numbers at risk are running sums over days: everyone still followed, less
    those who had the concept before. People are added up per concept and day before
    any row is sorted, so the sums run over one row a day however many people there are.
    """
    people = starts.join(last_seen, "person_id").select("person_id", "start", _days_since_start(F.col("last_ts")).alias("end_day"))
    timed = conditions.where("concept_id is not null and event_ts is not null")
    own = timed.groupBy("person_id", "concept_id").agg(F.min("event_ts").alias("first_ts")).join(people, "person_id")
    wider = ancestors.select(F.col("descendant_concept_id").alias("concept_id"), F.col("ancestor_concept_id").alias("wider")).where("wider is not null").distinct()
    above = own.join(broadcast_if_small(wider), "concept_id").withColumn("concept_id", F.col("wider")).drop("wider")
    first = own.unionByName(above).groupBy("person_id", "concept_id", "start", "end_day").agg(F.min("first_ts").alias("first_ts"))

    # someone is no longer at risk from the day after their event, or from day 0 if they had the concept before;
    # from the day after their last record, they are missing among those followed as well
    before = F.col("first_ts") <= F.col("start")
    event_day = _days_since_start(F.col("first_ts"))
    changes = F.array(
        F.struct(F.when(before, 0).otherwise(event_day + 1).alias("day"), F.lit(1).alias("left"), F.lit(0).alias("events")),
        F.struct((F.col("end_day") + 1).alias("day"), F.lit(-1).alias("left"), F.lit(0).alias("events")),
        F.struct(F.when(~before, event_day).alias("day"), F.lit(0).alias("left"), F.lit(1).alias("events")))
    by_day = first.select("concept_id", F.inline(changes)).where("day is not null").groupBy("concept_id", "day").agg(
        F.sum("left").alias("left"), F.sum("events").alias("n_events"))
    up_to_day = Window.partitionBy("concept_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_events = by_day.withColumn("n_left", F.sum("left").over(up_to_day)).where("n_events > 0")

    ends = people.groupBy(F.col("end_day").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = ends.unionByName(with_events.select("day", F.lit(0).cast("bigint").alias("n")).distinct()).groupBy("day").agg(F.sum("n").alias("n"))
    followed = days.select("day", F.sum("n").over(Window.orderBy(F.desc("day"))).alias("n_followed"))  # one row a day

    at_risk = with_events.join(followed, "day").withColumn("n_at_risk", F.col("n_followed") - F.col("n_left"))
    return at_risk.select("concept_id", "day", "n_at_risk", "n_events",
                          (1 - F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(up_to_day)).alias("cumulative_incidence"))
