"""Incidence after a starting event equals an example worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.operators.followup import new_conditions


def day(n, hours=0):
    return dt.datetime(2020, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n, hours=hours)


def test_incidence_with_unequal_follow_up(spark):
    starts = spark.createDataFrame([(p, day(0)) for p in range(1, 5)], "person_id long, start timestamp")
    # person 2 is followed for five days only; person 4 had the condition before
    last = spark.createDataFrame([(1, day(30)), (2, day(5)), (3, day(10, 5)), (4, day(30))], "person_id long, last_ts timestamp")
    events = [(1, 7, day(2, 3)), (1, 7, day(2, 3)), (1, 8, day(9)), (3, 8, day(10, 5)), (4, 8, day(0)), (4, 7, day(3)), (2, None, day(1)), (2, 7, None), (9, 7, day(1))]
    conditions = spark.createDataFrame(events, "person_id long, concept_id long, event_ts timestamp")
    # 8 is a subtype of 7; the pair is repeated
    ancestors = spark.createDataFrame([(7, 8), (7, 8)], "ancestor_concept_id long, descendant_concept_id long")
    got = sorted(map(tuple, new_conditions(starts, last, conditions, ancestors).collect()))
    assert [r[:4] for r in got] == [(7, 2, 3, 1), (7, 10, 1, 1), (8, 9, 2, 1), (8, 10, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([1 / 3, 1, 1 / 2, 1])


def test_nobody_to_follow(spark):
    none = spark.createDataFrame([], "person_id long, start timestamp")
    last = spark.createDataFrame([], "person_id long, last_ts timestamp")
    conditions = spark.createDataFrame([(1, 7, day(1))], "person_id long, concept_id long, event_ts timestamp")
    ancestors = spark.createDataFrame([], "ancestor_concept_id long, descendant_concept_id long")
    assert new_conditions(none, last, conditions, ancestors).count() == 0
