"""Matched controls equal a plain walk through all pairs in order."""

from __future__ import annotations

import math
import random

import pytest

from cohortkit.operators import matching
from cohortkit.operators.matching import match_controls, people_with_features
from cohortkit.plans import cohort_jobs
from cohortkit.plans.cohort import cohort_plan
from cohortkit.session import materialise
from conftest import AS_OF, sf_dir


def walked(people, labels, k):
    found = {}
    for label in labels:
        pairs = []
        for a in people:
            for b in people:
                if a[label] == 1 and b[label] == 0 and a["sex"] == b["sex"]:
                    distance = math.sqrt(sum((x - y) * (x - y) for x, y in zip(a["features"], b["features"])))
                    pairs.append((abs(a["age"] - b["age"]), distance, a["person_id"], b["person_id"]))
        used, served = set(), {}
        for gap, distance, case, control in sorted(pairs):
            if served.get(case, 0) < k and control not in used:
                used.add(control)
                served[case] = served.get(case, 0) + 1
                found[label, control] = (case, gap, pytest.approx(distance))
    return found


def matched(df):
    rows = df.collect()
    found = {(r["condition"], r["control_id"]): (r["case_id"], r["age_gap"], r["pca_distance"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("share_of_cases", [0.1, 0.5])  # enough controls for everyone, and too few
def test_equals_a_plain_walk(spark, share_of_cases):
    rng = random.Random(4)
    # few ages and features, so that many pairs tie
    rows = [(i, rng.randint(40, 46), rng.randint(0, 1), [float(rng.randint(0, 2)), float(rng.randint(0, 2))],
             int(rng.random() < share_of_cases), rng.choice([0, 1, None])) for i in range(90)]
    people = spark.createDataFrame(rows, "person_id long, age long, sex int, features array<double>, a int, b int")
    assert matched(match_controls(people, ("a", "b"), 2, 2)) == walked(people.collect(), ("a", "b"), 2)


def test_no_cases(spark):
    people = spark.createDataFrame([(1, 40, 0, [0.0], 0)], "person_id long, age long, sex int, features array<double>, a int")
    assert match_controls(people, ("a",), 4, 1).count() == 0


def test_people_need_an_age_and_one_set_of_features(spark):
    covariates = spark.createDataFrame([(i, None if i == 5 else 50, 1, 0) for i in (1, 1, 2, 3, 4, 5, 6)], "IID long, AGE long, SEX_AT_BIRTH int, a int")
    features = [(1, [1.0]), (1, [1.0]), (2, [1.0]), (2, [2.0]), (3, [float("nan")]), (4, None), (4, [1.0]), (5, [1.0]), (6, [None])]
    predictions = spark.createDataFrame(features, "research_id long, pca_features array<double>")
    assert [r["person_id"] for r in people_with_features(covariates, predictions, ("a",), 1).collect()] == [1]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_over_the_tables(spark, tables):
    plan = cohort_plan(spark, sf_dir(tables), as_of=AS_OF)
    people = people_with_features(plan.covariates_all_phenotypes(), plan.src.ancestry_prediction(), cohort_jobs.LABELS).collect()
    want = walked(people, cohort_jobs.LABELS, 4)
    assert want and matched(cohort_jobs.matched_controls(spark, sf_dir(tables), as_of=AS_OF)) == want


def test_people_who_want_the_same_controls_are_matched_together(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(matching, "materialise", lambda df: kept.append(df) or materialise(df))
    rows = [(i, 40, 1, [0.0], int(i % 5 == 0)) for i in range(150)] + [(1000 + i, 41 + i % 2, 1, [1.0], int(i % 2)) for i in range(8)]
    people = spark.createDataFrame(rows, "person_id long, age long, sex int, features array<double>, a int")
    assert matched(match_controls(people, ("a",), 5, 1)) == walked(people.collect(), ("a",), 5)
    assert len(kept) <= 5  # all equal cases of an age at once, not one after the other
