"""A hand-worked cohort: one person per rule, checked value by value.

All people, events and IDs here are made up for the test.  Concept IDs 901
to 999 are invented; the study seeds keep their usual meaning.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cohortkit import schemas
from cohortkit.plans import cohort_jobs as cj

BASE = dt.datetime(2024, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc)
BORN = dt.datetime(1980, 12, 31, tzinfo=dt.timezone.utc)
INF, PNEU, PANC, GAS = 4266367, 255848, 4192640, 4120302
HIERARCHY = [(INF, 901), (PNEU, 901), (PNEU, 902), (PNEU, PNEU), (132797, 903), (GAS, 903), (132797, 196236),
             (4145647, 911), (4230167, 911), (32037, 921)]

# (person, domain, concept, seconds from BASE or None, age)
EVENTS = [
    (2, "condition", INF, 0, 43), (2, "visit", 32037, 518400, None),
    (3, "condition", INF, 0, 43), (3, "visit", 32037, 518401, None),
    (4, "condition", INF, 0, 43), (4, "visit", 32037, -604799, None),
    (5, "condition", INF, 0, 43), (5, "visit", 32037, -604800, None),
    (6, "condition", INF, 0, 43),
    (7, "condition", 901, 0, 43), (7, "procedure", 911, 0, 43),
    (8, "condition", INF, 0, None), (8, "condition", 132797, 0, 43),
    (9, "condition", INF, 0, 43), (9, "observation", 4148981, None, None),
    (10, "condition", INF, 0, 43), (10, "visit", 921, 0, None),
    (11, "condition", INF, 0, 43), (11, "visit", 32037, 0, None),
    (11, "condition", PNEU, -63072000, 41), (11, "visit", 32037, -63072000, None),
    (12, "condition", 903, 0, 43),
    (15, "condition", PANC, 0, 43), (15, "visit", 32037, 0, None),
    # the same record loaded twice changes nothing
    (2, "condition", INF, 0, 43),
]

# person -> (AGE, INFLUENZA, GROUP_A_STREPTOCOCCAL_INFECTION, PANCREATITIS, PNEUMONIA)
EXPECTED = {
    1: (45, 0, 0, 0, 0), 2: (43, 1, None, None, None), 3: (45, None, None, None, None),
    4: (43, 1, None, None, None), 5: (45, None, None, None, None), 6: (45, 0, 0, 0, 0),
    7: (43, 1, None, None, 1), 8: (None, 1, None, None, None), 9: (45, None, None, None, None),
    10: (45, 0, 0, 0, 0), 11: (41, 1, None, None, 1), 12: (43, None, 1, None, None),
}


def _ts(sec):
    return None if sec is None else BASE + dt.timedelta(seconds=sec)


@pytest.fixture(scope="module")
def hand_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hand"))

    def write(name, rows):
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))

    people = [(i, BORN, "Male", "Man", True) for i in range(1, 13)]
    people += [(13, BORN, "Male", "Woman", True), (14, BORN, "Male", "Man", True), (15, BORN, "Male", "Man", False)]
    write("person", people)
    write("ancestry_prediction", [(i, "eur", "eur", [0.0], [1.0]) for i in range(1, 16) if i != 14])
    write("concept_ancestor", [(a, d, 1, 1) for a, d in HIERARCHY])
    tables = {"condition": [], "procedure": [], "observation": [], "visit": []}
    for n, (pid, dom, cid, sec, age) in enumerate(EVENTS):
        occ = 1000 + n if n < len(EVENTS) - 1 else 1000
        if dom in ("condition", "procedure"):
            tables[dom].append((occ, pid, cid, _ts(sec), age, "name"))
        elif dom == "observation":
            tables[dom].append((occ, pid, cid, _ts(sec), None, "name"))
        else:
            tables[dom].append((occ, pid, cid, _ts(sec), _ts(sec), "name"))
    write("condition_occurrence", tables["condition"])
    write("procedure_occurrence", tables["procedure"])
    write("observation_occurrence", tables["observation"])
    write("visit_occurrence", tables["visit"])
    return root


def test_hand_worked_rows(spark, hand_root):
    df = cj.cohort_covariates(spark, hand_root, as_of="2025-01-01")
    assert df.columns == ["FID", "IID", "AGE", "SEX_AT_BIRTH", "INFLUENZA", "GROUP_A_STREPTOCOCCAL_INFECTION",
                          "PANCREATITIS", "PNEUMONIA", "SUPERPOPULATION"]
    got = {r["IID"]: (r["AGE"], r["INFLUENZA"], r["GROUP_A_STREPTOCOCCAL_INFECTION"], r["PANCREATITIS"], r["PNEUMONIA"])
           for r in df.collect()}
    assert got == EXPECTED
    assert all(r["FID"] == r["IID"] and r["SEX_AT_BIRTH"] == 1 and r["SUPERPOPULATION"] == "EUR" for r in df.collect())


def test_drop_empty_keeps_column_of_ineligible_case(spark, hand_root):
    from cohortkit.plans.cohort import cohort_plan

    assert "PANCREATITIS" in cohort_plan(spark, hand_root, as_of="2025-01-01").observed_phenotypes()


def test_window_is_asymmetric_and_monotone(spark, hand_root):
    rows = {r["days"]: r for r in cj.window_sensitivity(spark, hand_root).collect()}
    assert all(rows[d]["n_case_pairs"] <= rows[d + 1]["n_case_pairs"] for d in range(1, 30))
    pairs7 = cj.case_pairs(spark, hand_root, days=7).count()
    assert rows[7]["n_case_pairs"] == pairs7
    assert cj.case_pairs(spark, hand_root, days=0).count() == 0


def test_no_control_has_severe_event(spark, hand_root):
    cov = cj.cohort_covariates(spark, hand_root, as_of="2025-01-01")
    severe = {r[0] for r in cj.severe_persons(spark, hand_root).collect()}
    for r in cov.collect():
        for lab in ("INFLUENZA", "PNEUMONIA"):
            if r[lab] == 0:
                assert r["IID"] not in severe
