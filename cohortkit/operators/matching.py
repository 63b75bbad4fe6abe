"""Controls matched to cases by sex, age and genetic ancestry."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import materialise, ship_package

PAIRS = "condition string, sex int, case_age long, control_age long, case_id long, control_id long, pca_distance double"
CELLS = "condition string, sex int, age long, value int, task long, gap long"
_NEAREST_AT_ONCE = 64


def people_with_features(covariates: DataFrame, predictions: DataFrame, labels: tuple[str, ...], n_features: int = 16) -> DataFrame:
    """``person_id, age, sex, features`` and the ``labels`` of people with an age and one set of finite features.

    Repeated rows count once; people whose ancestry rows disagree are left out.
    """
    features = F.col("pca_features")
    known = predictions.groupBy(F.col("research_id").alias("person_id")).agg(
        F.min(features).alias("features"), F.max(features).alias("other"), F.count_if(features.isNull()).alias("unknown"))
    finite = F.forall("features", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    known = known.where((F.col("unknown") == 0) & (F.col("features") == F.col("other")) & (F.size("features") == n_features) & finite)
    person = F.struct(F.col("AGE").alias("age"), F.col("SEX_AT_BIRTH").alias("sex"), *labels)
    once = covariates.where("AGE is not null").groupBy(F.col("IID").alias("person_id")).agg(F.min(person).alias("p"))
    return once.select("person_id", "p.*").join(known.select("person_id", "features"), "person_id")


def nearest_pairs(cases: pd.DataFrame, controls: pd.DataFrame, gap: int) -> list[tuple[int, int, float]]:
    """Row numbers and distance of the pairs taken, going by distance, case and control through all whose ages differ by ``gap``.

    Both have ``age, features`` and the number ``left`` to match, in order of ID. A
    case holds its next few nearest controls only, so memory doesn't grow with the number of pairs.
    """
    ages, free, left = controls["age"].to_numpy(), np.ones(len(controls), bool), cases["left"].tolist()
    columns = np.stack(controls["features"].tolist()).T
    in_reach = {age: np.flatnonzero(np.abs(ages - age) == gap) for age in cases["age"].unique()}
    own_ages, own_features = cases["age"].tolist(), cases["features"].tolist()
    ahead: list[list[tuple[float, int]]] = [[] for _ in own_ages]
    heap: list[tuple[float, int, int]] = []

    def ask(case: int) -> None:
        while ahead[case] and not free[ahead[case][-1][1]]:
            ahead[case].pop()
        if not ahead[case]:
            near = in_reach[own_ages[case]]
            near = near[free[near]]
            squares = np.zeros(len(near))
            for column, own in zip(columns, own_features[case]):
                squares += (own - column[near]) ** 2
            distance = np.sqrt(squares)
            if len(near) > _NEAREST_AT_ONCE:
                some = distance <= np.partition(distance, _NEAREST_AT_ONCE)[_NEAREST_AT_ONCE]
                near, distance = near[some], distance[some]
            order = np.lexsort((near, distance))[:_NEAREST_AT_ONCE][::-1]
            ahead[case] = list(zip(distance[order].tolist(), near[order].tolist()))
        if ahead[case]:
            distance, control = ahead[case].pop()
            heapq.heappush(heap, (distance, case, control))

    for case in range(len(left)):
        ask(case)
    taken = []
    while heap:
        distance, case, control = heapq.heappop(heap)
        if free[control]:
            free[control] = False
            left[case] -= 1
            taken.append((case, control, distance))
        if left[case]:
            ask(case)
    return taken


def next_cells(wanted: dict[int, int], free: dict[int, int]) -> list[tuple[int, list[int], list[int]]]:
    """Which ages can be matched now: age gap, ages of cases and ages of controls that compete for one another.

    ``wanted`` and ``free`` count controls per age. Ages are ready if all of them are
    nearest to each other, so that no closer pair can still change who is taken.
    """
    cases, controls = ([age for age, n in side.items() if n] for side in (wanted, free))
    if not cases or not controls:
        return []
    of_case = {a: min(abs(a - b) for b in controls) for a in cases}
    of_control = {b: min(abs(a - b) for a in cases) for b in controls}
    ready, seen = [], set()
    for start in cases:
        if start in seen:
            continue
        gap, todo, own, other, complete = of_case[start], [start], {start}, set(), True
        while todo:
            a = todo.pop()
            for b in {a - gap, a + gap} & of_control.keys():
                if of_control[b] != gap:
                    complete = False
                    continue
                other.add(b)
                more = {x for x in (b - gap, b + gap) if x in of_case} - own
                complete = complete and all(of_case[x] == gap for x in more)
                more = {x for x in more if of_case[x] == gap}
                own |= more
                todo += more
        seen |= own
        if complete:
            ready.append((gap, sorted(own), sorted(other)))
    return ready


def match_controls(people: DataFrame, labels: tuple[str, ...], k: int = 4, n_features: int = 16) -> DataFrame:
    """``condition, case_id, control_id, age_gap, pca_distance``: up to ``k`` controls for every case.

    Going through all pairs of equal sex by age gap, distance, case and control,
    a pair is taken if its case still needs controls and its control is unused
    for that condition. People of one age are matched among themselves first, each
    age in a task of its own. That leaves an age without open cases or without free
    controls, and those left look at the next nearest age that has some. Only counts per age decide what is next.
    """
    spark = people.sparkSession
    ship_package(spark)
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("condition"), F.col(c).cast("int").alias("value")) for c in labels))).alias("v")
    known = materialise(people.where(F.size("features") == n_features).select(
        "person_id", F.col("age").cast("bigint").alias("age"), F.col("sex").cast("int").alias("sex"), "features", *labels))
    everyone = known.select(values, "person_id", "age", "sex", "features").select("v.*", "person_id", "age", "sex", "features").where(
        "value in (0, 1) and sex is not null")

    wanted, free = defaultdict(dict), defaultdict(dict)
    for r in everyone.groupBy("condition", "sex", "age", "value").count().toLocalIterator():  # one row per age
        (wanted if r["value"] else free)[r["condition"], r["sex"]][r["age"]] = r["count"] * (k if r["value"] else 1)

    def match(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("person_id")
        cases, controls = (rows[rows["value"] == v].reset_index(drop=True) for v in (1, 0))
        taken = nearest_pairs(cases, controls, int(rows["gap"].iloc[0])) if len(cases) and len(controls) else []
        a, b = ([t[i] for t in taken] for i in (0, 1))
        return pd.DataFrame({
            "condition": rows["condition"].iloc[0], "sex": rows["sex"].iloc[0], "case_age": cases["age"].to_numpy()[a], "control_age": controls["age"].to_numpy()[b],
            "case_id": cases["person_id"].to_numpy()[a], "control_id": controls["person_id"].to_numpy()[b], "pca_distance": [t[2] for t in taken]})

    matches = spark.createDataFrame([], PAIRS)
    while True:
        cells = []
        for group in wanted:
            for gap, of_cases, of_controls in next_cells(wanted[group], free[group]):
                task = len(cells)
                cells += [(*group, age, value, task, gap) for value, ages in ((1, of_cases), (0, of_controls)) for age in ages]
        if not cells:
            return matches.select("condition", "case_id", "control_id", F.abs(F.col("case_age") - F.col("control_age")).alias("age_gap"), "pca_distance")
        done = matches.select("condition", F.explode(F.array("case_id", "control_id")).alias("person_id")).groupBy("condition", "person_id").count()
        asking = everyone.join(F.broadcast(spark.createDataFrame(cells, CELLS)), ["condition", "sex", "age", "value"]).join(
            done, ["condition", "person_id"], "left").withColumn("left", F.when(F.col("value") == 1, k).otherwise(1) - F.coalesce("count", F.lit(0)))
        new = materialise(asking.where("left > 0").drop("count").groupBy("task").applyInPandas(match, PAIRS))
        for r in new.groupBy("condition", "sex", "case_age", "control_age").count().toLocalIterator():  # one row per pair of ages
            wanted[r["condition"], r["sex"]][r["case_age"]] -= r["count"]
            free[r["condition"], r["sex"]][r["control_age"]] -= r["count"]
        matches = matches.unionByName(new)
