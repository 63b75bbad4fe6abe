"""Mixing sources: targets, repeats and order, on small tables made up here."""

import random

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.mixing import in_training_order, mix, n_words

SCHEMA = "doc_id long, source string, size long, mix string"


def corpus():
    pick = random.Random(5)
    sizes = {"big": 400, "small": 20, "odd": 60, None: 30, "blank": 5}
    rows = [(i, s, 0 if s == "blank" else pick.randint(0, 40), "clash") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return rows + [rows[0], rows[0], (None, "big", 7, None), (None, "big", None, None), (9999, "big", 5000, None)]


SCHEDULES = [("big", 0.0, 7.0), ("big", 1.0, 3.0), ("small", 0.0, 2.0), ("small", 0.5, 2.0), ("small", 1.0, 2.0),
             ("odd", 0.0, 0.0), ("odd", 1.0, 2.0), (None, 0.0, 5.0), (None, 1.0, 5.0), ("absent", 0.0, 9.0), ("absent", 1.0, 9.0)]


def plain_targets(sizes, weights, total, most):
    """Share out, cap, share the rest again, until nobody is above the limit."""
    capped = set()
    while True:
        rest, open_weight = total - sum(most * sizes[s] for s in capped), sum(w for s, w in weights.items() if s not in capped)
        now = {s: most * sizes[s] if s in capped else rest * w / open_weight for s, w in weights.items()}
        over = {s for s in now if now[s] > most * sizes[s] + 1e-9}
        if not over:
            return now
        capped |= over


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    return docs, spark.createDataFrame(SCHEDULES, "source string, at double, weight double")


def test_sources_reach_their_targets(mixed):
    docs, schedules = mixed
    rows = mix(docs, schedules).collect()
    assert len(rows) == len(corpus())
    sizes = {s: sum(r[2] or 0 for r in corpus() if r[1] == s) for s in {r[1] for r in corpus()}}
    want = plain_targets(sizes, {"big": 5, "small": 2, "odd": 1, None: 5}, 1.5 * sum(sizes.values()), 2)
    for source, size in sizes.items():
        of = [r.mix for r in rows if r.source == source]
        assert {m.source_size for m in of} == {size}
        assert of[0].target == pytest.approx(want.get(source, 0))
        assert sum(m.taken for m in of) == pytest.approx(of[0].target, abs=0.51)
        assert all(m.taken == sum(p.words for p in m.passes) <= 2 * m.size for m in of)


def test_reruns_agree_however_the_rows_are_split(spark, mixed):
    docs, schedules = mixed
    first = sorted(map(str, mix(docs, schedules).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(map(str, mix(docs.repartition(7), schedules).collect())) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_the_mixture_follows_the_schedules_over_time(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "fades").otherwise("grows").alias("source"),
                                    F.lit(10).alias("size"))
    ends = [("fades", 0.0, 2.0), ("fades", 1.0, 0.0), ("grows", 0.0, 0.0), ("grows", 1.0, 2.0)]
    order = in_training_order(mix(docs, spark.createDataFrame(ends, "source string, at double, weight double"), budget=1.0)).collect()
    times = [r.mix.time for r in order]
    assert times == sorted(times) and len(order) == 6000
    for low in (0.1, 0.5, 0.9):
        near = [r.source for r in order if abs(r.mix.time - low) < 0.05]
        assert near.count("fades") / len(near) == pytest.approx(1 - low, abs=0.03)


def test_words_and_empty_tables(spark, mixed):
    texts = [(None, 0), ("", 0), (" \t\r\n", 0), ("a", 1), ("a b c\x0bd\x1fe", 3), ("é " * 70_000, 70_000)]
    found = spark.createDataFrame(texts, "text string, want long").select(n_words("text").alias("n"), "want").collect()
    assert all(r.n == r.want for r in found)
    empty = mix(spark.createDataFrame([], SCHEMA), mixed[1])
    assert empty.collect() == [] and empty.columns == ["doc_id", "source", "size", "mix"]
