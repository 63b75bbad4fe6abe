"""Credible sets hold the variants that were made to cause the association."""

from __future__ import annotations

import numpy as np

from cohortkit.operators.finemapping import credible_sets, fine_map, regions
from cohortkit.operators.genotypes import packed

PEOPLE = "block_id long, slot int, sample_idx long, father string, mother string, sex int"


def region(seed: int, n_variants: int = 60, n: int = 2000):
    """Calls whose neighbours are correlated."""
    rng = np.random.default_rng(seed)
    alleles, calls = rng.random((2, n)) < 0.3, []
    for _ in range(n_variants):
        alleles = np.where(rng.random((2, n)) < 0.15, rng.random((2, n)) < 0.3, alleles)
        calls.append(alleles.sum(0))
    return rng, np.array(calls)


def statistics(calls, y):
    g = (calls - calls.mean(1, keepdims=True)) / calls.std(1, keepdims=True)
    y = (y - y.mean()) / y.std()
    return g @ y / np.sqrt(len(y)), g @ g.T / len(y)


def test_planted_variants_lie_in_the_sets():
    one = two = 0
    for seed in range(20):
        rng, calls = region(seed)
        causal = rng.choice(60, 2, replace=False)
        sets = credible_sets(*statistics(calls, 0.3 * calls[causal[0]] + rng.normal(size=2000)))
        one += len(sets) == 1 and causal[0] in sets[0][0]
        causal = np.array([10, 45])
        sets = credible_sets(*statistics(calls, 0.3 * calls[10] - 0.3 * calls[45] + rng.normal(size=2000)))
        two += len(sets) == 2 and all(any(c in s[0] for s in sets) for c in causal)
    assert one >= 18 and two >= 18


def test_no_set_without_an_effect():
    found = 0
    for seed in range(20):
        rng, calls = region(seed)
        found += bool(credible_sets(*statistics(calls, rng.normal(size=2000))))
    assert found <= 3


def test_regions_and_their_sets(spark):
    rng, calls = region(3, n=600)
    z, _ = statistics(calls, 0.5 * calls[20] + rng.normal(size=600))
    rows = [("EUR", "x", "1", 100 * v, v, float(z[v]), 1.0, 1e-9 if v in (18, 20, 22) else 0.5) for v in range(60)]
    rows += [("EUR", "x", "2", 5, 70, 0.1, 1.0, 0.9), ("EUR", "x", "1", 2000, 71, None, None, None)]
    results = spark.createDataFrame(rows, "group string, condition string, chrom string, pos long, variant_idx long, beta double, se double, p double")
    located = regions(results, 1e-6, 1000)
    assert sorted(map(tuple, located.select("region", "variant_idx").collect())) == [(1800, v) for v in range(8, 33)]
    samples = spark.createDataFrame([(0, i, i, "0", "0", 1) for i in range(600)], PEOPLE)
    records = packed(spark.createDataFrame([(v, 0, calls[v].tolist()) for v in range(60)], "variant_idx long, block_id long, alt_counts array<tinyint>"), samples, "pgen")
    people = spark.createDataFrame([("EUR", i) for i in range(600)] + [("AFR", 3)], "group string, place long")
    found = fine_map(located, records, people, 600).collect()
    assert 20 in {r.variant_idx for r in found} and {r.region for r in found} == {1800}
    assert fine_map(located.limit(0), records, people, 600).count() == 0
