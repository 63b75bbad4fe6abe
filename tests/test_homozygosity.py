"""Runs of homozygosity equal a plain scan, wherever the stretches are cut."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.operators.genotypes import packed
from cohortkit.operators.homozygosity import homozygous_runs, pieces_of

PEOPLE = "block_id long, slot int, sample_idx long, father string, mother string, sex int"


def scan(calls, pos, least):
    run = []
    for c, p in [*zip(calls, pos), (1, 0)]:
        if c == 1:
            if run and run[-1] - run[0] >= least:
                yield run[0], run[-1], len(run)
            run = []
        elif c != 3:
            run.append(int(p))


@pytest.mark.parametrize("stretch", [37, 400, 10**9])
def test_runs_equal_a_plain_scan(spark, stretch):
    rng, n_variants, n = np.random.default_rng(9), 240, 21
    share = rng.choice([0.02, 0.1, 0.4], n)
    calls = np.where(rng.random((n_variants, n)) < share, 1, rng.choice([0, 2, 3], (n_variants, n), p=[0.6, 0.3, 0.1]))
    calls[:, 5], calls[:, 6] = 3, 0  # never called; one run from end to end
    pos = rng.integers(0, 2000, n_variants)
    chrom = np.where(np.arange(n_variants) < 150, "1", "2")
    samples = spark.createDataFrame([(0, i, i, "0", "0", 1) for i in range(n)], PEOPLE)
    rows = spark.createDataFrame([(v, 0, [None if c == 3 else int(c) for c in calls[v]]) for v in range(n_variants)],
                                 "variant_idx long, block_id long, alt_counts array<tinyint>")
    variants = spark.createDataFrame([(v, str(chrom[v]), int(pos[v])) for v in range(n_variants)], "variant_idx long, chrom string, pos long")
    want = []
    for c in ("1", "2"):
        own = np.flatnonzero(chrom == c)
        own = own[np.lexsort((own, pos[own]))]
        want += [(i, c, *run) for i in range(n) for run in scan(calls[own, i], pos[own], 60)]
    found = homozygous_runs(variants, packed(rows, samples, "pgen"), n, 60, stretch, tile=8)
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 50


def test_a_tile_of_samples_is_cut_at_once():
    calls = np.array([[0, 2, 3, 0, 1, 2], [1, 1, 3, 3, 1, 1], [3, 0, 0, 0, 0, 3]], np.uint8)
    found = pieces_of(calls, np.arange(1, 7))
    assert found.to_numpy().tolist() == [[0, 0, 1, 1, 4, 3], [0, 1, 1, 6, 6, 1], [2, 0, 0, 2, 5, 4]]
