"""Association tests against a plain fit in NumPy, and pooling by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortkit.functions.tails import chi_square_tail
from cohortkit.operators.association import PRIOR_DEVIATION, combined, score_tests, standardised
from cohortkit.operators.genotypes import packed

PEOPLE = "block_id long, slot int, sample_idx long, father string, mother string, sex int"


def plain_fit(x, y):
    """Logistic regression by small steps on all rows at once, with the prior on all coefficients but the first."""
    beta, prior = np.zeros(x.shape[1]), np.diag([0.0, *[PRIOR_DEVIATION**-2] * (x.shape[1] - 1)])
    for _ in range(400):
        mu = 1 / (1 + np.exp(-x @ beta))
        w = mu * (1 - mu)
        beta += 0.5 * np.linalg.solve((x * w[:, None]).T @ x + prior, x.T @ (y - mu) - prior @ beta)
    return mu, w


def plain_test(x, y, g):
    mu, w = plain_fit(x, y)
    root = np.sqrt(w)[:, None]
    left_over = g * root[:, 0] - root * x @ np.linalg.lstsq(root * x, g * root[:, 0], rcond=None)[0]
    score, spread = left_over @ ((y - mu) / root[:, 0]), left_over @ left_over
    return score / spread, 1 / math.sqrt(spread), math.erfc(abs(score) / math.sqrt(2 * spread))


def test_tests_equal_a_plain_fit(spark):
    rng, n, n_variants = np.random.default_rng(6), 260, 30
    group = np.where(np.arange(n) % 3 == 0, "AFR", "EUR")
    age, sex = rng.normal(60, 9, n), rng.integers(0, 2, n)
    calls = rng.binomial(2, rng.uniform(0.02, 0.5, (n_variants, 1)), (n_variants, n))
    calls[rng.random(calls.shape) < 0.04] = 3
    calls[3], calls[4] = 0, sex  # never varies; explained by sex
    sick = (rng.random(n) < 1 / (1 + np.exp(-(age - 62) / 9 - 0.9 * np.where(calls[0] < 3, calls[0], 0) + 1))).astype(int)
    rare = np.where(age > np.sort(age)[-7], 1, 0)  # set apart by age alone
    status = [None if i % 11 == 0 else int(s) for i, s in enumerate(sick)]

    samples = spark.createDataFrame([(i // 100, i % 100, i, "0", "0", 1) for i in range(n)], PEOPLE)
    rows = spark.createDataFrame([(v, b, [None if c == 3 else int(c) for c in calls[v, b * 100:(b + 1) * 100]])
                                  for v in range(n_variants) for b in range(3)], "variant_idx long, block_id long, alt_counts array<tinyint>")
    people = spark.createDataFrame([(i, str(group[i]), status[i], int(rare[i]), 1 if group[i] == "EUR" else 0, float(age[i]), int(sex[i]), 4.0) for i in range(n)]
                                   + [(0, "EUR", 1, 1, 1, None, 1, 4.0)],
                                   "place long, group string, sick int, rare int, same int, age double, sex int, fixed double")
    ready = standardised(people, ["age", "sex", "fixed"], ["place", "group", "sick", "rare", "same"])
    found = {(r.group, r.condition, r.variant_idx): r for r in
             score_tests(packed(rows, samples, "pgen"), ready, ["sick", "rare", "same"], n, 0.01, variants_per_task=7).collect()}
    assert {k[1] for k in found} == {"sick", "rare"}  # a condition that all or none of a group have can't be tested

    x = np.stack([np.ones(n), (age - age.mean()) / age.std(), (sex - sex.mean()) / sex.std()], axis=1)
    tested = 0
    for g in ("AFR", "EUR"):
        own = group == g
        for v in range(n_variants):
            copies = calls[v].astype(float)
            mean = copies[own & (calls[v] < 3)].mean()
            copies[calls[v] == 3] = mean
            for name, y in (("sick", np.array([np.nan if s is None else s for s in status])), ("rare", rare.astype(float))):
                r = found.pop((g, name, v), None)
                use = own & ~np.isnan(y)
                if min(mean, 2 - mean) / 2 < 0.01 or not y[use].any():
                    assert r is None
                    continue
                assert (r.n_cases, r.n_controls) == (int(y[use].sum()), int((1 - y[use]).sum())) and r.alt_freq == pytest.approx(mean / 2, rel=1e-5)
                if v == 4:
                    assert r.p is None and r.beta is None
                    continue
                assert (r.beta, r.se, r.p) == pytest.approx(plain_test(x[use], y[use], copies[use]), rel=2e-3)
                tested += 1
    assert not found and tested > 80


def test_every_range_of_variants_meets_the_people(spark):
    """Also when each range lies in a partition of its own, as in large tables."""
    n, n_variants, setting = 40, 12, "spark.sql.adaptive.coalescePartitions.enabled"
    samples = spark.createDataFrame([(0, i, i, "0", "0", 1) for i in range(n)], PEOPLE)
    rows = spark.createDataFrame([(v, 0, [(i + v) % 3 for i in range(n)]) for v in range(n_variants)], "variant_idx long, block_id long, alt_counts array<tinyint>")
    people = spark.createDataFrame([(i, "EUR", i % 2, [1.0]) for i in range(n)], "place long, group string, sick int, x array<double>")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = score_tests(packed(rows, samples, "pgen"), people, ["sick"], n, variants_per_task=1).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.variant_idx for r in found) == list(range(n_variants))


def test_pooling_by_hand(spark):
    rows = [("EUR", "x", "1", 5, "A", "G", 0.2, 0.1), ("AFR", "x", "1", 5, "G", "A", -0.5, 0.2), ("EAS", "x", "1", 5, "A", "G", None, None),
            ("EUR", "x", "1", 9, "T", "C", 0.3, 0.1)]
    both, one = combined(spark.createDataFrame(rows, "group string, condition string, chrom string, pos long, ref string, alt string, beta double, se double")
                         ).orderBy("pos").collect()
    # weights 100 and 25: (20 + 12.5) / 125; q = 4 + 6.25 - 32.5 ** 2 / 125
    assert (both.n_groups, both.alt, both.beta, both.se, both.q) == (2, "G", pytest.approx(0.26), pytest.approx(125 ** -0.5), pytest.approx(1.8))
    assert (both.p, both.q_p, both.i2) == pytest.approx((math.erfc(0.26 * math.sqrt(62.5)), math.erfc(math.sqrt(0.9)), 0.8 / 1.8))
    assert (one.ref, one.alt, one.beta, one.n_groups, one.q_p, one.i2) == ("C", "T", pytest.approx(-0.3), 1, None, None)


def test_chi_square_tails():
    assert chi_square_tail(3.841458820694124, 1) == pytest.approx(0.05)
    assert chi_square_tail(5.991464547107979, 2) == pytest.approx(0.05)
    assert chi_square_tail(11.070497693516351, 5) == pytest.approx(0.05)
    assert chi_square_tail(12.591587243743977, 6) == pytest.approx(0.05)
    assert chi_square_tail(0, 3) == 1
