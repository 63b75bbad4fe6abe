"""Exact Hardy-Weinberg p-values against rational arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction
from math import factorial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.functions.hwe import hwe_p, x_hwe_log_p


def exact_p(hom_ref: int, het: int, hom_alt: int) -> float:
    n = hom_ref + het + hom_alt
    if n == 0:
        return 1.0
    k = min(2 * hom_ref + het, 2 * hom_alt + het)
    w = {}
    for x in range(k % 2, k + 1, 2):
        a = (k - x) // 2
        w[x] = Fraction(2 ** x, factorial(x) * factorial(a) * factorial(n - x - a))
    obs = w[het]
    return float(sum(v for v in w.values() if v <= obs) / sum(w.values()))


@pytest.mark.parametrize("counts,expected", [
    ((25, 50, 25), 1.0),
    ((100, 0, 0), 1.0),
    ((1, 0, 1), 0.3333333333333333),
    ((14, 57, 50), 0.8422797565707926),
    ((83, 13, 4), 0.010293433548874797),
    ((50, 0, 50), 1.114224180581451e-30),
    ((100, 0, 100), 8.795173943032362e-61),
    ((0, 200, 0), 1.648805572164224e-59),
    ((0, 0, 0), 1.0),
])
def test_worked_examples(counts, expected):
    assert hwe_p(*counts) == pytest.approx(expected, rel=1e-9)


def test_limit_edges():
    assert hwe_p(50, 0, 50) >= 1e-30
    assert hwe_p(100, 0, 100) < 1e-30


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 60), st.integers(0, 60), st.integers(0, 60))
def test_matches_fractions_and_is_symmetric(hr, het, ha):
    p = hwe_p(hr, het, ha)
    assert p == pytest.approx(exact_p(hr, het, ha), rel=1e-7, abs=1e-300)
    assert hwe_p(ha, het, hr) == pytest.approx(p, rel=1e-12)


@pytest.mark.parametrize("counts,expected", [
    ((25, 50, 25, 50, 50), 1.0), ((25, 50, 25, 90, 10), 5.225057340930836e-12),
    ((50, 0, 50, 50, 50), 2.7549185778201353e-30), ((83, 13, 4, 0, 0), 0.010293433548874797), ((0, 0, 0, 0, 0), 1.0),
])
def test_x_reference_values(counts, expected):
    assert math.exp(x_hwe_log_p(*counts)) == pytest.approx(expected, rel=1e-9)


@given(*[st.integers(0, 9)] * 5)
def test_x_equals_the_sum_over_all_outcomes(hom_ref, het, hom_alt, male_ref, male_alt):
    def weight(*counts):
        return Fraction(2 ** counts[1], math.prod(map(math.factorial, counts)))

    females, males, alleles = hom_ref + het + hom_alt, male_ref + male_alt, 2 * hom_alt + het + male_alt
    outcomes = [(females - h - b, h, b, males - s, s) for s in range(males + 1) for h in range(females + 1)
                for b in range(females - h + 1) if 2 * b + h + s == alleles]
    observed = weight(hom_ref, het, hom_alt, male_ref, male_alt)
    weights = [weight(*x) for x in outcomes]
    p = float(sum(w for w in weights if w <= observed) / sum(weights))
    assert math.exp(x_hwe_log_p(hom_ref, het, hom_alt, male_ref, male_alt)) == pytest.approx(p, rel=1e-9)
