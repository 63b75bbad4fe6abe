"""The shuffle paths taken above the broadcast limits give the same results."""

from __future__ import annotations

from collections import Counter

from cohortkit.operators import concepts as cc
from cohortkit.operators import genotypes as gt
from cohortkit.operators import sizing
from cohortkit.plans import genotype_jobs as gj
from cohortkit.plans.cohort import cohort_plan
from cohortkit.sources.tables import TableSource
from conftest import sf_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_counts_without_broadcast_masks(spark):
    root = sf_dir("sf0.001")
    p = gj.genotype_plan(spark, root)
    small = gt.Masks(p.kept_samples)
    large = gt.Masks(p.kept_samples, max_bytes=0)
    assert small.small and not large.small
    a = gt.genotype_counts(p.variants, p.rows, p.kept_samples, small)
    b = gt.genotype_counts(p.variants, p.rows, p.kept_samples, large)
    assert _rows(a) == _rows(b)
    kept_wgs = p.kept_of("wgs")
    v = p.sequence_qc_variants()
    rows = p.rows.join(p.platform_variants("wgs").select("variant_idx"), "variant_idx", "left_semi")
    assert _rows(gt.long_calls(rows, kept_wgs, v, small)) == _rows(gt.long_calls(rows, kept_wgs, v, large))
    assert _rows(gt.packed_records(rows, kept_wgs, "pgen", small)) == \
        _rows(gt.packed_records(rows, kept_wgs, "pgen", large))


def test_concept_match_without_broadcast(spark):
    root = sf_dir("sf0.001")
    p = cohort_plan(spark, root)
    src = TableSource(spark, root)
    exp = p.expansion
    a = cc.labelled_conditions(src, exp, small=True)
    b = cc.labelled_conditions(src, exp, small=False)
    c = cc.labelled_conditions(src, exp, small=None)
    assert _rows(a) == _rows(b) == _rows(c)
    assert _rows(cc.severe_events(src, exp, small=True)) == _rows(cc.severe_events(src, exp, small=False))


def test_broadcast_if_small_limit(spark):
    df = spark.range(10)
    assert sizing.broadcast_if_small(df, max_bytes=159) is df
    assert sizing.broadcast_if_small(df, max_bytes=160) is not df
