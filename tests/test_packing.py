"""2-bit genotype records: golden bytes and a brute-force Python packer."""

from __future__ import annotations

import json

import pytest

from cohortkit.operators import genotypes as gt
from cohortkit.plans import genotype_jobs as gj
from cohortkit.sources.plink_binary import BED_MAGIC, PlinkCallsDataSource
from conftest import duck, sf_dir


def brute_pack(calls, codes, missing):
    out = bytearray((len(calls) + 3) // 4)
    for j, c in enumerate(calls):
        out[j // 4] |= (missing if c is None else codes[c]) << (2 * (j % 4))
    return out.hex()


def _tiny(spark, batches, rows):
    """Samples of the given batch sizes, and genotype rows."""
    samples = [(i, b, s, "array", "0", "0", 0) for i, (b, s) in enumerate((b, s) for b, n in enumerate(batches) for s in range(n))]
    return (spark.createDataFrame(samples, "sample_idx long, block_id long, slot int, platform string, father string, mother string, sex int"),
            spark.createDataFrame(rows, "variant_idx long, block_id long, alt_counts array<tinyint>"))


@pytest.mark.parametrize("fmt,expected", [("bed", "4b03"), ("pgen", "e400")])
def test_golden_record(spark, fmt, expected):
    samples, rows = _tiny(spark, [5], [(1, 0, [0, 1, 2, None, 0])])
    assert [tuple(r) for r in gt.packed_records(rows, samples, fmt).collect()] == [(1, 2, expected)]


@pytest.mark.parametrize("fmt,codes,missing", [("bed", gt.BED_CODES, gt.BED_MISSING), ("pgen", gt.PGEN_CODES, gt.PGEN_MISSING)])
def test_absent_batch_rows_are_missing_calls(spark, fmt, codes, missing):
    """Batches of 3 and 6 samples share a byte; variant 2 lacks the first batch, variant 3 has no row at all."""
    first, second = [0, 1, None], [2, 2, 0, 1, None, 1]
    samples, rows = _tiny(spark, [3, 6], [(1, 0, first), (1, 1, second), (2, 1, second)])
    variants = spark.createDataFrame([(1,), (2,), (3,)], "variant_idx long")
    got = {r.variant_idx: (r.n_bytes, r.record_hex) for r in gt.packed_records(rows, samples, fmt, variants=variants).collect()}
    calls = {1: first + second, 2: [None] * 3 + second, 3: [None] * 9}
    assert got == {v: (3, brute_pack(c, codes, missing)) for v, c in calls.items()}


@pytest.mark.parametrize("platform,fn,codes,missing", [
    ("array", gj.array_bed_encode, gt.BED_CODES, gt.BED_MISSING),
    ("wgs", gj.pgen_encode, gt.PGEN_CODES, gt.PGEN_MISSING),
])
def test_matches_brute_force(spark, platform, fn, codes, missing):
    root = sf_dir("sf0.001")
    con = duck(root)
    rows = con.execute(f"""
        SELECT r.variant_idx, list(r.alt_counts[s.slot + 1] ORDER BY s.block_id, s.slot) AS calls
        FROM genotype_row r JOIN genotype_sample s ON s.block_id = r.block_id
        JOIN variant v ON v.variant_idx = r.variant_idx
        WHERE s.platform = '{platform}' AND v.platform = '{platform}' GROUP BY r.variant_idx""").fetchall()
    want = {v: ((len(c) + 3) // 4, brute_pack(c, codes, missing)) for v, c in rows}
    got = {r.variant_idx: (r.n_bytes, r.record_hex) for r in fn(spark, root).collect()}
    assert got == want


def test_binary_files_are_decoded_a_few_megabytes_at_once(scratch_dir):
    n_samples, n_variants = 1 << 14, 600
    with open(f"{scratch_dir}/calls.bed", "wb") as fh:
        fh.write(BED_MAGIC + bytes([0b11100100]) * (n_samples // 4 * n_variants))
    reader = PlinkCallsDataSource({"files": json.dumps([(f"{scratch_dir}/calls.bed", 0, n_variants, 0)]), "samples": str(n_samples)}).reader(None)
    batches = [b for p in reader.partitions() for b in reader.read(p)]
    assert sum(b.num_rows for b in batches) == n_variants
    assert max(b.num_rows for b in batches) * n_samples <= 1 << 22
    assert batches[0]["alt_counts"][0].as_py()[:4] == [2, None, 1, 0]
