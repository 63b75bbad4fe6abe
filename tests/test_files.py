"""Round trips and golden bytes for every file the jobs read or write."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from cohortkit.operators import genotypes as gt
from cohortkit.plans import cohort_jobs as cj
from cohortkit.plans import publish
from cohortkit.sources import sinks, storage
from cohortkit.sources.manifest import array_files, manifest_calls, manifest_sources, manifest_variants
from cohortkit.sources.plink_text import read_pvar
from cohortkit.sources.storage import opened, qualified
from cohortkit.sources.tables import TableSource
from conftest import sf_dir

VARIANT = ["variant_idx", "chrom", "pos", "id", "ref", "alt"]


@pytest.fixture(scope="module")
def src(spark):
    return TableSource(spark, sf_dir("sf0.001"))


def _written(src, folder, platform, fmt, **layout):
    v, s = (df.where(F.col("platform") == platform) for df in (src.variant(), src.genotype_sample()))
    rows = src.genotype_row().join(v.select("variant_idx"), "variant_idx", "left_semi")
    people = s.withColumns({"FID": F.col("fid"), "IID": F.col("iid")})
    return v, s, sinks.write_fileset(v, gt.packed(rows, s, fmt, variants=v), people, folder, fmt, **layout)


def _calls(variants, samples, rows):
    """Calls by variant, as its place and alleles, and person."""
    long = gt.long_calls(rows, samples, variants)
    named = long.join(variants.select("variant_idx", "chrom", "pos", "ref", "alt"), "variant_idx").join(samples.select("sample_idx", "iid"), "sample_idx")
    return sorted(map(tuple, named.select("chrom", "pos", "ref", "alt", "iid", F.coalesce("alt_count", F.lit(-1))).collect()))


def test_array_files_round_trip(spark, src, scratch_dir):
    v, s, index = _written(src, f"{scratch_dir}/a", "array", "bed", name="arrays.qced", variants_per_file=7)  # many tasks, one fileset
    assert {r.path for r in index.select("path").collect()} == {f"file:{scratch_dir}/a/arrays.qced"}
    back = array_files(spark, f"{scratch_dir}/a/arrays.q")
    first = v.agg(F.min("variant_idx")).first()[0]
    assert sorted(map(tuple, back.variant().withColumn("variant_idx", F.col("variant_idx") + first).select(VARIANT).collect())) == sorted(
        map(tuple, v.select(VARIANT).collect()))
    people = ["fid", "iid", "father", "mother", "sex"]
    assert sorted(map(tuple, back.genotype_sample().select(people).collect())) == sorted(map(tuple, s.select(people).collect()))
    assert _calls(back.variant(), back.genotype_sample(), back.genotype_row()) == _calls(v, s, src.genotype_row())
    with pytest.raises(ValueError, match="exactly one .bed"):
        array_files(spark, f"{scratch_dir}/nothing")


def test_manifest_of_many_shards(spark, src, scratch_dir):
    """Chromosomes have several shards; every call keeps its variant and person."""
    v, s, _ = _written(src, f"{scratch_dir}/w", "wgs", "pgen", by_chromosome=True, variants_per_file=5)
    manifest = f"{scratch_dir}/w/manifest"
    want = _calls(v, s, src.genotype_row())
    people = next(iter(manifest_sources(spark, manifest).values()))[0].genotype_sample()
    assert _calls(manifest_variants(spark, manifest), people, manifest_calls(spark, manifest)) == want
    labels = manifest_variants(spark, manifest).select("chr", F.regexp_replace("chrom", "^chr", "")).distinct().collect()
    assert labels and all(a == b for a, b in labels)


def test_chromosome_without_a_kept_variant(spark, scratch_dir):
    variants = spark.createDataFrame([(0, "chr1", 10, "a", "A", "G"), (1, "chr1", 20, "b", "C", "T"), (2, "chr2", 5, "c", "AT", "G")],
                                     "variant_idx long, chrom string, pos long, id string, ref string, alt string")
    people = spark.createDataFrame([(0, i, f"{i}", f"{i}", "0", "0", 1) for i in range(3)],
                                   "block_id long, slot int, FID string, IID string, father string, mother string, sex int")
    # calls of persons 0, 1 and 2: two bits each, low bits first
    records = spark.createDataFrame([(0, b"\x24"), (1, b"\x30"), (2, b"\x00")], "variant_idx long, record binary")
    sinks.write_fileset(variants, records, people, f"{scratch_dir}/w", "pgen", by_chromosome=True, variants_per_file=1)
    ids = spark.createDataFrame([(1,), (2,), (7,)], "IID long")
    got = publish.sequence_qc_from_manifest(spark, f"{scratch_dir}/w/manifest", ids, f"{scratch_dir}/out")
    assert sorted(map(tuple, got.collect())) == [("1", 2, 2, 2, 1, 1, 1, 1), ("2", 1, 0, 2, 0, 0, 0, 0)]


def test_shard_that_disagrees_with_its_variant_file(spark, src, scratch_dir):
    _written(src, f"{scratch_dir}/w", "wgs", "pgen", by_chromosome=True)
    with open(glob.glob(f"{scratch_dir}/w/*.pvar")[0], "a") as fh:
        fh.write("chr1\t1\tx\tA\tC\n")  # one variant too many, made up for the test
    with pytest.raises(ValueError, match="its text files say"):
        manifest_calls(spark, f"{scratch_dir}/w/manifest")


def test_golden_files(spark, scratch_dir):
    variants = spark.createDataFrame([(1, "1", 10, "a", "A", "G"), (2, "1", 20, "b", "C", "T")],
                                     "variant_idx long, chrom string, pos long, id string, ref string, alt string")
    people = spark.createDataFrame([(0, i, f"p{i}", f"p{i}", "0", "0", 1) for i in range(5)],
                                   "block_id long, slot int, FID string, IID string, father string, mother string, sex int")
    records = spark.createDataFrame([(1, bytes.fromhex("4b03")), (2, bytes.fromhex("ff03"))], "variant_idx long, record binary")
    index = sinks.write_fileset(variants, records, people, f"{scratch_dir}/g", "bed").orderBy("variant_idx").collect()
    path = index[0]["path"][5:]
    with open(f"{path}.bed", "rb") as bed, open(f"{path}.bim") as bim, open(f"{scratch_dir}/g/samples.fam") as fam:
        assert bed.read().hex() == "6c1b014b03ff03"
        assert bim.read() == "1\ta\t0\t10\tG\tA\n1\tb\t0\t20\tT\tC\n"
        assert fam.readline() == "p0\tp0\t0\t0\t1\t-9\n"
    assert [(r.n_missing, r.n_hom_ref, r.n_het, r.n_hom_alt) for r in index] == [(1, 2, 1, 1), (0, 5, 0, 0)]
    with pytest.raises(RuntimeError, match="not every variant"):
        sinks.write_fileset(variants, records.where("variant_idx = 1"), people, f"{scratch_dir}/h", "bed")


def test_each_variant_file_has_its_own_header(spark, scratch_dir):
    texts = ["##made up\n#CHROM\tPOS\tID\tREF\tALT\n1\t5\tx\tA\tC\n", "#CHROM\tID\tPOS\tREF\tALT\tQUAL\n2\ty\t6\tG\tT\t.\n"]
    for i, text in enumerate(texts):
        with open(f"{scratch_dir}/{i} +.pvar", "w") as fh:
            fh.write(text)
    got = read_pvar(spark, [f"{scratch_dir}/{i} +.pvar" for i in (1, 0)]).select(VARIANT).orderBy("variant_idx").collect()
    assert list(map(tuple, got)) == [(0, "2", 6, "y", "G", "T"), (1, "1", 5, "x", "A", "C")]


def test_pieces_on_storage_without_places(scratch_dir, monkeypatch):
    """A file system that hides its folder behaves like an object store: pieces are joined in order."""
    monkeypatch.setattr(storage, "opened", lambda path: (fs.SubTreeFileSystem(scratch_dir, fs.LocalFileSystem()), path))
    for start, piece in ((7, b"end"), (0, b"one, "), (5, b"2 ")):
        storage.save_piece("/x/file", start, piece)
    storage.join_pieces("/x/file", [7, 0, 5])
    assert os.listdir(f"{scratch_dir}/x") == ["file"] and storage.load("/x/file") == b"one, 2 end"


def test_unknown_storage_is_refused():
    with pytest.raises(Exception, match="(?i)unrecognized|unsupported|scheme"):
        opened("nowhere://bucket/file")


def _texts(folder):
    for name in sorted(glob.glob(f"{folder}/part-*")):
        with open(name, newline="") as fh:
            yield list(csv.reader(fh, delimiter="\t"))


def test_covariate_text(spark, scratch_dir):
    cov = cj.cohort_covariates(spark, sf_dir("sf0.001"), as_of="2025-01-01")
    sinks.write_covariates(cov, f"{scratch_dir}/all")
    want = sorted(tuple("NA" if v is None else str(v) for v in r) for r in cov.collect())
    rows = [r for header, *rows in _texts(f"{scratch_dir}/all") if header == cov.columns for r in rows]
    assert sorted(map(tuple, rows)) == want
    assert [int(r[1]) for r in rows] == sorted(int(r[1]) for r in rows)
    sinks.write_covariates_by_group(cov, f"{scratch_dir}/by")
    sizes = {f"group={'__HIVE_DEFAULT_PARTITION__' if r[0] is None else r[0]}": r[1] for r in cov.groupBy("SUPERPOPULATION").count().collect()}
    assert sizes == {os.path.basename(g): sum(len(rows) for _, *rows in _texts(g)) for g in glob.glob(f"{scratch_dir}/by/group=*")}
    assert qualified(spark, scratch_dir).startswith("file:/")


def test_covariates_of_each_group(spark, scratch_dir):
    """Every group is a table of its own with the columns and rows of the whole."""
    whole = cj.cohort_covariates(spark, sf_dir("sf0.001"), as_of="2025-01-01")
    counts = dict(map(tuple, cj.covariates_by_ancestry(spark, sf_dir("sf0.001"), "2025-01-01", f"{scratch_dir}/groups").collect()))
    rows = sorted(tuple("NA" if v is None else str(v) for v in r) for r in whole.collect())
    assert counts == {r[0]: r[1] for r in whole.groupBy("SUPERPOPULATION").count().collect()} and len(counts) > 3
    for label in counts:
        name = "__HIVE_DEFAULT_PARTITION__" if label is None else label
        texts = list(_texts(f"{scratch_dir}/groups/group={name}"))
        assert all(header == whole.columns for header, *_ in texts)
        assert sorted(tuple(r) for _, *own in texts for r in own) == [r for r in rows if r[-1] == ("NA" if label is None else label)]


def test_ordinals_across_many_splits(spark, scratch_dir):
    """Line numbers follow file order when files are read in many small splits."""
    paths = []
    for k in range(3):
        p = os.path.join(scratch_dir, f"lines{k}.txt")
        with open(p, "w") as fh:
            fh.write("".join(f"{k}\t{i}\n" for i in range(3000)))
        paths.append(p)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        from cohortkit.sources.plink_text import ordered_lines

        lines = ordered_lines(spark, paths)
        assert lines.rdd.getNumPartitions() > 3
        got = sorted((r.ordinal, r.value) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(k * 3000 + i, f"{k}\t{i}") for k in range(3) for i in range(3000)]
    assert got == want
