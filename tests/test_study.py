"""The published study folders decode back to the call tables, and a rerun reuses what is finished."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import genotype_jobs as gj
from cohortkit.plans import publish
from cohortkit.sources.manifest import manifest_calls, manifest_sources, manifest_variants
from cohortkit.sources.storage import read_note
from conftest import AS_OF, sf_dir


def _counts(df):
    return {r.dataset: r.n_rows for r in df.collect()}


def test_study_folders(spark, scratch_dir):
    root, out = sf_dir("sf0.001"), f"file:{scratch_dir}/study"
    counts = _counts(publish.run_study(spark, root, out, as_of=AS_OF))
    gp = gj.genotype_plan(spark, root, as_of=AS_OF)
    assert counts["array_calls"] == gp.array_qc_calls().count() and counts["sequence_calls"] == gp.sequence_qc_calls().count()
    assert counts["covariates"] == gp.cohort_ids.count()

    # one chromosome, decoded from its files
    note = read_note(f"{out}/imputed_genotypes/chr2/_COMPLETE")["rows"]
    manifest = f"{note['parts'][0]}/manifest"
    people = manifest_sources(spark, manifest)["2"][0].genotype_sample()
    assert people.where("fid != iid").count() == 0
    got = manifest_calls(spark, manifest).join(manifest_variants(spark, manifest), "variant_idx").select(
        "id", F.posexplode("alt_counts").alias("sample_idx", "alt_count")).join(people, "sample_idx").select("id", "iid", "alt_count")
    want = gp.sequence_qc_calls().join(gp.sequence_qc_variants().where("chrom = 'chr2'"), "variant_idx").join(
        gp.samples, "sample_idx").select("id", "iid", "alt_count")
    assert got.count() == note["calls"] > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    assert _counts(publish.run_study(spark, root, out, as_of=AS_OF)) == counts
    assert read_note(f"{out}/imputed_genotypes/chr2/_COMPLETE")["rows"] == note
    with pytest.raises(ValueError, match="other parameters"):
        publish.run_study(spark, root, out, as_of="2020-01-01")


def test_finished_outputs_survive_a_stop(scratch_dir):
    out, made = f"file:{scratch_dir}", []

    def write(folder):
        made.append(folder)
        if len(made) == 2:
            raise OSError("stopped")
        return {"n": len(made)}

    assert publish.once(f"{out}/a", write)["rows"] == {"n": 1}
    with pytest.raises(OSError):
        publish.once(f"{out}/b", write)
    assert publish.once(f"{out}/a", write)["rows"] == {"n": 1}
    assert publish.once(f"{out}/b", write)["rows"] == {"n": 3} and len(set(made)) == 3
