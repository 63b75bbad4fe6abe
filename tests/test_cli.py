"""The command line writes the covariate table, its ID list and any table job."""

from __future__ import annotations

import os

import pytest

from cohortkit.__main__ import main
from cohortkit.plans import cohort_jobs as cj
from cohortkit.sources.ancestry import read_ancestry_tsv
from conftest import AS_OF, sf_dir


def test_covariates_and_query_commands(spark, scratch_dir):
    root = sf_dir("sf0.001")
    main(["--as-of", AS_OF, "covariates", root, f"{scratch_dir}/cov"])
    want = cj.cohort_covariates(spark, root, as_of=AS_OF)
    got = spark.read.csv(f"{scratch_dir}/cov/covariates", sep="\t", header=True)
    assert got.columns == want.columns and got.count() == want.count() == spark.read.text(f"{scratch_dir}/cov/iids").count()
    out = os.path.join(scratch_dir, "pairs")
    main(["query", "case_pairs", root, out])
    assert spark.read.parquet(out).count() == cj.case_pairs(spark, root).count()


def test_study_over_files_needs_all_of_them():
    with pytest.raises(SystemExit):
        main(["study", "tables", "out", "--manifest", "shards.csv"])


def test_ancestry_text(spark, scratch_dir):
    with open(f"{scratch_dir}/a.tsv", "w") as fh:
        fh.write("research_id\tancestry_pred\tprobabilities\n5\teur\t[0.1, 0.9]\n5\tNA\tNA\n6\t afr\tNA\n")
    assert sorted(map(str, map(tuple, read_ancestry_tsv(spark, f"{scratch_dir}/a.tsv").collect()))) == ["(5, 'eur')", "(5, None)", "(6, ' afr')"]
