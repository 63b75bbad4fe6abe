"""Command line: ``python -m cohortkit <command> ...``.

Commands:

* ``study TABLES OUT``: the end-to-end run (covariates, sequencing QC per
  chromosome, array QC), resumable: rerunning with the same ``OUT`` reuses
  finished outputs. With ``--manifest`` and ``--arrays``, genotypes come from files.
* ``covariates TABLES OUT``: only the covariate table and its ID list.
* ``query NAME TABLES OUT``: any table-based job, written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from cohortkit import study as st
from cohortkit.plans import cohort_jobs, genotype_jobs, publish
from cohortkit.plans.cohort import CohortPlan
from cohortkit.session import build_session
from cohortkit.sources import sinks
from cohortkit.sources.ancestry import read_ancestry_tsv
from cohortkit.sources.tables import TableSource


def _study(args) -> st.Study:
    qc = st.QCThresholds(args.geno, args.maf, args.hwe)
    d = st.DEFAULT_STUDY
    return st.Study(d.phenotypes, d.severe_conditions, d.severe_procedures, d.severe_observations, d.severe_visits,
                    days_threshold=args.days, qc=qc)


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="cohortkit")
    ap.add_argument("--master", default=None)
    ap.add_argument("--catalog", action="store_true", help="TABLES names a catalog database, not a folder")
    ap.add_argument("--days", type=int, default=7, help="day window between phenotype and severe events")
    ap.add_argument("--as-of", default=None, help="date ages are computed at (default: today, UTC)")
    ap.add_argument("--ancestry-tsv", default=None, help="read ancestry from this TSV instead of the table")
    ap.add_argument("--geno", type=float, default=0.02)
    ap.add_argument("--maf", type=float, default=0.01)
    ap.add_argument("--hwe", type=float, default=1e-30)
    sub = ap.add_subparsers(dest="command", required=True)
    s = sub.add_parser("study")
    s.add_argument("tables")
    s.add_argument("out")
    s.add_argument("--manifest", help="sequencing shards: chromosome, .pgen, .pvar and .psam, without a header")
    s.add_argument("--arrays", help="what the paths of the .bed, .bim and .fam start with")
    c = sub.add_parser("covariates")
    c.add_argument("tables")
    c.add_argument("out")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("tables")
    q.add_argument("out")
    args = ap.parse_args(argv)
    options = {}
    from_files = args.command == "study" and (args.manifest or args.arrays)
    if from_files and not (args.manifest and args.arrays and args.catalog and args.ancestry_tsv):
        ap.error("a study over genotype files needs --catalog, --ancestry-tsv, --manifest and --arrays")
    if args.command == "query":
        fn = getattr(cohort_jobs, args.name, None) or getattr(genotype_jobs, args.name)
        accepted = inspect.signature(fn).parameters
        for option in ("catalog", "days", "as_of", "ancestry_tsv", "geno", "maf", "hwe"):
            if getattr(args, option) != ap.get_default(option):
                if option not in accepted:
                    ap.error(f"{args.name} takes no --{option.replace('_', '-')}")
                options[option] = getattr(args, option)

    spark = build_session(master=args.master)
    study = _study(args)
    ancestry = read_ancestry_tsv(spark, args.ancestry_tsv) if args.ancestry_tsv else None
    if from_files:
        publish.run_study_from_sources(spark, args.tables, args.ancestry_tsv, args.manifest, args.arrays, args.out, study,
                                       args.as_of).show(truncate=False)
    elif args.command == "study":
        publish.run_study(spark, args.tables, args.out, study=study, as_of=args.as_of, catalog=args.catalog,
                          ancestry=ancestry).show(truncate=False)
    elif args.command == "covariates":
        src = TableSource(spark, args.tables, catalog=args.catalog)
        plan = CohortPlan(src, study, args.as_of, args.days, ancestry=ancestry)
        cov = plan.covariates(drop_empty=True)
        sinks.write_covariates(cov, f"{args.out}/covariates")
        sinks.write_ids(cov.select("IID"), f"{args.out}/iids")
    else:
        fn(spark, args.tables, **options).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
