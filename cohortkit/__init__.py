"""cohortkit: case/control cohorts and genotype QC for association studies, on Spark.

From health-record tables the jobs expand concept hierarchies, match
phenotype events to critical-illness events in time, label each person as a
case, a control or excluded, and attach age, sex and ancestry covariates.
The genotype jobs restrict array and sequencing data to that cohort, filter
variants by allele structure, missingness, allele frequency and the
Hardy-Weinberg exact test, and write analysis-ready files.
"""

__version__ = "0.1.0"
