"""Plain SQL statements of what the cohort jobs compute, for cross-checking.

They run on any SQL engine that has the study tables registered under their
own names (the test suite uses DuckDB).  The day window is written in its
floor form here, ``|floor((c - s) / 1 day)| < N``, while the Spark jobs use
the equivalent range form, so the two are independent spellings of one rule.
``current_date`` stands for the ``as_of`` date.
"""

from __future__ import annotations

from cohortkit import study as st


def _seed_values(study: st.Study = st.DEFAULT_STUDY) -> str:
    rows = []
    for role, seed, label, expand in study.seed_rows():
        lab = f"'{label}'" if label else "NULL"
        rows.append(f"('{role}', CAST({seed} AS BIGINT), {lab}, {'true' if expand else 'false'})")
    return ",\n    ".join(rows)


LABELS = st.DEFAULT_STUDY.phenotype_labels

CONCEPT_EXPANSION_CTE = f"""seeds(role, seed_id, label, expand) AS (VALUES
    {_seed_values()}),
expansion AS (
  SELECT DISTINCT role, seed_id, concept_id, label FROM (
    SELECT s.role, s.seed_id, a.descendant_concept_id AS concept_id, s.label
    FROM seeds s JOIN concept_ancestor a ON a.ancestor_concept_id = s.seed_id WHERE s.expand
    UNION ALL
    SELECT role, seed_id, seed_id AS concept_id, label FROM seeds) x)"""

LABELLED_CTE = """labelled AS (
  SELECT DISTINCT c.person_id, e.label AS condition, c.condition_concept_id AS concept_id,
    c.condition_start_datetime AS event_ts, c.age_at_occurrence AS age_at_event
  FROM condition_occurrence c JOIN expansion e
    ON e.concept_id = c.condition_concept_id AND e.role = 'phenotype')"""

SEVERE_EVENTS_CTE = """severe_events AS (
  SELECT DISTINCT 'condition' AS source, c.person_id, c.condition_start_datetime AS severe_ts
  FROM condition_occurrence c JOIN expansion e ON e.concept_id = c.condition_concept_id AND e.role = 'severe_condition'
  UNION
  SELECT DISTINCT 'procedure', p.person_id, p.procedure_datetime
  FROM procedure_occurrence p JOIN expansion e ON e.concept_id = p.procedure_concept_id AND e.role = 'severe_procedure'
  UNION
  SELECT DISTINCT 'observation', o.person_id, o.observation_datetime
  FROM observation_occurrence o JOIN expansion e ON e.concept_id = o.observation_concept_id AND e.role = 'severe_observation'
  UNION
  SELECT DISTINCT 'visit', v.person_id, v.visit_start_datetime
  FROM visit_occurrence v JOIN expansion e ON e.concept_id = v.visit_concept_id AND e.role = 'severe_visit')"""


def overlap_cte(days: int = 7) -> str:
    return f"""overlap AS (
  SELECT l.* FROM labelled l
  WHERE EXISTS (
    SELECT 1 FROM severe_events s
    WHERE s.person_id = l.person_id AND s.severe_ts IS NOT NULL AND l.event_ts IS NOT NULL
      AND abs(floor((epoch_us(l.event_ts) - epoch_us(s.severe_ts)) / 86400000000.0)) < {int(days)}))"""


ELIGIBLE_CTE = """eligible AS (
  SELECT person_id,
    CAST(year(current_date) - year(CAST(date_of_birth AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS AGE,
    CAST(CASE WHEN sex_at_birth = 'Male' THEN 1 ELSE 0 END AS INTEGER) AS SEX_AT_BIRTH
  FROM person
  WHERE has_ehr_data AND ((sex_at_birth = 'Male' AND gender = 'Man') OR (sex_at_birth = 'Female' AND gender = 'Woman')))"""

_flags = ",\n    ".join(f"max(CASE WHEN condition = '{lab}' THEN 1 END) AS {lab}" for lab in LABELS)
CASES_CTE = f"""cases AS (
  SELECT person_id, min(age_at_event) AS onset_age,
    {_flags}
  FROM overlap GROUP BY person_id)"""

_pheno = ",\n  ".join(
    f"CAST(CASE WHEN c.{lab} = 1 THEN 1 WHEN sp.person_id IS NULL THEN 0 END AS INTEGER) AS {lab}" for lab in LABELS
)
COVARIATES_CTE = f"""covariates AS (
  SELECT e.person_id AS FID, e.person_id AS IID,
    CASE WHEN c.person_id IS NOT NULL THEN c.onset_age ELSE e.AGE END AS AGE,
    e.SEX_AT_BIRTH,
    {_pheno},
    upper(a.ancestry_pred) AS SUPERPOPULATION
  FROM eligible e
  LEFT JOIN cases c ON c.person_id = e.person_id
  LEFT JOIN (SELECT DISTINCT person_id FROM severe_events) sp ON sp.person_id = e.person_id
  JOIN ancestry_prediction a ON a.research_id = e.person_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE = (CONCEPT_EXPANSION_CTE, LABELLED_CTE, SEVERE_EVENTS_CTE, overlap_cte(7))

CONCEPT_EXPANSION = _with(CONCEPT_EXPANSION_CTE) + "SELECT role, seed_id, concept_id, label FROM expansion"
LABELLED_CONDITIONS = _with(CONCEPT_EXPANSION_CTE, LABELLED_CTE) + "SELECT * FROM labelled"
SEVERE_EVENTS = _with(CONCEPT_EXPANSION_CTE, SEVERE_EVENTS_CTE) + "SELECT source, person_id, severe_ts FROM severe_events"
SEVERE_PERSONS = _with(CONCEPT_EXPANSION_CTE, SEVERE_EVENTS_CTE) + "SELECT DISTINCT person_id FROM severe_events"


def severe_source(source: str) -> str:
    return (
        _with(CONCEPT_EXPANSION_CTE, SEVERE_EVENTS_CTE)
        + f"SELECT person_id, severe_ts FROM severe_events WHERE source = '{source}'"
    )


TEMPORAL_OVERLAP = _with(*BASE) + "SELECT * FROM overlap"
CASE_PAIRS = _with(*BASE) + "SELECT DISTINCT person_id, condition FROM overlap"
CONDITION_ONSET_AGE = _with(*BASE) + (
    "SELECT person_id, condition, min(age_at_event) AS onset_age FROM overlap GROUP BY person_id, condition"
)
PERSON_ONSET_AGE = _with(*BASE) + "SELECT person_id, min(age_at_event) AS onset_age FROM overlap GROUP BY person_id"
OBSERVED_PHENOTYPES = _with(*BASE) + "SELECT DISTINCT condition FROM overlap"
ELIGIBLE_PERSONS = _with(ELIGIBLE_CTE) + "SELECT * FROM eligible"
COHORT_COVARIATES = _with(*BASE, ELIGIBLE_CTE, CASES_CTE, COVARIATES_CTE) + "SELECT * FROM covariates"
COHORT_SAMPLE_IDS = _with(*BASE, ELIGIBLE_CTE, CASES_CTE, COVARIATES_CTE) + "SELECT IID FROM covariates"
SEVERE_FLAG = _with(CONCEPT_EXPANSION_CTE, SEVERE_EVENTS_CTE, ELIGIBLE_CTE) + """SELECT e.person_id,
  e.person_id IN (SELECT person_id FROM severe_events) AS is_severe FROM eligible e"""
ANCESTRY_SCAN = "SELECT research_id AS person_id, upper(ancestry_pred) AS SUPERPOPULATION FROM ancestry_prediction"
ANCESTRY_JOIN = _with(ELIGIBLE_CTE) + """SELECT e.person_id, e.AGE, e.SEX_AT_BIRTH, upper(a.ancestry_pred) AS SUPERPOPULATION
FROM eligible e JOIN ancestry_prediction a ON a.research_id = e.person_id"""
PHENOTYPE_STATUS = _with(*BASE, ELIGIBLE_CTE) + """SELECT e.person_id, l.condition,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM overlap o WHERE o.person_id = e.person_id AND o.condition = l.condition) THEN 1
       WHEN e.person_id IN (SELECT person_id FROM severe_events) THEN NULL ELSE 0 END AS INTEGER) AS status
FROM eligible e CROSS JOIN (SELECT DISTINCT label AS condition FROM seeds WHERE role = 'phenotype') l"""
CONCEPT_EVENTS = _with(CONCEPT_EXPANSION_CTE) + """SELECT DISTINCT e.role, e.seed_id, c.person_id, c.condition_concept_id AS concept_id,
  c.condition_start_datetime AS event_ts, c.age_at_occurrence AS age_at_event
FROM condition_occurrence c JOIN expansion e ON e.concept_id = c.condition_concept_id
  AND e.role IN ('phenotype', 'severe_condition')
UNION
SELECT DISTINCT e.role, e.seed_id, p.person_id, p.procedure_concept_id, p.procedure_datetime, p.age_at_occurrence
FROM procedure_occurrence p JOIN expansion e ON e.concept_id = p.procedure_concept_id AND e.role = 'severe_procedure'"""

CLINICAL_SCAN = """SELECT 'condition' AS domain, condition_occurrence_id AS occurrence_id, person_id,
  condition_concept_id AS concept_id, condition_start_datetime AS event_ts, age_at_occurrence AS age_at_event
FROM condition_occurrence
UNION ALL SELECT 'procedure', procedure_occurrence_id, person_id, procedure_concept_id, procedure_datetime, age_at_occurrence
FROM procedure_occurrence
UNION ALL SELECT 'observation', observation_id, person_id, observation_concept_id, observation_datetime, CAST(NULL AS BIGINT)
FROM observation_occurrence
UNION ALL SELECT 'visit', visit_occurrence_id, person_id, visit_concept_id, visit_start_datetime, CAST(NULL AS BIGINT)
FROM visit_occurrence"""

CONCEPT_PREVALENCE = f"""SELECT domain, concept_id, count(DISTINCT occurrence_id) AS n_events,
  count(DISTINCT person_id) AS n_people, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM ({CLINICAL_SCAN}) ev GROUP BY domain, concept_id"""

EVENT_COUNTS_BY_YEAR = f"""SELECT domain, CAST(year(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS year,
  count(DISTINCT occurrence_id) AS n_events, count(DISTINCT person_id) AS n_people
FROM ({CLINICAL_SCAN}) ev GROUP BY 1, 2"""

DUPLICATE_EVENT_REPORT = f"""SELECT domain, sum(n) AS n_rows, count(*) AS n_ids, sum(n) - count(*) AS n_repeats,
  count(*) FILTER (WHERE n > 1) AS n_repeated_ids
FROM (SELECT domain, occurrence_id, count(*) AS n FROM ({CLINICAL_SCAN}) ev GROUP BY 1, 2) t GROUP BY domain"""

COHORT_ATTRITION = """SELECT p.person_id,
  CASE WHEN NOT coalesce(p.has_ehr_data, false) THEN 'no_ehr'
       WHEN NOT coalesce((p.sex_at_birth = 'Male' AND p.gender = 'Man') OR (p.sex_at_birth = 'Female' AND p.gender = 'Woman'), false)
         THEN 'discordant_sex'
       WHEN p.person_id NOT IN (SELECT research_id FROM ancestry_prediction) THEN 'no_ancestry' END AS reason
FROM person p"""

ANCESTRY_CONFLICTS = """SELECT research_id, count(*) AS n_rows, count(DISTINCT upper(ancestry_pred)) AS n_labels,
  list_sort(list_distinct(list(upper(ancestry_pred)))) AS labels
FROM ancestry_prediction GROUP BY research_id HAVING count(*) > 1"""

FIRST_SEVERE_EVENT = _with(CONCEPT_EXPANSION_CTE, SEVERE_EVENTS_CTE) + """SELECT s.person_id, s.severe_ts AS first_severe_ts,
  list_sort(list(DISTINCT s.source)) AS sources
FROM severe_events s
JOIN (SELECT person_id, min(severe_ts) AS t FROM severe_events WHERE severe_ts IS NOT NULL GROUP BY person_id) m
  ON m.person_id = s.person_id AND m.t = s.severe_ts
GROUP BY s.person_id, s.severe_ts"""

CONDITIONS_AFTER_SEVERE_ILLNESS = _with(CONCEPT_EXPANSION_CTE, SEVERE_EVENTS_CTE) + f""", people AS (
  SELECT s.person_id, s.start, (epoch_us(e.last_ts) - epoch_us(s.start)) // 86400000000 AS end_day
  FROM (SELECT person_id, min(severe_ts) AS start FROM severe_events WHERE severe_ts IS NOT NULL GROUP BY person_id) s
  JOIN (SELECT person_id, max(event_ts) AS last_ts FROM ({CLINICAL_SCAN}) ev GROUP BY person_id) e ON e.person_id = s.person_id),
named AS (
  SELECT person_id, condition_concept_id AS concept_id, condition_start_datetime AS t FROM condition_occurrence
  UNION ALL SELECT c.person_id, a.ancestor_concept_id, c.condition_start_datetime
  FROM condition_occurrence c JOIN concept_ancestor a ON a.descendant_concept_id = c.condition_concept_id),
firsts AS (SELECT person_id, concept_id, min(t) AS t FROM named WHERE t IS NOT NULL AND concept_id IS NOT NULL GROUP BY 1, 2),
followed AS (
  SELECT c.concept_id, f.t IS NOT NULL AS has_event, coalesce((epoch_us(f.t) - epoch_us(p.start)) // 86400000000, p.end_day) AS day
  FROM people p CROSS JOIN (SELECT DISTINCT concept_id FROM firsts) c
  LEFT JOIN firsts f ON f.person_id = p.person_id AND f.concept_id = c.concept_id
  WHERE f.t IS NULL OR f.t > p.start),
per_day AS (
  SELECT concept_id, day, sum(count(*)) OVER (PARTITION BY concept_id ORDER BY day DESC) AS n_at_risk,
    count(*) FILTER (WHERE has_event) AS n_events
  FROM followed GROUP BY concept_id, day)
SELECT concept_id, day, n_at_risk, n_events,
  1 - product(1 - n_events / n_at_risk) OVER (PARTITION BY concept_id ORDER BY day) AS cumulative_incidence
FROM per_day WHERE n_events > 0"""

_pairs = [(a, b) for i, a in enumerate(sorted(LABELS)) for b in sorted(LABELS)[i + 1:]]
PHENOTYPE_COOCCURRENCE = _with(*BASE) + "SELECT a AS condition_a, b AS condition_b, (SELECT count(DISTINCT x.person_id) FROM overlap x JOIN overlap y ON x.person_id = y.person_id AND x.condition = a AND y.condition = b) AS n_people FROM (VALUES " + ", ".join(f"('{a}', '{b}')" for a, b in _pairs) + ") AS t(a, b)"

_long = " UNION ALL ".join(f"SELECT IID, SUPERPOPULATION, '{lab}' AS condition, {lab} AS value FROM all_cov" for lab in LABELS)
_ALL_COV = _with(*BASE, ELIGIBLE_CTE, CASES_CTE, COVARIATES_CTE) + ", all_cov AS (SELECT * FROM covariates)\n"
COHORT_SUMMARY = _ALL_COV + f"""SELECT condition, count(*) FILTER (WHERE value = 1) AS n_case,
  count(*) FILTER (WHERE value = 0) AS n_control, count(*) FILTER (WHERE value IS NULL) AS n_excluded, count(*) AS n_people
FROM (SELECT DISTINCT IID, condition, value FROM ({_long}) l) d GROUP BY condition"""
PHENOTYPE_BY_ANCESTRY = _ALL_COV + f"""SELECT SUPERPOPULATION, condition,
  count(DISTINCT IID) FILTER (WHERE value = 1) AS n_case, count(DISTINCT IID) FILTER (WHERE value = 0) AS n_control,
  count(DISTINCT IID) FILTER (WHERE value IS NULL) AS n_excluded
FROM ({_long}) l GROUP BY SUPERPOPULATION, condition"""
GWAS_COVARIATES = _with(*BASE, ELIGIBLE_CTE, CASES_CTE, COVARIATES_CTE) + """SELECT FID, IID, AGE, SEX_AT_BIRTH,
  AGE * AGE AS AGE_x_AGE, AGE * SEX_AT_BIRTH AS AGE_x_SEX_AT_BIRTH, SUPERPOPULATION FROM covariates"""
COVARIATES_BY_ANCESTRY = _with(*BASE, ELIGIBLE_CTE, CASES_CTE, COVARIATES_CTE) + (
    "SELECT SUPERPOPULATION, count(*) AS n_rows FROM covariates GROUP BY SUPERPOPULATION"
)

WINDOW_SENSITIVITY = _with(CONCEPT_EXPANSION_CTE, LABELLED_CTE, SEVERE_EVENTS_CTE) + """, gaps AS (
  SELECT l.person_id, l.condition,
    min(abs(floor((epoch_us(l.event_ts) - epoch_us(s.severe_ts)) / 86400000000.0))) + 1 AS min_days
  FROM labelled l JOIN severe_events s ON s.person_id = l.person_id
  WHERE s.severe_ts IS NOT NULL AND l.event_ts IS NOT NULL GROUP BY 1, 2)
SELECT CAST(d.days AS INTEGER) AS days,
  (SELECT count(*) FROM gaps WHERE min_days <= d.days) AS n_case_pairs,
  (SELECT count(DISTINCT person_id) FROM gaps WHERE min_days <= d.days) AS n_case_people
FROM range(1, 31) AS d(days)"""


# ---------------------------------------------------------------- genotypes
_COHORT = _with(*BASE, ELIGIBLE_CTE, CASES_CTE, COVARIATES_CTE)
KEPT_CTE = """kept AS (
  SELECT s.*, (s.father = '0' AND s.mother = '0') AS founder FROM genotype_sample s
  WHERE s.iid IN (SELECT CAST(IID AS VARCHAR) FROM covariates)),
calls AS (
  SELECT r.variant_idx, k.sample_idx, k.founder, r.alt_counts[k.slot + 1] AS alt_count
  FROM genotype_row r JOIN kept k ON k.block_id = r.block_id),
counts AS (
  SELECT v.variant_idx,
    CAST((SELECT count(*) FROM kept k WHERE k.platform = v.platform) AS BIGINT) AS n_samples,
    count(*) FILTER (WHERE c.alt_count = 0) AS n_hom_ref,
    count(*) FILTER (WHERE c.alt_count = 1) AS n_het,
    count(*) FILTER (WHERE c.alt_count = 2) AS n_hom_alt,
    count(*) FILTER (WHERE c.founder AND c.alt_count = 0) AS founder_hom_ref,
    count(*) FILTER (WHERE c.founder AND c.alt_count = 1) AS founder_het,
    count(*) FILTER (WHERE c.founder AND c.alt_count = 2) AS founder_hom_alt
  FROM variant v LEFT JOIN calls c ON c.variant_idx = v.variant_idx
  GROUP BY v.variant_idx, v.platform)"""
_GENO = _COHORT + ",\n" + KEPT_CTE + "\n"
_AUTOSOME = "regexp_matches(regexp_replace(v.chrom, '^chr', ''), '^([1-9]|1[0-9]|2[0-2])$')"

KEEP_SAMPLES = _GENO + "SELECT sample_idx, platform, block_id, slot, iid FROM kept"
GENOTYPE_COUNTS = _GENO + """SELECT variant_idx, n_samples, n_samples - n_hom_ref - n_het - n_hom_alt AS n_missing,
  n_hom_ref, n_het, n_hom_alt, founder_hom_ref, founder_het, founder_hom_alt FROM counts"""
MAF_FILTER = _GENO + f"""SELECT * FROM (
  SELECT c.variant_idx,
    least(2 * founder_hom_ref + founder_het, 2 * founder_hom_alt + founder_het) * 1.0
      / nullif(2 * (founder_hom_ref + founder_het + founder_hom_alt), 0) AS maf
  FROM counts c JOIN variant v ON v.variant_idx = c.variant_idx WHERE v.platform = 'array' AND {_AUTOSOME}) t
WHERE maf >= 0.01"""
MISSINGNESS_FILTER_NO_Y = _GENO + """SELECT * FROM (
  SELECT c.variant_idx, (n_samples - n_hom_ref - n_het - n_hom_alt) * 1.0 / nullif(n_samples, 0) AS missing_rate
  FROM counts c JOIN variant v ON v.variant_idx = c.variant_idx WHERE v.platform = 'array' AND v.chrom <> 'Y') t
WHERE missing_rate <= 0.02"""
ARRAY_QC_SAMPLES = _GENO + """SELECT sample_idx, iid AS FID, iid AS IID, father, mother, sex FROM kept WHERE platform = 'array'"""
SEQUENCE_QC_SAMPLES = _GENO + """SELECT sample_idx, iid AS FID, iid AS IID, sex AS SEX FROM kept WHERE platform = 'wgs'"""

_SEQ_KEPT = """platform = 'wgs' AND alt <> '.' AND NOT contains(alt, ',') AND length(ref) = 1 AND length(alt) = 1"""
SEQUENCE_QC = f"""SELECT variant_idx, chrom, pos,
  regexp_replace(chrom, '^chr', '') || ':' || CAST(pos AS VARCHAR) || ':' || ref || ':' || alt AS id, ref, alt
FROM variant WHERE {_SEQ_KEPT}"""
SEQUENCE_QC_CALLS = _GENO + f"""SELECT c.variant_idx, c.sample_idx, CAST(c.alt_count AS TINYINT) AS alt_count
FROM calls c JOIN kept k ON k.sample_idx = c.sample_idx AND k.platform = 'wgs'
WHERE c.variant_idx IN (SELECT variant_idx FROM variant WHERE {_SEQ_KEPT})"""
BIALLELIC_FILTER = """SELECT variant_idx, chrom, pos, ref, alt FROM variant
WHERE platform = 'wgs' AND alt <> '.' AND NOT contains(alt, ',')"""
SNP_FILTER = """SELECT variant_idx, chrom, pos, ref, alt FROM variant
WHERE platform = 'wgs' AND length(ref) = 1 AND list_bool_and([length(x) = 1 FOR x IN string_split(alt, ',')])"""
VARIANT_IDS = """SELECT variant_idx, regexp_replace(chrom, '^chr', '') || ':' || CAST(pos AS VARCHAR) || ':' || ref || ':' || alt AS new_id
FROM variant WHERE platform = 'wgs'"""
SEQUENCE_QC_BY_CHROMOSOME = f"""WITH k AS (
  SELECT chrom, regexp_replace(chrom, '^chr', '') || ':' || CAST(pos AS VARCHAR) || ':' || ref || ':' || alt AS new_id
  FROM variant WHERE {_SEQ_KEPT}),
rep AS (SELECT chrom, sum(n) AS n_new_id_repeats FROM (SELECT chrom, new_id, count(*) AS n FROM k GROUP BY 1, 2) t
  WHERE n > 1 GROUP BY chrom)
SELECT v.chrom, count(*) AS n_variants,
  count(*) FILTER (WHERE alt <> '.' AND NOT contains(alt, ',')) AS n_biallelic,
  count(*) FILTER (WHERE alt <> '.' AND NOT contains(alt, ',') AND length(ref) = 1 AND length(alt) = 1) AS n_kept,
  CAST(coalesce(max(rep.n_new_id_repeats), 0) AS BIGINT) AS n_new_id_repeats
FROM variant v LEFT JOIN rep ON rep.chrom = v.chrom WHERE v.platform = 'wgs' GROUP BY v.chrom"""
COHORT_GENOTYPE_COVERAGE = _COHORT + """, ids AS (SELECT DISTINCT CAST(IID AS VARCHAR) AS iid FROM covariates)
SELECT p.platform, (SELECT count(*) FROM ids) AS n_cohort,
  (SELECT count(DISTINCT s.iid) FROM genotype_sample s JOIN ids USING (iid) WHERE s.platform = p.platform) AS n_with_sample,
  (SELECT count(*) FROM genotype_sample s WHERE s.platform = p.platform AND s.iid NOT IN (SELECT iid FROM ids)) AS n_samples_outside
FROM (VALUES ('array'), ('wgs')) AS p(platform)"""
SAMPLE_PERSON_MISMATCH = """SELECT s.sample_idx,
  CASE WHEN p.person_id IS NULL THEN 'no_person' ELSE 'sex_mismatch' END AS reason
FROM genotype_sample s LEFT JOIN person p ON CAST(p.person_id AS VARCHAR) = s.iid
WHERE p.person_id IS NULL OR (p.sex_at_birth = 'Male' AND s.sex = 2) OR (p.sex_at_birth = 'Female' AND s.sex = 1)"""
VARIANT_VALIDATION = """SELECT DISTINCT variant_idx, reason FROM (
  SELECT variant_idx, 'multi_allelic' AS reason FROM variant WHERE contains(alt, ',')
  UNION ALL SELECT variant_idx, 'missing_alt' FROM variant WHERE alt IN ('.', '0')
  UNION ALL SELECT variant_idx, 'not_snp' FROM variant
    WHERE length(ref) > 1 OR list_bool_or([length(x) > 1 FOR x IN string_split(alt, ',')])
  UNION ALL SELECT variant_idx, 'star_allele' FROM variant WHERE alt = '*'
  UNION ALL SELECT v.variant_idx, 'repeated_site' FROM variant v WHERE EXISTS (
    SELECT 1 FROM variant w WHERE w.platform = v.platform AND w.chrom = v.chrom AND w.pos = v.pos
      AND w.ref = v.ref AND w.alt = v.alt AND w.variant_idx <> v.variant_idx)) t"""


# ---------------------------------------------------------------- QC statistics
# HWE in SQL: every het count x of the minor-allele parity, log weights from
# lgamma, then the share of weights not above the observed one.
_FOUNDER_COUNTS = f"""fc AS (
  SELECT c.variant_idx, c.n_samples, c.n_samples - c.n_hom_ref - c.n_het - c.n_hom_alt AS n_missing,
    founder_hom_ref + founder_het + founder_hom_alt AS n,
    least(2 * founder_hom_ref + founder_het, 2 * founder_hom_alt + founder_het) AS k,
    founder_het AS h, founder_hom_ref, founder_het, founder_hom_alt
  FROM counts c JOIN variant v ON v.variant_idx = c.variant_idx WHERE v.platform = 'array' AND {_AUTOSOME}),
w AS (
  SELECT fc.variant_idx, r.x, fc.h,
    r.x * ln(2) - lgamma(r.x + 1) - lgamma((fc.k - r.x) / 2 + 1) - lgamma(fc.n - r.x - (fc.k - r.x) / 2 + 1) AS lw
  FROM fc, range(0, fc.k + 1) AS r(x) WHERE r.x % 2 = fc.k % 2),
obs AS (SELECT variant_idx, max(lw) FILTER (WHERE x = h) AS lo, max(lw) AS lm FROM w GROUP BY variant_idx),
hwe AS (
  SELECT w.variant_idx,
    sum(exp(w.lw - o.lm)) FILTER (WHERE w.lw <= o.lo + ln(1 + 1e-9)) / sum(exp(w.lw - o.lm)) AS p
  FROM w JOIN obs o USING (variant_idx) GROUP BY w.variant_idx),
report AS (
  SELECT fc.variant_idx, n_missing * 1.0 / nullif(n_samples, 0) AS missing_rate,
    least(2 * founder_hom_ref + founder_het, 2 * founder_hom_alt + founder_het) * 1.0 / nullif(2 * n, 0) AS maf,
    CASE WHEN n = 0 THEN 1.0 ELSE least(hwe.p, 1.0) END AS hwe_p
  FROM fc LEFT JOIN hwe USING (variant_idx)),
flags AS (
  SELECT *, coalesce(missing_rate <= 0.02, false) AS pass_missingness, coalesce(maf >= 0.01, false) AS pass_maf,
    hwe_p >= 1e-30 AS pass_hwe FROM report)"""
_QC = _GENO.rstrip("\n") + ",\n" + _FOUNDER_COUNTS + "\n"

HWE_EXACT_TEST = _QC + """SELECT fc.variant_idx, fc.n AS n_calls, f.hwe_p, -log10(f.hwe_p) AS neg_log10_p
FROM fc JOIN flags f USING (variant_idx)"""
VARIANT_QC_REPORT = _QC + """SELECT variant_idx, missing_rate, maf, hwe_p, pass_missingness, pass_maf, pass_hwe,
  pass_missingness AND pass_maf AND pass_hwe AS pass_all FROM flags"""
HWE_FILTER = _QC + "SELECT variant_idx FROM flags WHERE pass_hwe"
ARRAY_QC_SUMMARY = _QC + """SELECT count(*) AS n_variants, count(*) FILTER (WHERE NOT pass_missingness) AS fail_missingness,
  count(*) FILTER (WHERE NOT pass_maf) AS fail_maf, count(*) FILTER (WHERE NOT pass_hwe) AS fail_hwe,
  count(*) FILTER (WHERE pass_missingness AND pass_maf AND pass_hwe) AS pass_all,
  (SELECT count(*) FROM kept WHERE platform = 'array') AS n_kept_samples,
  (SELECT count(*) FROM kept WHERE platform = 'array' AND founder) AS n_founders
FROM flags"""
ARRAY_QC_AUTOSOMAL = _QC + """SELECT v.variant_idx, v.chrom, v.pos, v.id, v.ref, v.alt FROM variant v
JOIN flags f ON f.variant_idx = v.variant_idx WHERE f.pass_missingness AND f.pass_maf AND f.pass_hwe"""
ARRAY_QC_CALLS_AUTOSOMAL = _QC + """SELECT c.variant_idx, c.sample_idx, CAST(c.alt_count AS TINYINT) AS alt_count
FROM calls c JOIN kept k ON k.sample_idx = c.sample_idx AND k.platform = 'array'
JOIN flags f ON f.variant_idx = c.variant_idx WHERE f.pass_missingness AND f.pass_maf AND f.pass_hwe"""

# ---------------------------------------------------------------- checks and episodes
CLINICAL_EVENT_VALIDATION = f"""WITH ev AS ({CLINICAL_SCAN})
SELECT DISTINCT domain, occurrence_id, reason FROM (
  SELECT domain, occurrence_id, 'null_time' AS reason FROM ev WHERE event_ts IS NULL
  UNION ALL SELECT domain, occurrence_id, 'unknown_person' FROM ev
    WHERE person_id NOT IN (SELECT person_id FROM person)
  UNION ALL SELECT domain, occurrence_id, 'unknown_concept' FROM ev
    WHERE concept_id NOT IN (SELECT concept_id FROM concept)
  UNION ALL SELECT ev.domain, ev.occurrence_id, 'before_birth' FROM ev JOIN person p ON p.person_id = ev.person_id
    WHERE p.date_of_birth IS NOT NULL AND ev.event_ts < p.date_of_birth
  UNION ALL SELECT 'visit', visit_occurrence_id, 'end_before_start' FROM visit_occurrence
    WHERE visit_end_datetime < visit_start_datetime) t"""

SEVERE_EPISODES = _with(CONCEPT_EXPANSION_CTE, SEVERE_EVENTS_CTE) + """, timed AS (
  SELECT person_id, severe_ts, count(*) AS n_rows, list(DISTINCT source) AS srcs
  FROM severe_events WHERE severe_ts IS NOT NULL GROUP BY person_id, severe_ts),
flagged AS (
  SELECT *, CASE WHEN lag(severe_ts) OVER (PARTITION BY person_id ORDER BY severe_ts) IS NULL
      OR epoch_us(severe_ts) - epoch_us(lag(severe_ts) OVER (PARTITION BY person_id ORDER BY severe_ts)) > 7 * 86400000000
    THEN 1 ELSE 0 END AS new_episode FROM timed),
numbered AS (SELECT *, sum(new_episode) OVER (PARTITION BY person_id ORDER BY severe_ts) AS episode FROM flagged)
SELECT person_id, min(severe_ts) AS episode_start, max(severe_ts) AS episode_end, sum(n_rows) AS n_events,
  CAST(len(list_distinct(flatten(list(srcs)))) AS BIGINT) AS n_sources
FROM numbered GROUP BY person_id, episode"""

# ---------------------------------------------------------------- samples, groups and platforms
ARRAY_SAMPLE_REPORT = _QC + """, judged AS (
  SELECT c.variant_idx, (2 * founder_hom_alt + founder_het) * 0.5 / nullif(founder_hom_ref + founder_het + founder_hom_alt, 0) AS p
  FROM counts c JOIN flags f ON f.variant_idx = c.variant_idx WHERE f.pass_missingness AND f.pass_maf AND f.pass_hwe),
auto AS (SELECT c.sample_idx, count(c.alt_count) AS n_called, count(*) FILTER (WHERE c.alt_count = 1) AS n_het,
    sum(2 * p * (1 - p)) FILTER (WHERE c.alt_count IS NOT NULL) AS expected_het
  FROM calls c JOIN judged j ON j.variant_idx = c.variant_idx GROUP BY c.sample_idx),
x AS (SELECT c.sample_idx, count(c.alt_count) AS x_calls, count(*) FILTER (WHERE c.alt_count = 1) AS x_het
  FROM calls c JOIN variant v ON v.variant_idx = c.variant_idx WHERE v.platform = 'array' AND v.chrom = 'X' GROUP BY c.sample_idx)
SELECT k.sample_idx, k.sex, 1 - coalesce(n_called, 0) * 1.0 / nullif((SELECT count(*) FROM judged), 0) AS missing_rate,
  coalesce(n_het, 0) AS n_het, coalesce(expected_het, 0) AS expected_het, 1 - n_het / nullif(expected_het, 0) AS inbreeding,
  coalesce(x_calls, 0) AS x_calls, coalesce(x_het, 0) AS x_het
FROM kept k LEFT JOIN auto a ON a.sample_idx = k.sample_idx LEFT JOIN x ON x.sample_idx = k.sample_idx WHERE k.platform = 'array'"""

GWAS_VARIANTS_BY_ANCESTRY = _GENO + f""", members AS (
  SELECT DISTINCT k.sample_idx, c.SUPERPOPULATION AS label FROM kept k JOIN covariates c ON CAST(c.IID AS VARCHAR) = k.iid
  WHERE k.platform = 'wgs'),
sizes AS (SELECT label, count(*) AS n_samples FROM members GROUP BY label),
called AS (SELECT s.label, s.n_samples, v.variant_idx, count(c.alt_count) AS n_called, sum(c.alt_count) AS n_alt
  FROM (SELECT variant_idx FROM variant WHERE {_SEQ_KEPT}) v CROSS JOIN sizes s
  JOIN members m ON m.label IS NOT DISTINCT FROM s.label
  LEFT JOIN calls c ON c.variant_idx = v.variant_idx AND c.sample_idx = m.sample_idx GROUP BY ALL)
SELECT label AS SUPERPOPULATION, variant_idx, n_samples, n_called, n_alt * 1.0 / nullif(2 * n_called, 0) AS alt_freq,
  least(n_alt, 2 * n_called - n_alt) * 1.0 / nullif(2 * n_called, 0) AS maf,
  coalesce(least(n_alt, 2 * n_called - n_alt) * 1.0 / nullif(2 * n_called, 0) >= 0.005, false) AS tested FROM called"""

PLATFORM_CONCORDANCE = """WITH c AS (
  SELECT s.platform, s.sample_idx, r.variant_idx, r.alt_counts[s.slot + 1] AS alt_count
  FROM genotype_sample s JOIN genotype_row r ON r.block_id = s.block_id),
people AS (SELECT a.sample_idx AS a, w.sample_idx AS w FROM genotype_sample a JOIN genotype_sample w ON w.iid = a.iid
  WHERE a.platform = 'array' AND w.platform = 'wgs'),
sites AS (SELECT a.variant_idx AS a, w.variant_idx AS w, a.ref <> w.ref AS swapped FROM variant a JOIN variant w
  ON w.pos = a.pos AND regexp_replace(w.chrom, '^chr', '') = regexp_replace(a.chrom, '^chr', '')
  AND ((w.ref = a.ref AND w.alt = a.alt) OR (w.ref = a.alt AND w.alt = a.ref)) WHERE a.platform = 'array' AND w.platform = 'wgs'),
compared AS (SELECT p.a, p.w, x.alt_count = CASE WHEN s.swapped THEN 2 - y.alt_count ELSE y.alt_count END AS same
  FROM people p CROSS JOIN sites s JOIN c x ON x.sample_idx = p.a AND x.variant_idx = s.a
  JOIN c y ON y.sample_idx = p.w AND y.variant_idx = s.w)
SELECT p.a AS array_sample_idx, p.w AS wgs_sample_idx, count(same) AS n_compared, count(*) FILTER (WHERE same) AS n_equal,
  count(*) FILTER (WHERE same) * 1.0 / nullif(count(same), 0) AS concordance
FROM people p LEFT JOIN compared d ON d.a = p.a AND d.w = p.w GROUP BY p.a, p.w"""

CASE_COMORBIDITIES = _ALL_COV + f""", people AS (
  SELECT DISTINCT IID, condition, value FROM (
    {" UNION ALL ".join(f"SELECT IID, '{x}' AS condition, {x} AS value FROM all_cov" for x in LABELS)}) t WHERE value IS NOT NULL),
recorded AS (SELECT person_id, condition_concept_id AS concept_id FROM condition_occurrence
  UNION SELECT person_id, ancestor_concept_id FROM condition_occurrence JOIN concept_ancestor ON descendant_concept_id = condition_concept_id),
sizes AS (SELECT condition, count(*) FILTER (WHERE value = 1) AS cases, count(*) FILTER (WHERE value = 0) AS controls FROM people GROUP BY condition),
found AS (SELECT condition, concept_id, count(*) FILTER (WHERE value = 1) AS a, count(*) FILTER (WHERE value = 0) AS b
  FROM people JOIN recorded ON person_id = IID GROUP BY condition, concept_id)
SELECT f.condition, concept_id, a AS n_cases_with, cases AS n_cases, b AS n_controls_with, controls AS n_controls,
  a * 1.0 * (controls - b) / nullif(b * (cases - a), 0) AS odds_ratio FROM found f JOIN sizes s ON s.condition = f.condition"""
