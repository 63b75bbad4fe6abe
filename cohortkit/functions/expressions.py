"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date_literal(as_of: dt.date | str) -> Column:
    return F.lit(str(as_of)).cast("date")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def calendar_age(birth: Column, as_of: dt.date | str) -> Column:
    """Difference of calendar years (UTC), not completed years.

    Someone born on 1980-12-31 is 45 on 2025-01-01.  Null without a birth date.
    """
    return (F.year(as_of_date(as_of)) - F.year(utc_date(birth))).cast("bigint")


def as_of_date(as_of: dt.date | str) -> Column:
    return as_date_literal(as_of)


def sex_is_concordant(sex_at_birth: Column, gender: Column) -> Column:
    """Exactly (Male, Man) or (Female, Woman); case, spaces and nulls fail."""
    return F.coalesce(
        ((sex_at_birth == F.lit("Male")) & (gender == F.lit("Man")))
        | ((sex_at_birth == F.lit("Female")) & (gender == F.lit("Woman"))),
        F.lit(False),
    )


def sex_code(sex_at_birth: Column) -> Column:
    """Covariate sex: ``Male`` is 1, anything else 0."""
    return F.when(sex_at_birth == F.lit("Male"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def days_interval(n: int) -> Column:
    return F.make_dt_interval(F.lit(int(n)))


def floored_day_gap(later: Column, earlier: Column) -> Column:
    """``later - earlier`` floored to whole days (negative gaps round down)."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def within_day_window(cond_ts: Column, severe_ts: Column, days: int) -> Column:
    """True when ``|floor((cond - severe) / 1 day)| < days``.

    Written in range form: ``cond - days < severe <= cond + (days - 1)``, which
    lets the comparison run on timestamps without a division.  ``days <= 0``
    matches nothing.
    """
    if days <= 0:
        return F.lit(False)
    return (severe_ts > cond_ts - days_interval(days)) & (severe_ts <= cond_ts + days_interval(days - 1))


def strip_chr(chrom: Column) -> Column:
    """Chromosome in the default spelling: one leading ``chr`` removed."""
    return F.regexp_replace(chrom, r"^chr", "")


def canonical_variant_id(chrom: Column, pos: Column, ref: Column, alt: Column) -> Column:
    """``chrom:pos:ref:alt`` with the chromosome's ``chr`` prefix removed."""
    return F.concat_ws(":", strip_chr(chrom), pos.cast("string"), ref, alt)


def is_biallelic(alt: Column) -> Column:
    """Exactly two alleles: one ALT allele that is not the missing allele ``.``."""
    return (alt != F.lit(".")) & ~alt.contains(",")


def is_snp(ref: Column, alt: Column) -> Column:
    """Every allele one character long; ``*`` and ``.`` count as one character."""
    return (F.length(ref) == 1) & F.forall(F.split(alt, ","), lambda a: F.length(a) == 1)


def autosome_number(chrom: Column) -> Column:
    """1..22 for autosomes (with or without ``chr``), null otherwise."""
    c = strip_chr(chrom)
    n = F.when(c.rlike(r"^[0-9]+$"), c.cast("int"))
    return F.when((n >= 1) & (n <= 22), n)


def is_autosome(chrom: Column) -> Column:
    return autosome_number(chrom).isNotNull()
