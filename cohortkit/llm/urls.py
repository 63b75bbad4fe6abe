"""Verdicts on URLs: fixed host and path rules, and gradient-boosted trees for the rest.

The trees learn from the URLs that the rules decide. Their features are lexical:
lengths, depth, share of digits, character entropy, number of parameters, and how
often URLs under the same host suffix were blocked.
"""

from __future__ import annotations

import string
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.support import written

FEATURES = ["url_length", "host_length", "depth", "host_labels", "digit_share", "mark_share", "entropy", "parameters", "suffix_share", "suffix_blocked"]
_ROOM = "___"  # names inside the operator start so, to keep clear of the table's own columns


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case, and the path; both empty without it."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*(/[^?#]*)?", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def by_rule(host: Column, path: Column, results: dict[str, str]) -> Column:
    """The result of the longest rule, written ``host/path``, that covers the host or a domain above it and starts the path."""
    cases = []
    for rule in sorted(results, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        cases.append(F.when(fits, F.lit(results[rule])))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.greatest(F.length(url), F.lit(1))
    without = lambda marks: F.length(F.regexp_replace(url, marks, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    return {
        "url_length": F.length(url), "host_length": F.length(host), "depth": F.size(F.split(path, "/")),
        "host_labels": F.size(F.split(host, r"\.")), "digit_share": 1 - without("[0-9]") / size, "mark_share": without("[A-Za-z0-9]") / size,
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0)),
        "parameters": F.size(F.regexp_extract_all(url, F.lit("[?&][^=&#]+="), F.lit(0)))}


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", training_rows: int = 20_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """Adds ``host, path, rule, verdict, block_probability`` to every row of ``pages``.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``. Where none fits, the
    trees decide. They are fitted on at most about ``training_rows`` URLs that rules decide,
    taken by hash, half from each verdict; suffix statistics count all such
    URLs. A null URL, or one without ``://``, has an empty host and path. If
    rules decide URLs in one way only, so do the trees; if they decide none,
    the rest is allowed. Existing columns with the new names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "block_probability"]
    kept = [c for c in pages.columns if c not in added]
    name = lambda c: F.col(f"{_ROOM}{c}")
    url = F.coalesce(F.col(f"{_ROOM}row")[url_col].cast("string"), F.lit(""))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in {url_col: 0} | dict.fromkeys(kept)]).alias(f"{_ROOM}row"))
    host, path = host_and_path(url)
    rows = rows.withColumns({f"{_ROOM}host": host, f"{_ROOM}path": path})
    rows = rows.withColumns({
        f"{_ROOM}rule": by_rule(name("host"), name("path"), {r: r for r in rules}),
        f"{_ROOM}given": by_rule(name("host"), name("path"), rules), f"{_ROOM}suffix": F.substring_index(name("host"), ".", -1)})

    blocked = (name("given") == "block").cast("double")
    by_suffix = written(rows.where(name("given").isNotNull()).groupBy(name("suffix")).agg(F.count("*").alias(f"{_ROOM}n"), F.sum(blocked).alias(f"{_ROOM}bad")))
    seen = by_suffix.agg(F.sum(name("n")), F.sum(name("bad"))).first()
    total, bad = seen[0] or 0, seen[1] or 0.0
    prior = bad / total if total else 0.0
    result = [f"{_ROOM}row.`{c}`" for c in kept] + [name(c).alias(c) for c in ("host", "path", "rule")]
    if bad in (0, total):
        return rows.select(*result, F.coalesce(name("given"), F.lit("block" if bad else "allow")).alias("verdict"), F.lit(prior).alias("block_probability"))

    rows = rows.join(by_suffix, f"{_ROOM}suffix", "left")
    count = F.coalesce(name("n"), F.lit(0))
    features = _lexical(url, name("host"), name("path")) | {
        "suffix_share": count / total, "suffix_blocked": (F.coalesce(name("bad"), F.lit(0.0)) + 10 * prior) / (count + 10)}
    rows = rows.withColumns({f"{_ROOM}{f}": c.cast("double") for f, c in features.items()})
    place = F.pmod(F.xxhash64(url), F.lit(1 << 30)) / (1 << 30)
    share = F.when(blocked == 1, training_rows / 2 / bad).otherwise(training_rows / 2 / (total - bad))
    assembler = VectorAssembler(inputCols=[f"{_ROOM}{f}" for f in FEATURES], outputCol=f"{_ROOM}features")
    sample = written(rows.where(name("given").isNotNull() & (place < share)).select(blocked.alias("label"), *[name(f) for f in FEATURES]))
    model = GBTClassifier(featuresCol=f"{_ROOM}features", labelCol="label", predictionCol=f"{_ROOM}block",
                          maxIter=trees, maxDepth=depth, seed=17).fit(assembler.transform(sample))
    judged = model.transform(assembler.transform(rows))
    verdict = F.coalesce(name("given"), F.when(name("block") == 1, "block").otherwise("allow"))
    return judged.select(*result, verdict.alias("verdict"), vector_to_array("probability")[1].alias("block_probability"))
