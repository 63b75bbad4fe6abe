"""Recognises licences in texts by their sentences.

Sentences are normalised and mapped to identifiers of known licence sentences; the
sequence of identifiers in a text is then matched against ordered rules, the
most specific first. A rule's sentences count once, so a full licence is not
also reported as its shorter relatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# what a normalised sentence (lower case, single spaces, no punctuation) has to contain
SENTENCES = {
    "apache-2-grant": r"licensed under (the )?apache licen[sc]e,? version 2",
    "apache-2-use": r"you may not use this file except in compliance with the licen[sc]e",
    "apache-2-copy": r"you may obtain a copy of the licen[sc]e at",
    "as-is-basis": r"distributed on an as is basis",
    "mit-name": r"(licensed|released|distributed|available) under (the )?(terms of the )?(mit|expat) licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice shall be included in all",
    "mit-warranty": r"the software is provided as is without warranty of any kind",
    "bsd-name": r"(licensed|released|distributed|available) under (the )?(terms of the )?(new |simplified |modified |[234] clause )?bsd",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-endorse": r"neither the names? of .* may be used to endorse or promote products",
    "bsd-warranty": r"provided by the copyright holders and contributors as is",
    "agpl-3": r"gnu affero general public licen[sc]e",
    "lgpl": r"gnu (lesser|library) general public licen[sc]e",
    "gpl-or-later": r"gnu general public licen[sc]e.*(either )?version [23].* or (at your option )?any later version",
    "gpl-3": r"gnu general public licen[sc]e( as published by the free software foundation)? (version|v) ?3",
    "gpl-2": r"gnu general public licen[sc]e( as published by the free software foundation)? (version|v) ?2",
    "gpl": r"gnu general public licen[sc]e",
    "mpl-2": r"mozilla public licen[sc]e (version|v) ?2",
    "cc-by-nc-nd": r"\bcc by nc nd\b|attribution noncommercial noderiv",
    "cc-by-nc-sa": r"\bcc by nc sa\b|attribution noncommercial sharealike",
    "cc-by-nc": r"\bcc by nc\b|attribution noncommercial",
    "cc-by-sa": r"\bcc by sa\b|attribution sharealike",
    "cc-by-nd": r"\bcc by nd\b|attribution noderiv",
    "cc-by": r"\bcc by\b|creative commons attribution",
    "cc0": r"\bcc0\b|public domain dedication",
    "all-rights": r"all rights reserved",
}

# sentences in order; a later rule only sees what earlier ones left
RULES = [
    ("Apache-2.0", ["apache-2-grant", "apache-2-use", "apache-2-copy", "as-is-basis"]),
    ("Apache-2.0", ["apache-2-grant", "apache-2-use", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-grant"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-warranty"]),
    ("BSD", ["bsd-grant"]),
    ("BSD", ["bsd-name"]),
    ("AGPL-3.0", ["agpl-3"]),
    ("LGPL", ["lgpl"]),
    ("GPL-or-later", ["gpl-or-later"]),
    ("GPL-3.0", ["gpl-3"]),
    ("GPL-2.0", ["gpl-2"]),
    ("GPL", ["gpl"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY-ND", ["cc-by-nd"]),
    ("CC-BY", ["cc-by"]),
    ("CC0-1.0", ["cc0"]),
    ("all-rights-reserved", ["all-rights"]),
]

# every sentence above has one of these, so most texts are done after searching for them
HINTS = ["licen", "copyright", "warrant", "permission", "redistribut", "as is", "bsd", "cc by", "cc0", "attribution", "public domain", "rights reserved", "promote"]
_SENTENCE_END = r"(?<=[.!?;:])\s+|\n\s*\n"


def hinted(text: Column) -> Column:
    """Whether any hint occurs. One plain search each is several times faster than one pattern for all."""
    either_case = lambda hint: "".join(f"[{c}{c.upper()}]" if c.isalpha() else r"\W+" if c == " " else c for c in hint)
    return reduce(lambda a, b: a | b, [text.rlike(either_case(h)) for h in HINTS])


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in their order."""
    normal = lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))
    known = lambda s: F.coalesce(*[F.when(s.rlike(pattern), F.lit(name)) for name, pattern in SENTENCES.items()])
    likely = F.filter(F.split(text, _SENTENCE_END), hinted)
    return F.filter(F.transform(F.transform(likely, normal), known), lambda i: i.isNotNull())


def scan_licences(docs: DataFrame, text_col: str = "text", result: str = "licences") -> DataFrame:
    """Adds the arrays ``result``, the licences found in rule order, and ``result_sentences``, their sentences.

    Both are empty for texts without licence sentences, null texts included.
    Existing columns with these names are replaced.
    """
    text, sentences = F.col(f"`{text_col}`"), f"{result}_sentences"
    none = F.array().cast("array<string>")
    found = docs.withColumn(sentences, F.when(hinted(text), sentence_ids(text)).otherwise(none))
    # each sentence stands between bars of its own, so that neighbours can be matched and cut out
    joined = F.concat_ws("", F.transform(sentences, lambda s: F.concat(F.lit("|"), s, F.lit("|"))))

    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"|{s}|" for s in wanted)).alias("sequence")) for name, wanted in RULES])
    matched = F.aggregate(rules, F.struct(joined.alias("left"), none.alias("found")), lambda state, rule: F.struct(
        F.replace(state["left"], rule["sequence"], F.lit("||")).alias("left"),
        F.when(F.contains(state["left"], rule["sequence"]), F.array_union(state["found"], F.array(rule["name"]))).otherwise(state["found"]).alias("found")))
    return found.withColumn(result, F.when(F.size(sentences) > 0, matched["found"]).otherwise(none))
