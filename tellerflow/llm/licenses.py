"""Finding licence statements in texts.

Texts are reduced to lower-case words, one space apart, so that signatures need
not mind case, line breaks or punctuation.  A cheap keyword test on the raw
text comes first; only texts that pass it meet the rules.  Each rule finds its
statements by itself, so that none hides another's; then those that lie inside a
statement of a more telling rule are dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.common import documents, text_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What parts words, in lower-case text; everything beyond ASCII belongs to a word.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that count wherever they stand, also within a longer statement, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence names as they read once reduced to words: label, then pattern.
NAMES = {
    "0bsd": "(?:0bsd|bsd zero clause|zero clause bsd)",
    "afl-3.0": "(?:afl|academic free)(?: license)?(?: ?v| version)? ?3 0",
    "agpl-3.0": "(?:gnu )?(?:agpl|affero (?:gpl|general public license))(?: ?v| version)? ?3(?: 0)?(?: only| or later)?",
    "apache-1.1": "apache(?: software)?(?: license)?(?: ?v| version)? ?1 1",
    "apache-2.0": "apache(?: software)?(?: license)?(?: ?v| version)? ?2(?: 0)?",
    "artistic-2.0": "artistic(?: license)?(?: ?v| version)? ?2(?: 0)?",
    "bsd-2-clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "bsd-3-clause": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)",
    "bsd-4-clause": "(?:bsd 4 clause|4 clause bsd|original bsd)",
    "bsl-1.0": "(?:bsl|boost software)(?: license)?(?: ?v| version)? ?1 0",
    "cc-by-nc-nd-4.0": "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\\w*)(?: license)?(?: \\w+)? 4 0(?: international)?",
    "cc-by-nc-sa-4.0": "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: license)?(?: \\w+)? 4 0(?: international)?",
    "cc-by-nc-4.0": "(?:cc by nc|creative commons attribution non ?commercial)(?: license)?(?: ?v| version)? 4 0(?: international)?",
    "cc-by-nc-3.0": "(?:cc by nc|creative commons attribution non ?commercial)(?: license)?(?: ?v| version)? 3 0(?: unported)?",
    "cc-by-nd-4.0": "(?:cc by nd|creative commons attribution no ?deriv\\w*)(?: license)?(?: ?v| version)? 4 0(?: international)?",
    "cc-by-sa-4.0": "(?:cc by sa|creative commons attribution share ?alike)(?: license)?(?: ?v| version)? 4 0(?: international)?",
    "cc-by-sa-3.0": "(?:cc by sa|creative commons attribution share ?alike)(?: license)?(?: ?v| version)? 3 0(?: unported)?",
    "cc-by-4.0": "(?:cc by|creative commons attribution)(?: license)?(?: ?v| version)? 4 0(?: international)?",
    "cc-by-3.0": "(?:cc by|creative commons attribution)(?: license)?(?: ?v| version)? 3 0(?: unported)?",
    "cc0-1.0": "(?:cc0|cc zero|creative commons zero)(?: ?v| version)?(?: ?1 0)?(?: universal)?",
    "cddl-1.0": "(?:cddl|common development and distribution license)(?: ?v| version)? ?1 0",
    "cecill-2.1": "cecill(?: license)?(?: ?v| version)? ?2 1",
    "cpl-1.0": "(?:cpl|common public license)(?: ?v| version)? ?1 0",
    "ecl-2.0": "(?:ecl|educational community license)(?: ?v| version)? ?2 0",
    "epl-1.0": "(?:epl|eclipse public license)(?: ?v| version)? ?1 0",
    "epl-2.0": "(?:epl|eclipse public license)(?: ?v| version)? ?2 0",
    "eupl-1.2": "(?:eupl|european union public licen[sc]e)(?: ?v| version)? ?1 2",
    "gfdl-1.3": "(?:gnu )?(?:gfdl|free documentation license)(?: ?v| version)? ?1 3",
    "gpl-2.0": "(?:gnu )?(?:gpl|general public license)(?: ?v| version)? ?2(?: 0)?(?: only| or later)?",
    "gpl-3.0": "(?:gnu )?(?:gpl|general public license)(?: ?v| version)? ?3(?: 0)?(?: only| or later)?",
    "isc": "isc",
    "lgpl-2.1": "(?:gnu )?(?:lgpl|lesser (?:gpl|general public license))(?: ?v| version)? ?2 1(?: only| or later)?",
    "lgpl-3.0": "(?:gnu )?(?:lgpl|lesser (?:gpl|general public license))(?: ?v| version)? ?3(?: 0)?(?: only| or later)?",
    "lppl-1.3c": "(?:lppl|latex project public license)(?: ?v| version)? ?1 3c?",
    "mit-0": "(?:mit 0|mit no attribution)",
    "mit": "(?:mit|expat|x11)",
    "mpl-1.1": "(?:mpl|mozilla public license)(?: ?v| version)? ?1 1",
    "mpl-2.0": "(?:mpl|mozilla public license)(?: ?v| version)? ?2 0",
    "ms-pl": "(?:ms pl|microsoft public license)",
    "ms-rl": "(?:ms rl|microsoft reciprocal license)",
    "ncsa": "(?:ncsa|university of illinois ncsa)",
    "odbl-1.0": "(?:odbl|open database license)(?: ?v| version)?(?: ?1 0)?",
    "ofl-1.1": "(?:sil )?(?:ofl|open font license)(?: ?v| version)? ?1 1",
    "osl-3.0": "(?:osl|open software license)(?: ?v| version)? ?3 0",
    "postgresql": "postgresql",
    "psf-2.0": "(?:psf|python software foundation)(?: license)?(?: ?v| version)?(?: ?2(?: 0)?)?",
    "unlicense": "(?:the )?unlicense",
    "upl-1.0": "(?:upl|universal permissive license)(?: ?v| version)?(?: ?1 0)?",
    "vim": "vim",
    "wtfpl": "wtfpl",
    "zlib": "(?:zlib libpng|zlib)",
    "zpl-2.1": "(?:zpl|zope public license)(?: ?v| version)? ?2 1",
    # Names without a version come last: they also match the start of a name that has one.
    "agpl": "(?:gnu )?(?:agpl|affero general public license)",
    "lgpl": "(?:gnu )?(?:lgpl|lesser general public license)",
    "gpl": "(?:gnu )?(?:gpl|general public license)",
    "apache": "apache(?: software)?",
    "bsd": "bsd",
    "creative-commons": "creative commons",
}

_NAME = "(?:" + "|".join(NAMES.values()) + ")(?= )"
#: One name or several, as in "MIT or Apache-2.0".  Names once taken are not given back, so a list may be of any length.
_LIST = f"{_NAME}(?: licen[sc]e(?= ))?(?:(?: and or| or| and| with)?(?: the)? {_NAME}(?: licen[sc]e(?= ))?)*+"
#: Names that tell a version.
_VERSIONS = "(?:" + "|".join(name for label, name in NAMES.items() if re.search(r"-\d+\.\d", label)) + ")"

#: How names are put to use, most telling first: the pattern and the confidence.
FORMS = (
    (f"spdx license identifier {_LIST}", 1.0),
    ("(?:licensed|released|distributed|published|provided|available|covered|governed) (?:under|by)(?: either(?: of)?)?"
     f"(?: the)?(?: terms (?:and conditions )?of)?(?: the)? {_LIST}", 0.95),
    (f"(?:subject to|under) the (?:terms (?:and conditions )?of (?:the )?)?{_LIST}", 0.85),
    # A name written out, with its version, needs nothing around it.
    (f"(?=creative commons |(?:[a-z]+ ){{1,6}}licen[sc]e ){_VERSIONS}", 0.8),
    (f"(?:the )?{_NAME} licen[sc]e", 0.75),
)

#: Sentences of licence texts themselves: label, pattern and confidence.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 0.95),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", 0.95),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 0.95),
    ("unlicense", "this is free and unencumbered software released into the public domain", 1.0),
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", 0.9),
    ("gpl", "this program is free software you can redistribute it and or modify it", 0.9),
    ("proprietary", "all rights reserved no part of this \\w+ may be (?:reproduced|copied|distributed)", 0.8),
)

def _needed(label: str, pattern: str) -> set[str]:
    """Words, or ``licen``, one of which stands in whatever the pattern matches; words of the label if there are."""
    was = None
    while was != pattern:  # What is optional isn't needed, nor is a group behind or before other words.
        was, pattern = pattern, re.sub(r"\(\?:[^()]*\)\?|(?<=[a-z ])\?|\\w[*+]?", " ", pattern)
    group = re.match(r" *\(\?:((?:[^()]|\([^()]*\))*)\)", pattern)
    options = re.sub(r"\([^()]*\)", " ", group[1]).split("|") if group else [re.sub(r"\([^()]*\)", " ", pattern)]
    telling = lambda word: (word == "licen", word in label.split("-"), len(word))
    return {max(re.findall("(?<![a-z0-9])(?:licen|[a-z0-9]+)", x), key=telling) for x in options}


def keywords(phrases: dict[str, str] = PHRASES) -> str:
    """A pattern for raw texts: no rule or phrase matches a text in which it finds nothing."""
    needed = {"licen"}.union(*(_needed(*x) for x in [*NAMES.items(), *(n[:2] for n in NOTICES)]))
    needed |= {max(phrase.split(), key=len) for phrase in phrases if not re.search("(?<!\\S)licen", phrase)}
    return r"(?i)(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?:" + "|".join(sorted(needed - {"licen"})) + r")(?![a-uw-z])|licen"


def _spaces(piece: Column) -> Column:
    return F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit("")))


_STATEMENT = "struct<first: int, minus_last: int, rule: int, words: string>"


def _statements(words: Column, rule: int, pattern: str) -> Column:
    """What a rule finds, with the places of the first and the last word."""
    parts = F.split(F.regexp_replace(words, f" ({pattern})(?= )", "\n$1\n"), "\n")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(f"array<{_STATEMENT}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        after = state["at"] + _spaces(part) + state["inside"].cast("int")
        here = F.struct(state["at"], 1 - after, F.lit(rule), part).cast(_STATEMENT)
        return F.struct(after.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["found"], F.array(here))).otherwise(state["found"]).alias("found"))

    return F.when(F.size(parts) > 1, F.aggregate(parts, start, step, lambda state: state["found"])).otherwise(start["found"])


def _uncontained(found: Column, n_rules: int) -> Column:
    """Statements in order, without those inside a statement of an earlier rule.

    A rule's own statements don't overlap, so its last one so far reaches furthest.
    """
    start = F.struct(F.array_repeat(F.lit(-1), n_rules).alias("ends"), F.array().cast(f"array<{_STATEMENT}>").alias("kept"))

    def step(state: Column, x: Column) -> Column:
        last = -x["minus_last"]
        inside = F.array_max(F.concat(F.array(F.lit(-1)), F.slice(state["ends"], F.lit(1), x["rule"]))) >= last
        ends = F.transform(state["ends"], lambda end, i: F.when(i == x["rule"], last).otherwise(end))
        return F.struct(ends.alias("ends"), F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(x))).alias("kept"))

    return F.when(F.size(found) > 1, F.aggregate(F.array_sort(found), start, step, lambda state: state["kept"])).otherwise(found)


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """All documents, with the licence statements in their texts.

    Adds ``n_words``; for ``phrases`` the number of places ``n_base``, the smallest and largest
    starting word ``first_word`` and ``last_word`` (from 0, else null) and the labels
    ``base_labels``; then ``statements``, the matched words in order, with ``labels`` (those of
    the phrases included) and ``score``, the confidence of the most telling statement.  Labels
    are distinct, sorted and joined by commas.  A statement inside
    one of a more telling rule is part of that.  An empty or null
    text has no words, empty labels and score 0.  These replace input columns of the same names.
    """
    results = ("n_words", "n_base", "first_word", "last_word", "base_labels", "statements", "labels", "score")
    docs = docs.drop(*results)
    words = F.regexp_replace(F.concat(F.lit(" "), F.translate(text_of(text), UPPER, LOWER), F.lit(" ")), GAP, " ")
    rows = docs.withColumns({
        "n_words": F.regexp_count(text_of(text), F.lit(WORD)).cast("long"),
        "__words": F.when(text_of(text).rlike(keywords(phrases)), words).otherwise(F.lit(" ")),
    })

    places = {p: f"__places_{i}" for i, p in enumerate(phrases)}
    rows = rows.withColumns({c: F.split("__words", f" (?={p} )") for p, c in places.items()})
    found = {p: F.size(c) > 1 for p, c in places.items()}
    first = [F.when(found[p], _spaces(F.element_at(c, 1))) for p, c in places.items()]
    last = [F.when(found[p], F.col("n_words") - _spaces(F.element_at(c, -1))) for p, c in places.items()]

    rules = [("(?:" + "|".join(pattern for _, pattern, _ in NOTICES) + ")", None), *FORMS]
    rows = rows.withColumn("__found", F.concat(*[_statements(F.col("__words"), i, p) for i, (p, _) in enumerate(rules)]))
    rows = rows.withColumn("__found", _uncontained(F.col("__found"), len(rules)))
    table = lambda entries: F.array(*[F.struct(F.lit(f"^{pattern}$").alias("pattern"), F.lit(label).alias("label"),
                                               F.lit(sure).alias("confidence")) for label, pattern, sure in entries])
    rule_of = lambda words, entries: F.element_at(F.filter(table(entries), lambda x: F.call_function("rlike", words, x["pattern"])), 1)
    notices = F.array_distinct(F.filter("__found", lambda x: x["rule"] == 0)["words"])
    named = F.array_distinct(F.filter("__found", lambda x: x["rule"] > 0)["words"])
    names = F.flatten(F.transform(named, lambda x: F.regexp_extract_all(F.concat(F.lit(" "), x, F.lit(" ")), F.lit(f" ({_NAME})"), F.lit(1))))
    rows = rows.withColumns({"statements": F.col("__found.words"), "__names": F.array_distinct(names),
                             "__notices": F.transform(notices, lambda x: rule_of(x, NOTICES))})
    rows = rows.withColumn("__labels", F.concat("__notices.label", F.transform(
        "__names", lambda x: rule_of(x, [(label, name, 0.0) for label, name in NAMES.items()])["label"])))
    sure = F.array(*[F.lit(confidence or 0.0) for _, confidence in rules])
    best = F.greatest(F.array_max("__notices.confidence"), F.array_max(F.transform("__found.rule", lambda i: F.get(sure, i))))

    base = F.array_distinct(F.filter(
        F.array(*[F.when(found[p], F.lit(label)) for p, label in phrases.items()]), lambda x: x.isNotNull()))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (rows.withColumn("__base", base)
            .withColumns({
                "n_base": sum((F.size(c) - 1 for c in places.values()), F.lit(0)).cast("long"),
                "first_word": F.array_min(F.array(*first)).cast("long"),
                "last_word": F.array_max(F.array(*last)).cast("long"),
                "base_labels": joined(F.col("__base")),
                "labels": joined(F.concat("__base", "__labels")),
                "score": F.greatest(F.coalesce(best, F.lit(0.0)),
                                    F.when(F.size("__base") > 0, 0.5).otherwise(0.0)),
            })
            .select(*docs.columns, *results))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements in every document."""
    return (scan_licenses(documents(spark, data_dir))
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "statements"))
