"""License detection with ordered signature rules, in SQL functions only.

A text is read as words.  Rules are regular expressions over the words that
follow a rule's first word.  Two gates keep them from most of the text: a
document must hold a keyword at all, and only the places of a rule's first word
are tried.  Overlapping detections are resolved by containment: at one place
the longest wins, then the earlier rule; a detection inside an earlier one is
suppressed.  Rules marked as always reported stay in any case.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import put, with_row_id
from .url_rules import LOWER, UPPER

#: Anything but digits, letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words that a rule can look at; the longest notices that allow later versions have 26.
REACH = 28
#: Every rule's text holds one of these (compared in lower case, as parts of words).
KEYWORDS = ("licen", "gpl", "cc by", "cc0", "bsd", "mpl", "creative commons", "public domain", "wtfpl", "copyright",
            "permission ", "redistribution and", "software is")


@dataclass(frozen=True)
class Rule:
    """``pattern`` continues after the words of ``start``; blanks separate words."""

    label: str
    start: str
    pattern: str = ""
    always: bool = False


#: Phrases that are reported wherever they stand.
PHRASES = [
    Rule("gpl", "gnu general public license", always=True),
    Rule("apache", "apache license", always=True),
    Rule("cc-by", "cc by", always=True),
    Rule("mit", "mit license", always=True),
]

V = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)? "
#: Families with versions: label, first words, pattern up to the version, versions.
VERSIONED = [
    ("gpl", "gnu general public license", V, "1 2 3"),
    ("gpl", "gnu gpl", V, "1 2 3"),
    ("gpl", "gpl", r"(?: version| v)? ", "1 2 3"),
    ("lgpl", "gnu lesser general public license", V, "2.1 3"),
    ("lgpl", "gnu library general public license", V, "2"),
    ("lgpl", "lgpl", r"(?: version| v)? ", "2 2.1 3"),
    ("agpl", "gnu affero general public license", V, "1 3"),
    ("agpl", "agpl", r"(?: version| v)? ", "1 3"),
    ("gfdl", "gnu free documentation license", V, "1.1 1.2 1.3"),
    ("apache", "apache license", r"(?: version| v)? ", "1.0 1.1 2.0"),
    ("apache", "apache software license", r"(?: version| v)? ", "1.0 1.1 2.0"),
    ("mpl", "mozilla public license", r"(?: version| v)? ", "1.0 1.1 2.0"),
    ("mpl", "mpl", r"(?: version| v)? ", "1.0 1.1 2.0"),
    ("epl", "eclipse public license", r"(?: version| v)? ", "1.0 2.0"),
    ("cddl", "common development and distribution license", r"(?: cddl)?(?: version| v)? ", "1.0 1.1"),
    ("cpl", "common public license", r"(?: version| v)? ", "1.0"),
    ("eupl", "european union public licence", r"(?: eupl)?(?: version| v)? ", "1.0 1.1 1.2"),
    ("osl", "open software license", r"(?: version| v)? ", "1.0 1.1 2.0 2.1 3.0"),
    ("afl", "academic free license", r"(?: version| v)? ", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic license", r"(?: version| v)? ", "1.0 2.0"),
    ("bsl", "boost software license", r"(?: version| v)? ", "1.0"),
    ("ofl", "sil open font license", r"(?: version| v)? ", "1.0 1.1"),
    ("psf", "python software foundation license", r"(?: version| v)? ", "2"),
    ("cecill", "cecill free software license", r"(?: agreement)?(?: version| v)? ", "1.0 2.0 2.1"),
    ("apsl", "apple public source license", r"(?: version| v)? ", "1.0 1.1 1.2 2.0"),
    ("lppl", "latex project public license", r"(?: version| v)? ", "1.0 1.1 1.2 1.3"),
    ("zpl", "zope public license", r"(?: version| v)? ", "1.1 2.0 2.1"),
    ("ecl", "educational community license", r"(?: version| v)? ", "1.0 2.0"),
    ("php", "php license", r"(?: version| v)? ", "2.02 3.0 3.01"),
    ("qpl", "q public license", r"(?: version| v)? ", "1.0"),
    ("odbl", "open database license", r"(?: odbl)?(?: version| v)? ", "1.0"),
]
#: Families whose texts often allow later versions.
OR_LATER = ("gpl", "lgpl", "agpl", "gfdl")
#: Conditions of Creative Commons licenses: label, short form, long form.
CREATIVE_COMMONS = [
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by", "by", "attribution"),
]
CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
#: Rules without versions, in order of priority.
PLAIN = [
    Rule("mit", "permission is hereby granted free of charge", " to any person obtaining a copy"),
    Rule("isc", "permission to use copy modify and", "(?: or)? distribute this software for any purpose"),
    Rule("bsd", "redistribution and use in source and binary forms", " with or without modification"),
    Rule("zlib", "this software is provided as is", " without any express or implied warranty"),
    Rule("bsd-2-clause", "bsd 2 clause", "(?: license)?"),
    Rule("bsd-2-clause", "simplified bsd license"),
    Rule("bsd-3-clause", "bsd 3 clause", "(?: license)?"),
    Rule("bsd-3-clause", "new bsd license"),
    Rule("bsd-4-clause", "bsd 4 clause", "(?: license)?"),
    Rule("0bsd", "zero clause bsd", "(?: license)?"),
    Rule("bsd", "bsd license"),
    Rule("isc", "isc license"),
    Rule("zlib", "zlib license"),
    Rule("unlicense", "the unlicense"),
    Rule("unlicense", "this is free and unencumbered software", " released into the public domain"),
    Rule("wtfpl", "wtfpl"),
    Rule("wtfpl", "do what the fuck you want to public license"),
    Rule("cc0", "cc0", "(?: 1 0)?(?: universal)?"),
    Rule("cc0", "creative commons zero", "(?: 1 0)?(?: universal)?"),
    Rule("public-domain", "released into the public domain"),
    Rule("public-domain", "dedicated to the public domain"),
    Rule("lgpl", "gnu lesser general public license"),
    Rule("agpl", "gnu affero general public license"),
    Rule("mpl", "mozilla public license"),
    Rule("epl", "eclipse public license"),
    Rule("creative-commons", "creative commons", "(?: public)? licen[sc]e"),
    Rule("proprietary", "all rights reserved", " copyright"),
    Rule("proprietary", "copyright", "(?: c)?(?: [0-9]{4})?(?: [^ ]+){1,6}? all rights reserved"),
]


def signature_rules() -> list[Rule]:
    """All rules in order of priority: phrases, versions, Creative Commons, the rest."""
    rules = list(PHRASES)
    for family, start, pattern, versions in VERSIONED:
        for version in versions.split():
            number = f"{pattern}v?{version.replace('.', ' ')}" + ("(?: 0)?" if "." not in version else "")
            if family in OR_LATER:
                rules.append(Rule(f"{family}-{version}-or-later", start, number + r"(?: of the license)?(?: or)?(?: at your option)? any later version"))
            rules.append(Rule(f"{family}-{version}", start, number))
    for label, short, long in CREATIVE_COMMONS:
        for version in CC_VERSIONS.split():
            number = version.replace(".", " ")
            rules.append(Rule(f"{label}-{version}", "cc", f" {short} v?{number}"))
            rules.append(Rule(f"{label}-{version}", "creative commons", f" {long}(?: international| unported)?(?: public)?(?: licen[sc]e)?(?: version)? {number}"))
        rules.append(Rule(label, "cc", f" {short}"))
        rules.append(Rule(label, "creative commons", f" {long}"))
    return rules + PLAIN


def _literal(rules: list[Rule]) -> str:
    rows = [{"label": r.label, "word": r.start.split()[0], "pattern": f"^{r.start}{r.pattern}(?= )", "always": r.always, "rank": i}
            for i, r in enumerate(rules)]
    text = json.dumps(rows).replace("\\", "\\\\").replace("'", "\\'")
    return f"from_json('{text}', 'array<struct<label:string,word:string,pattern:string,always:boolean,rank:int>>')"


def detect_licenses(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``detections`` and ``coverage``.

    A detection has its ``label``, first word ``start`` (from 0), ``words``,
    and whether it is ``always`` reported or ``inside`` an earlier one; only
    the former are listed when they are inside.  ``coverage`` is the share of
    words in detections.  A NULL or empty text has 0 words, no detections and
    coverage 0.  Existing columns of those names are replaced.
    """
    rules = signature_rules() if rules is None else rules
    line, words = with_row_id(docs), with_row_id(docs) + "words"
    found, best = words + "found", words + "best"
    firsts = ", ".join(f"'{w}'" for w in sorted({r.start.split()[0] for r in rules}))
    gate = " OR ".join(f"contains(lower({line}), '{k}')" for k in KEYWORDS)

    one = docs.withColumn(line, F.trim(F.regexp_replace(F.coalesce(F.col(f"`{text}`"), F.lit("")), SEPARATORS, " ")))
    two = one.withColumn(words, F.expr(f"CASE WHEN {gate} THEN split(translate({line}, '{UPPER}', '{LOWER}'), ' ') ELSE array() END"))
    # for each place of a first word: the rules that match there, each with its length
    matched = f"""
        transform(filter({_literal(rules)}, r -> r.word = {words}[i] AND rlike(c, r.pattern)),
                  r -> named_struct('shorter', -size(split(regexp_extract(c, r.pattern, 0), ' ')), 'rank', r.rank,
                                    'label', r.label, 'always', r.always, 'start', i))"""
    three = two.withColumn(found, F.expr(f"""
        filter(transform(filter(transform({words}, (w, i) -> IF(w IN ({firsts}), i, -1)), i -> i >= 0),
                         i -> flatten(transform(array(concat(array_join(slice({words}, i + 1, {REACH}), ' '), ' ')), c -> {matched}))),
               m -> size(m) > 0)"""))
    four = three.withColumn(best, F.expr(f"transform({found}, m -> array_min(m))"))
    # best detections have rising starts, so only the last REACH before one can reach over it
    inside = f"""exists(slice({best}, greatest(1, j + 1 - {REACH}), least(j, {REACH})),
                        b -> b.start - b.shorter >= m.start - m.shorter)"""
    listed = f"""
        flatten(transform({found}, (ms, j) -> filter(transform(ms, m -> named_struct(
            'label', m.label, 'start', m.start, 'words', -m.shorter, 'always', m.always,
            'inside', m.rank <> {best}[j].rank OR {inside})), d -> d.always OR NOT d.inside)))"""
    five = put(four, n_words=F.expr(f"CASE WHEN {line} = '' THEN 0L ELSE CAST(size(split({line}, ' ')) AS LONG) END"), detections=F.expr(listed))
    own = "filter(detections, d -> NOT d.inside)"
    covered = f"""aggregate({own}, named_struct('stop', 0, 'sum', 0), (a, d) -> named_struct(
        'stop', greatest(a.stop, d.start + d.words), 'sum', a.sum + greatest(0, d.start + d.words - greatest(a.stop, d.start))), a -> a.sum)"""
    return put(five, coverage=F.expr(f"IF(n_words = 0, 0D, {covered} / n_words)")).drop(line, words, found, best)
