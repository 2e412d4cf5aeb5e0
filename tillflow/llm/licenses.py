"""License statements in texts, by ordered signature rules.

A rule is a pattern over lower-case words, with a keyword that must begin a word of
the text before the pattern is tried. Where detections overlap, the one that lies
within another gives way; of equal ones the earlier rule stays.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.staging import read_table

_ASCII = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Plain mentions that are always reported, with their labels.
MENTIONS = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_LICENSE = "licen[cs]e"
_VERSION = "(?: version | v ?| )"
#: Behind an abbreviation, also without a space: GPLv2, LGPL3.
_JOINED = "(?: version | ?v ?| ?)"
#: (label, keyword, pattern with {v} for a version, versions, confidence). Words
#: are separated by one space; versions are written 2.0 and read as "2 0" or "2".
FAMILIES = [
    ("gpl-{v}", "public", f"(?:gnu )?general public {_LICENSE}{_VERSION}{{v}}(?: or(?: any)? later)?", "1 2 3", 1.0),
    ("gpl-{v}", "gpl", f"(?:gnu )?gpl{_JOINED}{{v}}(?: or later| only)?", "1 2 3", 0.9),
    ("lgpl-{v}", "lesser", f"(?:gnu )?lesser general public {_LICENSE}{_VERSION}{{v}}", "2.1 3", 1.0),
    ("lgpl-{v}", "library", f"(?:gnu )?library general public {_LICENSE}{_VERSION}{{v}}", "2", 1.0),
    ("lgpl-{v}", "lgpl", f"(?:gnu )?lgpl{_JOINED}{{v}}(?: or later| only)?", "2 2.1 3", 0.9),
    ("agpl-{v}", "affero", f"(?:gnu )?affero general public {_LICENSE}{_VERSION}{{v}}", "1 3", 1.0),
    ("agpl-{v}", "agpl", f"(?:gnu )?agpl{_JOINED}{{v}}(?: or later| only)?", "1 3", 0.9),
    ("gfdl-{v}", "documentation", f"(?:gnu )?free documentation {_LICENSE}{_VERSION}{{v}}", "1.1 1.2 1.3", 1.0),
    ("apache-{v}", "apache", f"apache(?: software)? {_LICENSE}{_VERSION}{{v}}", "1.0 1.1 2.0", 1.0),
    ("apache-{v}", "apache", "apache {v}", "1.0 1.1 2.0", 0.8),
    ("mpl-{v}", "mozilla", f"mozilla public {_LICENSE}{_VERSION}{{v}}", "1.0 1.1 2.0", 1.0),
    ("mpl-{v}", "mpl", f"mpl{_JOINED}{{v}}", "1.0 1.1 2.0", 0.8),
    ("epl-{v}", "eclipse", f"eclipse public {_LICENSE}{_VERSION}{{v}}", "1.0 2.0", 1.0),
    ("cddl-{v}", "distribution", f"common development and distribution {_LICENSE}{_VERSION}{{v}}", "1.0 1.1", 1.0),
    ("eupl-{v}", "european", f"european union public {_LICENSE}{_VERSION}{{v}}", "1.0 1.1 1.2", 1.0),
    ("artistic-{v}", "artistic", f"artistic {_LICENSE}{_VERSION}{{v}}", "1.0 2.0", 1.0),
    ("bsd-{v}-clause", "bsd", f"bsd {{v}} clause(?: {_LICENSE})?", "0 2 3 4", 1.0),
    ("bsd-{v}-clause", "bsd", f"{{v}} clause bsd(?: {_LICENSE})?", "0 2 3 4", 1.0),
    ("psf-{v}", "python", f"python(?: software foundation)? {_LICENSE}{_VERSION}{{v}}", "2", 1.0),
    ("ofl-{v}", "font", f"(?:sil )?open font {_LICENSE}{_VERSION}{{v}}", "1.0 1.1", 1.0),
    ("boost-{v}", "boost", f"boost software {_LICENSE}{_VERSION}{{v}}", "1.0", 1.0),
    ("cc0-{v}", "cc0", "cc0(?: universal)? {v}", "1.0", 1.0),
    ("gpl", "public", f"(?:gnu )?general public {_LICENSE}", "", 0.8),
    ("lgpl", "lesser", f"(?:gnu )?lesser general public {_LICENSE}", "", 0.8),
    ("agpl", "affero", f"(?:gnu )?affero general public {_LICENSE}", "", 0.8),
    ("mit", "mit", f"(?:the )?mit {_LICENSE}", "", 1.0),
    ("mit", "warranty", "the software is provided as is without warranty of any kind express or implied", "", 0.9),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy", "", 1.0),
    ("isc", "isc", f"isc {_LICENSE}", "", 1.0),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", "", 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", "", 1.0),
    ("bsd", "bsd", f"bsd {_LICENSE}", "", 0.8),
    ("apache", "apache", f"apache(?: software)? {_LICENSE}", "", 0.8),
    ("zlib", "zlib", f"zlib {_LICENSE}", "", 1.0),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", "", 1.0),
    ("public-domain", "domain", "(?:in|into|to) the public domain", "", 0.7),
    ("wtfpl", "wtfpl", "wtfpl", "", 1.0),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)", "", 0.9),
    ("proprietary", "permission", "(?:may not|must not|not to) be (?:reproduced|copied|distributed)[a-z ]{0,80}permission", "", 0.8),
    ("reserved", "reserved", "(?:copyright [a-z0-9 ]{0,60})?all rights reserved", "", 0.7),
]
#: (label, keyword, name before the word "license", versions); each also counts without a version.
NAMED = [
    ("osl", "software", "open software", "1.0 1.1 2.0 2.1 3.0"),
    ("afl", "academic", "academic free", "1.1 1.2 2.0 2.1 3.0"),
    ("ecl", "educational", "educational community", "1.0 2.0"),
    ("cpl", "common", "common public", "1.0"),
    ("cpal", "common", "common public attribution", "1.0"),
    ("ipl", "ibm", "ibm public", "1.0"),
    ("spl", "sun", "sun public", "1.0"),
    ("npl", "netscape", "netscape public", "1.0 1.1"),
    ("qpl", "public", "q public", "1.0"),
    ("rpl", "reciprocal", "reciprocal public", "1.1 1.5"),
    ("ms-pl", "microsoft", "microsoft public", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal", ""),
    ("apsl", "apple", "apple public source", "1.0 1.1 1.2 2.0"),
    ("sspl", "server", "server side public", "1"),
    ("busl", "business", "business source", "1.0 1.1"),
    ("elastic", "elastic", "elastic", "2.0"),
    ("cecill", "cecill", "cecill(?: free software)?", "1.0 1.1 2.0 2.1"),
    ("lppl", "latex", "latex project public", "1.0 1.1 1.2 1.3"),
    ("zpl", "zope", "zope public", "1.1 2.0 2.1"),
    ("php", "php", "php", "3.0 3.01"),
    ("zend", "zend", "zend(?: engine)?", "2.0"),
    ("upl", "universal", "universal permissive", "1.0"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source", ""),
    ("ncsa", "ncsa", "ncsa open source", ""),
    ("postgresql", "postgresql", "postgresql", ""),
    ("openssl", "openssl", "openssl", ""),
    ("openldap", "openldap", "openldap public", "2.7 2.8"),
    ("x11", "x11", "x11", ""),
    ("w3c", "w3c", "w3c software(?: notice and)?", ""),
    ("vim", "vim", "vim", ""),
    ("ruby", "ruby", "ruby", ""),
    ("tcl", "tcl", "tcl tk", ""),
    ("libpng", "libpng", "libpng", "2.0"),
    ("curl", "curl", "curl", ""),
    ("icu", "icu", "icu", ""),
    ("unicode", "unicode", "unicode", "3.0"),
    ("sleepycat", "sleepycat", "sleepycat", ""),
    ("beerware", "beer", "beer ?ware", "42"),
    ("blueoak", "blue", "blue oak model", "1.0.0"),
    ("mulan-psl", "mulan", "mulan permissive software", "1 2"),
    ("odbl", "database", "open (?:data commons open )?database", "1.0"),
    ("odc-by", "data", "open data commons attribution", "1.0"),
    ("pddl", "domain", "public domain dedication and", "1.0"),
    ("ogl", "government", "open government", "1.0 2.0 3.0"),
    ("free-art", "art", "free art", "1.2 1.3"),
    ("nposl", "profit", "non profit open software", "3.0"),
    ("cua-opl", "cua", "cua office public", "1.0"),
    ("nokia", "nokia", "nokia open source", "1.0"),
    ("realnetworks", "realnetworks", "realnetworks public source", "1.0"),
    ("sybase", "sybase", "sybase open watcom public", "1.0"),
    ("eiffel", "eiffel", "eiffel forum", "1 2"),
    ("openrail-m", "openrail", "(?:bigscience |creativeml )?openrail m", ""),
]
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


def signature_rules() -> list[Rule]:
    """All rules in order of priority: every family with each of its versions."""
    rules = []
    for kind, name in CREATIVE_COMMONS.items():
        words = kind.replace("-", " ")
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0", ""):
            label, number = f"cc-{kind}-{v}".rstrip("-"), f"(?: international| unported| generic)?{_VERSION}{v.replace('.', ' ')}" if v else ""
            rules += [Rule(label, "cc", f"cc {words}{number}", 1.0 if v else 0.8),
                      Rule(label, "commons", f"creative commons {name}{number}", 1.0 if v else 0.8)]
    named = []
    for label, keyword, name, versions in NAMED:
        if versions:
            named.append((f"{label}-{{v}}", keyword, f"{name} {_LICENSE}{_VERSION}{{v}}", versions, 1.0))
        named.append((label, keyword, f"{name} {_LICENSE}", "", 0.8 if versions else 1.0))
    agreements = [
        ("cdla-permissive-{v}", "community", f"community data {_LICENSE} agreement permissive{_VERSION}{{v}}", "1.0 2.0", 1.0),
        ("nasa-{v}", "nasa", f"nasa open source agreement{_VERSION}{{v}}", "1.3", 1.0),
    ]
    for label, keyword, pattern, versions, confidence in [*FAMILIES, *named, *agreements]:
        for v in versions.split() or [""]:
            major, _, minor = v.replace(".0.0", ".0").partition(".")
            number = f"{major}(?: 0)?" if minor in ("", "0") else f"{major} {minor}"
            rules.append(Rule(label.replace("{v}", v), keyword, pattern.replace("{v}", number), confidence))
    return rules


def spaced_words(text: Column) -> Column:
    """The words of ``text`` (ASCII letters lower-cased, ASCII punctuation and white
    space left out), each between single spaces."""
    words = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), *_ASCII), _NOT_WORD, " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _word_count(spaced: Column) -> Column:
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _places(spaced: Column, pattern: Column) -> Column:
    """``array<struct<start, end>>`` in words: where ``pattern`` matches whole words.

    Each match gets a mark at the word before it and one at its last word; both are
    control characters, which ``spaced`` has none of."""
    marked = F.regexp_replace(spaced, F.concat(F.lit("(?: "), pattern, F.lit(")(?= )")), F.lit("\x01$0\x02"))

    def marks(words: Column, mark: str) -> Column:
        return F.array_compact(F.transform(words, lambda w, i: F.when(F.contains(w, F.lit(mark)), i)))

    def places(words: Column) -> Column:
        return F.zip_with(marks(words, "\x01"), marks(words, "\x02"), lambda a, b: F.struct(a.alias("start"), b.alias("end")))

    # Nothing to split where nothing matched.
    return _once(marked, lambda m: _once(F.when(F.contains(m, F.lit("\x02")), F.split(m, " ")).otherwise(F.array(F.lit(""))), places))


def _mentions(spaced: Column, phrase: str, label: str) -> Column:
    return F.transform(_places(spaced, F.lit(phrase)), lambda p: F.struct(p.start.alias("start"), F.lit(label).alias("label")))


def detections(spaced: Column) -> Column:
    """``array<struct<start, end, rule, label, confidence>>`` that no other
    detection contains; words are counted from 0, ``end`` is exclusive."""
    table = F.array(*[
        F.struct(F.lit(i).alias("rule"), F.lit(f" {r.keyword}").alias("keyword"), F.lit(r.pattern).alias("pattern"),
                 F.lit(r.label).alias("label"), F.lit(r.confidence).alias("confidence"))
        for i, r in enumerate(signature_rules())
    ])
    tried = F.filter(table, lambda r: F.contains(spaced, r.keyword))
    found = F.flatten(F.transform(tried, lambda r: F.transform(
        _places(spaced, r.pattern),
        lambda p: F.struct(p.start.alias("start"), (-p.end).alias("before"), r.rule.alias("rule"), r.label.alias("label"),
                           r.confidence.alias("confidence")),
    )))

    # In this order, whatever contains a detection stands before it.
    def outermost(hits: Column) -> Column:
        start = F.struct(F.filter(hits, lambda hit: F.lit(False)).alias("kept"), F.lit(0).alias("before"))
        return F.aggregate(
            hits, start,
            lambda seen, hit: F.struct(
                F.when(hit.before < seen.before, F.concat(seen.kept, F.array(hit))).otherwise(seen.kept).alias("kept"),
                F.least(seen.before, hit.before).alias("before"),
            ),
            lambda seen: seen.kept,
        )

    return F.transform(_once(F.array_sort(found), outermost), lambda hit: F.struct(
        hit.start.alias("start"), (-hit.before).alias("end"), hit.rule.alias("rule"), hit.label.alias("label"),
        hit.confidence.alias("confidence"),
    ))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words``; ``n_base, first_word, last_word,
    base_labels`` for the plain ``MENTIONS``; ``labels`` with those of the rules;
    ``score``, the highest confidence of a detection, 0 without any; ``detections``.

    A NULL text counts as empty; labels are distinct, sorted and comma-joined."""
    words = docs.select("doc_id", spaced_words(F.col("text")).alias("spaced"))
    keywords = sorted({r.keyword for r in signature_rules()} | {m.split()[0] for m in MENTIONS})
    worth = F.col("spaced").rlike(f" (?:{'|'.join(keywords)})")
    mentions = F.flatten(F.array(*[_mentions(F.col("spaced"), phrase, label) for phrase, label in MENTIONS.items()]))
    found = words.select(
        "doc_id",
        F.when(F.col("spaced") == "  ", 0).otherwise(_word_count(F.col("spaced")) - 1).cast("long").alias("n_words"),
        F.when(worth, mentions).alias("mentions"),
        F.when(worth, detections(F.col("spaced"))).alias("detections"),
    )
    none = F.array().cast("array<string>")
    base = F.coalesce(F.col("mentions.label"), none)
    return found.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min("mentions.start").cast("long").alias("first_word"),
        F.array_max("mentions.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce(F.col("detections.label"), none))), ",").alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).cast("double").alias("score"),
        "detections",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements in the whole ``documents`` table."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
