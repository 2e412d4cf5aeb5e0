"""Document fingerprints as Merkle trees over sections and paragraphs.

A paragraph is a line, a section the lines up to an empty one. Paragraphs hash
their text, sections the hashes of their paragraphs, the root those of its
sections: equal roots mean equal texts, and unequal ones are followed down the
differing branches to the edited paragraphs. Below the paragraphs, short runs of
words leave a 32-bit print each, which tells how alike edited paragraphs are. The
words themselves say where a run ends, so runs behind an inserted word stay the same.

A fingerprint is the whole tree as text: root and number of different prints, then
the sections behind ``;``, each with its paragraphs behind ``,`` and their prints
behind spaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One in so many different words ends a run.
RUN_WORDS = 5


def _digest(text: Column) -> Column:
    return F.substring(F.sha2(text, 256), 1, 32)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _behind_first(text: Column, separator: str) -> Column:
    return _once(F.split(text, separator), lambda parts: F.slice(parts, F.lit(2), F.size(parts)))


def _prints(line: Column) -> Column:
    """Prints of the runs of ``line``, cut behind each word whose hash is a multiple of ``RUN_WORDS``."""
    ended = F.transform(F.split(line, " "), lambda w: F.concat(w, F.when(F.hash(w) % RUN_WORDS == 0, "\n").otherwise(" ")))
    runs = F.transform(F.split(F.array_join(ended, ""), "\n"), lambda r: F.trim(r))
    return F.transform(F.filter(runs, lambda r: r != ""), lambda r: F.substring(F.lpad(F.hex(F.hash(r)), 16, "0"), 9, 8))


def fingerprint(text: Column) -> Column:
    """The Merkle tree of ``text``; a NULL text counts as empty."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda s: F.split(s, "\n"))
    tree = F.transform(lines, lambda s: F.transform(s, lambda p: F.struct(_digest(p).alias("digest"), _prints(p).alias("prints"))))

    def section(paragraphs: Column) -> Column:
        nodes = F.transform(paragraphs, lambda p: F.array_join(F.concat(F.array(p.digest), p.prints), " "))
        digest = _digest(F.array_join(F.transform(paragraphs, lambda p: p.digest), ""))
        return F.concat_ws(",", digest, nodes)

    def written(sections: Column) -> Column:
        prints = F.array_distinct(F.flatten(F.transform(F.flatten(sections), lambda p: p.prints)))
        branches = F.transform(sections, section)
        return _once(branches, lambda b: F.concat_ws(
            ";", F.concat_ws(" ", _digest(F.array_join(F.transform(b, lambda s: F.substring(s, 1, 32)), "")), F.size(prints)), b
        ))

    return _once(tree, written)


def _root(tree: Column) -> Column:
    return F.substring(tree, 1, 32)


def _differing(a: Column, b: Column) -> tuple[Column, Column]:
    return F.array_except(a, b), F.array_except(b, a)


def likeness(a: Column, b: Column) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1; 1 for equal roots.

    Branches that both trees hold are not descended into. Of the prints below all other
    paragraphs, those that only one tree has there count as different; the likeness is the
    share of the rest in both trees' prints. Unequal texts without words give 0."""

    def below(branches: Column, separator: str) -> Column:
        return F.flatten(F.transform(branches, lambda s: _behind_first(s, separator)))

    sections = _differing(_behind_first(a, ";"), _behind_first(b, ";"))
    paragraphs = _differing(*(below(s, ",") for s in sections))
    changed = _differing(*(below(p, " ") for p in paragraphs))
    prints = sum(F.substring_index(F.substring_index(t, ";", 1), " ", -1).cast("int") for t in (a, b))
    share = 1 - (F.size(changed[0]) + F.size(changed[1])) / F.nullif(prints, F.lit(0))
    return F.when(_root(a) == _root(b), 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """``array<struct<section, paragraph>>``, counted from 0: where the text of ``new``
    differs from that of ``old`` at the same place. Equal sections are not descended into."""

    def changes(was: Column, now: Column) -> Column:
        pairs = F.zip_with(was, now, lambda x, y: F.struct(x.alias("was"), y.alias("now")))
        numbered = F.transform(pairs, lambda p, i: F.struct(i.alias("at"), p.was.alias("was"), p.now.alias("now")))
        return F.filter(numbered, lambda p: ~p.was.eqNullSafe(p.now))

    def in_section(s: Column) -> Column:
        was, now = (F.coalesce(_behind_first(x, ","), F.array().cast("array<string>")) for x in (s.was, s.now))
        return F.transform(changes(was, now), lambda p: F.struct(s.at.alias("section"), p.at.alias("paragraph")))

    return F.flatten(F.transform(changes(_behind_first(old, ";"), _behind_first(new, ";")), in_section))
