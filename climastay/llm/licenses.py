"""Licence notices in texts, found by matching against a suffix automaton of licence wordings.

The words of a text are read through the automaton, which gives at each word the longest passage
of any wording that ends there.  Long matches with one wording, in its order and close to each
other, are chained into a span.  A span that covers enough of its wording labels the text, so
notices with changed or inserted words are found too.  Words that tell licences apart, such as
names, versions and "noncommercial", have to be those of the wording.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climastay.llm.common import text_or_empty
from climastay.llm.suffix_automaton import SuffixAutomaton

# Short phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU_NAMES = {"gpl": "gnu general", "lgpl": "gnu lesser general", "agpl": "gnu affero general"}
_GNU_VERSIONS = (("gpl", "1"), ("gpl", "2"), ("gpl", "3"), ("lgpl", "2"), ("lgpl", "2 1"), ("lgpl", "3"), ("agpl", "3"))
_CC_KINDS = {"": "", "-nc": " noncommercial", "-sa": " sharealike", "-nd": " noderivatives",
             "-nc-sa": " noncommercial sharealike", "-nc-nd": " noncommercial noderivatives"}

# Usual wordings of licence notices: label, words and the version that has to be named ("" for none, null for any).
WORDINGS = (
    ("mit", "released under the mit license", None),
    ("mit", "licensed under the mit license", None),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction", None),
    ("apache-2", "licensed under the apache license version 2 0", "2"),
    ("apache-1.1", "licensed under the apache license version 1 1", "1 1"),
    ("apache-1", "licensed under the apache license version 1 0", "1"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", None),
    *((f"{label}-{version.replace(' ', '.')}", f"licensed under the {_GNU_NAMES[label]} public license version {version[0]}", version)
      for label, version in _GNU_VERSIONS),
    *((label, f"licensed under the {name} public license", "") for label, name in _GNU_NAMES.items()),
    *((label, f"this program is free software you can redistribute it and or modify it under the terms of the {name} "
              "public license as published by the free software foundation", None) for label, name in _GNU_NAMES.items()),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", None),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", None),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", "1 1"),
    *((f"cc-by{kind}", f"licensed under cc by{kind.replace('-', ' ')} 4 0", None) for kind in _CC_KINDS),
    *((f"cc-by{kind}", f"licensed under a creative commons attribution{words} {version} license", None)
      for kind, words in _CC_KINDS.items() for version in ("4 0 international", "3 0 unported")),
)
# Names that a span has to hold if its wording does.
_NAMES = [re.compile(name) for name in (rb" apache ", rb" general public | gpl ", rb" mozilla ", rb" attribution ", rb" cc by ")]
# Words that a span has to hold if its wording does, and must not hold otherwise.
_KINDS = [re.compile(kind) for kind in (
    rb" affero ", rb" (?:lesser|library) general ", rb" non ?commercial | by nc ", rb" share ?alike | by (?:n[cd] )?sa ",
    rb" no ?deriv\w* | by (?:nc )?nd ")]
_VERSION = re.compile(rb" (?:version |v ?|licen[cs]e |[al]?gpl ?v? ?)(\d)(?: ([1-9]))?(?: 0)?(?= )")
# Where the words after a notice turn to another licence, and a notice that links to another one than Apache's.
_OTHER = re.compile(rb" (?:licen[cs]ed|released|gnu|apache|mozilla|mit|bsd|creative) ")
_LINKED_ELSEWHERE = re.compile(rb" license at https? (?:www )?(?!www |apache )")
# Words of the shortest match, words between two matches of a span, and the share of a wording that counts.
MATCH_WORDS = 3
GAP_WORDS = 12
COVERED = 0.75

# Lower-cases A-Z and turns ASCII characters other than letters and digits into blanks.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Span(NamedTuple):
    label: str
    first_word: int
    last_word: int
    covered: float


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS_ONLY).split()


def _line(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _kinds(line: bytes) -> list[bool]:
    return [bool(kind.search(line)) for kind in _KINDS]


def _version(line: bytes) -> str:
    """The first version named, as one or two numbers, or nothing."""
    found = _VERSION.search(line)
    return b" ".join(filter(None, found.groups())).decode() if found else ""


class LicenseScanner:
    def __init__(self, wordings: tuple[tuple[str, str, str | None], ...] = WORDINGS, phrases: dict[str, str] | None = None):
        self.labels = [label for label, _, _ in wordings]
        self.versions = [version for _, _, version in wordings]
        self.wordings = [words_of(text.encode()) for _, text, _ in wordings]
        self.kinds = [_kinds(_line(wording)) for wording in self.wordings]
        self.names = [[name for name in _NAMES if name.search(_line(wording))] for wording in self.wordings]
        self.phrases = {f" {phrase} ".encode(): label for phrase, label in (PHRASES if phrases is None else phrases).items()}
        self.automaton = SuffixAutomaton(self.wordings)
        self.vocabulary = {word for wording in self.wordings for word in wording}
        # Every place (wording, end) where the passages of a state end.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.automaton.step]
        for number, wording in enumerate(self.wordings):
            state = 0
            for end, word in enumerate(wording, 1):
                state = at = self.automaton.step[state][word]
                while at:
                    self.ends[at].append((number, end))
                    at = self.automaton.link[at]

    def places(self, words: list[bytes]) -> list[tuple[int, str]]:
        """The first word and the label of every phrase, in all places where it stands."""
        line, found = _line(words), []
        for phrase, label in self.phrases.items():
            at, word, counted = line.find(phrase), 0, 0
            while at >= 0:
                word += line.count(b" ", counted, at)
                counted = at
                found.append((word, label))
                at = line.find(phrase, at + 1)
        return sorted(found)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """The longest matches that cannot be extended: word after the end, length and state."""
        state = length = 0
        before = -1
        for place in [i for i, word in enumerate(words) if word in self.vocabulary]:
            if place != before + 1:
                if length >= MATCH_WORDS:
                    yield before + 1, length, state
                state = length = 0
            next_state, next_length = self.automaton.advance(state, length, words[place])
            if next_length <= length and length >= MATCH_WORDS:
                yield place, length, state
            state, length, before = next_state, next_length, place
        if length >= MATCH_WORDS:
            yield before + 1, length, state

    def parted(self, number: int, gap: bytes) -> bool:
        """Whether the words between two matches belong to another licence than the wording's."""
        version = self.versions[number]
        return (any(found and not own for found, own in zip(_kinds(gap), self.kinds[number], strict=True))
                or version is not None and _version(gap) not in ("", version))

    def decided(self, number: int, words: list[bytes], first: int, end: int) -> bool:
        """Whether the words that tell licences apart are those of the wording."""
        span, after = _line(words[first:end]), _line(words[end:end + GAP_WORDS])
        version = self.versions[number]
        return (_kinds(span) == self.kinds[number] and all(name.search(span) for name in self.names[number])
                and version in (None, _version(span[:-1] + _OTHER.split(after)[0] + b" "))
                and not _LINKED_ELSEWHERE.search(span[:-1] + after))

    def spans(self, words: list[bytes]) -> list[Span]:
        """Chains of matches, per wording, that cover enough of it."""
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        for end, length, state in self.matches(words):
            for number, stop in self.ends[state]:
                chain = chains.setdefault(number, [])
                best = (end - length, end, stop, length)
                for first, last, reached, covered in reversed(chain):
                    if last < end - length - GAP_WORDS:
                        break
                    # Words that both matches hold count once.
                    new = min(length, stop - reached, end - last)
                    if new > 0 and covered + new > best[3] and not (
                            last < end - length and self.parted(number, _line(words[last - 1:end - length + 1]))):
                        best = (first, end, stop, covered + new)
                chain.append(best)
        found = [Span(self.labels[number], first, last - 1, covered / len(self.wordings[number]))
                 for number, chain in chains.items() for first, last, _, covered in chain
                 if covered >= COVERED * len(self.wordings[number]) and self.decided(number, words, first, last)]
        return sorted(set(found), key=lambda span: (span.first_word, span.last_word, span.label))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices per document.

    ``doc_id, n_words, places`` (first word and label of each phrase that names a licence) and
    ``spans`` (label, first and last word and covered share of each wording found).  Words are
    counted from 0.  A null or empty text has no words, places or spans.  Each input row gives
    one output row, and an empty table gives none; other columns play no part.
    """
    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                      ("covered", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        for batch in batches:
            sizes, places, spans = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                sizes.append(len(words))
                places.append([{"word": word, "label": label} for word, label in scanner.places(words)])
                spans.append([s._asdict() for s in scanner.spans(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place)),
                 pa.array(spans, pa.list_(span))], ["doc_id", "n_words", "places", "spans"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, places array<struct<word: long, label: string>>, "
             "spans array<struct<label: string, first_word: long, last_word: long, covered: double>>")
