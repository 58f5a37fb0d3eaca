"""Licence texts in documents, found with a suffix automaton.

The automaton holds every run of words of all licence templates. A document is read
through it once, word by word; at each word its state tells the longest run that ends there
and stands in some template (the matching statistics). Runs that cannot be continued are
matches. Long ones are chained per template, in the order of both texts, into spans, and a
span that covers enough of its template names the licence. Where spans of similar licences
lie over each other, the one with the most words in common counts.
Titles, tags and links are in the automaton too: a state also tells which whole texts end
there. A GNU notice counts only for the kind and the version that it names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short phrases that name a licence wherever all their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Paragraphs of licences and notices by which works carry them, as (label, words).
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache-2", "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work and such derivative works in source or object form"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
]
# A BSD licence is told by the last of its clauses.
_BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
_BSD_2 = f"{_BSD} redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"
_BSD_3 = f"{_BSD_2} neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
NOTICES += [("bsd", _BSD), ("bsd-2-clause", _BSD_2), ("bsd-3-clause", _BSD_3)]
_GNU = "{} free software you can redistribute it and or modify it under the terms of the gnu {}general public license as published by the free software foundation either version {} of the license or at your option any later version"
_GNU_VERSIONS = {"gpl": ("", "1 2 3"), "lgpl": ("lesser ", "2.1 3"), "agpl": ("affero ", "3")}
for _name, (_kind, _versions) in _GNU_VERSIONS.items():
    for _version in _versions.split():
        NOTICES.append((f"{_name}-{_version}", _GNU.format("this library is" if _name == "lgpl" else "this program is", _kind, _version.replace(".", " "))))
NOTICES.append(("lgpl-2", _GNU.format("this library is", "library ", "2")))

#: Titles, tags and links, as (label, words); they count only whole.
STATEMENTS = [
    ("mit", "the mit license"), ("mit", "mit license copyright"), ("mit", "opensource org licenses mit"),
    ("apache-2", "apache license 2 0"), ("apache-2", "apache 2 0 license"), ("apache-2", "apache org licenses license 2 0"),
    ("bsd-2-clause", "bsd 2 clause"), ("bsd-2-clause", "2 clause bsd"), ("bsd-2-clause", "simplified bsd license"),
    ("bsd-3-clause", "bsd 3 clause"), ("bsd-3-clause", "3 clause bsd"), ("bsd-3-clause", "new bsd license"),
    ("mpl-2", "mozilla public license 2 0"), ("mpl-2", "mozilla public license version 2 0"), ("mpl-2", "mozilla org mpl 2 0"),
    ("cc0", "cc0 1 0"), ("cc0", "creative commons zero"), ("cc0", "creative commons cc0"), ("cc0", "creativecommons org publicdomain zero"),
]
#: What follows "SPDX-License-Identifier:", by label; GNU and Creative Commons names are added below.
_TAGS = {"mit": "mit", "apache-2": "apache 2 0", "bsd-2-clause": "bsd 2 clause", "bsd-3-clause": "bsd 3 clause", "isc": "isc",
         "mpl-2": "mpl 2 0", "unlicense": "unlicense", "zlib": "zlib", "cc0": "cc0 1 0"}
for _name, (_kind, _versions) in _GNU_VERSIONS.items():
    for _version in _versions.split():
        _label, _number = f"{_name}-{_version}", _version.replace(".", " ")
        _TAGS[_label] = f"{_name} {_number}"
        STATEMENTS += [(_label, f"gnu {_kind}general public license {_before}{_number}")
                       for _before in ("", "version ", "v ", "v", "as published by the free software foundation version ")]
        STATEMENTS += [(_label, f"{_name}{_between}{_number}") for _between in (" ", " v", "v", " version ")]
_CC = {"by": "attribution", "by-sa": "attribution {}sharealike", "by-nc": "attribution {}noncommercial", "by-nd": "attribution {}noderivatives",
       "by-nc-sa": "attribution {}noncommercial {}sharealike", "by-nc-nd": "attribution {}noncommercial {}noderivatives"}
for _name, _long in _CC.items():
    _short = _name.replace("-", " ")
    _split = _long.replace("noncommercial", "non commercial").replace("sharealike", "share alike").replace("noderivatives", "no derivatives")
    STATEMENTS += [
        (f"cc-{_name}", f"{_words} {_version}") for _version in ("1 0", "2 0", "2 5", "3 0", "4 0")
        for _words in (f"cc {_short}", f"creativecommons org licenses {_short}", *(f"creative commons {_text.format(*[''] * 2)}" for _text in (_long, _split)))
    ]
STATEMENTS += [(_label, f"spdx license identifier {_tag}") for _label, _tag in _TAGS.items()]

#: Words of the shortest match that a chain takes up.
LEAST_MATCH = 4
#: Document words that may lie between two matches of a chain.
GAP = 12
#: Share of its template that a span must cover.
COVERED = 0.75

_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_WORDS_ONLY = bytes(b if b in _WORD_BYTES else 32 for b in range(256))


class Span(NamedTuple):
    """Words ``start`` to ``end`` (not included) of a document that carry ``label``."""

    label: str
    start: int
    end: int
    covered: float


class Automaton:
    """Suffix automaton of several word sequences, kept apart by marks no text has."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict] = [{}]
        self.link, self.length, self.places = [-1], [0], [{}]
        last = 0
        for number, words in enumerate(sequences):
            for at, word in enumerate([*words, number], 1):
                last = self._append(last, word, number, at)
        # A state's run of words also ends wherever a longer run with that ending does.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for number, at in self.places[state].items():
                above = self.places[self.link[state]]
                above[number] = min(above.get(number, at), at)
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for number, words in enumerate(sequences):
            state = 0
            for word in words:
                state = self.next[state][word]
            self.whole[state].append((len(words), number))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] += self.whole[self.link[state]]

    def _state(self, length: int, link: int, following: dict, places: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.places.append(places)
        return len(self.next) - 1

    def _append(self, last: int, word, number: int, at: int) -> int:
        new, state = self._state(self.length[last] + 1, 0, {}, {number: at}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            old = self.next[state][word]
            if self.length[old] != self.length[state] + 1:
                split = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]), {})
                self.link[old] = split
                while state >= 0 and self.next[state].get(word) == old:
                    self.next[state][word] = split
                    state = self.link[state]
                old = split
            self.link[new] = old
        return new

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """(end, length, state) of every run of words that the next word doesn't continue, and
        (end, length, number) of every place where a whole sequence stands."""
        runs, whole, state, length = [], [], 0, 0
        start = self.next[0]
        for at, word in enumerate(words):
            if not length and word not in start:
                continue
            if word not in self.next[state]:
                runs.append((at, length, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                length = self.length[state]
            following = self.next[state].get(word)
            state, length = (0, 0) if following is None else (following, length + 1)
            for size, number in self.whole[state]:
                if size <= length:
                    whole.append((at + 1, size, number))
        if length:
            runs.append((len(words), length, state))
        return runs, whole


class Scanner:
    """Finds phrases, statements and notices in a document's words with one automaton."""

    def __init__(self):
        known = [*NOTICES, *STATEMENTS, *((label, text) for text, label in PHRASES.items())]
        self._texts = [(label, text.encode().split()) for label, text in known]
        self._statements, self._phrases = len(NOTICES), len(NOTICES) + len(STATEMENTS)
        self._automaton = Automaton([words for _, words in self._texts])

    def scan(self, words: list[bytes]) -> tuple[list[Span], list[Span]]:
        """Places of whole phrases, and spans of notices and statements."""
        runs, whole = self._automaton.read(words)
        pieces = defaultdict(list)
        for end, length, state in runs:
            if length >= LEAST_MATCH:
                for number, place in self._automaton.places[state].items():
                    if number < self._statements:
                        pieces[number].append((end - length, end, place - length, place))
        spans = [span for number, found in pieces.items() for span in self._chains(number, found)]
        spans = [(n, s) for n, s in spans if self._agrees(s, words)]
        phrases = []
        for end, length, number in whole:
            span = Span(self._texts[number][0], end - length, end, 1.0)
            if number >= self._phrases:
                phrases.append(span)
            elif number >= self._statements:
                spans.append((length, span))
        return sorted(phrases, key=lambda s: s.start), self._closest(spans)

    def _agrees(self, span: Span, words: list[bytes]) -> bool:
        """Whether a GNU notice names the kind and version of its label."""
        name, _, version = span.label.partition("-")
        if name not in _GNU_VERSIONS:
            return True
        text = b" ".join(words[span.start : span.end + 2])
        named = re.search(rb"gnu (?:(lesser|library|affero) )?general public licen[sc]e", text)
        number = re.search(rb"\bversion (\d+(?: \d+)?)\b", text)
        kind = {None: "gpl", b"lesser": "lgpl", b"library": "lgpl", b"affero": "agpl"}[named[1]] if named else None
        return kind == name and number is not None and number[1].decode().replace(" ", ".").removesuffix(".0") == version

    def _closest(self, spans: list[tuple[int, Span]]) -> list[Span]:
        """Of spans that share over half of the shorter one's words, that with the most matched
        words; of equal ones that which covers more of its template."""
        kept: list[tuple[int, Span]] = []
        for matched, span in sorted(spans, key=lambda s: (s[1].start, s[1].end, s[1].label)):
            if kept:
                rival = kept[-1][1]
                shared = min(span.end, rival.end) - span.start
                if 2 * shared > min(span.end - span.start, rival.end - rival.start):
                    if (matched, span.covered) > (kept[-1][0], rival.covered):
                        kept[-1] = matched, span
                    continue
            kept.append((matched, span))
        return [span for _, span in kept]

    def _chains(self, number: int, pieces: list[tuple[int, int, int, int]]) -> list[tuple[int, Span]]:
        """Joins matches that follow each other in the document and in the template; each span
        comes with its number of matched words."""
        label, template = self._texts[number]
        spans, start, end, upto, covered = [], None, 0, 0, 0

        def close() -> None:
            if start is not None and covered >= COVERED * len(template):
                spans.append((covered, Span(label, start, end, covered / len(template))))

        for begin, stop, low, high in sorted(pieces):
            if start is None or high <= upto or begin > end + GAP:
                close()
                start, covered, upto = begin, 0, 0
            covered += high - max(low, upto)
            end, upto = stop, high
        close()
        return spans


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    return Scanner()


def split_words(text: bytes) -> list[bytes]:
    """Words of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return text.lower().translate(_WORDS_ONLY).split()


def licence_spans(text: Column) -> Column:
    """What a text says about its licence, as a struct; null counts as an empty text.

    ``n_words``; ``phrases`` and ``spans``, arrays of (``label``, ``start``, ``end``,
    ``covered``) in word numbers from 0.
    """
    spans = "array<struct<label: string, start: bigint, end: bigint, covered: double>>"

    @F.arrow_udf(f"struct<n_words: bigint, phrases: {spans}, spans: {spans}>")
    def found(texts: pa.Array) -> pa.Array:
        span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))
        rows = []
        for text in texts:
            words = split_words(text.as_py() or b"")
            phrases, templates = scanner().scan(words)
            rows.append({"n_words": len(words), "phrases": [s._asdict() for s in phrases], "spans": [s._asdict() for s in templates]})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("phrases", span), ("spans", span)]))

    return found(text.cast("binary"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases``, ``spans`` and ``score`` for every row of ``docs``.

    Each row counts for itself, repeated ones too; without rows the result is empty.

    ``score`` is 1 where a phrase stands, else the largest covered share of a template's
    span, 0 without any.
    """
    rows = docs.select("doc_id", licence_spans(F.col("text")).alias("found")).select("doc_id", "found.*")
    covered = F.coalesce(F.array_max(F.col("spans.covered")), F.lit(0.0))
    return rows.withColumn("score", F.when(F.size("phrases") > 0, 1.0).otherwise(covered))
