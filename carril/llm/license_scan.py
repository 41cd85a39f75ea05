"""Search for licence texts with a generalised suffix automaton of licence tokens.

The automaton accepts every run of words of every template. Streaming a text through it gives,
for each word, the longest run ending there that some template has (its matching statistic).
Long runs that stand in the same order as in a template are chained into a span, and the part of
the template's words that a span covers is its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.llm.text import PUNCTUATION, HashIndex, scan_words, text_chunks

# Phrases that name a licence.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
# Notices and opening clauses of public licences, as their publishers word them.
TEMPLATES = (
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version."),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("mit", "Released under the MIT License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)
FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
         "labels string, score double, spans array<struct<label:string,start:long,end:long,coverage:double>>")
_SPAN = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))


class Match(NamedTuple):
    start: int  # first word in the text
    length: int
    state: int


class SuffixAutomaton:
    """The runs of tokens of several templates, and where in each template they end."""

    def __init__(self, templates: list[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        self.ends: list[dict[int, set[int]]] = [{}]
        for template, tokens in enumerate(templates):
            last = 0
            for place, token in enumerate(tokens):
                last = self._extend(last, token)
                self.ends[last].setdefault(template, set()).add(place + 1)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__, reverse=True):
            for template, places in self.ends[state].items():
                self.ends[self.links[state]].setdefault(template, set()).update(places)

    def _add(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(link)
        self.ends.append({})
        return len(self.steps) - 1

    def _split(self, state: int, token: int) -> int:
        """The state of exactly ``state``'s longest run and ``token``; splits off a shorter one if needed."""
        after = self.steps[state][token]
        if self.lengths[after] == self.lengths[state] + 1:
            return after
        clone = self._add(self.lengths[state] + 1, dict(self.steps[after]), self.links[after])
        self.links[after] = clone
        while state >= 0 and self.steps[state].get(token) == after:
            self.steps[state][token] = clone
            state = self.links[state]
        return clone

    def _extend(self, last: int, token: int) -> int:
        if token in self.steps[last]:
            return self._split(last, token)
        new, state = self._add(self.lengths[last] + 1, {}, 0), last
        while state >= 0 and token not in self.steps[state]:
            self.steps[state][token] = new
            state = self.links[state]
        if state >= 0:
            self.links[new] = self._split(state, token)
        return new

    def matches(self, tokens: list[int], least: int) -> list[Match]:
        """Runs of at least ``least`` tokens that no further token extends."""
        found, state, length = [], 0, 0
        for place, token in enumerate([*tokens, -1]):
            if token not in self.steps[state] and length >= least:
                found.append(Match(place - length, length, state))
            while state and token not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            if token in self.steps[state]:
                state, length = self.steps[state][token], length + 1
        return found


class LicenseIndex:
    """Automaton, vocabulary and phrases in the form that the scan needs."""

    def __init__(self, templates: tuple, phrases: tuple):
        texts = [text for _, text in templates] + [phrase for phrase, _ in phrases]
        words = scan_words(pa.array(texts, pa.string()), PUNCTUATION, fold_case=True)
        self.vocabulary = HashIndex(words.hashes)
        ids = self.vocabulary.find(words.hashes)
        tokens = [ids[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.labels = [label for label, _ in templates]
        self.templates = tokens[:len(templates)]
        self.phrases = [(label, ids) for (_, label), ids in zip(phrases, tokens[len(templates):], strict=True)]
        self.automaton = SuffixAutomaton(self.templates)
        self.pairs = np.zeros((len(self.vocabulary.known),) * 2, bool)
        for template in self.templates:
            self.pairs[template[:-1], template[1:]] = True

    def spans(self, tokens: list[int], offset: int, least: int, gap: int) -> list[tuple[str, int, int, float]]:
        """Chain long matches into spans: label, first word, word after the last, share of the template."""
        chains: dict[int, list[list[int]]] = {}  # per template: start, end, place in the template, words covered
        for match in self.automaton.matches(tokens, least):
            for template, ends in self.automaton.ends[match.state].items():
                own = chains.setdefault(template, [])
                chain = own[-1] if own else None
                if chain and match.start - chain[1] <= gap:
                    # an overlap with what the chain has already counts once
                    new = match.start + match.length - max(chain[1], match.start)
                    later = [end for end in ends if end - new >= chain[2]]
                    if new > 0 and later:
                        chain[1], chain[2], chain[3] = match.start + match.length, min(later), chain[3] + new
                        continue
                own.append([match.start, match.start + match.length, min(ends), match.length])
        return [(self.labels[template], start + offset, end + offset, covered / len(self.templates[template]))
                for template, own in chains.items() for start, end, _, covered in own]


@cache
def _index(templates: tuple, phrases: tuple) -> LicenseIndex:
    return LicenseIndex(templates, phrases)


def scan_licenses(docs: DataFrame, templates: tuple = TEMPLATES, phrases: tuple = PHRASES, least_words: int = 4,
                  most_gap: int = 8, least_coverage: float = 0.6) -> DataFrame:
    """Licence phrases and licence text in every document.

    ``docs`` needs ``doc_id`` and ``text``. Words are lower-cased runs of ASCII letters, digits
    and all other characters beyond ASCII. Returns one row per input row: ``n_words``; the number
    of places where a phrase stands (``n_base``), its smallest and largest first word, and the
    phrases' labels; ``labels``, which adds those of template spans that cover at least
    ``least_coverage`` of a template; ``score``, the highest such share (0 without a span); and
    the ``spans`` themselves. Runs of ``least_words`` or more count, and up to ``most_gap`` other
    words may stand between two of them. A NULL or empty text has no words and no labels.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_scan, templates=templates, phrases=phrases, least=least_words, gap=most_gap, coverage=least_coverage), FOUND)


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and texts in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("spans")


def _scan(batches: Iterator[pa.RecordBatch], templates: tuple, phrases: tuple, least: int, gap: int,
          coverage: float) -> Iterator[pa.RecordBatch]:
    index = _index(templates, phrases)
    for batch in batches:
        for rows, texts in text_chunks(batch):
            words = scan_words(texts, PUNCTUATION, fold_case=True)
            ids = index.vocabulary.find(words.hashes)
            places: dict[int, list[tuple[int, str]]] = {}
            for label, phrase in index.phrases:
                at = np.flatnonzero(ids[:len(ids) - len(phrase) + 1] == phrase[0]) if len(ids) >= len(phrase) else np.empty(0, int)
                for k, token in enumerate(phrase):
                    at = at[ids[at + k] == token]
                docs = np.searchsorted(words.first, at, "right") - 1
                inside = at + len(phrase) <= words.first[docs + 1]
                for doc, place in zip(docs[inside].tolist(), at[inside].tolist(), strict=True):
                    places.setdefault(doc, []).append((place - int(words.first[doc]), label))
            spans = _template_spans(index, words.first, ids, least, gap, coverage)
            columns: dict[str, list] = {name: [] for name in ("n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")}
            for doc in range(len(texts)):
                found, own = places.get(doc, ()), spans.get(doc, [])
                starts, base = [place for place, _ in found], {label for _, label in found}
                columns["n_base"].append(len(found))
                columns["first_word"].append(min(starts, default=None))
                columns["last_word"].append(max(starts, default=None))
                columns["base_labels"].append(",".join(sorted(base)))
                columns["labels"].append(",".join(sorted(base | {span[0] for span in own})))
                columns["score"].append(max((span[3] for span in own), default=0.0))
                columns["spans"].append([dict(zip(("label", "start", "end", "coverage"), span, strict=True)) for span in own])
            kinds = {"score": pa.float64(), "base_labels": pa.string(), "labels": pa.string(), "spans": _SPAN}
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column(0), "n_words": words.counts} | {
                name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()})


def _template_spans(index: LicenseIndex, first: np.ndarray, ids: np.ndarray, least: int, gap: int,
                    coverage: float) -> dict[int, list[tuple]]:
    """Spans of each text. Only texts with ``least`` words in a row whose neighbours all follow on
    one another in some template can have one; the automaton reads those from the first such run on."""
    follows = np.zeros(len(ids) + 1, bool)
    known = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    follows[known] = index.pairs[ids[known], ids[known + 1]]
    follows[first[1:-1][first[1:-1] > 0] - 1] = False
    edges = np.flatnonzero(np.diff(np.concatenate(([0], follows.astype(np.int8)))))
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= least - 1
    found: dict[int, list[tuple]] = {}
    begins, ends = begins[long], ends[long]
    docs = np.searchsorted(first, begins, "right") - 1
    for doc in np.unique(docs).tolist():
        own = docs == doc
        low, high = int(begins[own].min()), int(ends[own].max()) + 1
        spans = index.spans(ids[low:high].tolist(), low - int(first[doc]), least, gap)
        if kept := sorted({span for span in spans if span[3] >= coverage}, key=lambda span: (span[1], span[2], span[0])):
            found[doc] = kept
    return found
