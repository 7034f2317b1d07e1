"""Find licences in texts with a generalised suffix automaton of licence templates.

The automaton knows every run of words that occurs in any template. A text is read word
by word; at each word the automaton gives the longest run ending there that some template
also has (the matching statistics). Runs of at least ``LEAST_RUN`` words that cannot be
longer are matches. Matches that follow each other both in the text and in a template,
with at most ``GAP`` words between them, form a chain, and a chain that covers enough of
its template is a span of that licence.

Short phrases that name a licence are templates too: such a phrase stands wherever it
is a suffix of the longest run.

Texts are read in slices of bounded size. The automaton goes to every task, which suits
templates of up to some hundred thousand words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases that name a licence, and the licence's label.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

# Notices by which files and pages state their licence, and core sentences of the licences.
TEMPLATES = [
    ("agpl-3.0", "licensed under the GNU Affero General Public License version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under "
                   "the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
                   "ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this work"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of "
             "the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

LEAST_RUN, GAP, LEAST_SHARE = 3, 4, 0.95
SLICE_BYTES = 1 << 22

# Words are runs of digits, letters and bytes beyond ASCII, with A-Z in lower case.
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz"
_AS_WORDS = bytes(b if b >= 128 or b in _WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

FOUND = ("n_words long, named array<struct<label: string, word: long>>, "
         "spans array<struct<label: string, first_word: long, last_word: long, share: double>>")


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, one slice after the other."""
    start = 0
    while start < len(text):
        end = start + SLICE_BYTES
        while end < len(text) and _AS_WORDS[text[end]] != 32:
            end += 1
        yield text[start:end].translate(_AS_WORDS).split()
        start = end


class Automaton:
    """A suffix automaton of several word sequences. State 0 is the empty run; ``link``
    leads to the longest suffix that has other occurrences."""

    def __init__(self, texts: list[list[bytes]]):
        self.numbers = {w: k for k, w in enumerate(sorted({w for t in texts for w in t}))}
        self.after, self.link, self.length = [{}], [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        self.finals = []
        for number, text in enumerate(texts):
            state = 0
            for place, word in enumerate(text):
                state = self._extend(state, self.numbers[word])
                self.ends[state].append((number, place))
            self.finals.append(state)
        self.below = [[] for _ in self.link]
        for state, shorter in enumerate(self.link[1:], 1):
            self.below[shorter].append(state)

    def _state(self, after: dict[int, int], link: int, length: int) -> int:
        self.after.append(after)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.after) - 1

    def _split(self, source: int, word: int) -> int:
        """The state of the run that ``word`` makes of ``source``, split off from longer
        runs if those have fewer occurrences."""
        target, length = self.after[source][word], self.length[source] + 1
        if self.length[target] == length:
            return target
        own = self._state(dict(self.after[target]), self.link[target], length)
        self.link[target] = own
        while source >= 0 and self.after[source].get(word) == target:
            self.after[source][word] = own
            source = self.link[source]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.after[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.after[last]:
            self.after[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def occurrences(self, state: int) -> list[tuple[int, int]]:
        """Text number and last place of every occurrence of a state's runs."""
        out, waiting = [], [state]
        while waiting:
            state = waiting.pop()
            out += self.ends[state]
            waiting += self.below[state]
        return out


class Scanner:
    """Reads texts through the automaton of ``phrases`` and ``templates``."""

    def __init__(self, phrases: list[tuple[str, str]], templates: list[tuple[str, str]]):
        split = [[w for part in words(text.encode()) for w in part] for _, text in templates + phrases]
        self.labels = [label for label, _ in templates + phrases]
        self.sizes = [len(t) for t in split]
        self.n_templates = len(templates)
        self.automaton = auto = Automaton(split)
        own: dict[int, list[int]] = {}
        for number in range(len(templates), len(split)):
            if split[number]:
                own.setdefault(auto.finals[number], []).append(number)
        # Phrases that end every run of a state, and those that are its longest run.
        self.whole = own
        self.inside: dict[int, list[int]] = {}
        for state in sorted(range(1, len(auto.link)), key=auto.length.__getitem__):
            shorter = auto.link[state]
            ending = self.inside.get(shorter, []) + own.get(shorter, [])
            if ending:
                self.inside[state] = ending
        self.places: dict[int, list[tuple[int, int]]] = {}

    def read(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Number of words; phrases as (number, first word); matches as (state, length,
        last word)."""
        after, link, length = self.automaton.after, self.automaton.link, self.automaton.length
        number, inside, whole = self.automaton.numbers.get, self.inside, self.whole
        named, matches = [], []
        state = size = total = 0
        for part in words(text):
            known = np.array([number(w, -1) for w in part], np.int32)
            at = np.flatnonzero(known >= 0)
            before = total - 1 if size else -2
            for place, word in zip((at + total).tolist(), known[at].tolist()):
                if place != before + 1 or word not in after[state]:
                    if size >= LEAST_RUN:
                        matches.append((state, size, before))
                    if place != before + 1:
                        state = size = 0
                    while state and word not in after[state]:
                        state = link[state]
                        size = length[state]
                if word in after[state]:
                    state, size = after[state][word], size + 1
                    if state in inside:
                        named += [(p, place - self.sizes[p] + 1) for p in inside[state]]
                    if state in whole and size == length[state]:
                        named += [(p, place - self.sizes[p] + 1) for p in whole[state]]
                before = place
            total += len(part)
            if size and before != total - 1:
                if size >= LEAST_RUN:
                    matches.append((state, size, before))
                state = size = 0
        if size >= LEAST_RUN:
            matches.append((state, size, total - 1))
        return total, named, matches

    def spans(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Chains of matches that cover at least ``LEAST_SHARE`` of a template: its number,
        first and last word in the text, and the covered share."""
        out = []
        chains: dict[int, list[list[int]]] = {}  # by template: first, last word; last place; covered

        def close(number: int, chain: list[int]) -> None:
            share = chain[3] / self.sizes[number]
            if share >= LEAST_SHARE:
                out.append((number, chain[0], chain[1], share))

        for state, size, last in matches:
            if state not in self.places:
                self.places[state] = [o for o in self.automaton.occurrences(state) if o[0] < self.n_templates]
            for number, end in self.places[state]:
                first, open_chains, best = last - size + 1, [], None
                for chain in chains.get(number, []):
                    if first - chain[1] > GAP + 1:
                        close(number, chain)
                        continue
                    open_chains.append(chain)
                    fresh = min(last - chain[1], end - chain[2], size)
                    apart = abs((last - chain[1]) - (end - chain[2]))
                    skipped = end - fresh - chain[2]
                    if fresh > 0 and apart <= GAP and skipped <= GAP and (best is None or chain[3] > best[0][3]):
                        best = chain, fresh
                if best is None:
                    open_chains.append([first, last, end, size])
                else:
                    chain, fresh = best
                    chain[1:] = [last, end, chain[3] + fresh]
                chains[number] = open_chains
        for number, left in chains.items():
            for chain in left:
                close(number, chain)
        return sorted(out, key=lambda s: (s[1], s[2], s[0]))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  phrases: list[tuple[str, str]] = PHRASES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_words``, ``named`` (each place where a phrase
    stands: its label and first word, from 0) and ``spans`` (each place that covers a
    template: label, first and last word, and how much of the template is there).

    ``templates`` and ``phrases`` are pairs of label and text. A null text has no words.
    Places are in order of their first word, of equal ones in the order given; repeated
    rows get equal rows, and null ids stay.
    """
    scanner = Scanner(phrases, templates)
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, named, spans = [], [], []
            for text in batch["text"]:
                total, phrases_found, matches = scanner.read(text.as_py() or b"")
                totals.append(total)
                named.append([{"label": scanner.labels[p], "word": w}
                              for p, w in sorted(phrases_found, key=lambda f: (f[1], f[0]))])
                spans.append([{"label": scanner.labels[t], "first_word": a, "last_word": b, "share": s}
                              for t, a, b, s in scanner.spans(matches)] if matches else [])
            place = pa.struct([("label", pa.string()), ("word", pa.int64())])
            span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                              ("share", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(totals, pa.int64()), pa.array(named, pa.list_(place)),
                 pa.array(spans, pa.list_(span))], [id_col, "n_words", "named", "spans"])

    return docs.select(docs[id_col].alias("id"), docs[text_col].cast("binary").alias("text")).mapInArrow(
        scan, f"{id_col} {kind}, {FOUND}")
