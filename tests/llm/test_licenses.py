"""The licence scan against searches in plain Python. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from litterlens.llm import licenses
from litterlens.llm.licenses import PHRASES, TEMPLATES, Automaton, Scanner

SCHEMA = "doc_id long, text string, id string, n_words long, named string"


def split(text: str) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def phrase_places(text: str) -> list[tuple[int, str]]:
    words = split(text)
    return sorted((k, label) for label, phrase in PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split())


def labels(found) -> set[str]:
    return {s.label for s in found.spans}


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    pool = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "MIT", "License", "the", "élan"]
    texts = [rng.choice([" ", "-", "\n\t", "_"]).join(rng.choice(pool) for _ in range(rng.randrange(60)))
             for _ in range(300)]
    texts += [None, "", "...", "mit license " * 30_000, "CC BY cc by", "MIT Licensé", "K mit license"]
    docs = spark.createDataFrame([(k, t, "x", 3, "y") for k, t in enumerate(texts)] * 2, SCHEMA)
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.n_words == len(split(text))
        assert sorted((p.word, p.label) for p in row.named) == phrase_places(text)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_slices_do_not_change_a_result(monkeypatch):
    text = ("und so weiter " * 5 + "Licensed under the Apache License, Version 2.0. cc by ").encode() * 20
    whole = Scanner(PHRASES, TEMPLATES).read(text)
    for size in (1, 7, 64, 1000):
        monkeypatch.setattr(licenses, "SLICE_BYTES", size)
        assert Scanner(PHRASES, TEMPLATES).read(text) == whole


def test_matching_statistics_equal_brute_force():
    rng = random.Random(4)
    templates = [("t", " ".join(rng.choice("abc") for _ in range(30))) for _ in range(4)]
    known = [t.split() for _, t in templates]
    runs = {tuple(t[a:b]) for t in known for a in range(30) for b in range(a + 1, 31)}
    automaton = Automaton([[w.encode() for w in t] for t in known])
    for state in range(1, len(automaton.link)):
        size = automaton.length[state]
        texts = {tuple(known[t][end - size + 1:end + 1]) for t, end in automaton.occurrences(state)}
        assert len(texts) == 1
        run = texts.pop()
        assert len(automaton.occurrences(state)) == sum(tuple(t[k:k + size]) == run for t in known for k in range(30))
    text = [rng.choice("abcd") for _ in range(2000)]
    longest = [max(size for size in range(32) if size <= k + 1 and (not size or tuple(text[k + 1 - size:k + 1]) in runs))
               for k in range(len(text))]
    longest.append(0)
    want = [(n, k) for k, n in enumerate(longest[:-1]) if n >= licenses.LEAST_RUN and longest[k + 1] <= n]
    assert [m[1:] for m in Scanner([], templates).read(" ".join(text).encode())[2]] == want


def test_spans_cover_templates(spark):
    mit = next(t for label, t in TEMPLATES if label == "mit" and len(t) > 100)
    texts = ["x y z " + mit.upper().replace(" ", "\n * ") + " tail", mit.replace("charge", "cost"),
             mit[:60], "under the GNU General Public License, version 2, only",
             "Licensed under the GNU General Public License, version 2", "Licensed under CC BY-NC 4.0!"]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(
        [(k, t, "", 0, "") for k, t in enumerate(texts)], SCHEMA)).collect()}
    assert [labels(found[k]) for k in range(6)] == [{"mit"}, {"mit"}, set(), set(), {"gpl-2.0"}, {"cc-by-nc-4.0"}]
    span = found[0].spans[0]
    assert (span.first_word, span.last_word, span.share) == (3, 2 + len(split(mit)), 1.0)
    assert 0.95 <= found[1].spans[0].share < 1
