"""The manifest against a plain recursive tree. All rows are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from litterlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copied string, digest string, tree long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root of ``nodes`` and for each its steps: digests to the left and right."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place - place % 8
            paths[k].append([nodes[first:place], nodes[place + 1:first + 8]])
            at[k] = place // 8
        nodes = [sha(*nodes[a:a + 8]) for a in range(0, len(nodes), 8)]
    return nodes[0], paths


def folded(digest: str, path) -> str:
    for left, right in path:
        digest = sha(*left, digest, *right)
    return digest


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "de": 75, "en": 9, "fr": 1, "é": 8},
                                   {f"x{k:02}": 1 + k % 3 for k in range(17)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rng, rows = random.Random(5), []
    for lang, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Été à Paris", "plain", "LOUD " * rng.randrange(4)])
            copied = text.lower() if text and rng.random() < 0.4 else text
            rows.append((len(rows), rng.choice([None, "web"]), lang, rng.choice([None, 7]), text, copied, "d", 1))
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf(r[:5]) for r in rows if r[2] == g]) for g in groups]
    root, above = climb([t[0] for t in trees])
    want = {}
    for group, (subroot, paths), upper in zip(groups, trees, above):
        for row, path in zip([r for r in rows if r[2] == group], paths):
            whole = path + upper
            back = folded(leaf(row[:4] + (row[5],)), whole)
            want[row[0]] = (leaf(row[:5]), subroot, root, sha(*[d for s in whole for side in s for d in side]),
                            back, back == root)
    mixed = rng.sample(rows, len(rows))
    got = manifest.audit(spark.createDataFrame(mixed, SCHEMA).repartition(3), "copied").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)


def test_repeated_rows_and_empty_tables(spark):
    same = (None, None, None, None, None, None, "d", 1)
    found = manifest.audit(spark.createDataFrame([same] * 20, SCHEMA), "copied").collect()
    assert len(found) == 20 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert manifest.audit(spark.createDataFrame([], SCHEMA), "copied").count() == 0
