"""Benchmark items of a few words inside documents, against a plain search."""

import random
import re

from litterlens.llm import decontaminate


def test_items_of_any_length_are_found(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(12)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 5, 40])))) for i in range(120)]
    items = [(i, " ".join(rng.choices(vocabulary, k=i % 5 + 1))) for i in range(25)] + [(90, None), (91, "?!")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs + [(500, None)], "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    want = {(d, i) for d, text in docs for i, item in items if item and re.search(r"\w", item)
            and f" {item} " in f" {text} "}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert {i for _, i in want} > {0, 1, 2}
