"""Shards of linked documents: even, and with few links cut."""

import itertools
import random

from litterlens.llm import balanced_shards


def sharded(spark, docs, n_shards, edges):
    links = spark.createDataFrame(edges, "a long, b long")
    found = balanced_shards.shard_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), n_shards, links=links)
    row = balanced_shards.cut_links(found, links).first()
    shard = {r.doc_id: r.shard for r in found.collect()}
    counts = [list(shard.values()).count(s) for s in range(n_shards)]
    assert len(shard) == len(docs) and max(counts) - min(counts) <= 1
    assert row.cut == sum(shard[a] != shard[b] for a, b in edges if a in shard and b in shard)
    return shard, row.cut


def test_small_graph_reaches_the_fewest_cut_links(spark):
    edges = [(0, 1), (1, 2), (0, 2), (3, 4), (4, 5), (5, 3), (2, 3)]
    fewest = min(sum(at[a] != at[b] for a, b in edges) for at in itertools.product(range(2), repeat=6)
                 if at.count(0) <= 5 and at.count(1) <= 5)
    _, cut = sharded(spark, [(i, f"text {i}") for i in range(10)], 2, edges)
    assert cut <= fewest + 1


def test_linked_documents_gather(spark):
    rng = random.Random(2)
    edges = [(10 * g + i, 10 * g + j) for g in range(12) for i in range(10) for j in range(i) if rng.random() < 0.5]
    _, cut = sharded(spark, [(i, f"text {i}") for i in range(400)], 4, edges + [(7, 99999)])
    assert cut <= len(edges) / 10  # three quarters are cut where documents lie at random


def test_empty_texts_are_equal_texts(spark):
    docs = [(i, None if i % 2 else "") for i in range(40)] + [(i, f"text {i}") for i in range(40, 400)]
    shard, _ = sharded(spark, docs, 8, [(0, 50), (50, 51)])
    assert len({shard[i] for i in range(40)}) == 1


def test_near_copies_are_linked_by_their_whole_texts(spark):
    words = [f"word{i}" for i in range(300)]
    docs = [(1, " ".join(words)), (2, " ".join(words + ["end"])), (3, " ".join(words)), (4, "other words here"),
            (5, None), (6, ""), (7, "...")]
    found = balanced_shards.similar_texts(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(2, 1)}


def test_no_documents_and_no_links(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    links = balanced_shards.similar_texts(empty)
    assert links.count() == 0 and balanced_shards.shard_documents(empty, 3, links=links).count() == 0
    assert sharded(spark, [(i, f"text {i}") for i in range(7)], 3, [(100, 101)])[1] == 0
