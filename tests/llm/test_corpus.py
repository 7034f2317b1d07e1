"""Corpus operators against plain computations, on rows built here. All texts,
credentials and pages are made up for the tests."""

from __future__ import annotations

import io
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from litterlens.llm import (balanced_shards, decontaminate, host_reputation, language_id, near_copies,
                            one_bit_search, secret_scan, subwords, token_files, warc)
from litterlens.llm.jobs import TOKENIZER, piece_model

WORDS = [a + b for a in ("lor", "ip", "dol", "sit", "am", "con", "ad") for b in ("em", "sum", "or", "et")]
SCHEMA = "doc_id long, text string, lang string, source string, hash string, id string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = prose(rng, 120)
    near = base.split()
    near[7] = "changed"
    texts = [base, base, " ".join(near), prose(rng, 90), None, "", "...", "one two", "one two",
             "x" * 3000, "a  b\n\n c▁d é 中文 \n", prose(rng, 5000)]
    out = [(i, t, "xx", "s", "h", "i") for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[3], None, None, None, None)]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_copies_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    sets = [shingles(r[1]) for r in rows]
    want = sorted((-1 if r[0] is None else r[0],
                   sum(bool(a) and len(a & b) >= 0.8 * len(a | b) for b in sets) - bool(a))
                  for r, a in zip(rows, sets))
    found = near_copies.link_near_copies(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.links) for r in found) == want
    assert {r.class_id for r in found if r.doc_id in (0, 1, 2)} == {0}
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 9, 10, 11]
    assert near_copies.link_near_copies(docs.limit(0)).count() == 0


def test_leaks_are_found_inside_long_texts(spark, rows):
    long = rows[11][1]
    item = " ".join(long.split()[300:340])
    items = spark.createDataFrame([(1, item.upper()), (2, None), (3, ""), (4, "never seen in any of them")],
                                  "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()] == [(11, 1)]
    assert decontaminate.without_leaks(docs, items).count() == len(rows) - 1


def test_subwords_decode_exactly_and_follow_the_seed(spark, rows):
    docs, model = spark.createDataFrame(rows, SCHEMA), piece_model()
    first = subwords.encode_texts(docs, model, seed=1, dropout=0.3)
    decoded = subwords.decode_texts(first, model).select("doc_id", "text").collect()
    assert sorted(map(str, decoded)) == sorted(map(str, docs.select("doc_id", "text").collect()))
    ids = lambda df: {r.doc_id: r.token_ids for r in df.collect()}
    assert ids(first) == ids(subwords.encode_texts(docs, model, seed=1, dropout=0.3))
    assert ids(first) != ids(subwords.encode_texts(docs, model, seed=2, dropout=0.3))


def test_token_files_hold_the_tokenizers_ids(spark, rows, scratch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        content = file.read()
    whole = Tokenizer.from_str(content)
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), f"{scratch}/tokens", content)
    found = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    want = sorted((-1 if r[0] is None else r[0],
                   whole.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows)
    assert [(-1 if r.doc_id is None else r.doc_id, r.token_ids) for r in found] == want
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]


def test_damaged_frames_are_noticed():
    import pyarrow as pa

    out = io.BytesIO()
    writer = token_files.FrameWriter(out)
    for data in (b"first", b"second"):
        writer.add(data)
    writer.finish()
    data = out.getvalue()
    assert token_files.FrameReader(pa.BufferReader(data)).read(1) == b"second"
    broken = data.replace(b"second", b"sec0nd")
    with pytest.raises(ValueError):
        token_files.FrameReader(pa.BufferReader(broken)).read(1)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i // 3}" if i < 60 else f"own {i}") for i in range(400)] + [
        (1000 + i, "the same everywhere") for i in range(200)]
    found = balanced_shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 7)
    found = found.toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(sizes) == 7 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["count"] == sizes["max"] + 1).all() and (sizes["count"] == sizes["nunique"]).all()
    split = [found[found.doc_id.between(3 * g, 3 * g + 2)].shard.nunique() for g in range(20)]
    assert sum(n == 1 for n in split) >= 15


def texts_over_shards(spark, texts, n_shards):
    """The number of shards that each text lies in."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = balanced_shards.shard_documents(docs, n_shards).toPandas().sort_values("doc_id")
    assert found.shard.value_counts().between(len(texts) // n_shards, -(-len(texts) // n_shards)).all()
    assert not found.duplicated(["shard", "slot"]).any()
    return found.assign(text=texts).groupby("text").shard.nunique()


def test_a_text_beyond_one_shard_fills_as_few_as_it_needs(spark):
    spread = texts_over_shards(spark, ["the same everywhere"] * 1000 + [f"pair {i // 2}" for i in range(1000)]
                               + [f"own {i}" for i in range(1000)], 20)
    assert spread.pop("the same everywhere") == 7 and (spread == 1).all()
    assert (texts_over_shards(spark, [f"own {i}" for i in range(50)], 4) == 1).all()


def test_pairs_stay_together_where_every_document_has_a_copy(spark):
    assert (texts_over_shards(spark, [f"pair {i // 2}" for i in range(1600)], 8) == 1).all()
    odd = texts_over_shards(spark, [f"pair {i // 2}" for i in range(1608)], 8)
    assert (odd > 1).sum() <= 4


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    held = [(i, rng.standard_normal(16).tolist()) for i in range(300)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, held[0][1])]
    vectors = spark.createDataFrame(held + odd, "vec_id long, embedding array<double>")
    found = one_bit_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in held + odd[3:]}
    hits = 0
    for q in range(0, 300, 50):
        want = sorted((i for i in unit if i != q), key=lambda i: (-round(unit[i] @ unit[q], 12), i))[:5]
        hits += len(set(want) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 27 and len(found) == 30


def test_secrets_by_ownership(spark):
    shared, own = "a1b2c3d4e5f60718293a", "0f9e8d7c6b5a41322314"
    rows = [(i, f"password={shared}", f"s{i}") for i in range(4)] + [
        (10, f"é token: {own} end", "s1"), (11, None, None), (12, "", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.found for r in secret_scan.scan_secrets(docs).collect()}
    assert not any(s.live for i in range(4) for s in found[i]) and len(found[0]) == 2
    assert [(s.start, s.kind, s.end, s.live) for s in found[10]] == [(2, 0, 29, True), (9, 2, 29, True)]
    assert found[11] == found[12] == []
    clean = {r.doc_id: r.text for r in secret_scan.redact_live(docs).collect()}
    assert clean[10] == "é token: [SECRET] end" and clean[0] == rows[0][1] and clean[11] is None


def test_a_secret_in_many_repositories_of_one_owner_is_an_example(spark):
    # Both values are made up for this test.
    copied, own = "a1b2c3d4e5f60718293a", "0f9e8d7c6b5a41322314"
    rows = [(i, f"password={copied if i < 12 else own}", "one", f"r{i}") for i in range(14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, repository string")
    clean = secret_scan.redact_live(docs, repository_col="repository").collect()
    assert {r.doc_id for r in clean if "[SECRET]" in r.text} == {12, 13}


def test_languages_on_held_out_texts(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    known = docs.where(~language_id.held_out(F.col("doc_id")))
    trees = language_id.train(language_id.training_sample(known), known)
    found = language_id.identify(docs, trees).join(docs.select("doc_id", "lang"), "doc_id")
    held = found.where(language_id.held_out(F.col("doc_id"))).collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, trees).collect()} == {("und", 0.0)}


def test_a_language_with_long_texts_only_is_learned(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 50), "short") for i in range(5)] + [
        (10 + i, " ".join(rng.choice(["kyv", "zhu", "wyk", "huzz"]) for _ in range(8000)), "long") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language_id.training_sample(docs)
    assert sample.agg(F.max(F.length("text"))).first()[0] == max(len(r[1]) for r in rows)
    found = language_id.identify(docs, language_id.train(sample, docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {r[0]: r[2] for r in rows}


def test_every_labelled_text_counts_and_rare_runs_keep_their_ends(spark, monkeypatch):
    rows = [(i, "abcd" if i else "wxyz", "one") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def ends(size, text):
        found = language_id._count_runs(language_id.training_sample(docs))
        run = int.from_bytes(text.encode(), "big")
        rows = found[(found["size"] >= size) & (found["run"] & (256 ** size - 1) == run)]
        return int(rows["n"].sum())

    assert (ends(4, "abcd"), ends(4, "wxyz")) == (2999, 1)
    monkeypatch.setattr(language_id, "PARTS", 100)
    assert (ends(4, "abcd"), ends(4, "wxyz"), ends(3, "xyz"), ends(2, "yz")) == (2999, 0, 0, 1)


def test_texts_in_a_language_without_labels_are_dropped(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    has_label = (F.col("lang") != "es") & (F.col("doc_id") % 5 > 0)
    kept = corpus_pipeline.known_languages(
        spark, docs.withColumn("lang", F.when(has_label, F.col("lang"))), small_dir)
    share = {(r.spanish, r.labelled): r.share for r in docs.join(
        kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy(
        (F.col("lang") == "es").alias("spanish"), has_label.alias("labelled")).agg(
        (F.count("kept") / F.count("lang")).alias("share")).collect()}
    assert share[True, False] < 0.05 and share[False, False] > 0.98 and share[False, True] == 1


def test_url_rules_and_reputation(spark):
    rules = [host_reputation.Rule("org", "/", True), host_reputation.Rule("bad.org", "/x", False)]
    urls = ["http://A.bad.org/x?q", "http://bad.org/y", "http://notbad.org", None, "nothing"] + [
        f"http://poor.net/{i}" for i in range(40)] + [f"http://fine.net/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = pages.where("page_id > 4").selectExpr("page_id", "page_id > 44 as good")
    found = {r.page_id: r for r in host_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == (
        "a.bad.org", "/x", "bad.org/x", "block")
    assert found[1].rule == "org/" and found[2].rule is None and found[3].host == found[4].host == ""
    assert found[10].verdict == "block" and found[60].verdict == "allow"


def test_sites_under_a_country_suffix_do_not_share_a_domain(spark):
    def share(suffix):
        hosts = [(f"bad{i}.{suffix}", 50, 0) for i in range(3)] + [(f"fine{i}.com", 50, 50 - i) for i in range(9)]
        found = host_reputation.reputations(spark.createDataFrame(
            hosts + [(f"new.{suffix}", 0, 0)], "host string, n long, good long"))
        return found.where(F.col("host") == f"new.{suffix}").first().share

    assert share("com.cn") == pytest.approx(share("co.uk")) and share("gov.za") > share("site.cn")


def test_warc_records_link_back(spark, scratch):
    import gzip

    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>A &amp; B</title><p>Hi<a href='/x'>x</a>"
    rows = [("<urn:uuid:1>", "http://a.b/c", "2025-01-01T00:00:00Z", bytearray(page)),
            ("<urn:uuid:2>", None, None, None), (None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary")
    records = warc.derived_records(responses)
    found = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert len(found) == 4 and found["<urn:uuid:1>", "conversion"].block == "A & B\nHix"
    assert "outlink: http://a.b/x" in found["<urn:uuid:1>", "metadata"].block
    files = warc.write_warc(records, f"{scratch}/warc").collect()
    read = [h for f in files for h, _ in warc.read_records(
        gzip.decompress(open(f"{scratch}/warc/{f.file}", "rb").read()))]
    assert sorted(h["WARC-Record-ID"] for h in read) == sorted(r.record_id for r in found.values())
