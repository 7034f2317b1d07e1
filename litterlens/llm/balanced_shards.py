"""Sharding by balanced label propagation.

Linked documents should lie in the same shard, and all shards should hold the same
number of documents. Equal texts always count as linked: they form one group, which
moves as a whole. Groups first take shards by their sizes, from the largest to the
smallest; one for which no shard has room is spread over as few as its size needs.
Then labels spread along the links between different texts: in every round, joins tell
each group which shard most of its neighbours are in, and it moves there if the shard has
room. Rounds take turns in moving to higher and to lower shards, so that two neighbours
never swap places. Documents without links have no preference; they are the room, and
fill the shards up at the end, which makes the counts exact.

The driver sees only numbers for each shard and each size of group. No document is ranked
against all others: places are numbered within small hashed buckets and offset by the
bucket's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litterlens.functions.batches import large_batches
from litterlens.llm.common import keyed_texts, written
from litterlens.llm.shingles import batches_by_size, shingle_hashes, word_characters

BUCKETS = 4096
MOVE_BUCKETS = 1024
PATIENCE = 4  # rounds without fewer cut links


def deal_groups(sizes: dict[int, int], wanted: list[int]) -> tuple[list[tuple], list[tuple], list[int]]:
    """Give groups of documents to shards that hold ``wanted`` documents each.
    ``sizes`` has the number of groups by their number of documents.

    Returns the ranges (``members``, ``first``, ``last``, ``pool``) of the groups of
    one size, counted from 0, that share a pool; the parts (``pool``, ``shard``,
    ``n``) of the groups that no shard could hold; and the documents of whole groups
    in each shard. A pool is a shard or, from ``len(wanted)``, one divided group. Each
    division fills a shard, so there are never more of them than shards.
    """
    room, whole = list(wanted), [0] * len(wanted)
    ranges, parts, pool = [], [], len(wanted)
    for members, groups in sorted(sizes.items(), reverse=True):
        first = 0
        # Spread evenly, the fullest shards first, so that a rare size leaves the large gaps.
        fits = sorted((r // members, s) for s, r in enumerate(room) if r >= members)
        for i, (most, s) in enumerate(fits):
            n = min(most, -(-(groups - first) // (len(fits) - i)))
            if n:
                ranges.append((members, first, first + n, s))
                first, room[s], whole[s] = first + n, room[s] - n * members, whole[s] + n * members
        for first in range(first, groups):
            ranges.append((members, first, first + 1, pool))
            left = members
            while left:
                s = min(range(len(room)), key=lambda s: (room[s] < left, abs(room[s] - left)))
                n = min(left, room[s])
                parts.append((pool, s, n))
                left, room[s] = left - n, room[s] - n
            pool += 1
    return ranges, parts, whole


def _numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds ``place``, gapless from 0 within each ``group``, in the order of a hash
    of the first column of ``order``."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(order[0], F.lit(0)), F.lit(BUCKETS)))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "bucket").count().select(
        group, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy(group, "bucket").orderBy(*order)
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(starts, [group, "bucket"])
            .withColumn("place", F.col("place") + F.col("first")).drop("bucket", "first"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links (``a``, ``b``) between documents whose whole texts have the smallest or the
    largest hash of all their five-word shingles in common, as most near copies do. All
    documents with such a hash are linked to the one with the lowest id."""
    kind = docs.schema[id_col].dataType.simpleString()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_word = word_characters()
        for batch in large_batches(batches):
            texts = batch["text"].to_pylist()
            for part in batches_by_size(texts):
                hashes, bounds = shingle_hashes(texts[part], in_word)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    rows = pa.array(filled + part.start)
                    for end in (np.minimum, np.maximum):
                        yield pa.RecordBatch.from_arrays(
                            [batch["id"].take(rows), batch["text_key"].take(rows),
                             pa.array(end.reduceat(hashes, bounds[filled]).view(np.int64))],
                            ["id", "text_key", "hash"])

    marks = written(keyed_texts(docs, id_col, text_col).where("text is not null")
                    .mapInArrow(ends, f"id {kind}, text_key long, hash long")
                    .groupBy("text_key", "hash").agg(F.min("id").alias("a")), "marks")
    shared = marks.groupBy("hash").agg(F.min("a").alias("b"), F.count("a").alias("n")).where("n > 1")
    return marks.join(shared, "hash").where("a != b").select("a", "b").distinct()


def cut_links(shards: DataFrame, links: DataFrame) -> DataFrame:
    """One row: the number of ``links`` between documents of ``shards`` and how many are
    ``cut``, with their ends in different shards."""
    a, b = (shards.select(F.col("doc_id").alias(end), F.col("shard").alias(f"{end}_shard")) for end in "ab")
    return links.join(a, "a").join(b, "b").agg(
        F.count(F.lit(1)).alias("links"), F.count_if(F.col("a_shard") != F.col("b_shard")).alias("cut"))


def propagate(nodes: DataFrame, links: DataFrame, room: list[int]) -> DataFrame:
    """Move ``nodes`` (``link_key``, ``members``, ``shard``) to the shards of their neighbours
    by ``links`` (``a``, ``b``, each pair once) while shards have ``room`` for more members.

    Where too many want to move to a shard, those that gain most links go first. Ends when
    nobody can move, or after ``PATIENCE`` rounds without fewer cut links, and returns the
    round with the fewest."""
    ends = written(links.union(links.select("b", "a")), "ends")
    best, fewest, waited, still, turn, room = nodes, None, 0, 0, 0, list(room)
    while True:
        there = nodes.select(F.col("link_key").alias("b"), F.col("shard").alias("there"))
        votes = ends.join(there, "b").groupBy("a", "there").agg(F.count(F.lit(1)).alias("n"))
        wishes = written(
            votes.join(nodes.withColumnRenamed("link_key", "a"), "a").groupBy("a", "members", "shard")
            .agg(F.sum("n").alias("links"), F.sum(F.when(F.col("there") == F.col("shard"), F.col("n"))
                                                  .otherwise(0)).alias("kept"),
                 F.max(F.struct("n", "there")).alias("most")), "wishes")
        cut = wishes.agg(F.sum(F.col("links") - F.col("kept"))).first()[0] or 0
        if fewest is None or cut < fewest:
            best, fewest, waited = nodes, cut, 0
        else:
            waited += 1
        if not cut or waited == PATIENCE or still == 2:
            return best
        upwards = F.col("most.there") > F.col("shard")
        wanted = (wishes.where((F.col("most.n") > F.col("kept")) & (upwards if turn % 2 == 0 else ~upwards))
                  .select("a", "members", "shard", F.col("most.there").alias("target"),
                          F.least(F.col("most.n") - F.col("kept"), F.lit(64)).alias("gain"),
                          F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(MOVE_BUCKETS)).alias("bucket")))
        queue = Window.partitionBy("target").orderBy(F.desc("gain"), "bucket")
        limits = F.array(*[F.lit(r).cast("long") for r in room])
        admitted = (wanted.groupBy("target", "gain", "bucket").agg(F.sum("members").alias("members"))
                    .withColumn("so_far", F.sum("members").over(queue))
                    .where(F.col("so_far") <= limits[F.col("target")]).select("target", "gain", "bucket"))
        moves = written(wanted.join(admitted, ["target", "gain", "bucket"]), "moves")
        moved = moves.groupBy("shard", "target").agg(F.sum("members").alias("n")).collect()
        for source, target, n in moved:
            room[source], room[target] = room[source] + n, room[target] - n
        if moved:
            nodes = written(nodes.join(moves.select(F.col("a").alias("link_key"), "target"), "link_key", "left")
                            .select("link_key", "members", F.coalesce("target", "shard").alias("shard")), "nodes")
        still, turn = 0 if moved else still + 1, turn + 1


def _between_texts(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` of documents as links of their texts, each pair once."""
    a, b = (rows.select(F.col("doc_id").alias(end), F.col("link_key").alias(f"{end}_key")) for end in "ab")
    keys = links.select("a", "b").join(a, "a").join(b, "b").where("a_key != b_key")
    return written(keys.select(F.least("a_key", "b_key").alias("a"), F.greatest("a_key", "b_key").alias("b"))
                   .distinct(), "text_links")


def shard_documents(docs: DataFrame, n_shards: int = 40, id_col: str = "doc_id",
                    text_col: str = "text", links: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards differ by at most one document. Equal texts share a shard unless none has
    room for all of them when their turn comes, larger groups first; then they fill
    as few as the room allows. At most ``n_shards`` texts are divided in this way.
    Null texts count as empty ones, and all empty texts as equal. ``links`` has pairs of
    document ids (``a``, ``b``) that should share a shard as far as there is room; ids that
    ``docs`` lacks are ignored. Repeated rows each take a slot.
    """
    text = docs[text_col]
    data = F.coalesce(text, F.lit("")).cast("binary")
    rows = written(docs.select(
        docs[id_col].alias("doc_id"), (F.length(data) + 16).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.xxhash64(docs[id_col], text).alias("row_key"),
        F.md5(data).alias("link_key")), "rows")
    total = rows.count()
    if total == 0:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"),
                           F.lit(0).cast("long").alias("slot"))
    groups = rows.groupBy("link_key").agg(F.count(F.lit(1)).alias("members"))
    if links is None:
        groups = written(groups.where("members > 1"), "groups")
    else:
        links = _between_texts(rows, links)
        ends = links.select(F.col("a").alias("link_key")).union(links.select("b")).distinct()
        groups = written(groups.join(ends.withColumn("linked", F.lit(True)), "link_key", "left")
                         .where("members > 1 or linked").select("link_key", "members"), "groups")
    wanted = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    ranges, parts, filled = deal_groups(dict(groups.groupBy("members").count().collect()), wanted)
    dealt = docs.sparkSession.createDataFrame(ranges, "members long, first long, last long, pool int")
    pools = written(_numbered(groups, "members", "link_key").join(F.broadcast(dealt), "members")
                    .where("place >= first and place < last").select("link_key", "members", "pool"), "pools")
    if links is not None:
        room = [w - f - sum(n for _, part, n in parts if part == s)
                for s, (w, f) in enumerate(zip(wanted, filled))]
        nodes = propagate(pools.where(F.col("pool") < n_shards).withColumnRenamed("pool", "shard"), links, room)
        now = dict(nodes.groupBy("shard").agg(F.sum("members")).collect())
        filled = [now.get(s, 0) for s in range(n_shards)]
        pools = nodes.withColumnRenamed("shard", "pool").union(pools.where(F.col("pool") >= n_shards))
    placed = _numbered(rows.join(pools.drop("members"), "link_key", "left")
                       .withColumn("pool", F.coalesce("pool", F.lit(-1))), "pool", "row_key", "doc_id")

    # Divided groups, then documents without links, form one queue that fills the gaps.
    starts, gaps, turn = {}, [], 0
    for pool, s, n in parts + [(-1, s, None) for s in range(n_shards)]:
        starts.setdefault(pool, turn)
        n = wanted[s] - filled[s] if n is None else n
        if n:
            gaps.append((turn, s, filled[s]))
            turn, filled[s] = turn + n, filled[s] + n
    start = F.create_map(*(F.lit(x) for k, v in starts.items() for x in (k, F.lit(v).cast("long"))))
    turn = F.col("place") + start[F.col("pool")]
    gap = F.lit(None).cast("struct<first:long,shard:int,slot:long>")
    for first, s, slot in gaps:
        gap = F.when(turn >= first, F.struct(F.lit(first).cast("long").alias("first"), F.lit(s).alias("shard"),
                                             F.lit(slot).cast("long").alias("slot"))).otherwise(gap)
    whole = F.col("pool").between(0, n_shards - 1)
    return placed.withColumn("gap", gap).select(
        "doc_id", "size", "text_crc32",
        F.when(whole, F.col("pool")).otherwise(F.col("gap.shard")).alias("shard"),
        F.when(whole, F.col("place")).otherwise(turn - F.col("gap.first") + F.col("gap.slot")).alias("slot"))
