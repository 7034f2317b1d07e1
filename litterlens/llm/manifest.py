"""A Merkle manifest of a table: one digest for the whole, and for every row the few
digests that prove that it belongs to it.

Rows are hashed to leaves. The leaves of each group (such as a language) stand in
order and form a tree of their own, and the roots of these trees form the top tree.
At every level up to ``FAN_OUT`` neighbours become one parent, the hash of their
digests in order.

A level is one join of the nodes with themselves: each node asks for the places of
its siblings, its own slot shifted by 1 up to ``FAN_OUT`` - 1 and wrapped around, and
the row in slot zero then also gives the parent. No task ever holds more than one run
of siblings, so a group may hold any share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litterlens.functions.ordering import with_global_rank
from litterlens.llm.common import written

FAN_OUT = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position below them


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: every value as its number of bytes, a colon and the value,
    and ``-`` for null, so that no two different rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]).cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(
        F.concat(step["left"], digest, step["right"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's level up, left to right."""
    siblings = F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
    return F.sha2(siblings.cast("binary"), 256)


def _numbered(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``tree`` (a number that ascends with the group), ``place`` in
    the tree from 0 and ``nodes``, the size of the tree.

    Rows are sorted over all partitions; a group that spans many of them is numbered
    from the counts of its runs, one per partition."""
    hashed = written(leaves, "leaves")
    rows = written(hashed.sort(group, order, "digest").withColumn("_at", F.monotonically_increasing_id())
                   .withColumn("_part", F.shiftright("_at", _POSITION_BITS)), "leaves")
    runs = rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_run")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_group", "_run", "_first", F.min("_first").over(whole).alias("tree"),
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                       F.sum("_n").over(whole).alias("nodes"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_run"))
    return written(rows.join(runs, same).withColumn(
        "place", F.col("_before") + F.col("_at") - F.col("_first")).select(
        *leaves.columns, "tree", "place", "nodes"), "leaves")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the joined digests of the siblings to the ``left`` and ``right``."""
    slot = F.col("place") % FAN_OUT
    asked = nodes.select("tree", "place", F.explode(F.sequence(F.lit(0), F.lit(FAN_OUT - 1))).alias("shift"))
    asked = asked.select("tree", "place", (F.col("place") - slot + (slot + F.col("shift")) % FAN_OUT)
                         .alias("wanted"))
    found = asked.join(nodes.select("tree", F.col("place").alias("wanted"), "digest"), ["tree", "wanted"])
    runs = found.groupBy("tree", "place").agg(
        F.sort_array(F.collect_list(F.struct("wanted", "digest"))).alias("run"))

    def side(keep) -> Column:
        return F.array_join(F.filter("run", keep)["digest"], "")

    return nodes.join(runs.select("tree", "place", side(lambda s: s["wanted"] < F.col("place")).alias("left"),
                                  side(lambda s: s["wanted"] > F.col("place")).alias("right")),
                      ["tree", "place"])


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """The levels of all trees from the leaves up, and for every height (one more) the
    nodes that are roots there."""
    levels, roots = [], []
    largest = nodes.agg(F.max("nodes")).first()[0] or 1
    while True:
        roots.append(nodes.where("nodes = 1"))
        if largest == 1:
            return levels, roots
        level = written(_with_siblings(nodes.where("nodes > 1")), "manifest")
        levels.append(level)
        nodes = level.where(F.col("place") % FAN_OUT == 0).select(
            "tree", F.expr(f"place div {FAN_OUT}").alias("place"),
            F.expr(f"(nodes + {FAN_OUT - 1}) div {FAN_OUT}").alias("nodes"),
            F.sha2(F.concat("left", "digest", "right").cast("binary"), 256).alias("digest"))
        largest = -(-largest // FAN_OUT)


def _paths(levels: list[DataFrame], roots: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``path``, from the level of the leaves up, and the other
    columns of ``tops``, which has the path above the root of each ``tree``.

    Paths are handed down from parents to children, so that the long ones are joined
    once per run of leaves and not once per leaf and level."""
    known = [c for c in tops.columns if c not in ("tree", "path")]
    rows = roots[-1].join(tops, "tree")
    for level, done in zip(reversed(levels), reversed(roots[:-1])):
        above = rows.select("tree", F.col("place").alias("_above"), F.col("path").alias("_rest"), *known)
        step = F.array(F.struct("left", "right"))
        rows = (level.withColumn("_above", F.expr(f"place div {FAN_OUT}")).join(above, ["tree", "_above"])
                .withColumn("path", F.concat(step, "_rest")).drop("left", "right", "_above", "_rest")
                .unionByName(done.join(tops, "tree")))
    return rows


def prove(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path`` (left and right siblings of
    every level) for each row.

    ``leaves`` has ``digest``, a ``group`` column, an ``order`` column and any others.
    Groups stand in ascending order, null first. Null orders come first, equal ones are
    ordered by digest, and repeated rows are leaves of their own. A lone leaf is the root
    of its tree and a lone tree's root is the root of all; an empty table has neither.
    """
    own = [F.col(c) for c in leaves.columns]
    levels, roots = _climb(_numbered(leaves, group, order))
    subroots = written(reduce(DataFrame.union, [r.select("tree", "digest") for r in roots]), "manifest")
    trees = with_global_rank(subroots, [F.col("tree")], "place", "long").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("member"), "digest",
        (F.col("place") - 1).alias("place"), F.lit(subroots.count()).cast("long").alias("nodes"))
    top_levels, top_roots = _climb(trees)
    summit = reduce(DataFrame.union, [r.select("tree", "digest") for r in top_roots])
    empty = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    tops = _paths(top_levels, top_roots, summit.select("tree", F.col("digest").alias("root"),
                                                       empty.alias("path")))
    tops = written(tops.select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "root",
                               "path"), "manifest")
    return _paths(levels, roots, tops).select(*own, "subroot", "root", "path")


def audit(docs: DataFrame, copied_text: str) -> DataFrame:
    """Prove every document of a manifest, and check a copy of it against the proof.

    ``docs`` has the ``FIELDS`` and in ``copied_text`` the text as the copy holds it. One
    row per document: ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``,
    ``proof_sha256`` (digest of its siblings), ``folded_root``, to which the copy leads,
    and ``verified``, whether that is the root. Nulls are values like others, and other
    columns play no part.
    """
    fields = [docs[name] for name in FIELDS]
    leaves = docs.select(docs["doc_id"], docs["lang"], row_digest(fields).alias("digest"),
                         row_digest(fields[:-1] + [docs[copied_text]]).alias("copy"))
    folded = fold(F.col("copy"), F.col("path"))
    return prove(leaves, "lang", "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
