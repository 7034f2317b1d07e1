"""Secret scans that tell live credentials from widely copied examples.

Three kinds of candidates are found by their form: ``assign`` (a value given to a
name such as ``password`` or ``api_key``), ``access`` (access key ids) and
``hex`` (long runs of hexadecimal digits). Form alone cannot tell a real
credential from the sample key of a tutorial, but ownership can: the values are
hashed and counted over the whole corpus by distinct repositories and distinct
owners. A value that several owners hold, or that stands in many repositories of
one owner, is a copied example. Any other value that looks random is taken for live, and so is every further place where
that owner's documents show it without the form that gave it away (kind
``reuse``).

All of it is DataFrame functions. Positions come from splitting a text at the
matches of a pattern and summing the lengths of the parts, and the counts from
partial aggregates, so that a value copied a million times is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.llm.common import written

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""[A-Za-z0-9+/_.=-]+""")
ASSIGN_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(.+)$"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
# Longer words of letters and digits, among which known values may turn up again.
WORD = "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}"
RUN = 512
KINDS = ("assign", "access", "hex", "reuse")

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _found(matches: str, pattern: str, kind: int) -> Column:
    """Start, kind, end and text of all matches of ``pattern`` in ``text``; the
    matches themselves stand in the column ``matches``. Places count characters
    from 0, and the end is exclusive.

    Lists grow by copying, so places are added up in runs of ``RUN`` matches and the runs
    joined at the end; a text with very many matches takes time in proportion."""
    return F.expr(f"""
        case when size({matches}) > 0 then transform(array(
            zip_with(slice(split(text, {_literal(pattern)}, -1), 1, size({matches})), {matches},
                     (gap, match) -> named_struct('gap', length(gap), 'match', match))),
            matched -> flatten(aggregate(
                sequence(1, size(matched), {RUN}),
                named_struct('at', 0, 'found', cast(array() as array<{_SPANS}>)),
                (s, first) -> transform(array(aggregate(
                    slice(matched, first, {RUN}),
                    named_struct('at', s.at, 'found', cast(array() as {_SPANS})),
                    (r, x) -> named_struct(
                        'at', r.at + x.gap + length(x.match),
                        'found', array_append(r.found, named_struct(
                            'start', r.at + x.gap, 'kind', {kind},
                            'end', r.at + x.gap + length(x.match), 'value', x.match))))),
                    r -> named_struct('at', r.at, 'found', array_append(s.found, r.found)))[0],
                s -> s.found)))[0]
        else cast(array() as {_SPANS}) end""")


def _literal(pattern: str) -> str:
    """``pattern`` as a string literal of SQL."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def candidates(docs: DataFrame, owner_col: str = "source", repository_col: str = "source",
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id``, ``text_key``, ``owner``, ``repository``, the ``base`` spans
    (the three kinds found by form) and ``words``, further long words with a digit."""
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"),
                       docs[owner_col].cast("string").alias("owner"),
                       docs[repository_col].cast("string").alias("repository"), text.alias("text"))
    for k, pattern in enumerate((ASSIGN, ACCESS, HEX, WORD)):
        rows = rows.withColumn(f"match{k}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    for k, pattern in enumerate((ASSIGN, ACCESS, HEX, WORD)):
        rows = rows.withColumn(f"found{k}", _found(f"match{k}", pattern, k))
    assign = F.filter(F.transform("found0", lambda s: s.withField(
        "value", F.regexp_extract(s["value"], ASSIGN_VALUE, 1))),
        lambda s: F.length(s["value"]) >= 12)
    return rows.select("id", "text_key", "owner", "repository",
                       F.concat(assign, "found1", "found2").alias("base"),
                       F.col("found3").alias("words"))


def ownership(found: DataFrame, most_owners: int = 2, least_kinds: int = 6,
              most_repositories: int = 10) -> DataFrame:
    """One row per distinct candidate value: ``value_hash``, ``owners``,
    ``repositories`` and whether it is ``live``: held by at most ``most_owners`` in at
    most ``most_repositories`` (or as many as owners are allowed, if that is more)
    and made of at least ``least_kinds`` different characters, a digit among them.
    An unknown owner counts as one owner, an unknown repository as one repository."""
    held = (found.select(F.coalesce("owner", F.lit("")).alias("owner"),
                         F.coalesce("repository", F.lit("")).alias("repository"),
                         F.explode("base.value").alias("value"))
            .select("owner", "repository", F.sha2("value", 256).alias("value_hash"),
                    (F.col("value").rlike("[0-9]")
                     & (F.size(F.array_distinct(F.split("value", ""))) > least_kinds))
                    .alias("random")).distinct())
    return held.groupBy("value_hash").agg(
        F.count_distinct("owner").alias("owners"),
        F.count_distinct("repository").alias("repositories"),
        F.max("random").alias("random")).select(
        "value_hash", "owners", "repositories",
        (F.col("random") & (F.col("owners") <= most_owners)
         & (F.col("repositories") <= max(most_owners, most_repositories))).alias("live"))


def scan_secrets(docs: DataFrame, owner_col: str = "source", repository_col: str = "source",
                 most_owners: int = 2, id_col: str = "doc_id", text_col: str = "text",
                 most_repositories: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (hash of the text) and ``found``,
    all spans in order of start and kind, with ``start``, ``kind`` (place in
    ``KINDS``), ``end``, ``value`` and ``live``.

    Spans of the first three kinds stay whatever their owners; ``live`` tells
    whether a value looks like a credential in use. A null or empty text has an
    empty list. Rows that are equal in id and text share one row.
    """
    found = written(candidates(docs, owner_col, repository_col, id_col, text_col), "candidates")
    live = written(ownership(found, most_owners, most_repositories=most_repositories).where("live").select("value_hash"), "live")
    spans = found.select("id", "text_key", "owner",
                         F.explode(F.concat("base", "words")).alias("span"))
    hashed = spans.withColumn("value_hash", F.sha2("span.value", 256))
    # Where a live value turns up again, it is in documents of an owner who holds it.
    owned = (hashed.where("span.kind < 3").select("owner", "value_hash").distinct()
             .join(live, "value_hash"))
    known = (hashed.select("id", "text_key", "owner", "value_hash").distinct()
             .join(owned.select(F.col("owner").alias("held_by"), "value_hash"), "value_hash")
             .where(F.col("owner").eqNullSafe(F.col("held_by")))
             .groupBy("id", "text_key").agg(F.collect_set("value_hash").alias("hashes")))
    known = known.select(F.col("id").alias("known_id"), F.col("text_key").alias("known_key"),
                         "hashes")
    rows = (found.dropDuplicates(["id", "text_key"])
            .join(known, F.col("id").eqNullSafe(F.col("known_id"))
                  & F.col("text_key").eqNullSafe(F.col("known_key")), "left"))
    marked = F.transform(F.concat("base", "words"), lambda s: s.withField(
        "live", F.coalesce(F.array_contains("hashes", F.sha2(s["value"], 256)), F.lit(False))))
    revealed = F.transform("base", lambda s: s["end"])
    kept = F.filter(marked, lambda s: (s["kind"] < 3)
                    | (s["live"] & ~F.array_contains(revealed, s["end"])))
    return rows.select(F.col("id").alias("doc_id"), "text_key", F.sort_array(kept).alias("found"))


def span_list(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def redact_live(docs: DataFrame, mark: str = "[SECRET]", owner_col: str = "source",
                repository_col: str = "source", most_owners: int = 2, id_col: str = "doc_id",
                text_col: str = "text", most_repositories: int = 10) -> DataFrame:
    """``docs`` with every live value in the texts replaced by ``mark``; copied
    examples and all other text stay as they are."""
    live = scan_secrets(docs, owner_col, repository_col, most_owners, id_col, text_col,
                        most_repositories).select(
        F.col("doc_id").alias("_live_id"), F.col("text_key").alias("_live_key"),
        F.filter("found", lambda s: s["live"]).alias("_live")).where(F.size("_live") > 0)
    joined = docs.join(live, docs[id_col].eqNullSafe(F.col("_live_id"))
                       & (F.xxhash64(docs[text_col]) == F.col("_live_key")), "left")
    text = docs[text_col]

    def replace(state: Column, span: Column) -> Column:
        start = span["end"] - F.length(span["value"])
        new = start >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["text"], F.substring(text, state["at"] + 1,
                                                            start - state["at"]), F.lit(mark)))
            .otherwise(state["text"]).alias("text"))

    clean = F.aggregate("_live", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
                        lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return joined.select(*(F.coalesce(clean, text).alias(c) if c == text_col else docs[c]
                           for c in docs.columns))
