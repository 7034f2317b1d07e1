"""Token ids in compressed files from which single documents can be read.

A file holds one independent Zstandard frame per document, with the ids as
little-endian unsigned integers of 2 or 4 bytes. Two things follow: a frame with the
documents' ids, and a seek table in the public seekable format, a skippable frame
with the compressed size, the plain size and a checksum (the low half of XXH64) of
every frame. A reader takes the table from the end of the file and decompresses
only the frames of the documents it wants; any Zstandard tool can unpack the
whole file.

Documents are sorted over all files, and a manifest table names each file with its
number of documents and tokens. Files get a name of their own in every attempt of a
task, and only those of finished tasks stand in the manifest, so lost executors
leave no trace in what is read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from litterlens.functions.batches import large_batches
from litterlens.llm.common import keyed_texts
from litterlens.llm.runs import distinct_runs, gather
from litterlens.llm.shingles import text_slices

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
MOST_RUNS = 600_000  # distinct runs that a task remembers
WORDS_AT_ONCE = 200  # encoded as one text
_SPACE = "Ġ"  # how a byte-level vocabulary writes a space
NO_ID = -(1 << 63)  # stands for a null document id
_RARE_SPACES = "\t\v\f\r\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(
    map(chr, range(0x2000, 0x200B)))


class FrameWriter:
    """Writes frames and, at the end, their seek table."""

    def __init__(self, file, level: int = 3):
        self.file, self.entries = file, []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.file.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = np.array(self.entries, "<u4").tobytes()
        footer = struct.pack("<IBI", len(self.entries), WITH_CHECKSUMS, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)


class FrameReader:
    """Reads single frames by their number."""

    def __init__(self, file):
        self.file, size = file, file.size()
        file.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE or not flags & WITH_CHECKSUMS:
            raise ValueError("the file has no seek table with checksums at its end")
        file.seek(size - 9 - 12 * count)
        self.entries = np.frombuffer(file.read(12 * count), "<u4").reshape(count, 3).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.entries[:, 0])])
        self.decompressor = zstandard.ZstdDecompressor()

    def read(self, number: int) -> bytes:
        stored, plain, checksum = self.entries[number].tolist()
        self.file.seek(int(self.starts[number]))
        data = self.decompressor.decompress(self.file.read(stored), max_output_size=plain)
        if len(data) != plain or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return data


def read_documents(file, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Id and token ids of the ``wanted`` documents of an open file (default: all),
    in file order."""
    reader = FrameReader(file)
    header = reader.read(len(reader.entries) - 1)
    width, doc_ids = header[0], np.frombuffer(header, "<i8", offset=1)
    places = range(len(doc_ids)) if wanted is None else np.flatnonzero(
        np.isin(doc_ids, np.fromiter(wanted, np.int64)))
    for k in places:
        doc_id = int(doc_ids[k])
        yield None if doc_id == NO_ID else doc_id, np.frombuffer(reader.read(int(k)), f"<u{width}")


class BatchEncoder:
    """Token ids of many texts with a byte-level tokenizer.

    Such a tokenizer first cuts a text into words, and always before a single
    space, around a single line feed and between a word and its comma or full
    stop. Distinct runs between these places are encoded
    once per batch and laid out again in text order, which gives the same ids as
    encoding the whole text. Texts with other kinds of white space are encoded
    whole."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.rare = np.zeros(0x110000, bool)
        self.rare[[ord(c) for c in _RARE_SPACES]] = True
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that start with a space
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _add(self, runs: list[str]) -> None:
        """Encode runs not met before and remember their ids. Words after a single space
        are encoded many at a time, and told apart by the tokens that start with a space."""
        words = [r for r in runs if r[0] == " " and r.split() == [r[1:]]]
        ids = self._ids(["".join(words[k:k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)])[0]
        starts = np.flatnonzero(self.spaced[ids])
        sizes = np.diff(np.append(starts, len(ids)))
        if len(starts) == len(words):
            alone = set(words)
            others = [r for r in runs if r not in alone]
        else:
            words, others, ids, sizes = [], runs, ids[:0], sizes[:0]
        more, more_sizes = self._ids(others)
        first = len(self.known)
        self.known.update(zip(chain(words, others), range(first, first + len(runs))))
        self.ids = np.concatenate([self.ids, ids, more])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate([sizes, more_sizes])))

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and their number by text."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, with their bounds."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        space, line = codes == 32, codes == 10
        blank = space | line
        cut = np.zeros(len(codes) + 1, bool)
        stop, letter = (codes == 44) | (codes == 46), ((codes | 32) - 97) < 26
        # Before a space that no other white space follows; before a line feed that
        # follows a word; between a single line feed and a word; between a letter
        # and a comma or full stop.
        cut[1:-1] = ((space[1:] & ~np.append(blank[2:], True)) | (line[1:] & ~blank[:-1])
                     | (line[:-1] & ~blank[1:] & ~np.append(True, blank[:-2])[:len(codes) - 1])
                     | (stop[1:] & letter[:-1]))
        last = ends[1:][np.diff(ends) > 0] - 1
        cut[last] &= ~(space[last] & blank[np.maximum(last - 1, 0)])
        strange = np.flatnonzero(self.rare[codes])
        for k in np.unique(np.searchsorted(ends, strange, side="right") - 1):
            cut[ends[k]:ends[k + 1]] = False
        cut[ends] = True
        starts = np.flatnonzero(cut[:-1])
        run, values, bounds = distinct_runs(codes, starts)
        spelled, at = values.tobytes().decode("utf-32-le"), bounds.tolist()
        runs = [spelled[a:b] for a, b in zip(at, at[1:])]
        new = [r for r in runs if r not in self.known]
        if len(self.known) + len(new) > MOST_RUNS:
            self._forget()
            new = runs
        for start in range(0, len(new), 50_000):
            self._add(new[start:start + 50_000])
        place = np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))
        ids, run_ends = gather(self.ids, self.ends, place[run])
        return ids, run_ends[np.searchsorted(starts, ends)]


def _uri(path: str) -> str:
    return path if ":/" in path else f"file://{path}"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and write them below ``path`` in ascending order of
    ``id_col``, each followed by ``end_id``. ``tokenizer`` is the content of a
    tokenizer's JSON file.

    Returns the manifest: ``part``, ``file``, ``documents``, ``tokens`` and
    ``start``, the number of tokens in all files before. Null and empty texts
    hold the end id alone. A null id comes first; rows with equal ids stand side
    by side in any order. An empty table gives an empty manifest.
    """
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4
    store = _uri(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, doc_ids, tokens = BatchEncoder(tokenizer), None, [], 0
        part = TaskContext.get().partitionId()
        for batch in large_batches(batches):
            if writer is None:
                files, folder = fs.FileSystem.from_uri(store)
                files.create_dir(folder, recursive=True)
                name = f"{part:06d}-{uuid.uuid4().hex}.tokens.zst"
                out = files.open_output_stream(f"{folder}/{name}", compression=None)
                writer = FrameWriter(out)
            doc_ids.append(batch["id"].fill_null(NO_ID).to_numpy())
            for _, texts in text_slices(batch["text"], 4_000_000):
                ids, ends = encoder.encode([t or "" for t in texts])
                ids = ids.astype(f"<u{width}")
                for a, b in zip(ends.tolist(), ends[1:].tolist()):
                    writer.add(np.append(ids[a:b], ids.dtype.type(end_id)).tobytes())
                tokens += len(ids) + len(ends) - 1
        if writer is not None:
            doc_ids = np.concatenate(doc_ids).astype("<i8")
            writer.add(bytes([width]) + doc_ids.tobytes())
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name],
                                              "documents": [len(doc_ids)], "tokens": [tokens]})

    texts = keyed_texts(docs, id_col, text_col).select(F.col("id").cast("long").alias("id"), "text")
    rows = texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        write, "part long, file string, documents long, tokens long")
    rows.write.parquet(f"{path}/manifest")
    return read_manifest(docs.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path`` in order, with ``start``. One row per file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{path}/manifest").withColumn(
        "start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _per_document(spark: SparkSession, path: str, columns: Callable[[list[np.ndarray]], list],
                  names: str, schema: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and what ``columns`` makes of the ids, for
    all documents in the files below ``path``. Each file is read by one task, a
    few million tokens at a time."""
    store, manifest = _uri(path), read_manifest(spark, path)

    def rows(doc_ids: list, lists: list[np.ndarray], start: int) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in lists])
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes),
             pa.array(sizes), columns(lists)], ["doc_id", "start", "n_tokens", names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(store)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with files.open_input_file(f"{folder}/{name}") as file:
                    doc_ids, lists, size = [], [], 0
                    for doc_id, ids in read_documents(file):
                        doc_ids.append(doc_id)
                        lists.append(ids)
                        size += len(ids)
                        if size > 2_000_000:
                            yield rows(doc_ids, lists, start)
                            start, doc_ids, lists, size = start + size, [], [], 0
                    if lists:
                        yield rows(doc_ids, lists, start)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, f"doc_id long, start long, n_tokens long, {names} {schema}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents in the files below ``path``: ``doc_id``, ``start`` (tokens of all
    documents before), ``n_tokens`` and ``token_ids``."""
    def ids(lists: list[np.ndarray]) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.concatenate(lists).astype(np.int64)))

    return _per_document(spark, path, ids, "token_ids", "array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, with the CRC-32 of each document's ids as
    little-endian 32-bit integers (``ids_crc32``) in place of the ids."""
    def checksums(lists: list[np.ndarray]) -> pa.Array:
        return pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in lists], pa.int64())

    return _per_document(spark, path, checksums, "ids_crc32", "long")
