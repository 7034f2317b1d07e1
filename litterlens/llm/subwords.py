"""SentencePiece encoding with seeded merge-dropout, and its exact decoding.

A byte-pair model joins the neighbouring symbols whose joined piece has the best
score, again and again. Merge-dropout skips each candidate merge with a given
probability when its turn comes, so that the same word is met in different
segmentations in training. Here a keyed hash decides: of the seed, the word's
variant and the candidate's place in the word. The same seed therefore always
gives the same ids, on any cluster, and another seed (one per epoch, say) gives
others. Every occurrence of a word draws one of ``variants`` segmentations by a
hash of the text and its position.

Pieces never reach over the start of a word, so that distinct words of a batch
are segmented once, all at the same time, and their ids are laid out again in
text order. Characters without a piece become the pieces of their bytes, as does
the character U+2581 that the model keeps for spaces; decoding therefore gives
back every text exactly.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterlens.functions.batches import large_batches
from litterlens.llm.common import keyed_texts
from litterlens.llm.runs import distinct_runs, gather
from litterlens.llm.shingles import mix, text_slices

SPACE_MARK = "▁"
_NEVER = np.iinfo(np.int32).max
_CHARS, _WORDS = 1_000_000, 40_000  # taken at once
_SHIFT = np.uint64(44)
_LONG = 200  # symbols from which a word gets an agenda of its own
_MASK = (1 << 64) - 1


@dataclass
class Pieces:
    """The tables of a model: its pieces as text or bytes, the id of each single
    character, and the joins of two pieces in the order of their preference."""

    content: list[bytes]
    byte_ids: np.ndarray
    characters: np.ndarray  # id by code point, -1 without a piece
    pairs: np.ndarray  # sorted: left id * number of pieces + right id
    ranks: np.ndarray
    joined: np.ndarray
    slots: list[tuple[np.uint64, np.ndarray]]  # multipliers and the places in ``pairs`` by slot
    apart: bool  # pieces hold spaces only at their start, and no line feed

    def find(self, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the pairs are joins, and their places in ``pairs``."""
        (by, first), (by_next, rest) = self.slots
        key = pair.view(np.uint64)
        at = first[(key * by) >> _SHIFT]
        missed = np.flatnonzero(self.pairs[at] != pair)
        at[missed] = rest[(key[missed] * by_next) >> _SHIFT]
        hit = np.flatnonzero(self.pairs[at] == pair)
        return hit, at[hit]


    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces end to end, with their bounds."""
        return (np.frombuffer(b"".join(self.content), np.uint8),
                np.concatenate([[0], np.cumsum([len(c) for c in self.content])]))


def decode_batch(ids: np.ndarray, ends: np.ndarray, flat: np.ndarray,
                 starts: np.ndarray) -> Iterator[bytes]:
    """The UTF-8 text of each list of ids, without the space put before it."""
    letters, at = gather(flat, starts, ids)
    data, at = letters.tobytes(), at[ends].tolist()
    return (data[a + 1:b] for a, b in zip(at, at[1:]))


def _slots(pairs: np.ndarray) -> list[tuple[np.uint64, np.ndarray]]:
    """Two tables that together hold the place of every pair: the second one takes
    the pairs that share a slot of the first."""
    multipliers = iter(mix(np.arange(1, 1000, dtype=np.uint64)) | np.uint64(1))
    out, left = [], np.arange(len(pairs))
    while len(out) < 2:
        by, table = next(multipliers), np.zeros(1 << 20, np.int32)
        slot = (pairs[left].view(np.uint64) * by) >> _SHIFT
        table[slot] = left
        lost = left[table[slot] != left]
        if not out or not len(lost):
            out.append((by, table))
            left = lost
    return out


def load_pieces(model: bytes) -> Pieces:
    """Read a byte-pair SentencePiece model with byte fallback."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    content, byte_ids, known = [b""] * size, np.full(256, -1, np.int32), {}
    for i in range(size):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            content[i] = bytes([int(piece[3:5], 16)])
        elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
            piece = piece.replace(SPACE_MARK, " ")
            known[piece] = i
            content[i] = piece.encode()
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces, so some texts could not be decoded")
    characters = np.full(0x110000, -1, np.int32)
    for piece, i in known.items():
        if len(piece) == 1:
            characters[ord(piece)] = i
    order = sorted(known.values(), key=lambda i: (-processor.get_score(i), i))
    rank = {i: r for r, i in enumerate(order)}
    joins = sorted((known[p[:k]] * size + known[p[k:]], rank[i], i) for p, i in known.items()
                   for k in range(1, len(p)) if p[:k] in known and p[k:] in known)
    pairs, ranks, joined = (np.array(x) for x in zip(*joins))
    apart = not any(" " in p.lstrip(" ") or "\n" in p for p in known)
    return Pieces(content, byte_ids, characters, pairs, ranks.astype(np.int32),
                  joined.astype(np.int32), _slots(pairs), apart)


def to_symbols(codes: np.ndarray, bounds: np.ndarray,
               pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """First symbols of words given as code points: one for each character that
    has a piece, else one for each of its bytes."""
    symbols = pieces.characters[codes]
    if (symbols >= 0).all():
        return symbols, bounds
    unknown = np.flatnonzero(symbols < 0)
    values, place = np.unique(codes[unknown], return_inverse=True)
    spelled = [chr(v).encode("utf-8", "surrogatepass") for v in values]
    sizes = np.ones(len(codes), np.int64)
    sizes[unknown] = np.array([len(s) for s in spelled])[place]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.repeat(symbols, sizes)
    flat = np.frombuffer(b"".join(spelled), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
    bytes_, _ = gather(flat, starts, place)
    out[out < 0] = pieces.byte_ids[bytes_]
    return out, ends[bounds]


def merge_words(symbols: np.ndarray, bounds: np.ndarray, keys: np.ndarray, dropout: float,
                pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Segment many words at once. In every step each word takes the best
    candidate of its agenda, the leftmost of equals, and joins it. ``keys`` decide
    which candidates are skipped. Returns the ids and their bounds by word."""
    n_words, size = len(bounds) - 1, len(pieces.content)
    least = np.uint64(int(dropout * (1 << 32)))
    word = np.repeat(np.arange(n_words, dtype=np.int32), np.diff(bounds))
    start = np.arange(len(symbols)) - bounds[:-1][word]
    sym = symbols.astype(np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []

    def offer(left: np.ndarray | slice, right: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of the candidates of two neighbours."""
        hit, at = pieces.find(sym[left] * size + sym[right])
        one = np.arange(len(sym))[left][hit] if isinstance(left, slice) else left[hit]
        same = word[one] == word[one + 1]
        hit, at, one = hit[same], at[same], one[same]
        if dropout > 0:
            place = (start[one] << 42) | (start[one + 1] << 21) | pieces.joined[at]
            drawn = mix(keys[word[one]] ^ mix(place)) >> np.uint64(32)
            kept = drawn >= least
            hit, at = hit[kept], at[kept]
        count = len(sym) - 1 if isinstance(left, slice) else len(left)
        rank, new = np.full(count, _NEVER, np.int32), np.zeros(count, np.int32)
        rank[hit], new[hit] = pieces.ranks[at], pieces.joined[at]
        return rank, new

    rank, new = np.full(len(sym), _NEVER, np.int32), np.zeros(len(sym), np.int32)
    if len(sym):
        rank[:-1], new[:-1] = offer(slice(None, -1), slice(1, None))
    while len(sym):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.minimum.reduceat(rank, first)
        sizes = np.diff(np.append(first, len(sym)))
        if (best == _NEVER).any():
            over = np.repeat(best == _NEVER, sizes)
            done.append((word[over], sym[over]))
            keep = ~over
            word, start, sym, rank, new = (x[keep] for x in (word, start, sym, rank, new))
            continue
        at = np.flatnonzero(rank == np.repeat(best, sizes))
        at = at[np.diff(word[at], prepend=-1) != 0]
        sym[at] = new[at]
        keep = np.ones(len(sym), bool)
        keep[at + 1] = False
        at -= np.arange(len(at))
        word, start, sym, rank, new = (x[keep] for x in (word, start, sym, rank, new))
        touched = np.zeros(len(sym), bool)
        touched[at] = touched[np.maximum(at - 1, 0)] = True
        rank[touched] = _NEVER
        changed = np.flatnonzero(touched[:-1])
        rank[changed], new[changed] = offer(changed, changed + 1)
    if not done:
        return np.zeros(0, np.int32), np.zeros(n_words + 1, np.int64)
    word, sym = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    counts = np.bincount(word, minlength=n_words)
    return sym[order].astype(np.int32), np.concatenate([[0], np.cumsum(counts)])


def _mix(x: int) -> int:
    """``shingles.mix`` for one number."""
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & _MASK
    x = (x ^ x >> 27) * 0x94D049BB133111EB & _MASK
    return x ^ x >> 31


def merge_long_word(symbols: list[int], key: int, dropout: float, pieces: Pieces) -> list[int]:
    """Segment one word with an agenda of candidates, in time that grows little
    faster than its length. Gives what ``merge_words`` gives."""
    size, least = len(pieces.content), int(dropout * (1 << 32))
    sym, after = list(symbols), list(range(1, len(symbols))) + [-1]
    before, agenda = list(range(-1, len(symbols) - 1)), []

    def offer(left: int) -> None:
        right = after[left]
        pair = sym[left] * size + sym[right]
        at = int(np.searchsorted(pieces.pairs, pair))
        if at < len(pieces.pairs) and pieces.pairs[at] == pair:
            place = (left << 42 | right << 21 | int(pieces.joined[at])) & _MASK
            if not least or _mix(key ^ _mix(place)) >> 32 >= least:
                heapq.heappush(agenda, (int(pieces.ranks[at]), left, right, pair,
                                        int(pieces.joined[at])))

    for left in range(len(sym) - 1):
        offer(left)
    while agenda:
        _, left, right, pair, joined = heapq.heappop(agenda)
        if after[left] != right or sym[left] < 0 or sym[left] * size + sym[right] != pair:
            continue
        sym[left], sym[right] = joined, -1
        after[left] = after[right]
        if after[left] >= 0:
            before[after[left]] = left
            offer(left)
        if before[left] >= 0:
            offer(before[left])
    return [s for s in sym if s >= 0]


def encode_batch(texts: list[str], text_keys: np.ndarray, pieces: Pieces, seed: int,
                 dropout: float, variants: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts laid end to end, with their bounds."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    spaced = np.where(lengths > 0, lengths + 1, 0)  # each text starts with a space of its own
    codes = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le", "surrogatepass"),
                          np.uint32)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    text_starts = np.concatenate([[0], np.cumsum(spaced)])
    cut = np.zeros(len(codes) + 1, bool)
    if pieces.apart:
        space, line = codes == 32, codes == 10
        cut[1:-1] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cut[text_starts] = True
    starts = np.flatnonzero(cut[:-1])
    word, values, bounds = distinct_runs(codes, starts)
    by_text = np.searchsorted(starts, text_starts)
    if dropout > 0:
        text = np.repeat(np.arange(len(texts)), np.diff(by_text))
        place = (np.arange(len(word)) - by_text[:-1][text]).astype(np.uint64)
        variant = mix(text_keys.view(np.uint64)[text] ^ mix(place + np.uint64(seed))) \
            % np.uint64(variants)
        drawn, which = np.unique(word * variants + variant.astype(np.int64), return_inverse=True)
        values, bounds = gather(values, bounds, drawn // variants)
        keys = mix((drawn % variants).astype(np.uint64) + mix(np.array([seed], np.uint64)))
    else:
        which, keys = word, np.zeros(len(bounds) - 1, np.uint64)
    symbols, bounds = to_symbols(values, bounds, pieces)
    ids, ends = _merge(symbols, bounds, keys, dropout, pieces)
    ids, word_ends = gather(ids, ends, which)
    return ids, word_ends[by_text]


def _merge(symbols: np.ndarray, bounds: np.ndarray, keys: np.ndarray, dropout: float,
           pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """``merge_words`` for the usual words, ``merge_long_word`` for the others."""
    long = np.flatnonzero(np.diff(bounds) >= _LONG)
    usual = np.flatnonzero(np.diff(bounds) < _LONG)
    done = [merge_words(*gather(symbols, bounds, some), keys[some], dropout, pieces)
            for some in np.array_split(usual, len(usual) // _WORDS + 1)]
    ids = np.concatenate([part for part, _ in done])
    ends = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(e) for _, e in done]))])
    if not len(long):
        return ids, ends
    more = [merge_long_word(symbols[bounds[i]:bounds[i + 1]].tolist(), int(keys[i]), dropout, pieces)
            for i in long]
    ends = np.concatenate([ends, ends[-1] + np.cumsum([len(m) for m in more])])
    place = np.argsort(np.concatenate([usual, long]))
    return gather(np.concatenate([ids, *(np.array(m, np.int32) for m in more)]), ends, place)


def encode_texts(docs: DataFrame, model: bytes, seed: int = 0, dropout: float = 0.1,
                 variants: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (hash of the text),
    ``token_ids`` and ``decoded_crc32``, the checksum of the UTF-8 text that the ids
    decode to. A null text has null ids and an empty text an empty list;
    repeated rows are encoded alike. ``dropout`` 0 gives the model's own, best
    segmentation."""
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        flat, starts = pieces.letters()
        for batch in large_batches(batches):
            known = pa.compute.is_valid(batch["text"]).to_numpy(zero_copy_only=False)
            keys = batch["text_key"].to_numpy()
            for part, texts in text_slices(batch["text"], _CHARS):
                texts = [t or "" for t in texts]
                ids, ends = encode_batch(texts, keys[part], pieces, seed, dropout, variants)
                missing = pa.array(~known[part])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids),
                                                 mask=missing)
                sums = [zlib.crc32(t) for t in decode_batch(ids, ends, flat, starts)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.start, len(lists)),
                     batch["text_key"].slice(part.start, len(lists)), lists,
                     pa.array(sums, pa.int64(), mask=~known[part])],
                    ["doc_id", "text_key", "token_ids", "decoded_crc32"])

    return keyed_texts(docs, id_col, text_col).mapInArrow(
        encode, f"doc_id {kind}, text_key long, token_ids array<int>, decoded_crc32 long")


def decode_texts(encoded: DataFrame, model: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with a column ``text`` in place of ``ids_col``: the exact text
    that its ids stand for (null for null ids)."""
    kept = [name for name in encoded.columns if name != ids_col]
    schema = encoded.select(kept).withColumn("text", F.lit(None).cast("string")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, starts = load_pieces(model).letters()
        for batch in batches:
            lists = batch[ids_col]
            sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes)])
            texts = [t.decode("utf-8", "surrogatepass") if known else None for t, known in zip(
                decode_batch(lists.flatten().to_numpy(), ends, flat, starts),
                lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch[name] for name in kept]
                                             + [pa.array(texts, pa.string())], kept + ["text"])

    return encoded.mapInArrow(decode, schema)
