"""Small PNG writer for tests (zlib + struct), with every row filter type."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(
        ">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)


def _filter_row(kind: int, row: np.ndarray, prev: np.ndarray, bpp: int) -> bytes:
    r = row.astype(np.int32)
    p = prev.astype(np.int32)
    out = np.zeros_like(r)
    for i in range(len(r)):
        a = r[i - bpp] if i >= bpp else 0
        b = p[i]
        c = p[i - bpp] if i >= bpp else 0
        pred = {0: 0, 1: a, 2: b, 3: (a + b) >> 1, 4: _paeth(a, b, c)}[kind]
        out[i] = (r[i] - pred) & 0xFF
    return bytes([kind]) + out.astype(np.uint8).tobytes()


def png_bytes(pixels: np.ndarray, colour: int | None = None, filters=(0,),
              palette: np.ndarray | None = None) -> bytes:
    """PNG of an (h, w) or (h, w, c) uint8 array. ``colour`` is the PNG colour
    type (0 grey, 2 RGB, 3 palette, 4 grey+alpha, 6 RGBA); rows cycle through
    ``filters``."""
    arr = np.asarray(pixels, dtype=np.uint8)
    if arr.ndim == 2:
        arr = arr[:, :, None]
    h, w, ch = arr.shape
    if colour is None:
        colour = {1: 0, 2: 4, 3: 2, 4: 6}[ch]
    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    raw = b""
    prev = np.zeros(w * ch, dtype=np.uint8)
    for y in range(h):
        row = arr[y].reshape(-1)
        raw += _filter_row(filters[y % len(filters)], row, prev, ch)
        prev = row
    body = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header)
    if palette is not None:
        body += _chunk(b"PLTE", np.asarray(palette, dtype=np.uint8).tobytes())
    return body + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")


def solid(h, w, rgb):
    return np.tile(np.array(rgb, dtype=np.uint8), (h, w, 1))


def deep_png(pixels: np.ndarray, colour: int, interlaced: bool = False) -> bytes:
    """PNG with 16 bits a sample of an (h, w, c) uint16 array."""
    h, w, _ = pixels.shape
    steps = [(0, 0, 1, 1)]
    if interlaced:
        steps = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2),
                 (0, 1, 1, 2)]
    parts = [pixels[y::dy, x::dx] for x, y, dx, dy in steps]
    raw = b"".join(b"\0" + row.astype(">u2").tobytes() for part in parts if part.size for row in part)
    header = struct.pack(">IIBBBBB", w, h, 16, colour, 0, 0, int(interlaced))
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw))
            + _chunk(b"IEND", b""))
