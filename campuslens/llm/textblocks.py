"""Arrow text columns as numpy byte blocks, and vectorised hashing of their words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are processed together in blocks of about this many bytes, which keeps
# a task's arrays small however many rows an Arrow batch has; a longer text
# forms a block of its own.  A block's arrays take about a hundred times its size.
BLOCK_BYTES = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20240229)
# Values of bytes and the base of polynomial hashes modulo 2**64: the hash of
# any stretch of text follows from running totals.
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0xD1342543DE82EF95  # odd, so its powers can be inverted modulo 2**64
INVERSE = pow(BASE, -1, 2**64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


# First and last code points of scripts written without spaces between words:
# Thai to Tibetan, Burmese, Khmer, Tai, Balinese, Chinese and Japanese, Yi,
# Javanese, more of Burmese and Tai, and compatible and half-width forms.
_UNSPACED = np.array([(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
                      (0x2E80, 0x312F), (0x3190, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFE30, 0xFE4F),
                      (0xFF00, 0xFF9F)]) + [0, 1]


class Block(NamedTuple):
    """Rows ``start`` to ``stop`` of a batch: their UTF-8 bytes, and where each text begins and ends."""

    start: int
    stop: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks of whole texts; NULL counts as empty."""
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
                              else b"").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield Block(start, stop, whole[bounds[start]:bounds[stop]], bounds[start:stop + 1] - bounds[start])
        start = stop


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 2**64))
        done += step
    return out[:n]


_POWERS: dict[int, np.ndarray] = {}


def known_powers(base: int, n: int) -> np.ndarray:
    """Like :func:`powers`, kept between blocks of ordinary size."""
    if n > 2 * BLOCK_BYTES:
        return powers(base, n)
    if base not in _POWERS:
        _POWERS[base] = powers(base, 2 * BLOCK_BYTES)
    return _POWERS[base][:n]


class Words(NamedTuple):
    """Words of a block: 64-bit hash, owning row (from 0), first and last byte offsets."""

    hashes: np.ndarray
    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte offsets of the characters of scripts that don't put spaces between words."""
    at = np.flatnonzero(data[:-2] >= 0xE0)
    lead, second, third = (data[at + k].astype(np.int64) for k in range(3))
    code = (lead & 15) << 12 | (second & 63) << 6 | (third & 63)
    rare = (lead == 0xF0) & (second >= 0xA0) & (at + 4 <= len(data))  # ideographs of four bytes
    own = (lead < 0xF0) & (np.searchsorted(_UNSPACED.ravel(), code, "right") % 2 == 1) | rare
    return at[own], at[own] + np.where(rare, 4, 3)[own]


def words(block: Block, kept: np.ndarray | None = None, characters: bool = False, lower: bool = True) -> Words:
    """Words between ASCII white space, hashed after lower-casing A-Z unless ``lower`` is off.

    ``kept`` may mark other word bytes by a table of 256 flags.  With
    ``characters`` each character of a script without spaces is a word.
    """
    if not len(block.data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    inside = ~_SPACE[block.data] if kept is None else kept[block.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = block.bounds[(block.bounds > 0) & (block.bounds < len(inside))]  # a new text begins a new word
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    if characters:
        begin, end = unspaced(block.data)
        edges = np.concatenate([begin, end])
        edges = edges[(edges > 0) & (edges < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = BYTE_CODES[_LOWER[block.data] if lower else block.data] * known_powers(BASE, len(block.data))
    codes[~inside] = 0
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes, out=total[1:])
    hashes = mix((total[ends] - total[begins]) * known_powers(INVERSE, len(block.data))[begins])
    rows = np.searchsorted(block.bounds, begins, "right") - 1
    return Words(hashes, rows, begins, ends)


def shingle_sets(found: Words, n_rows: int, size: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as one shingle, a
    text without words the empty set.
    """
    h = found.hashes
    rolled = h
    for k in range(1, size):
        rolled = mix(rolled[:-1] * _MIX + h[k:])
    bounds = np.searchsorted(found.rows, np.arange(n_rows + 1))
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            whole = h[a:a + 1]
            for k in range(a + 1, b):
                whole = mix(whole * _MIX + h[k:k + 1])
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(h[:0])
    return out
