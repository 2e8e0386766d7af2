"""Byte-level BPE encoding by dynamic programming over text prefixes, and decoding."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split of a text into pieces that no merge crosses, as byte-level BPE
# vocabularies define it.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same split for texts of ASCII and accented Latin letters alone, which the
# standard library finds twice as fast.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_OTHER = re.compile(rf"[^\x00-\x7f{_LATIN}]")
_LATIN_PIECES = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LATIN}]+| ?[0-9]+| ?[^\t-\r {_LATIN}0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")

# Encoded pieces that a Python worker remembers before it starts anew.
REMEMBERED_PIECES = 600_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Pieces(dict):
    """Token ids of pieces, each encoded when it is first asked for."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = self[piece] = array("i", self.encode(piece.encode())).tobytes()
        return ids


@dataclass
class BytePairVocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer.

    Merged tokens must be numbered in the order of their merges.
    """

    tokens: list[bytes]
    parts: dict[int, tuple[int, int]]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> BytePairVocabulary:
        """Read a tokenizer's JSON file."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = byte_letters(), content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for text, k in ids.items():
            tokens[k] = bytes(letters[c] for c in text)
        for text, k in special.items():
            tokens[k] = text.encode()
        parts, last = {}, -1
        for merge in content["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merged = ids[left + right]
            if merged <= last:
                raise ValueError(f"{path}: tokens are not numbered in the order of their merges")
            parts[merged], last = (ids[left], ids[right]), merged
        return cls(tokens, parts, special)

    def __reduce__(self) -> tuple:
        return _in_worker, (self.digest, self.tokens, self.parts, self.special)

    @cached_property
    def digest(self) -> str:
        """Tells vocabularies apart, whatever file they were read from."""
        return sha256(repr((self.tokens, sorted(self.parts.items()), sorted(self.special.items()))).encode()).hexdigest()

    @cached_property
    def pieces(self) -> _Pieces:
        return _Pieces(self.encode_piece)

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        return {pair: merged for merged, pair in self.parts.items()}

    @cached_property
    def sizes(self) -> list[int]:
        """The length of each token in bytes."""
        return list(map(len, self.tokens))

    @cached_property
    def suffixes(self) -> ahocorasick.Automaton:
        """Finds, at each end position, every token that ends there."""
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, token in enumerate(self.tokens):
            if token and (len(token) == 1 or k in self.parts):
                found.add_word(token.decode("latin-1"), k)
        found.make_automaton()
        return found

    @cached_property
    def edges(self) -> tuple[dict[int, list[tuple[int, int]]], dict[int, list[tuple[int, int]]]]:
        """Right and left edges of tokens, filled on demand: see :meth:`edge`."""
        return {}, {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one end of ``token`` while it is being merged.

        Each comes with the merge that ends its time there; side 1 is the right end.
        """
        known = self.edges[side]
        if token not in known:
            chain, until, at = [], len(self.tokens), token
            while True:
                chain.append((at, until))
                if at not in self.parts:
                    break
                until, at = at, self.parts[at][side]
            known[token] = chain
        return known[token]

    @cached_property
    def compatible(self) -> dict[int, bool]:
        """What :meth:`stands` said of pairs, as far as a worker remembers them."""
        return {}

    def stands(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together.

        They don't if some merge joins what stands at their border before
        either side has moved on.  Of equal merges the leftmost comes first.
        """
        if len(self.compatible) >= REMEMBERED_PIECES:
            self.compatible.clear()
        return not any(
            merged < until_a and merged <= until_b
            for a, until_a in self.edge(left, 1) for b, until_b in self.edge(right, 0)
            if (merged := self.merges.get((a, b))) is not None)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece.

        For every prefix the last token of its encoding is unique: the one
        that ends there and stands next to the last token of what precedes it.
        """
        last, done = [0] * (len(piece) + 1), -1  # the token that ends at each place
        known, base, sizes = self.compatible, len(self.tokens), self.sizes
        stands = known.get
        for end, token in self.suffixes.iter(piece.decode("latin-1")):
            if end == done:
                continue
            start = end + 1 - sizes[token]
            if start:
                pair = last[start] * base + token
                apart = stands(pair)
                if apart is None:
                    apart = known[pair] = self.stands(last[start], token)
                if not apart:
                    continue
            last[end + 1], done = token, end
        ids, at = [], len(piece)
        while at:
            token = last[at]
            ids.append(token)
            at -= sizes[token]
        ids.reverse()
        return ids

    @cached_property
    def _split(self) -> tuple[regex.Pattern, regex.Pattern | None]:
        words = sorted(self.special, key=len, reverse=True)
        return regex.compile(PIECES), regex.compile("(" + "|".join(map(regex.escape, words)) + ")") if words else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the strings of special tokens become those tokens."""
        split, special = self._split
        ids_of, out = self.pieces.__getitem__, []
        for k, stretch in enumerate(special.split(text) if special else [text]):
            if k % 2:
                out.append(np.int32(self.special[stretch]).tobytes())
                continue
            out.extend(map(ids_of, (split if _OTHER.search(stretch) else _LATIN_PIECES).findall(stretch)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


_VOCABULARIES: dict[str, BytePairVocabulary] = {}


def _in_worker(digest: str, *content) -> BytePairVocabulary:
    """The vocabulary that a Python worker kept from its earlier tasks, with all that it remembers."""
    if digest not in _VOCABULARIES:
        _VOCABULARIES.clear()
        _VOCABULARIES[digest] = BytePairVocabulary(*content)
    return _VOCABULARIES[digest]


def encode_column(text: pa.Array, vocabulary: BytePairVocabulary) -> pa.ListArray:
    """Token ids of each text; beside them only one text at a time is held as Python objects."""
    ids, ends = bytearray(), np.zeros(len(text) + 1, np.int32)
    for k, t in enumerate(text):
        ids += vocabulary.encode(t.as_py() or "").tobytes()
        ends[k + 1] = len(ids) // 4
    return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), len(ids) // 4, [None, pa.py_buffer(ids)]))


def encode_texts(docs: DataFrame, vocabulary: BytePairVocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids``.

    NULL and empty texts have no ids.  An existing column ``ids`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        return encode_column(text, vocabulary)

    return docs.withColumn("ids", encode(F.col(text_col)))


def round_trip(docs: DataFrame, vocabulary: BytePairVocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` as by :func:`encode_texts` and the text ``decoded`` from them, in one pass."""
    kind = pa.list_(pa.int32())

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(text: pa.Array) -> pa.Array:
        found = [vocabulary.encode(t or "") for t in text.to_pylist()]
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array([vocabulary.decode(x) for x in found], pa.string())],
                                          ["ids", "decoded"])

    tripped = docs.withColumn("__trip", run(F.col(text_col)))
    return tripped.withColumn("ids", F.col("__trip.ids")).withColumn("decoded", F.col("__trip.decoded")).drop("__trip")


def decode_ids(encoded: DataFrame, vocabulary: BytePairVocabulary, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the text of its token ids in ``decoded``; NULL ids give an empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([vocabulary.decode(x.values.to_numpy()) if x.is_valid else "" for x in ids], pa.string())

    return encoded.withColumn("decoded", decode(F.col(ids_col)))
