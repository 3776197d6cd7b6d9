"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in rank order gives every prefix of a string exactly one last token. A
token t that ends the prefix p[:j] and starts at i is that last token exactly when t
stays whole next to the last token of p[:i]. So one pass over the string suffices: an
automaton over the vocabulary lists the tokens ending at each position, a compatibility
test picks the right one, and the ids follow from the stored last tokens, back to front.
The cost grows with the length of the string, whatever the order of merges.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from loginlens.llm.vocabulary import PIECES, Memo, TokenBytes, Vocabulary, id_lists, load_vocabulary
from loginlens.llm.words import row_slices

NEVER = 1 << 60
REMEMBERED = 250_000
LONGEST_REMEMBERED = 32


class PrefixEncoder:
    """Encodes byte strings with the merges of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges = vocabulary.merges
        self.parts = {token: (rank, *pair) for pair, (rank, token) in vocabulary.merges.items()}
        self.edges = Memo(self._edges, REMEMBERED // 10)
        # Pairs of tokens as single numbers, which take less memory than tuples.
        self.compatible = Memo(lambda pair: self._stay_apart(pair >> 32, pair & 0xFFFFFFFF, NEVER), REMEMBERED)
        self.matches = ahocorasick.Automaton()
        for token, text in vocabulary.tokens.items():
            if token not in vocabulary.special.values() and self._forms(token):
                self.matches.add_word(text.decode("latin-1"), (token, len(text)))
        self.matches.make_automaton()

    def _edges(self, token: int) -> tuple[list, list]:
        """The pieces that stood at the token's right and left edge while it was built,
        smallest first, each with the rank of the merge that absorbed it."""
        sides = []
        for side in (2, 1):
            piece, until, steps = token, NEVER, []
            while True:
                steps.append((piece, until))
                if piece not in self.parts:
                    break
                until, piece = self.parts[piece][0], self.parts[piece][side]
            sides.append(steps[::-1])
        return sides[0], sides[1]

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge of a rank under ``before`` joins two neighbouring tokens.

        Walks through the build of both in rank order. Of two merges of the same rank,
        the one further left goes first."""
        a, b = self.edges[left][0], self.edges[right][1]
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.merges.get((x, y), (NEVER, 0))[0]
            if rank < min(x_until, before) and rank <= y_until:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _forms(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this token."""
        if token not in self.parts:
            return True
        rank, left, right = self.parts[token]
        return self._stay_apart(left, right, rank)

    def encode(self, data: bytes) -> array:
        last = [-1] * (len(data) + 1)
        start = [0] * (len(data) + 1)
        compatible = self.compatible
        for end, (token, length) in self.matches.iter(data.decode("latin-1")):
            end += 1
            if last[end] < 0:
                before = end - length
                if not before or ((left := last[before]) >= 0 and compatible[left << 32 | token]):
                    last[end], start[end] = token, before
        ids, end = array("i"), len(data)
        while end:
            ids.append(last[end])
            end = start[end]
        ids.reverse()
        return ids


class TextEncoder:
    """Encodes whole texts; recurring words are encoded once."""

    def __init__(self, vocabulary: Vocabulary):
        encoder = PrefixEncoder(vocabulary)
        self.piece = Memo(lambda p: encoder.encode(p.encode()).tobytes(), REMEMBERED, LONGEST_REMEMBERED)
        self.special = {s: array("i", [i]).tobytes() for s, i in vocabulary.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def __call__(self, text: str) -> bytes:
        """The ids as 32-bit integers in a row."""
        if not any(s in text for s in self.special):
            return b"".join(map(self.piece.__getitem__, PIECES.findall(text)))
        return b"".join(self.special.get(part) or b"".join(map(self.piece.__getitem__, PIECES.findall(part)))
                        for part in self.cut.split(text))


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(load_vocabulary(path))


def _encode(texts: pa.Array, tokenizer: str) -> pa.Array:
    encoder = _encoder(tokenizer)
    rows = [encoder(t.as_py() or "") for t in texts]
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(rows), np.int32))


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> TokenBytes:
    return TokenBytes(load_vocabulary(path).tokens)


def _decode(lists: pa.Array, tokenizer: str) -> pa.Array:
    return pa.array(_token_bytes(tokenizer).texts(*id_lists(lists)), type=pa.string())


def encode_text(text: Column | str, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column; NULL and empty texts give an empty array.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every executor.
    Strings of special tokens in a text become their single id."""
    return F.arrow_udf(_by_slice(lambda texts: _encode(texts, tokenizer)), "array<int>")(text)


def decode_ids(ids: Column | str, tokenizer: str) -> Column:
    """Text of an array of token ids, special tokens included; NULL gives ''."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _decode(lists, tokenizer)

    return decode(ids)


def encode_and_decode(text: Column | str, tokenizer: str) -> Column:
    """struct<ids: array<int>, decoded: string>: the token ids of a text column and the text
    they stand for, in one pass, to verify that nothing was lost."""
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, tokenizer)
        return pa.StructArray.from_arrays([ids, _decode(ids, tokenizer)], names=["ids", "decoded"])

    return F.arrow_udf(_by_slice(both), "struct<ids: array<int>, decoded: string>")(text)


def encode_and_verify(text: Column | str, tokenizer: str) -> Column:
    """struct<ids: array<int>, intact: boolean>: the token ids of a text column and whether they
    decode to the text, without sending the decoded text back. NULL counts as empty."""
    def verified(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, tokenizer)
        intact = pc.equal(_decode(ids, tokenizer), pc.fill_null(texts, ""))
        return pa.StructArray.from_arrays([ids, intact], names=["ids", "intact"])

    return F.arrow_udf(_by_slice(verified), "struct<ids: array<int>, intact: boolean>")(text)


def _by_slice(convert: Callable[[pa.Array], pa.Array]) -> Callable:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(convert, row_slices(texts))

    return run
