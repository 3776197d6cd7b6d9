"""SentencePiece encoding by a table of distinct words, and decoding.

No piece of the vocabulary reaches from a letter over a white-space marker, so a text falls
into words, each with the markers before it, that are segmented on their own. Every distinct
word is segmented once and kept in a table; the ids of a text are then looked up by position.
The table belongs to the task at hand and has a bounded size: a table of a whole corpus has
no bound, and joining with it would shuffle every word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise, repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loginlens.llm.vocabulary import Memo, TokenBytes, id_lists
from loginlens.llm.words import row_slices

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
REMEMBERED = 400_000
SHORT = 64
NEVER = float("inf")


class PieceVocabulary:
    """Pieces of a byte-pair SentencePiece model with byte fallback and unchanged texts.

    ``order`` has the place of each piece among the merges (smallest first), ``bytes`` what
    each id stands for, ``marked`` the ids that start with a marker."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i, p in enumerate(pieces)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(MARKER in pieces[i].lstrip(MARKER) for i in plain):
            raise ValueError(f"pieces of {path} cross white space")
        self.ids = {pieces[i]: i for i in plain}
        self.order = {pieces[i]: -model.get_score(i) for i in plain}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        content = {i: b"" for i in range(len(pieces))} | {i: bytes([b]) for b, i in self.byte_ids.items()}
        content |= {i: pieces[i].replace(MARKER, " ").encode() for i in plain}
        content[model.unk_id()] = " ⁇ ".encode()
        self.bytes = TokenBytes(content)
        self.marked = {i for i in plain if pieces[i].startswith(MARKER)}

    def segment(self, word: str) -> list[str]:
        """Join neighbours, the earliest merge first and the leftmost of equal ones."""
        if len(word) > SHORT:
            return self._segment_long(word)
        parts, order = list(word), self.order.get
        ranks = list(map(order, map(add, parts, parts[1:]), repeat(NEVER)))
        while ranks and (first := min(ranks)) != NEVER:
            i = ranks.index(first)
            joined = parts[i] = parts[i] + parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = order(parts[i - 1] + joined, NEVER)
            if i < len(ranks):
                ranks[i] = order(joined + parts[i + 1], NEVER)
        return parts

    def _segment_long(self, word: str) -> list[str]:
        """The same with a queue of pairs, so that time does not grow with the square."""
        parts: list[str | None] = list(word)
        order, n = self.order, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(order[a + b], i, a + b) for i, (a, b) in enumerate(pairwise(parts)) if a + b in order]
        heapify(waiting)
        while waiting:
            _, i, joined = heappop(waiting)
            j = after[i]
            if parts[i] is None or j == n or parts[i] + parts[j] != joined:
                continue  # one of the two has changed since
            parts[i], parts[j] = joined, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := joined + parts[k]) in order:
                    heappush(waiting, (order[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := parts[h] + joined) in order:
                heappush(waiting, (order[pair], h, pair))
        return [p for p in parts if p is not None]

    def encode_word(self, word: str) -> bytes:
        """Ids of a marked word as 32-bit integers; characters without a piece become bytes."""
        ids = array("i")
        for part in self.segment(word):
            if part in self.ids:
                ids.append(self.ids[part])
            else:
                ids.extend(self.byte_ids[b] for b in part.encode())
        return ids.tobytes()


class PieceEncoder:
    """Encodes and decodes whole texts with a table of the words met so far."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.table = Memo(vocabulary.encode_word, REMEMBERED, SHORT)

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers in a row; an empty text has none."""
        if not text:
            return b""
        return b"".join(map(self.table.__getitem__, MARKED_WORD.findall(MARKER + text.replace(" ", MARKER))))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of the ids ``bounds[i]:bounds[i + 1]``, each without its first marker."""
        texts = self.vocabulary.bytes.texts(ids, bounds)
        first = [i < j and int(ids[i]) in self.vocabulary.marked for i, j in pairwise(bounds.tolist())]
        return [t[1:] if marked else t for t, marked in zip(texts, first, strict=True)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(PieceVocabulary(path))


def encode_pieces(text: Column | str, model: str) -> Column:
    """struct<ids: array<int>, decoded: string> of a text column: its SentencePiece ids, without
    begin or end ids, and the text they decode to.

    ``model`` is the path of a SentencePiece file, readable on every executor. NULL and empty
    texts have no ids and decode to ''. Markers (U+2581) in a text decode to spaces."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for texts in chain.from_iterable(map(row_slices, batches)):
            rows = [encoder.encode(t.as_py() or "") for t in texts]
            bounds = np.cumsum([0, *map(len, rows)], dtype=np.int64) // 4
            ids = np.frombuffer(b"".join(rows), np.int32)
            decoded = pa.array(encoder.decode(ids, bounds), pa.string())
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
            yield pa.StructArray.from_arrays([lists, decoded], names=["ids", "decoded"])

    return encode(text)


def decode_pieces(ids: Column | str, model: str) -> Column:
    """Text of an array of SentencePiece ids; NULL gives ''. Bytes that are no UTF-8 become
    replacement characters."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for lists in batches:
            yield pa.array(encoder.decode(*id_lists(lists)), pa.string())

    return decode(ids)
