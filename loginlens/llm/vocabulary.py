"""Byte-level subword vocabularies read from a tokenizer's JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# How byte-level tokenizers cut a text before looking up subwords.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

DECODED_AT_ONCE = 1 << 19


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabulary files: itself where
    Latin-1 prints it, else the next code point from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    """``tokens``: bytes by id. ``merges``: (left id, right id) to (rank, merged id).
    ``special``: ids of strings that are cut out of a text before anything else."""

    tokens: dict[int, bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte_of, ids = byte_characters(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if t not in special}
    tokens |= {i: t.encode() for t, i in special.items()}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
    return Vocabulary(tokens, merges, special)


class Memo(dict):
    """Remembers ``function(key)`` for about ``limit`` keys, dropping those not used lately.

    Keys longer than ``longest`` are computed each time."""

    def __init__(self, function, limit: int, longest: int | None = None):
        super().__init__()
        self.function, self.limit, self.longest, self.older = function, limit, longest, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.function(key)
            if self.longest and len(key) > self.longest:
                return value
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class TokenBytes:
    """The bytes of all tokens in one array, to decode many ids at once."""

    def __init__(self, tokens: dict[int, bytes]):
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in ordered], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(ordered), dtype=np.uint8)

    def texts(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of the ids ``bounds[i]:bounds[i + 1]``."""
        out = []
        step = max(1, int(np.searchsorted(bounds, DECODED_AT_ONCE)))
        for first in range(0, len(bounds) - 1, step):
            part = bounds[first:first + step + 1]
            own = ids[part[0]:part[-1]]
            sizes = self.sizes[own]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            data = self.data[np.repeat(self.starts[own] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
            out += [data[i:j].decode("utf-8", "replace") for i, j in pairwise(ends[part - part[0]].tolist())]
        return out


def id_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of an Arrow list column and the bounds of each list; NULL counts as empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
