"""Token counts by greedy longest match, without building the tokens.

A trie holds the vocabulary. When the text leaves the trie at some node, the longest
tokens of what was read so far are popped, and matching goes on at the node of what is
left. Both depend on the node alone, so they are computed once: ``link`` is where to go
on and ``popped`` how many tokens that costs. Each character is then read once, however
far the longest match looked ahead.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loginlens.llm.vocabulary import PIECES, Memo, load_vocabulary

REMEMBERED = 120_000


class LongestMatchCounter:
    """Counts the tokens that cutting off the longest known prefix, again and again,
    gives for a byte string. A byte that starts no token counts as one token."""

    def __init__(self, tokens: list[bytes]):
        self.step: dict[tuple[int, int], int] = {}
        whole, parent = {0: False}, {}
        for token in {*tokens, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in token:
                child = self.step.setdefault((node, byte), len(whole))
                if child not in whole:
                    whole[child], parent[child] = False, (node, byte)
                node = child
            whole[node] = True
        self.link, self.popped = [0] * len(whole), [0] * len(whole)
        children = [[] for _ in whole]
        for child, (node, _) in parent.items():
            children[node].append(child)
        waiting = deque(children[0])
        while waiting:  # by depth, as a node needs the link of the node above
            node = waiting.popleft()
            waiting.extend(children[node])
            if whole[node]:
                self.popped[node] = 1
            else:
                above, byte = parent[node]
                self.link[node], self.popped[node] = self._read(self.link[above], byte, self.popped[above])

    def _read(self, node: int, byte: int, count: int) -> tuple[int, int]:
        while (node, byte) not in self.step:
            count += self.popped[node]
            node = self.link[node]
        return self.step[node, byte], count

    def count(self, data: bytes) -> int:
        node = count = 0
        for byte in data:
            node, count = self._read(node, byte, count)
        while node:
            count += self.popped[node]
            node = self.link[node]
        return count


@lru_cache(maxsize=2)
def _piece_counts(path: str) -> Memo:
    vocabulary = load_vocabulary(path)
    special = vocabulary.special.values()
    counter = LongestMatchCounter([t for i, t in vocabulary.tokens.items() if i not in special])
    return Memo(lambda piece: counter.count(piece.encode()), REMEMBERED)


def count_tokens(text: Column | str, tokenizer: str) -> Column:
    """struct<n_pieces: bigint, n_tokens: bigint> of a text column: its words, numbers,
    signs and white space, and the greedy longest-match tokens in them. NULL and empty
    texts have none. ``tokenizer`` is the path of a byte-level vocabulary file."""

    @F.arrow_udf("struct<n_pieces: bigint, n_tokens: bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _piece_counts(tokenizer)
        for texts in batches:
            pieces, tokens = [], []
            for text in texts:
                found = PIECES.findall(text.as_py() or "")
                pieces.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
            yield pa.StructArray.from_arrays([pa.array(pieces, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["n_pieces", "n_tokens"])

    return count(text)
