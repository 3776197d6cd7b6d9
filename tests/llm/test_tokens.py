"""Token ids against the tokenizers library, and token counts against plain greedy search."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loginlens.llm.bpe import TextEncoder, decode_ids, encode_and_decode, encode_text
from loginlens.llm.pieces import PieceEncoder, PieceVocabulary, decode_pieces, encode_pieces
from loginlens.llm.token_count import LongestMatchCounter, count_tokens
from loginlens.llm.vocabulary import PIECES, Memo, load_vocabulary, tokenizer_file


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def _ids(encoder, text):
    return list(memoryview(encoder(text)).cast("i"))


def test_every_token_and_random_joins_encode_as_the_library_does(path):
    library, vocabulary = Tokenizer.from_file(path), load_vocabulary(path)
    encoder, rnd = TextEncoder(vocabulary), random.Random(1)
    tokens = [t.decode("utf-8", "ignore") for t in vocabulary.tokens.values()]
    texts = tokens + ["".join(rnd.choices(tokens, k=3)) for _ in range(5000)]
    texts += ["".join(rnd.choices(["a", "aa", "b", " ", "\n", "'s", "é", "1", "\x85", "<|endoftext|>"], k=9)) for _ in range(3000)]
    texts += ["a" * 3000, " " * 50 + "x"]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert _ids(encoder, text) == expected.ids, text


def test_documents_survive_the_round_trip(documents, path):
    found = documents.select("text", encode_and_decode("text", path).alias("f"), encode_text("text", path).alias("ids"))
    lost = found.where((F.col("f.decoded") != F.coalesce("text", F.lit(""))) | (F.col("f.ids") != F.col("ids"))
                       | (decode_ids("ids", path) != F.col("f.decoded")))
    assert lost.count() == 0 and found.count() == documents.count()


def _greedy(data, tokens, longest):
    count = 0
    while data:
        size = next(n for n in range(min(longest, len(data)), 0, -1) if n == 1 or data[:n] in tokens)
        data, count = data[size:], count + 1
    return count


def test_counts_match_greedy_search():
    rnd = random.Random(2)
    tokens = {b"ab", b"abcd", b"bcd", b"cdab", b"aaab", b"d"}
    counter = LongestMatchCounter(list(tokens))
    for _ in range(5000):
        data = bytes(rnd.choices(b"abcd", k=rnd.randint(0, 12)))
        assert counter.count(data) == _greedy(data, tokens, 4), data


def test_token_counts_of_whole_texts(documents, path):
    vocabulary = load_vocabulary(path)
    tokens = set(vocabulary.tokens.values()) - {b"<|endoftext|>"}
    rows = documents.select("text", count_tokens("text", path).alias("c")).limit(60).collect()
    for row in rows:
        pieces = [p.encode() for p in PIECES.findall(row.text or "")]
        assert tuple(row.c) == (len(pieces), sum(_greedy(p, tokens, max(map(len, tokens))) for p in pieces))


@pytest.fixture(scope="module")
def piece_path():
    return tokenizer_file("piece_bpe_32k.model")


def test_pieces_are_those_of_the_library(piece_path):
    library, encoder, rnd = SentencePieceProcessor(model_file=piece_path), PieceEncoder(PieceVocabulary(piece_path)), random.Random(3)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    texts = pieces + ["".join(rnd.choices(pieces, k=3)) for _ in range(3000)]
    texts += ["".join(rnd.choices(["a", "the", " ", "  ", "\n", "▁", "é", "梦", "😀", "\x00", "<s>", "1", "ing"], k=9)) for _ in range(3000)]
    texts += ["ab" * 3000, "é😀" * 500, " " * 100, " a", "a ", ""]
    for text, expected in zip(texts, library.encode(texts), strict=True):
        assert _ids(encoder.encode, text) == expected, text


def test_pieces_of_documents_decode_to_their_text(spark, documents, piece_path):
    library = SentencePieceProcessor(model_file=piece_path)
    found = documents.select("text", encode_pieces("text", piece_path).alias("f")).select("*", decode_pieces("f.ids", piece_path).alias("d"))
    for row in found.collect():
        assert row.f.ids == library.encode(row.text or "") and row.d == row.f.decoded == library.decode(row.f.ids)
    assert found.limit(0).count() == 0
    odd = spark.createDataFrame([([3, 263],), (None,), ([],), ([1, 29900, 2, 0],)], "ids array<int>")
    assert [r[0] for r in odd.select(decode_pieces("ids", piece_path)).collect()] == \
        [library.decode([3, 263]), "", "", library.decode([1, 29900, 2, 0])]


def test_memo_keeps_what_is_used():
    asked = []
    memo = Memo(lambda k: asked.append(k) or k, 20, longest=5)
    for i in range(100):
        assert memo[f"n{i}"] == f"n{i}" and memo["often"] == "often" and memo["long key"] == "long key"
    assert asked.count("often") == 1 and asked.count("long key") == 100 and len(memo) + len(memo.older) <= 20
