"""Phrases whose words occur together far more often than apart.

The corpus is cut into shards of about two million words. Each shard gets an FM-index over word
ids: its suffixes in order, and the word before each one. A phrase is an interval of that
order, and putting a word in front of it gives an interval again, so the phrases of one
length follow from those one word shorter, all at once and without reading the text again.
Counts are sums over shards. Pairs are counted first; longer phrases are followed only where
every pair in them is frequent in the whole corpus, which each shard is told for its own pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.words import LOWER, RangeHasher, mix, text_slices, word_ranges
from loginlens.sources.store import default_store_root

UNKNOWN = "und"
SHARD_BYTES = 8 << 20

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False

SHARDS = "shard long, ids binary, keys binary, words array<struct<key: long, lang: string, word: string, n: long>>"


def _sorting(values: np.ndarray) -> np.ndarray:
    """The order that sorts non-negative numbers, equal ones by place: sorting value and place
    as one number is many times faster than a stable argsort."""
    both = values.astype(np.int64) << 32 | np.arange(len(values))
    both.sort()
    return both.astype(np.int32)


class PhraseIndex:
    """FM-index of word ids from 1 on; 0 ends a piece, and the last id must be 0.

    Suffixes are ordered by their first ``depth`` words. ``first`` is the word that a suffix
    starts with, ``before`` the word in front of it, and ``later`` where the suffix stands
    that starts one word later."""

    def __init__(self, ids: np.ndarray, depth: int):
        order = np.arange(len(ids), dtype=np.int32)
        for _ in range(depth):
            order = (order[_sorting(ids[order - 1])] - 1) % np.int32(len(ids))
        self.first, self.before = ids[order], ids[order - 1]
        self.later = _sorting(self.before)

    def words(self) -> np.ndarray:
        """The interval of every single word, as a number for each suffix; -1 for none."""
        return np.where(self.first > 0, self.first, np.int32(-1))

    def extend(self, phrases: np.ndarray) -> np.ndarray:
        """The intervals of all phrases with one more word in front, numbered like theirs."""
        rest = phrases[self.later]
        found = (self.first > 0) & (rest >= 0)
        starts = np.ones(len(rest), dtype=bool)
        starts[1:] = (self.first[1:] != self.first[:-1]) | (rest[1:] != rest[:-1])
        return np.where(found, np.cumsum(starts, dtype=np.int32), np.int32(-1))

    def listed(self, phrases: np.ndarray, length: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The words of each phrase (by place in it), its count, and its number."""
        rows = np.flatnonzero(phrases >= 0)
        numbers = phrases[rows]
        at = np.flatnonzero(np.diff(numbers, prepend=-1))  # the suffixes of a phrase stand together
        counts = np.diff(at, append=len(rows))
        words, place = [], rows[at]
        for _ in range(length):
            words.append(self.first[place])
            place = self.later[place]
        return words, counts, numbers[at]


@dataclass(frozen=True)
class Collocations:
    """``longest``: words in a phrase; ``at_least``: occurrences; ``absorbed``: percent of a
    phrase's occurrences that lie in one longer phrase for it to be dropped; ``best``: phrases
    listed for each language."""

    longest: int = 4
    at_least: int = 30
    absorbed: int = 80
    best: int = 2000


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= SHARD_BYTES:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _shard(texts: pa.Array, langs: pa.Array, number: int) -> pa.RecordBatch:
    """Word ids of some texts, with 0 between pieces, and the words that the ids stand for."""
    langs = langs.fill_null(UNKNOWN).dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest())
                      for x in langs.dictionary.to_pylist()], dtype=np.uint64)
    lang_of = langs.indices.to_numpy()
    # Each slice keeps its different words and where they stand, so that a worker never holds
    # bounds and hashes of all words of the shard.
    hashes, words, word_langs = [np.zeros(0, np.int64)], [pa.array([], pa.string())], [np.zeros(0, lang_of.dtype)]
    counts, laid_out, offset = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], 1
    for part in text_slices(texts):
        lower = LOWER[part.data]
        i, j = word_ranges(lower, part.offsets, _WORD[lower])
        row = np.searchsorted(part.offsets, i, side="right") - 1
        piece = np.cumsum(_BREAK[lower])[i] + row
        lang = lang_of[row + part.first]
        found, at, place, count = np.unique(mix(RangeHasher(lower)(i, j) ^ salts[lang]).view(np.int64), return_index=True,
                                            return_inverse=True, return_counts=True)
        text = lower.tobytes()
        hashes.append(found)
        words.append(pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(i[at].tolist(), j[at].tolist(), strict=True)], pa.string()))
        word_langs.append(lang[at])
        counts.append(count)
        breaks = np.cumsum(np.diff(piece, prepend=-1) != 0)
        laid_out.append(np.zeros(len(i) + int(breaks[-1:].sum()), dtype=np.int32))
        laid_out[-1][np.arange(len(i)) + breaks] = place + offset
        offset += len(found)
    keys, at, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    counts = np.bincount(place, np.concatenate(counts), len(keys)).astype(np.int64)
    ids = np.concatenate([[0], place + 1]).astype(np.int32)[np.concatenate([*laid_out, [0]], dtype=np.int32)]
    words = pa.concat_arrays(words).take(pa.array(at))
    listed = pa.StructArray.from_arrays(
        [pa.array(keys), langs.dictionary.take(pa.array(np.concatenate(word_langs)[at])), words,
         pa.array(counts)], names=["key", "lang", "word", "n"])
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), pa.array([ids.tobytes()], pa.binary()), pa.array([keys.tobytes()], pa.binary()),
         pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), listed)], names=["shard", "ids", "keys", "words"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for i, block in enumerate(_blocks(batches)):
        texts, langs = (c.chunk(0) if c.num_chunks == 1 else c.combine_chunks() for c in block.columns)
        for part in text_slices(texts, texts.nbytes // (1 + texts.nbytes // (2 * SHARD_BYTES)) + 1):
            rows = slice(part.first, part.first + len(part.offsets) - 1)
            yield _shard(texts[rows], langs[rows], task << 40 | i << 20 | part.first)


def _array(binary: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(binary.as_buffer(), dtype=kind)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every pair of words in each shard."""
    for batch in batches:
        for shard, ids, keys in zip(*batch.columns, strict=True):
            index, keys = PhraseIndex(_array(ids, np.int32), 2), _array(keys, np.int64)
            (left, right), counts, _ = index.listed(index.extend(index.words()), 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[left - 1]), pa.array(keys[right - 1]), pa.array(np.full(len(left), shard.as_py())),
                 pa.array(counts)], names=["left", "right", "shard", "n"])


def _longer(longest: int):
    def phrases(shard: pa.Table, frequent: pa.Table) -> pa.Table:
        """Phrases of three words and more in one shard in which every pair is frequent."""
        out = [pa.table({"words": pa.array([], pa.list_(pa.int64())), "n": pa.array([], pa.int64())})]
        if len(frequent):
            index, keys = PhraseIndex(_array(shard["ids"][0], np.int32), longest), _array(shard["keys"][0], np.int64)
            found = index.extend(index.words())
            (left, right), _, numbers = index.listed(found, 2)
            known = [np.searchsorted(keys, frequent[c].to_numpy()) + 1 for c in ("left", "right")]
            good = np.isin(left.astype(np.int64) << 32 | right, known[0] << 32 | known[1])
            found = pairs = np.where(np.isin(found, numbers[good]), found, -1)
            for length in range(3, longest + 1):
                found = np.where(pairs >= 0, index.extend(found), -1)
                words, counts, _ = index.listed(found, length)
                rows = np.stack([keys[w - 1] for w in words], axis=1)
                bounds = np.arange(len(rows) + 1, dtype=np.int32) * length
                out.append(pa.table({"words": pa.ListArray.from_arrays(bounds, rows.ravel()), "n": counts}))
        return pa.concat_tables(out)

    return phrases


def count_phrases(docs: DataFrame, folder: str, rules: Collocations, text_col: str,
                  lang_col: str) -> tuple[DataFrame, DataFrame]:
    """The words of each language (key, lang, word, n), and every phrase of one word or more
    that occurs often enough (words: their keys, a: count). Both are written to ``folder``."""
    spark = docs.sparkSession
    docs.select(text_col, lang_col).mapInArrow(_shards, SHARDS).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    words = shards.select(F.inline("words")).groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))
    words.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    pairs = shards.select("shard", "ids", "keys").mapInArrow(_pairs, "left long, right long, shard long, n long")
    total = F.sum("n").over(Window.partitionBy("left", "right"))
    pairs.withColumn("a", total).where(F.col("a") >= rules.at_least).drop("n").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    longer = (shards.select("shard", "ids", "keys").groupBy("shard")
              .cogroup(pairs.select("shard", "left", "right").groupBy("shard"))
              .applyInArrow(_longer(rules.longest), "words array<long>, n long")
              .groupBy("words").agg(F.sum("n").alias("a")).where(F.col("a") >= rules.at_least))
    single = words.where(F.col("n") >= rules.at_least).select(F.array("key").alias("words"), F.col("n").alias("a"))
    double = pairs.select(F.array("left", "right").alias("words"), "a").distinct()
    single.unionByName(double).unionByName(longer).write.parquet(f"{folder}/phrases")
    return words, spark.read.parquet(f"{folder}/phrases")


def collocations(docs: DataFrame, rules: Collocations = Collocations(), text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line ends, and then at spaces and tabs.
    A phrase occurs ``a`` times; cut in two after some word, its parts occur ``l`` and ``r``
    times, which gives a score of 2,000,000 a / (l + r), rounded down. The cut with the lowest
    score counts, the first of equal ones. ``n`` is the number of words of the language.

    Documents without a language belong to ``und``; NULL, empty and blank texts add nothing,
    repeated rows count as often as they come, and an empty table gives no rows. Words are told
    apart by 64 bits of hash."""
    words, counts = count_phrases(docs, default_store_root(docs.sparkSession, "phrases"), rules,
                                   text_col, lang_col)
    phrases = counts.where(F.size("words") > 1)

    cut = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")) \
        .withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size(words))"))
    cut = cut.join(counts.select(F.col("words").alias("left"), F.col("a").alias("l")), "left") \
        .join(counts.select(F.col("words").alias("right"), F.col("a").alias("r")), "right")
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")
    scored = cut.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("words", "a", "cut.l", "cut.r", "cut.score")

    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), i -> slice(words, i, length))))""")
    around = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), F.col("a").alias("around")) \
        .groupBy("words").agg(F.max("around").alias("around"))
    free = scored.join(around, "words", "left").where(
        F.expr(f"around is null or 100 * cast(around as decimal(20, 0)) < {rules.absorbed} * cast(a as decimal(20, 0))"))

    lang = words.select(F.col("key").alias("first"), "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Only phrases that can be among the best, with all their ties, get their words.
    top = free.withColumn("first", F.col("words")[0]).join(lang, "first").drop("first", "around") \
        .withColumn("rank", F.rank().over(order)).where(F.col("rank") <= rules.best)
    text = top.select("words", F.posexplode("words").alias("at", "key")).join(words.select("key", "word"), "key") \
        .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts")) \
        .select("words", F.array_join("parts.word", " ").alias("phrase"))
    size = words.groupBy("lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return top.join(text, "words").withColumn("rank", place).where(F.col("rank") <= rules.best).join(size, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
