"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, most frequent first. A
document is compared with each profile by how far its own n-grams are out of place, and
gets the language with the least distance.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.words import count_by_text, row_slices, text_slices

PROFILE_LENGTH = 300
DOCS_PER_LANGUAGE = 2000
UNDETERMINED = "und"
LETTER_BYTES = 1 << 18  # of text taken apart at once, which needs some 50 times as much memory
_BLANK = 1  # stands for everything between two words


@cache
def _letters() -> np.ndarray:
    """Lower case of each code point that is a letter, else 0."""
    chars = map(chr, range(0x110000))
    return np.fromiter(((ord(c.lower()) if len(c.lower()) == 1 else ord(c)) if c.isalpha() else 0 for c in chars),
                       dtype=np.int64, count=0x110000)


def letter_ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, codes and counts of the 1- to 3-grams of each text, blanks at word ends included.
    A text without letters has none."""
    first = 0
    for rows in row_slices(texts, LETTER_BYTES):
        for row, grams, counts in _slice_ngrams(pc.binary_join_element_wise(pc.fill_null(rows, ""), "\n", "")):
            yield first + row, grams, counts
        first += len(rows)


def _slice_ngrams(ended: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for part in text_slices(ended):
        points = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        offsets = np.cumsum([0, *count_by_text((part.data & 0xC0) != 0x80, part.offsets)])
        letters = _letters()[points]
        used = letters > 0
        used[1:] |= letters[:-1] > 0  # one blank after each word
        bounds = np.cumsum([1, *count_by_text(used, offsets)])
        chars = np.concatenate([[_BLANK], np.where(letters[used] > 0, letters[used], _BLANK)])
        pairs = chars[:-1] << 21 | chars[1:]
        triples = pairs[:-1] << 21 | chars[2:]
        inner = chars[1:-1] != _BLANK
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            single, three = chars[a:b], slice(a - 1, max(a - 1, b - 2))
            # The blank before the first word is the last character of the text before.
            grams = np.concatenate([single[single != _BLANK], pairs[a - 1:b - 1], triples[three][inner[three]]])
            yield part.first + i, *np.unique(grams, return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The n-grams by falling count, ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


@dataclass(frozen=True)
class Profiles:
    """``ranks[k, i]``: place of n-gram ``grams[i]`` in the profile of ``languages[k]``, or
    the profile length if it isn't there."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    @staticmethod
    def of(ranked: dict[str, list[int]], length: int) -> Profiles:
        languages = sorted(ranked)
        grams = np.unique(np.array([g for own in ranked.values() for g in own], dtype=np.int64))
        ranks = np.full((len(languages), len(grams)), length)
        for k, language in enumerate(languages):
            ranks[k, np.searchsorted(grams, ranked[language])] = np.arange(len(ranked[language]))
        return Profiles(languages, grams, ranks, length)

    def identify(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Nearest language, and by what share it is nearer than the next one."""
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        top = most_frequent(grams, counts, self.length)
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], self.length)
        distance = np.abs(ranks - np.arange(len(top))).sum(axis=1)
        order = np.argsort(distance, kind="stable")
        farther = distance[order[1]] if len(order) > 1 else self.length * len(top)
        return self.languages[order[0]], float(1 - distance[order[0]] / farther) if farther else 0.0


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, found = batch["lang"].to_pylist(), {}
        for row, grams, counts in letter_ngrams(batch["text"]):
            found.setdefault(languages[row], []).append((grams, counts))
        for language, parts in found.items():
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts)], names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   length: int = PROFILE_LENGTH, docs_per_language: int = DOCS_PER_LANGUAGE) -> Profiles:
    """Profiles of the languages in ``lang_col``; rows without one are left out.

    Learns from about ``docs_per_language`` whole documents of each language, chosen by a hash
    of their ids (from all if there are fewer). Only the profiles reach the driver."""
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                       (F.shiftrightunsigned(F.xxhash64(id_col), 32) / 2.0**32).alias("draw")).where("lang IS NOT NULL")
    # One number per language, so that the sample is drawn where the texts lie.
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    shares = F.from_json(F.lit(json.dumps({lang: docs_per_language / n for lang, n in sizes.items()})), "map<string, double>")
    chosen = rows.where(F.col("draw") < shares[F.col("lang")]).select("lang", "text")
    counts = chosen.mapInArrow(_count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= length).orderBy("lang", "place")
    ranked: dict[str, list[int]] = {}
    for row in top.collect():
        ranked.setdefault(row.lang, []).append(row.gram)
    return Profiles.of(ranked, length)


def identify_language(text: Column | str, profiles: Profiles) -> Column:
    """struct<lang: string, score: double, has_letters: boolean> of a text column.

    The whole text counts. ``und`` stands for a text that is NULL or has no letters, and for
    all texts if no language was learned. The score goes from 0 (a tie) to 1."""

    # Taking batches one by one lets Spark run it in the same worker as other functions of a text.
    @F.arrow_udf("struct<lang: string, score: double, has_letters: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [(*profiles.identify(grams, counts), len(grams) > 0) for _, grams, counts in letter_ngrams(texts)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        types = pa.string(), pa.float64(), pa.bool_()
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=["lang", "score", "has_letters"])

    # Spark would evaluate a deterministic function again for each filter on its result.
    return identify.asNondeterministic()(text)
