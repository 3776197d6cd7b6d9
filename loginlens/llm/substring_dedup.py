"""Removal of passages that repeat anywhere in a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash, and windows that occur
more than once are removed. Sending each window through the shuffle by itself would move
many times the corpus, so windows travel in runs. The smallest hash among a window's short
word groups is its anchor: equal windows have equal anchors, and neighbouring windows
mostly share theirs. Grouped by anchor, equal windows meet, and runs whose anchor is
unique are dropped before their windows are unpacked and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.words import (
    count_by_text, covered, text_slices, whole_windows, window_hashes, words_of,
)

WIDTH = 35


def _smallest(x: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each ``span`` consecutive values."""
    size = 1
    while 2 * size <= span:
        x = np.minimum(x[size:], x[:-size])
        size *= 2
    rest = span - size
    return np.minimum(x[rest:], x[:len(x) - rest])


def _window_runs(width: int):
    group = max(1, width // 3)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["place"].to_numpy()
            for part in text_slices(batch["text"]):
                words = words_of(part)
                first = whole_windows(words, width)
                if not len(first):
                    continue
                anchor = _smallest(window_hashes(words, group), width - group + 1)[first]
                # Windows around a common line share their anchor, so only the whole hash tells them apart.
                window = window_hashes(words, width)[first]
                text = words.text[first]
                change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])) + 1
                begin = np.concatenate([[0], change])
                hashes = pa.ListArray.from_arrays(np.append(begin, len(first)).astype(np.int32),
                                                  window.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[begin].view(np.int64)), pa.array(places[part.first + text[begin]]),
                     pa.array((first - words.bounds[text])[begin].astype(np.int32)), hashes],
                    names=["anchor", "place", "first", "windows"])

    return runs


def repeated_windows(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """For ``texts`` (place, text): each place with the first words (``starts``) of its
    windows that also start somewhere else."""
    runs = texts.mapInArrow(_window_runs(width), "anchor long, place long, first int, windows array<long>")

    def has_equal(*keys: str):
        near = Window.partitionBy(*keys).orderBy("place", "first")
        return F.lag("place").over(near).isNotNull() | F.lead("place").over(near).isNotNull()

    # Windows are partitioned by anchor already, so the second step needs no further shuffle.
    repeats_itself = F.size(F.array_distinct("windows")) < F.size("windows")
    shared = runs.withColumn("shared", has_equal("anchor") | repeats_itself).where("shared")
    windows = shared.select("anchor", "place", "first", F.posexplode("windows").alias("step", "window")) \
                    .select("anchor", "window", "place", (F.col("first") + F.col("step")).alias("first"))
    again = windows.withColumn("again", has_equal("anchor", "window")).where("again")
    return again.groupBy("place").agg(F.collect_list("first").alias("starts"))


def _without_repeats(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch["starts"].fill_null([])
            ends, values = starts.offsets.to_numpy(), starts.values.to_numpy()
            for part in text_slices(batch["text"]):
                words = words_of(part)
                rows = len(part.offsets) - 1
                own = ends[part.first:part.first + rows + 1]
                first = values[own[0]:own[-1]] + np.repeat(words.bounds[:-1], np.diff(own))
                removed = covered(len(words.start), first, first + width)
                kept = np.flatnonzero(~removed)
                text = words.text[kept]
                # Keep each word and one blank after it, but for the last of a text.
                last = np.append(text[1:] != text[:-1], True) if len(kept) else np.zeros(0, bool)
                solid = covered(len(part.data), words.start[kept], words.end[kept])
                blank = words.end[kept][~last]
                data = part.data.copy()
                data[blank] = 0x20
                solid[blank] = True
                offsets = np.concatenate([[0], np.cumsum(count_by_text(solid, part.offsets))]).astype(np.int32)
                left = pa.StringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(data[solid].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, rows), pa.array(np.diff(words.bounds)),
                     pa.array(count_by_text(removed, words.bounds)), left],
                    names=["id", "n_words", "n_removed", "text"])

    return cut


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word inside a window of ``width`` words that also starts elsewhere, in
    the same document or another. Windows are judged on the input, so all copies go.

    Words are runs without ASCII white space, compared as they are. Returns id, ``n_words``,
    ``n_removed`` and ``text``: the words left, joined by single blanks. NULL and empty texts
    have no words; a repeated row counts as another document, so its long passages go."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("place"),
                        F.col(text_col).alias("text"))
    starts = repeated_windows(texts.select("place", "text"), width)
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.join(starts, "place", "left").select("id", "text", "starts").mapInArrow(
        _without_repeats(width), f"id {id_type}, n_words long, n_removed long, text string",
    ).withColumnRenamed("id", id_col)
