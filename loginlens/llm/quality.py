"""Text quality: counting rules, and a sequence model that tells content from boilerplate.

Lines are labelled by a linear-chain conditional random field with two states. It sees a
line by its own features and by the state of the line before, so one odd line in an article
stays content and a plain line in a listing stays boilerplate. The share of words in content
lines decides whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.llm.words import (
    RangeHasher, TextSlice, Words, count_by_text, covered, mix, text_slices, whole_windows, window_hashes, words_of,
)

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
TRAINING_DOCS = 4000
LEAST_CONTENT = 0.5


def _bytes(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_SYMBOL, _DIGIT, _STOP = _bytes(SYMBOLS), _bytes(b"0123456789"), _bytes(b".!?:;\"')")
_UPPER = _bytes(bytes(range(65, 91)))
_LETTER = _bytes(bytes([*range(65, 91), *range(97, 123)]))


@dataclass
class Lines:
    """The lines with a word of all texts of a slice: ``bounds[i]:bounds[i + 1]`` are those of
    text i, ``words[k]:words[k + 1]`` the words of line k."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    words: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def lines_of(part: TextSlice, words: Words) -> Lines:
    begin = np.union1d(part.offsets, np.flatnonzero(part.data == 0x0A) + 1)
    line = np.searchsorted(begin, words.start, side="right") - 1
    used, first = np.unique(line, return_index=True)
    start, end = begin[used], begin[used + 1]
    end = end - (part.data[end - 1] == 0x0A)
    return Lines(start, end, np.searchsorted(start, part.offsets), np.append(first, len(words.start)))


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def repeated_lines(part: TextSlice, lines: Lines) -> np.ndarray:
    """Lines equal to an earlier line of their text."""
    again = np.ones(len(lines.start), dtype=bool)
    hashes = _of_text(RangeHasher(part.data)(lines.start, lines.end), lines.text)
    again[np.unique(hashes, return_index=True)[1]] = False
    return again


def repeated_words(words: Words, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Words inside a window of ``width`` words that its text has twice or more."""
    first = whole_windows(words, width)
    hashes = _of_text(window_hashes(words, width)[first], words.text[first])
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words.start), dtype=bool)
    at = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
    start = first[twice[at] == hashes]
    return covered(len(words.start), start, start + width)


@dataclass
class Described:
    """Counts by text and features by line, for a slice of texts."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    lines: Lines
    features: np.ndarray


FEATURES = 16


def describe(part: TextSlice) -> Described:
    words = words_of(part)
    lines = lines_of(part, words)
    again, repeated = repeated_lines(part, lines), repeated_words(words)
    characters = (part.data & 0xC0) != 0x80
    solid = covered(len(part.data), words.start, words.end)
    spans = np.stack([lines.start, lines.end])

    def share(table: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[part.data], dtype=np.int64)])
        return (sums[spans[1]] - sums[spans[0]]) / np.maximum(of, 1)

    n = np.diff(lines.words)
    length = lines.end - lines.start
    symbols, upper = share(_SYMBOL, n), share(_UPPER, share(_LETTER, np.ones(len(n))))
    repeats = count_by_text(repeated, lines.words) / np.maximum(n, 1)
    stops = _STOP[part.data[words.end[lines.words[1:] - 1] - 1]] if len(n) else np.zeros(0, bool)
    features = np.stack([np.ones(len(n)), n <= 1, n <= 3, n <= 8, n > 40, symbols > 0.05, symbols > 0.3, symbols > 0.8,
                         upper > 0.3, upper > 0.7, share(_DIGIT, length) > 0.15, again, repeats > 0, repeats > 0.5, stops,
                         length > 12 * n], axis=1).astype(np.float64)
    return Described(np.diff(words.bounds), count_by_text(characters & solid, part.offsets),
                     count_by_text(_SYMBOL[part.data], part.offsets), count_by_text(again, lines.bounds),
                     count_by_text(repeated, words.bounds), lines, features)


@dataclass(frozen=True)
class LineModel:
    """Weights of a chain over the states boilerplate (0) and content (1)."""

    emission: np.ndarray  # features x 2
    transition: np.ndarray  # state before x state

    def label(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Most likely states of all lines (Viterbi), all texts at once."""
        scores = features @ self.emission
        back = np.zeros((len(scores), 2), dtype=np.int8)
        steps = _steps(bounds)
        for k, (at, _) in enumerate(steps):
            if k:
                ways = scores[at - 1][:, :, None] + self.transition
                back[at] = ways.argmax(axis=1)
                scores[at] += ways.max(axis=1)
        states = np.zeros(len(scores), dtype=np.int8)
        for at, ends in reversed(steps):
            states[at] = np.where(ends, scores[at].argmax(axis=1), back[np.minimum(at + 1, len(back) - 1),
                                                                       states[np.minimum(at + 1, len(back) - 1)]])
        return states


def _steps(bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The first lines of all texts, then the second ones and so on, each with whether it is
    the last of its text."""
    start, length = bounds[:-1], np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    active = len(length) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), side="right")
    return [(start[:n] + k, length[:n] == k + 1) for k, n in enumerate(active)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_line_model(features: np.ndarray, bounds: np.ndarray, states: np.ndarray, rounds: int = 150,
                   chained: bool = True, penalty: float = 1e-3) -> LineModel:
    """Maximum likelihood weights for labelled lines, by gradient ascent with momentum."""
    emission, transition = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    steps, n = _steps(bounds), max(1, len(features))
    inner = np.ones(len(features), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    moves = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (states[moves - 1], states[moves]), 1)
    target, speed_e, speed_t = np.eye(2)[states], 0.0, 0.0
    for _ in range(rounds):
        scores = features @ emission
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for k, (at, _) in enumerate(steps):
            if k:
                ahead[at] += _log_sum(ahead[at - 1][:, :, None] + transition, 1)
        for at, ends in reversed(steps):
            on = at[~ends]
            behind[on] = _log_sum(transition + (scores[on + 1] + behind[on + 1])[:, None, :], 2)
        total = _log_sum(ahead + behind, 1)
        likely = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[moves - 1][:, :, None] + transition + (scores[moves] + behind[moves])[:, None, :]
                       - total[moves][:, None, None]).sum(axis=0)
        speed_e = 0.9 * speed_e + features.T @ (target - likely) / n - penalty * emission
        speed_t = 0.9 * speed_t + (seen - pairs) / n - penalty * transition
        emission += speed_e
        transition += speed_t if chained else 0
    return LineModel(emission, transition)


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"]):
            found = describe(part)
            values = pa.array(found.features.astype(np.int8).ravel())
            rows = pa.ListArray.from_arrays((found.lines.bounds * FEATURES).astype(np.int32), values)
            yield pa.RecordBatch.from_arrays([batch["good"].slice(part.first, len(rows)), rows], names=["good", "lines"])


def learn_line_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", good_col: str = "quality",
                     most_docs: int = TRAINING_DOCS) -> LineModel:
    """Learn line labels from document labels (``good_col``: 1 or 0; NULL is left out).

    All lines of a good document count as content. Of a bad one, those count as boilerplate
    that a first model without chain, fitted to the documents' labels, finds more typical of bad
    documents. Learns from about ``most_docs`` whole documents, chosen by a hash of their ids;
    only their line features reach the driver."""
    rows = docs.where(F.col(good_col).isNotNull()).select(
        F.col(good_col).cast("int").alias("good"), F.col(text_col).alias("text"),
        (F.shiftrightunsigned(F.xxhash64(id_col), 32) / 2.0**32).alias("draw"))
    share = most_docs / max(1, rows.count())
    found = rows.where(F.col("draw") < share).select("good", "text").mapInArrow(
        _line_features, "good int, lines array<tinyint>").toArrow()
    lines = found["lines"].combine_chunks()
    bounds = np.cumsum([0, *(lines.value_lengths().to_numpy() // FEATURES)])
    features = lines.flatten().to_numpy().reshape(-1, FEATURES).astype(np.float64)
    good = np.repeat(found["good"].to_numpy(), np.diff(bounds))
    plain = fit_line_model(features, bounds, good, chained=False)
    scores = features @ plain.emission
    return fit_line_model(features, bounds, np.where(good == 1, 1, scores[:, 1] > scores[:, 0]).astype(np.int64))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(text: Column | str, model: LineModel, least_content: float = LEAST_CONTENT) -> Column:
    """Quality measures and verdict for a text column, over whole texts.

    A struct of ``n_words`` (runs without ASCII white space), ``word_chars`` (code points in
    them), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to an
    earlier line), ``n_repeat_words`` (words in windows of 8 that the text has twice or more),
    ``content_share`` (words in content lines) and ``kept``: whether that share reaches
    ``least_content``. NULL and empty texts have zeros and aren't kept."""
    schema = ", ".join([*(f"{m}: bigint" for m in MEASURES), "content_share: double", "kept: boolean"])

    @F.arrow_udf(f"struct<{schema}>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns: list[list] = [[np.zeros(0, np.int64)] for _ in MEASURES] + [[np.zeros(0)]]
            for part in text_slices(texts):
                found = describe(part)
                content = np.repeat(model.label(found.features, found.lines.bounds) == 1, np.diff(found.lines.words))
                bounds = np.cumsum([0, *found.n_words])
                share = count_by_text(content, bounds) / np.maximum(found.n_words, 1)
                for column, values in zip(columns, [*(getattr(found, m) for m in MEASURES), share], strict=True):
                    column.append(values)
            whole = [np.concatenate(c) for c in columns]
            yield pa.StructArray.from_arrays(
                [*map(pa.array, whole), pa.array((whole[-1] >= least_content) & (whole[0] > 0))],
                names=[*MEASURES, "content_share", "kept"])

    return judge(text)
