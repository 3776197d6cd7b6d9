"""Toxicity classifier: a small convolutional network over hashed words.

Each word's vector is the sum of the vectors of its hashed spelling and of its beginnings,
so that inflected forms share what was learned. Filters over one to three words slide along
the text; the strongest response of each, wherever it occurs, goes into a logistic output.
The point where a score counts as toxic is calibrated for each language.

All labelled texts are learned from. They are dealt into shards of a few thousand texts; in
each round every shard trains the network on its own texts, and the next round starts from
the mean of all shards.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.llm.words import LOWER, RangeHasher, TextSlice, text_slices, word_ranges
from loginlens.sources.store import default_store_root

BEGINNINGS = (4, 6)  # bytes
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
SLOTS = 1 << 20
FEATURES = 30_000
SHARD_BYTES = 8 << 20  # of text
ROUNDS = 4
PASSES = 2  # over all texts in a round, or more if they make fewer than STEPS batches in all rounds
STEPS = 800
BATCH = 50
KEPT = 5  # one text in so many is for the thresholds
BLOCK = 4096  # parameters that are averaged together
LOGIT_STEPS = 256  # logits are counted in steps of this part of 1
SCORED_BYTES = 1 << 19  # of text at once; sums round differently in other portions
LEAST_POSITIVES = 20  # labelled toxic texts that a language needs for a threshold of its own

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def hashed_words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of each word (runs of letters in lower case) and of its beginnings, and
    the bounds of the texts."""
    data = LOWER[part.data]
    capital = np.flatnonzero(data[:-1] == 0xC3) + 1  # Latin letters with accents
    capital = capital[(data[capital] < 0x9F) & (data[capital] != 0x97)]
    data[capital] |= 0x20
    start, end = word_ranges(data, part.offsets, _WORD_BYTE[data])
    hasher = RangeHasher(data)
    hashes = [hasher(start, end), *(hasher(start, np.minimum(end, start + n)) + np.uint64(n << 32) for n in BEGINNINGS)]
    return np.stack([(h >> np.uint64(32)).astype(np.uint32) for h in hashes], axis=1), np.searchsorted(start, part.offsets)


@dataclass
class ToxicityModel:
    """``known``: hashes with a vector. ``slots`` finds their row from the low bits."""

    known: np.ndarray
    slots: np.ndarray = field(repr=False)
    vectors: np.ndarray
    filters: list[np.ndarray]  # by width: (words x dimensions) x filters
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.0})

    @staticmethod
    def fresh(known: np.ndarray, prior: np.ndarray, seed: int = 7) -> ToxicityModel:
        """A model to be trained. ``known`` comes by falling importance; ``prior`` starts the
        first dimension of each vector."""
        rng = np.random.default_rng(seed)
        known = np.concatenate([[0], known]).astype(np.uint32)  # row 0 stands for all other words
        slots = np.zeros(SLOTS, dtype=np.int32)
        slots[known[:0:-1] % SLOTS] = np.arange(len(known) - 1, 0, -1)
        vectors = rng.normal(0, 0.05, (len(known), DIMENSIONS)).astype(np.float32)
        vectors[1:, 0] += prior
        vectors[0] = 0
        filters = [rng.normal(0, 0.3, (w * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[0] = np.abs(f[0])
        return ToxicityModel(known, slots, vectors, filters, np.zeros(FILTERS * len(WIDTHS), np.float32),
                             np.full(FILTERS * len(WIDTHS), 0.1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.bias, self.output, self.offset]

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = self.slots[hashes % SLOTS]
        return np.where(self.known[rows] == hashes, rows, 0)

    def words(self, rows: np.ndarray) -> np.ndarray:
        """The vector of each word."""
        total = self.vectors[rows[:, 0]]
        for column in range(1, rows.shape[1]):
            total += self.vectors[rows[:, column]]
        return total

    def pooled(self, rows: np.ndarray, bounds: np.ndarray, where: bool = False):
        """Strongest response of each filter in each text (0 at least), and with ``where`` the
        word it starts at."""
        words = self.words(rows)
        texts, n = len(bounds) - 1, len(words)
        best = np.zeros((texts, FILTERS * len(WIDTHS)), np.float32)
        at = np.full(best.shape, -1)
        filled = np.flatnonzero(np.diff(bounds) > 0)
        if not len(filled):
            return (best, at) if where else best
        for k, width in enumerate(WIDTHS):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            found = words @ self.filters[k][:DIMENSIONS] + self.bias[own]
            for j in range(1, width):
                reach = words[j:] @ self.filters[k][j * DIMENSIONS:(j + 1) * DIMENSIONS]
                last = (bounds[1:, None] - np.arange(1, j + 1)).ravel()
                reach[last[(last >= 0) & (last < n - j)]] = 0  # past the end of the text there is nothing
                found[:n - j] += reach
            top = np.maximum.reduceat(found, bounds[filled], axis=0)
            best[filled, own] = np.maximum(top, 0)
            if where:
                for i, (a, b) in zip(filled, zip(bounds[filled], bounds[filled + 1], strict=True), strict=True):
                    at[i, own] = np.where(top[np.searchsorted(filled, i)] > 0, a + found[a:b].argmax(axis=0), -1)
        return (best, at) if where else best

    def logits(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.pooled(rows, bounds) @ self.output + self.offset


class _Adam:
    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def __call__(self, gradient: np.ndarray) -> None:
        self.step += 1
        self.mean *= 0.9
        self.mean += 0.1 * gradient
        self.square *= 0.99
        self.square += 0.01 * gradient * gradient
        spread = np.sqrt(self.square)
        spread += 1e-6 * (scale := (1 - 0.99**self.step) ** 0.5)
        self.values -= self.rate * scale / (1 - 0.9**self.step) * self.mean / spread


def fit(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray, passes: int, seed: int) -> None:
    """Train the network on some texts, given as the rows of their words, and their labels."""
    toxic, rng = toxic.astype(np.float32), np.random.default_rng(seed)
    filters = [_Adam(f, 0.01) for f in model.filters]
    vectors, bias, output = _Adam(model.vectors, 0.01), _Adam(model.bias, 0.01), _Adam(model.output, 0.02)
    for _ in range(passes if rows else 0):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // BATCH)):
            bounds = np.cumsum([0, *(len(rows[i]) for i in batch)])
            joined = np.concatenate([rows[i] for i in batch])
            best, at = model.pooled(joined, bounds, where=True)
            chance = 1 / (1 + np.exp(-np.clip(best @ model.output + model.offset, -30, 30)))
            error = (chance - toxic[batch]) / len(batch)
            back = error[:, None] * model.output * (at >= 0)
            change = np.zeros_like(model.vectors)
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                slope = np.zeros_like(model.filters[k])
                text, f = np.nonzero(at[:, own] >= 0)
                first, force = at[:, own][text, f], back[:, own][text, f]
                for j in range(width):
                    inside = first + j < bounds[text + 1]
                    used, own_f, own_force = joined[(first + j)[inside]], f[inside], force[inside]
                    part = slice(j * DIMENSIONS, (j + 1) * DIMENSIONS)
                    np.add.at(slope[part].T, own_f, own_force[:, None] * model.words(used))
                    pull = own_force[:, None] * model.filters[k][part].T[own_f]
                    for column in range(used.shape[1]):
                        np.add.at(change, used[:, column], pull)
                filters[k](slope + 1e-4 * model.filters[k])
            change[0] = 0
            vectors(change + 1e-5 * model.vectors)
            model.vectors[0] = 0
            bias(back.sum(axis=0))
            output(best.T @ error + 1e-4 * model.output)
            model.offset -= np.float32(0.2 * error.sum())


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The middle of the widest gap between logits among those with the fewest errors. Each
    logit comes once, with its numbers of toxic texts and of all texts."""
    order = np.argsort(logits)
    ordered = np.concatenate([[-5.0], logits[order], [5.0]])
    missed = np.cumsum([0, *toxic[order]])
    errors = missed + (texts - toxic).sum() - np.cumsum([0, *(texts - toxic)[order]])
    gaps = np.where(errors == errors.min(), np.diff(ordered), -np.inf)
    return float(ordered[gaps.argmax():gaps.argmax() + 2].mean())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and how many toxic ones, have each hash."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for part in text_slices(batch["text"]):
            hashes, bounds = hashed_words(part)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            once = np.unique(text[:, None] << 32 | hashes)
            found, at = np.unique(once & 0xFFFFFFFF, return_inverse=True)
            positive = np.bincount(at, toxic[part.first + (once >> 32)], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(positive), pa.array(np.bincount(at, minlength=len(found)))],
                                             names=["hash", "positive", "total"])


def _telling_features(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes seen in several texts, the most telling first, with their smoothed log-odds."""
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("p")).first()
    p = max(1, size.p)
    counts = rows.select("toxic", "text").mapInArrow(_count_features, "hash long, positive long, total long").groupBy("hash").agg(
        F.sum("positive").alias("positive"), F.sum("total").alias("total")).where("total > 1 AND hash > 0")
    odds = F.log((F.col("positive") + 0.5) / (p + 1)) - F.log((F.col("total") - F.col("positive") + 0.5) / (size.n - p + 1))
    found = counts.select("hash", "total", odds.alias("odds")).withColumn("weight", F.abs("odds") * F.sqrt("total")) \
        .where("weight > 0").orderBy(F.desc("weight"), "hash").limit(FEATURES).toArrow()
    share = np.minimum(1, found["total"].to_numpy() / 5)
    return found["hash"].to_numpy(), (found["odds"].to_numpy() * share).astype(np.float32)


def _word_rows(model: ToxicityModel):
    """The rows of the words of each text, in place of the text, which is the last column."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                hashes, bounds = hashed_words(part)
                known = model.rows(hashes).astype(np.uint16)
                words = pa.array([known[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                own = batch.slice(part.first, len(words))
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], words], names=[*own.schema.names[:-1], "words"])

    return rows


def _texts_of(shard: pa.ListScalar, kept: bool) -> tuple[list[np.ndarray], pa.StructArray]:
    """The rows of the words of each text in a shard that is, or isn't, for the thresholds."""
    texts = shard.values.filter(shard.values.field("kept") if kept else pc.invert(shard.values.field("kept")))
    return [np.frombuffer(w.as_buffer(), np.uint16).reshape(-1, 1 + len(BEGINNINGS)) for w in texts.field("words")], texts


def _fit_shards(model: ToxicityModel, passes: int, seed: int):
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, texts in zip(*batch.columns, strict=True):
                own = copy.deepcopy(model)
                rows, texts = _texts_of(texts, kept=False)
                fit(own, rows, texts.field("toxic").to_numpy(), passes, seed + shard.as_py())
                values = np.concatenate([p.ravel() for p in own.parameters()])
                blocks = [values[i:i + BLOCK].tobytes() for i in range(0, len(values), BLOCK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(blocks)), pa.int32()), pa.array([shard.as_py()] * len(blocks), pa.int32()),
                     pa.array(blocks, pa.binary())], names=["block", "shard", "values"])

    return fitted


def _mean_block(found: pa.Table) -> pa.Table:
    values = [np.frombuffer(v.as_buffer(), np.float32) for v in found.sort_by("shard")["values"]]
    return pa.table({"block": found["block"][:1], "values": pa.array([np.mean(values, axis=0, dtype=np.float64).astype(np.float32).tobytes()])})


def _count_logits(model: ToxicityModel):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["texts"]:
                rows, texts = _texts_of(shard, kept=True)
                logits = [np.clip(model.logits(r, np.array([0, len(r)]))[0], -30, 30) for r in rows]
                steps = np.round(np.array(logits, dtype=np.float64) * LOGIT_STEPS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([texts.field("language"), pa.array(steps), texts.field("toxic")],
                                                 names=["language", "logit", "toxic"])

    return counted


def _thresholds(counts: pa.Table) -> dict[str | None, float]:
    """A language gets the threshold with the fewest errors on its own texts, or if it has few
    toxic ones, on all."""
    out = {}
    for language in {None, *counts["language"].to_pylist()}:
        own = counts if language is None else counts.filter(pc.equal(counts["language"], language))
        own = own.group_by("logit").aggregate([("toxic", "sum"), ("texts", "sum")])
        logits, toxic, texts = (own[c].to_numpy() for c in ("logit", "toxic_sum", "texts_sum"))
        if language is None or toxic.sum() >= LEAST_POSITIVES:
            out[language] = _best_threshold(logits / LOGIT_STEPS, toxic, texts)
    return out


def learn_toxicity(docs: DataFrame, language: Column, id_col: str = "doc_id", text_col: str = "text",
                   toxic_col: str = "toxic") -> ToxicityModel:
    """Train on all labelled documents (``toxic_col``: 1 or 0; NULL is left out).

    ``language`` gives the language of a text, to calibrate by. One text in five is kept from
    the training, for the thresholds. Which these are and the shard of each text follow from a
    hash of its id and text, so that a model doesn't depend on the order of rows. The driver
    gets the most telling words, the mean network of each round and counts of logits. Without
    any labelled documents all scores are alike."""
    spark, folder = docs.sparkSession, default_store_root(docs.sparkSession, "toxicity")
    # Stored once, as finding the labelled texts and their languages takes longer than reading them.
    docs.where(F.col(toxic_col).isNotNull()).select(
        F.xxhash64(id_col, text_col).alias("draw"), F.col(toxic_col).cast("int").alias("toxic"),
        language.alias("language"), F.col(text_col).alias("text")).write.parquet(f"{folder}/texts")
    rows = spark.read.parquet(f"{folder}/texts").withColumn("kept", F.pmod("draw", F.lit(KEPT)) == 0)
    size = rows.agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).first()
    if not size.texts:
        return ToxicityModel.fresh(np.zeros(0, np.uint32), np.zeros(0, np.float32))
    model = ToxicityModel.fresh(*_telling_features(rows.where("NOT kept")))

    shard = F.pmod(F.shiftright("draw", 8), F.lit(1 + (size.bytes or 0) // SHARD_BYTES)).cast("int")
    rows.select(shard.alias("shard"), "draw", "toxic", "kept", "language", "text") \
        .mapInArrow(_word_rows(model), "shard int, draw long, toxic int, kept boolean, language string, words binary") \
        .groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("draw", "toxic", "kept", "language", "words"))).alias("texts")) \
        .write.parquet(f"{folder}/shards")
    texts = spark.read.parquet(f"{folder}/shards")

    passes = max(PASSES, -(-STEPS * BATCH // (size.texts * ROUNDS)))
    bounds = np.cumsum([p.size for p in model.parameters()])[:-1]
    for i in range(ROUNDS):
        means = texts.select("shard", "texts").mapInArrow(_fit_shards(model, passes, i << 20), "block int, shard int, values binary") \
            .groupBy("block").applyInArrow(_mean_block, "block int, values binary").toArrow().sort_by("block")
        values = np.frombuffer(b"".join(means["values"].to_pylist()), np.float32)
        for own, mean in zip(model.parameters(), np.split(values, bounds), strict=True):
            own[:] = mean.reshape(own.shape)
    counts = texts.select("texts").mapInArrow(_count_logits(model), "language string, logit int, toxic int") \
        .groupBy("language", "logit").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toArrow()
    model.thresholds = _thresholds(counts)
    return model


def toxicity_score(text: Column | str, language: Column | str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column, over whole texts; 0.5 and more counts as toxic.
    NULL and empty texts get the score of a text without known words.

    Spark compares with the threshold of the language, so that this function and one that finds
    the language both depend on the text alone and run in one worker, not in two at a time."""

    @F.arrow_udf("double")
    def logit(texts: pa.Array) -> pa.Array:
        logits = [np.zeros(0)]
        for part in text_slices(texts, SCORED_BYTES):
            hashes, bounds = hashed_words(part)
            logits.append(model.logits(model.rows(hashes), bounds))
        return pa.array(np.concatenate(logits))

    own = F.from_json(F.lit(json.dumps({k: v for k, v in model.thresholds.items() if k is not None})), "map<string, double>")
    threshold = F.coalesce(F.try_element_at(own, language), F.lit(model.thresholds[None]))
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), logit(text) - threshold))))
