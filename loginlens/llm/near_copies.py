"""Exact similarity join of documents on word shingles, for near-duplicate groups.

Documents link when the Jaccard similarity of their shingle sets reaches a threshold. No
true link is lost and no pair of unlike documents is spelled out:

1. Equal sets become one node.
2. Two linked sets differ in few shingles, at most a share of their sizes. If the hash
   space is cut into more parts than that, they agree in a part. Nodes that share the
   content of a part meet.
3. They are compared in tiles: blocks of bounded size, sorted by set size, each against the
   blocks within reach. Hashed bitmaps bound the overlap from above, by counting bits.
4. What is still possible is decided by intersecting the sorted sets.

A tile reports links that connect its documents, not each pair, so large groups of copies
stay linear in the output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.rows import row_key, rows_except, slots, split_by_slot
from loginlens.llm.words import mix, running_sum, text_slices, window_hashes, words_of
from loginlens.operators.components import connected_components
from loginlens.sources.store import default_store_root

SHINGLE = 4
SIMILARITY = 85
BITS = 512  # at least, of the bitmaps that candidates meet with
FINE_BITS = 4096  # at least, of those before sets are compared: long ones tell small differences
MOST_BITS = 1 << 16
LEVEL_STEP = 1.3
TILE_NODES = 4096
TILE_SHINGLES = 1 << 20
KEYS_AT_ONCE = 1 << 19
SHARE_BITS = 11  # of a part key: they name the share of the keys that it is in
HALF = (1 << 32) - 1


def most_differences(sizes, similarity: int):
    """Shingles that two linked sets of ``sizes`` in all can have apart: with s in all and
    d apart, the similarity is (s - d) / (s + d)."""
    return sizes * (100 - similarity) // (100 + similarity)


def _levels(similarity: int) -> np.ndarray:
    """Bounds of the levels of joint size; all pairs of a level use the same parts."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * LEVEL_STEP)))
    return np.array(bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted set of shingle hashes of each text. Words are folded to lower case; a
    text with fewer than ``width`` words has one shingle, one without words none."""
    for part in text_slices(texts):
        words = words_of(part, lower=True)
        hashes = window_hashes(words, width)
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            if b - a >= width:
                found = np.unique(hashes[a:b - width + 1])
            elif b > a:
                place = np.arange(1, b - a + 1, dtype=np.uint64) * np.uint64(2 * (b - a) + 1)
                found = mix(np.sum(mix(words.hashes[a:b] + place), keepdims=True))
            else:
                found = np.zeros(0, np.uint64)
            yield part.first + i, found


def part_keys(found: np.ndarray, similarity: int, levels: np.ndarray) -> np.ndarray:
    """Hashes of the parts of a set, for each level that a partner's size may lead to."""
    n = len(found)
    low, high = n + -(-n * similarity // 100), n + n * 100 // similarity
    sums, keys = running_sum(mix(found)), []
    for level in range(np.searchsorted(levels, low, side="right") - 1, np.searchsorted(levels, high, side="right")):
        apart = int(most_differences(levels[level + 1] - 1, similarity))
        if not apart:
            continue  # only equal sets link, and these are one node
        # With some parts to spare, linked sets agree in more than ``spare`` of them.
        spare = 1 + apart // 25
        parts = apart + 1 + spare
        edges = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(found, edges), [n]])
        names = mix(np.arange(parts, dtype=np.uint64) + np.uint64(level << 40))
        part = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ names)
        filled = cuts[1:] > cuts[:-1]
        # So empty parts matter only to sets that have more than ``spare``.
        keys.append(part[filled] if parts - np.count_nonzero(filled) <= spare else part)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def bitmap(found: np.ndarray, least: int = BITS) -> np.ndarray:
    """Parity bitmap: each shingle flips one bit, so two bitmaps differ in no more bits than
    their sets do in shingles. It grows with the set: in one much smaller than the sets, any
    two of them look close."""
    bits = max(least, min(MOST_BITS, 1 << len(found).bit_length()))
    odd = np.bincount((mix(found + np.uint64(1)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *rows]))


class Bitmaps:
    """Bitmaps of several lengths, each a power of two, to be compared pair by pair."""

    def __init__(self, rows: pa.ListArray):
        ends, values = rows.offsets.to_numpy(), rows.values.to_numpy().view(np.uint64)
        self.length, self.at, self.folded = np.diff(ends), {}, {}
        for length in np.unique(self.length):
            # Longer ones are folded to this length, which keeps the parity of each bit.
            own = np.flatnonzero(self.length >= length)
            maps = np.zeros((len(own), length), np.uint64)
            for wide in np.unique(self.length[own]):
                same = np.flatnonzero(self.length[own] == wide)
                words = values[ends[own[same]][:, None] + np.arange(wide)]
                maps[same] = np.bitwise_xor.reduce(words.reshape(len(same), -1, length), axis=1)
            self.folded[length] = maps
            self.at[length] = np.searchsorted(own, np.arange(len(self.length)))

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of bits in which each pair differs."""
        out, shorter = np.zeros(len(a), np.int64), np.minimum(self.length[a], self.length[b])
        for length, maps in self.folded.items():
            own, at = np.flatnonzero(shorter == length), self.at[length]
            out[own] = np.bitwise_count(maps[at[a[own]]] ^ maps[at[b[own]]]).sum(axis=1, dtype=np.int64)
        return out


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, node, bits = [], [], []
            for _, found in shingle_sets(batch["text"], width):
                size.append(len(found))
                node.append(int(mix(np.sum(mix(found), keepdims=True) + np.uint64(len(found))).view(np.int64)[0])
                            if len(found) else None)
                bits.append(bitmap(found))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["place"], pa.array(size, pa.int64()), pa.array(node, pa.int64()), _lists(bits)],
                names=["id", "place", "size", "node", "bits"])

    return describe


def _list_parts(width: int, similarity: int):
    """The part keys of the texts' sets, as rows (share, entries) with many keys of one share each.

    Keys outweigh the texts, so an entry has 64 bits: half of a key, then half of its text's
    place. The few that agree by chance only add candidates."""
    levels = _levels(similarity)

    def pack(places: list, keys: list) -> pa.RecordBatch:
        key = np.concatenate(keys)
        place = np.repeat(np.array(places, np.int64).view(np.uint64), [len(k) for k in keys])
        share = (key >> np.uint64(64 - SHARE_BITS)).astype(np.uint16)
        order = np.argsort(share, kind="stable")
        entries = (key << np.uint64(32) | place & np.uint64(HALF))[order].view(np.int64)
        sizes = np.bincount(share, minlength=1 << SHARE_BITS)
        filled = np.flatnonzero(sizes)
        return pa.RecordBatch.from_arrays(
            [pa.array(filled.astype(np.int32)),
             pa.ListArray.from_arrays(np.cumsum([0, *sizes[filled]]).astype(np.int32), pa.array(entries))],
            names=["share", "entries"])

    def list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, keys, held = [], [], 0
        for batch in batches:
            place = batch["place"].to_numpy()
            for i, found in shingle_sets(batch["text"], width):
                places.append(place[i])
                keys.append(part_keys(found, similarity, levels))
                held += len(keys[-1])
                if held >= KEYS_AT_ONCE:
                    yield pack(places, keys)
                    places, keys, held = [], [], 0
        if held:
            yield pack(places, keys)

    return list_parts


def shared_parts(texts: DataFrame, width: int, similarity: int) -> DataFrame:
    """``key`` and ``half`` (of the place) of each of ``texts`` (place, text) that has a part in
    common with another."""
    packed = texts.select("place", "text").mapInArrow(_list_parts(width, similarity), "share int, entries array<long>")
    parts = packed.repartition("share").select("share", F.explode("entries").alias("entry")).select(
        "share", F.shiftright("entry", 32).alias("rest"), F.col("entry").bitwiseAND(HALF).alias("half"))
    group = Window.partitionBy("share", "rest")
    return parts.withColumn("low", F.min("half").over(group)).withColumn("high", F.max("half").over(group)) \
                .where("low < high").select("share", "rest", "half").distinct() \
                .select((F.shiftleft(F.col("share").cast("long"), 32) + F.col("rest")).alias("key"), "half")


def in_tiles(rows: DataFrame, group: str, weight: Column, most: int, similarity: int) -> DataFrame:
    """Deal the rows of each group (with ``node`` and ``size``) into tiles.

    Sorted by size, a group is cut into blocks of about ``most`` weight. A tile joins two
    blocks, or holds one, whose sizes are close enough for links. Adds ``tile``, ``left`` and
    ``right``: whether the row is compared from the one side and from the other."""
    upto = Window.partitionBy(group).orderBy("size", "node").rowsBetween(Window.unboundedPreceding, 0)
    blocks = rows.withColumn("block", F.floor(F.sum(weight).over(upto) / most)).checkpoint()
    spans = blocks.groupBy(group, "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    several = spans.groupBy(group).agg(F.min("block").alias("only"), F.max("block").alias("last")).where("only < last")
    x, y = (spans.join(several, group, "left_semi").alias(name) for name in "xy")
    near = (F.col(f"x.{group}") == F.col(f"y.{group}")) & (F.col("x.block") <= F.col("y.block")) \
        & (F.col("x.high") * 100 >= F.col("y.low") * similarity)
    pairs = x.join(y, near).select(F.col(f"x.{group}").alias(group), F.col("x.block").alias("from"),
                                   F.col("y.block").alias("to"))
    sides = pairs.select(group, F.explode(F.array_distinct(F.array("from", "to"))).alias("block"), "from", "to")
    split = blocks.join(sides, [group, "block"])
    whole = blocks.join(several, group, "left_anti").withColumn("from", F.col("block")).withColumn("to", F.col("block"))
    return whole.unionByName(split).withColumn("tile", F.xxhash64(group, "from", "to")) \
        .withColumn("left", F.col("block") == F.col("from")).withColumn("right", F.col("block") == F.col("to")) \
        .drop("block", "from", "to")


class _Groups:
    """Nodes joined so far within the tiles at hand."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, i: int, j: int) -> bool:
        a, b = self.root[i], self.root[j]
        while a != self.root[a]:
            a = self.root[a]
        while b != self.root[b]:
            b = self.root[b]
        self.root[max(a, b)] = min(a, b)
        return a != b

    def settle(self) -> None:
        while not np.array_equal(up := self.root[self.root], self.root):
            self.root = up


def _link_tiles(similarity: int, linked: Callable | None):
    """Compare the rows of each tile, which come sorted by tile and size, and yield links
    that connect all that belong together. ``linked`` decides pairs for good."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        tile, size, node = (rows[c].to_numpy() for c in ("tile", "size", "node"))
        left, right = (rows[c].to_numpy() for c in ("left", "right"))
        bitmaps = Bitmaps(rows["bits"].combine_chunks())
        decide = linked(rows) if linked else None
        groups, links, i = _Groups(len(tile)), [], np.arange(len(tile))
        for step in range(1, len(tile)):
            i = i[i + step < len(tile)]
            i = i[(tile[i] == tile[i + step]) & (size[i] * 100 >= size[i + step] * similarity)]
            if not len(i):
                break
            j = i + step
            open_ = (groups.root[i] != groups.root[j]) & (left[i] & right[j] | right[i] & left[j])
            a, b = i[open_], j[open_]
            close = bitmaps.apart(a, b) <= most_differences(size[a] + size[b], similarity)
            before = len(links)
            for x, y in zip(a[close].tolist(), b[close].tolist(), strict=True):
                if groups.root[x] != groups.root[y] and (decide is None or decide(x, y)) and groups.join(x, y):
                    links.append((x, y))
            if len(links) > before:
                groups.settle()
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(node[ends[:, 0]]), pa.array(node[ends[:, 1]])], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            tile = rows["tile"].to_numpy()
            done = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            if done:
                yield compare(rows.slice(0, done))
            rest = rows.slice(done)
        if rest is not None and len(rest):
            yield compare(rest)

    return link


def _exactly(similarity: int):
    def linked(rows: pa.Table) -> Callable[[int, int], bool]:
        sets = rows["shingles"].combine_chunks()
        ends, values = sets.offsets.to_numpy(), sets.values.to_numpy()

        def decide(x: int, y: int) -> bool:
            a, b = values[ends[x]:ends[x + 1]], values[ends[y]:ends[y + 1]]
            both = len(a) + len(b) - len(np.union1d(a, b))
            return 100 * both >= similarity * (len(a) + len(b) - both)

        return decide

    return linked


def _with_sets(width: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for _, s in shingle_sets(batch["text"], width)]
            sets, bits = _lists([s.view(np.int64) for s in found]), _lists([bitmap(s, FINE_BITS) for s in found])
            keep = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], bits, sets], names=[*keep, "bits", "shingles"])

    return add


def _compare(tiles: DataFrame, similarity: int, linked: Callable | None = None) -> DataFrame:
    return tiles.repartition("tile").sortWithinPartitions("tile", "size", "node") \
        .mapInArrow(_link_tiles(similarity, linked), "a long, b long")


def distinct_sets(sets: DataFrame) -> DataFrame:
    """One row for each ``node``, with the place of one of its texts, however many share the set."""
    return sets.where("size > 0").groupBy("node").agg(
        F.first("size").alias("size"), F.first("bits").alias("bits"), F.min("place").alias("place"))


def spare_places(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Places of the texts whose set another text stands for."""
    return sets.select("node", "place").join(nodes.select("node", F.col("place").alias("first")), "node") \
               .where("place <> first").select("place").distinct()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written and read again: Spark then knows their size, and broadcasts them only if small."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_copy_groups(docs: DataFrame, width: int = SHINGLE, similarity: int = SIMILARITY,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity`` percent.

    Words are runs without ASCII white space, A-Z in lower case; a document's set holds its
    distinct shingles of ``width`` words, or all its words as one if it has fewer. Documents
    without words link with nothing. Returns id, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links. Repeated rows are in one group."""
    spark = docs.sparkSession
    folder = default_store_root(spark, "near_copies")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("place"),
                        F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sets = _stored(texts.mapInArrow(_describe(width), f"id {id_type}, place long, size long, node long, bits array<long>"),
                   f"{folder}/sets")
    nodes = _stored(distinct_sets(sets), f"{folder}/nodes")

    # Nodes that agree in a part are compared by bitmap; a group that recurs is needed once.
    # Parts are listed from one text of each node. A spare one that slips through does no harm.
    spare = slots(spare_places(sets, nodes), "place").join(slots(nodes, "place"), "slot", "left_anti")
    _, first = split_by_slot(texts.select("place", "text"), "place", _stored(spare, f"{folder}/spare"))
    halves = nodes.select("node", F.col("place").bitwiseAND(HALF).alias("half"))
    shared = _stored(shared_parts(first, width, similarity).join(halves, "half").select("key", "node"), f"{folder}/shared")
    code = F.xxhash64("node")
    members = shared.groupBy("key").agg(F.sum(F.shiftright(code, 32)).alias("upper"),
                                        F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF))).alias("lower"))
    once = members.groupBy("upper", "lower").agg(F.min("key").alias("key"))
    groups = shared.join(once, "key", "left_semi").join(nodes.select("node", "size"), "node")
    tiles = in_tiles(groups, "key", F.lit(1), TILE_NODES, similarity)
    possible = connected_components(_compare(tiles.join(nodes.select("node", "bits"), "node"), similarity))

    # What hangs together by then is decided on the sets themselves.
    tiles = in_tiles(possible.join(nodes.select("node", "size"), "node"), "component", F.col("size"),
                     TILE_SHINGLES, similarity)
    tiles = _stored(tiles.join(nodes.select("node", "place"), "node"), f"{folder}/tiles")
    chosen, _ = split_by_slot(texts.select("place", "text"), "place", slots(tiles, "place"))
    chosen = chosen.join(tiles, "place")
    columns = ["tile", "node", "size", "left", "right"]
    schema = "tile long, node long, size long, left boolean, right boolean, bits array<long>, shingles array<long>"
    tiles = chosen.select(*columns, "text").mapInArrow(_with_sets(width), schema)
    linked = connected_components(_compare(tiles, similarity, _exactly(similarity)))

    named = sets.select("id", "size", "node").join(linked, "node", "left") \
                .withColumn("root", F.coalesce("component", "node"))
    least = named.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("least"))
    return named.join(least, "root", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def without_near_copies(docs: DataFrame, width: int = SHINGLE, similarity: int = SIMILARITY,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each group of near copies."""
    keyed = docs.select(row_key(id_col, text_col).alias("_row"), F.col(text_col).alias("text"))
    groups = near_copy_groups(keyed, width, similarity, "_row", "text")
    rows = groups.groupBy("_row").agg(F.count("*").alias("copies"), F.min("component_id").alias("kept"))
    # Most rows stay as they are, so the others are looked up.
    others = _stored(rows.where("_row <> kept OR copies > 1").withColumn("stays", F.expr("_row = kept")),
                     f"{default_store_root(docs.sparkSession, 'near_copies')}/others")
    return rows_except(docs, others, id_col, text_col)
