"""Exact and near copies and repeated passages, against brute force over small rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loginlens.llm.exact_dedup import DigestIndex, deduplicate, distinct_documents
from loginlens.llm.near_copies import Bitmaps, _lists, bitmap, distinct_sets, most_differences, near_copy_groups, spare_places, without_near_copies
from loginlens.llm.rows import row_key, rows_except, slots, split_by_slot
from loginlens.llm.substring_dedup import remove_repeated_passages


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_largest_id_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (3, "a"), (2, "b"), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in deduplicate(docs, DigestIndex(spark)).collect()}
    assert found == {1: (3, 2, False), 3: (3, 2, True), 2: (2, 1, True), 4: (5, 2, False), 5: (5, 2, True)}


def test_later_batches_meet_the_index(spark):
    index = DigestIndex(spark, buckets=2)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(3, "b"), (4, "c"), (5, "c")], "doc_id long, text string")
    assert distinct_documents(first, index).count() == 2
    assert [r.doc_id for r in distinct_documents(second, index).collect()] == [5]
    assert sorted(r.keep_id for r in index.read().collect()) == [1, 2, 5]


def _components(texts, width, similarity):
    sets = {}
    for i, text in texts.items():
        words = _words(text.lower())
        sets[i] = {tuple(words[j:j + width]) for j in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_match_all_pairs(spark):
    rnd = random.Random(3)
    texts = {}
    for family in range(12):
        words = [f"w{rnd.randint(0, 400)}" for _ in range(rnd.choice([1, 3, 4, 9, 40, 150, 400]))]
        for _ in range(rnd.randint(1, 14)):
            copy = list(words)
            for _ in range(rnd.randint(0, max(1, len(copy) // 25))):
                copy[rnd.randrange(len(copy))] = f"w{rnd.randint(0, 400)}"
            texts[len(texts)] = " ".join(copy)
    texts |= {len(texts): "", len(texts) + 1: "  "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for width, similarity in ((4, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs, width, similarity).collect()}
        assert found == _components(texts, width, similarity)


def test_one_text_stands_for_all_copies(spark):
    rows = [(i, i, 3, node, [0]) for i, node in enumerate([1] * 50 + [2])] + [(99, 99, 0, None, [0])]
    sets = spark.createDataFrame(rows, "id long, place long, size long, node long, bits array<long>")
    nodes = distinct_sets(sets)
    assert sorted((r.node, r.place) for r in nodes.collect()) == [(1, 0), (2, 50)]
    assert sorted(r.place for r in spare_places(sets, nodes).collect()) == list(range(1, 50))


def test_bitmaps_tell_long_texts_apart():
    rng = np.random.default_rng(5)
    for n in (100, 1000, 3000, 20_000):
        base = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        near = np.concatenate([base[n // 20:], rng.integers(0, 1 << 63, n // 10, dtype=np.uint64)])
        other = rng.integers(0, 1 << 63, n + n // 10, dtype=np.uint64)
        sets = [base, near, other]
        apart = Bitmaps(_lists([bitmap(s) for s in sets])).apart(np.array([0, 0, 1]), np.array([1, 2, 2]))
        assert apart[0] <= len(np.setxor1d(base, near)) <= most_differences(len(base) + len(near), 80)
        assert min(apart[1:]) > most_differences(len(near) + len(other), 80)


def test_rows_are_split_where_they_are(spark):
    rows = spark.range(0, 1000, 1, 5).select("id", F.xxhash64("id").alias("key"), F.spark_partition_id().alias("at"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were too many to broadcast
    try:
        named, rest = (part.withColumn("now", F.spark_partition_id()).collect()
                       for part in split_by_slot(rows, "key", slots(rows.where("id % 10 = 0"), "key")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.id for r in named) == list(range(0, 1000, 10))
    assert sorted(r.id for r in rest) == [i for i in range(1000) if i % 10]
    assert all(r.now == r["at"] for r in named + rest)


def test_rows_that_stay_are_not_moved(spark):
    docs = spark.range(0, 1000, 1, 5).select(F.col("id").alias("doc_id"), F.format_string("text %d", "id").alias("text"),
                                             F.spark_partition_id().alias("at"))
    others = docs.where("doc_id % 10 = 0").select(row_key("doc_id", "text").alias("_row"), (F.col("doc_id") % 20 == 0).alias("stays"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were too many to broadcast
    try:
        left = rows_except(docs, others, "doc_id", "text").withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.doc_id for r in left) == [i for i in range(1000) if i % 10 or i % 20 == 0]
    assert all(r.now == r["at"] for r in left if r.doc_id % 10)


def test_repeated_passages_match_brute_force(spark):
    rnd = random.Random(4)
    passage = [f"p{i}" for i in range(12)]
    texts = {0: None, 1: "", 2: "x " * 30, 3: " ".join(passage[:5])}
    for i in range(4, 40):
        words = [f"w{rnd.randint(0, 99)}" for _ in range(rnd.randint(0, 40))]
        at = rnd.randint(0, len(words))
        texts[i] = "\n".join(words[:at] + passage[rnd.randint(0, 4):rnd.randint(5, 12)] + words[at:])
    width = 6
    count = Counter(tuple(w[j:j + width]) for w in map(_words, texts.values()) for j in range(len(w) - width + 1))
    expected = {}
    for i, words in ((i, _words(t)) for i, t in texts.items()):
        gone = {k for j in range(len(words) - width + 1) if count[tuple(words[j:j + width])] > 1 for k in range(j, j + width)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, width).collect()} == expected


def test_unique_windows_around_a_common_line_stay(spark):
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a line that very many pages "), "id", F.lit(" share")).alias("text"))
    assert remove_repeated_passages(docs, 8).where("n_removed > 0").isEmpty()


def test_odd_rows_and_empty_tables(spark, odd_rows):
    kept = distinct_documents(odd_rows, DigestIndex(spark))
    assert kept.columns == odd_rows.columns and kept.count() == 6
    assert without_near_copies(odd_rows).count() == 7
    assert near_copy_groups(odd_rows).count() == remove_repeated_passages(odd_rows).count() == odd_rows.count()
    empty = odd_rows.limit(0)
    assert distinct_documents(empty, DigestIndex(spark)).isEmpty() and without_near_copies(empty).isEmpty()
    assert remove_repeated_passages(empty).isEmpty()
