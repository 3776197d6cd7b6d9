"""Phrase mining against counting every run of words."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from loginlens.llm import phrases
from loginlens.llm.phrases import Collocations, PhraseIndex, collocations


def _expected(docs, rules):
    counts, n, out = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, rules.longest + 1) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        candidates = {p: a for p, a in c.items() if len(p) > 1 and a >= rules.at_least}
        inside = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= rules.absorbed * c[p[i:i + k]]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rows)[:rules.best], 1)]
    return sorted(out)


def _made_up_documents():
    rnd = random.Random(9)
    words = ["New", "york", "new", "a", "b", "c", "é", "#1", "x y", "a", "b"]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", "!", "\v"]
    return [("".join(w + rnd.choice(ends) for w in rnd.choices(words, k=rnd.randint(0, 30))), rnd.choice(["en", "en", "fr", None]))
            for _ in range(400)] + [(None, "en"), ("", "de"), ("a a a a a a a", "und")]


def test_phrases_equal_counting_all_runs(spark, monkeypatch):
    docs = _made_up_documents()
    frame = spark.createDataFrame([(i, *d, "extra") for i, d in enumerate(docs)], "n long, text string, lang string, words string")
    for rules in (Collocations(at_least=5, best=40), Collocations(longest=3, at_least=2, absorbed=50)):
        found = collocations(frame.repartition(5), rules)
        assert sorted(map(tuple, found.collect())) == _expected(docs, rules)
    assert collocations(frame.limit(0)).count() == 0


def test_large_batches_are_cut_into_shards(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 100)
    monkeypatch.setattr(phrases.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 3})())
    texts = pa.array([f"word{i} and more words of text" for i in range(50)])
    batch = pa.RecordBatch.from_arrays([texts, pa.nulls(50, pa.string())], names=["text", "lang"])
    shards = list(phrases._shards(iter([batch, batch])))
    assert len(shards) > 10 and len({s["shard"][0].as_py() for s in shards}) == len(shards)
    assert sum(w["n"] for s in shards for w in s["words"][0].as_py()) == 600


def test_index_lists_every_phrase():
    rnd = np.random.default_rng(4)
    ids = np.append(rnd.integers(0, 5, 500), 0).astype(np.int32)
    index = PhraseIndex(ids, 4)
    found = index.words()
    for length in range(1, 5):
        runs = [tuple(ids[i:i + length].tolist()) for i in range(len(ids) - length + 1)]
        words, counts, _ = index.listed(found, length)
        assert dict(zip(zip(*(w.tolist() for w in words)), counts.tolist())) == Counter(r for r in runs if 0 not in r)
        found = index.extend(found)


def test_a_shard_takes_little_memory():
    """Made-up text: 400,000 words of which few differ."""
    texts = pa.array([" ".join(f"word{(i * j) % 997}" for j in range(1000)) for i in range(400)])
    tracemalloc.start()
    shard = phrases._shard(texts, pa.array(["en"] * 400), 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(shard["words"][0]) == 997 and peak < 40 * 400_000
