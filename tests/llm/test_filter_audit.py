"""The filter audit against running every order of filters by hand."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from loginlens.llm.filter_audit import audit_filters, has_earlier_copy, text_failures

DOCS = "doc_id long, text string, lang string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def _made_up_documents():
    """Random documents with copies, NULLs and every combination of failures."""
    rnd = random.Random(5)
    rows = [(1, None, None, 1), (2, "", "en", 1), (3, None, "en", 1), (4, "ünï " * 250, "", 1)]
    for i in range(5, 150):
        words = rnd.choices("abcdefghijklmnopqrst", k=rnd.choice([3, 190, 200, 210])) if rnd.random() < 0.5 \
            else [f"w{j}" for j in range(rnd.choice([150, 199, 200, 260]))]
        text = rnd.choice([" ", "\n", " \t"]).join(words) + rnd.choice(["", "", " A", " " + "AB" * 40, " #", " |", "\v"])
        rows.append((i, rnd.choice([text, rows[-1][1]]), rnd.choice(["en", "fr", None]), i))
    return rows


def _expected(docs, labels):
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    for i, text, part, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "E": first[text] < i,
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
        parts[part or ""].append(({f for f, failed in fails.items() if failed}, *labels.get(i, (None, None))))
    out = {}
    for part, rows in parts.items():
        shapley, found = Counter(), {}
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                found[order, step] = (len(left), len(gone), sum(f in r[0] for r in rows) - len(gone),
                                      sum(r[0] == {f} for r in rows), sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone))
        out |= {(part, order, step): (*v, shapley[order[step - 1]]) for (order, step), v in found.items()}
    return out


def test_audit_equals_running_every_order(spark):
    docs = _made_up_documents()
    labels = {i: (i % 2, i % 3 == 0) for i in range(1, 150, 2)}
    label_rows = [(i, q, int(t)) for i, (q, t) in labels.items()]
    found = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(label_rows * 2, LABELS), text_failures())
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == _expected(docs, labels)


def test_audit_of_nothing_and_of_odd_rows(spark, odd_rows):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(odd_rows.limit(0), labels, text_failures()).count() == 0
    found = audit_filters(odd_rows, labels, text_failures()).where("filter_order = 'ABCDE' and step = 1").collect()
    assert sum(r.kept + r.removed for r in found) == odd_rows.count()


def test_only_later_rows_are_copies(odd_rows):
    found = has_earlier_copy(odd_rows)
    assert found.columns == odd_rows.columns
    assert sorted(r.doc_id for r in found.collect()) == [2, 4]
