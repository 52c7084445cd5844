"""Filter audits against filters applied one after the other in every order."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import permutations

import pytest
from texts import odd_texts, prose

from farelane.llm.filter_audit import filter_interactions, shapley_shares

LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("n", [2, 3, 5])
def test_shares_are_averages_over_all_orders(n):
    picker = random.Random(n)
    value = [0] + [picker.randrange(100) for _ in range((1 << n) - 1)]
    orders = list(permutations(range(n)))
    for i, row in enumerate(shapley_shares(n)):
        before = [sum(1 << j for j in o[: o.index(i)]) for o in orders]
        plain = Fraction(sum(value[b | 1 << i] - value[b] for b in before), len(orders))
        assert sum(share * v for share, v in zip(row, value)) == plain


def fails(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    yield "A", len(words) < 50
    yield "B", 100 * len(set(words)) < 65 * len(words)
    yield "C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)
    yield "D", bool(re.search(r"[#$%&*|]", text))


def plain(docs, labels):
    failed = []
    for id, text, _, source, _ in docs:
        again = id is not None and any(i is not None and i < id and (t or "") == (text or "") for i, t, *_ in docs)
        known = {c for i, q, t in labels if i == id and i is not None for c, v in (("good", q), ("toxic", t)) if v == 1}
        failed.append((source or "", {f for f, bad in fails(text) if bad} | ({"E"} if again else set()), known))
    rows = set()
    for part in {p for p, *_ in failed}:
        own, shapley, steps = [f[1:] for f in failed if f[0] == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                shapley[f] += len(gone)
                fail, only = sum(f in d[0] for d in own), sum(d[0] == {f} for d in own)
                lost = [sum(c in d[1] for d in gone) for c in ("good", "toxic")]
                steps.append((f, (part, "".join(order), step, len(left), len(gone), fail - len(gone), only, *lost)))
        rows |= {(*row, shapley[f]) for f, row in steps}
    return rows


def test_audit_matches_filters_in_turn(spark, odd_docs, tmp_path):
    picker, texts = random.Random(2), odd_texts()
    long = [t for t in texts if t and len(t) > 300]
    rows = [tuple(r) for r in odd_docs.collect()]
    for i in range(150):
        text = prose(i, picker.choice([20, 60, 90])) + picker.choice(["", "", " #1", " " + "ABC" * 20]) if i % 3 else picker.choice(long)
        rows.append((picker.randrange(100, 220), text, "en", picker.choice(["a", "b", "", None]), 1))
    labels = [(i, picker.choice([0, 1, None]), picker.choice([0, 1])) for i in range(0, 200, 2)] + [(4, 1, 0), (4, 0, 1), (None, 1, 1)]
    spark.createDataFrame(rows, odd_docs.schema).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    got = [tuple(r) for r in filter_interactions(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) == 1800 and set(got) == plain(rows, labels)


def test_empty_tables(spark, no_docs, folder, tmp_path):
    spark.createDataFrame([], LABELS).write.parquet(f"{folder}/labels.parquet")
    assert filter_interactions(spark, folder).where("good_lost + toxic_lost > 0").count() == 0
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([(1, 1, 1)], LABELS).write.parquet(f"{tmp_path}/none/labels.parquet")
    assert filter_interactions(spark, f"{tmp_path}/none").count() == 0
