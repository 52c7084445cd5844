"""Language-model scores against word counts in dictionaries, and the compact number lists against numpy."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from texts import odd_texts, prose

from farelane.llm.language_model import document_probabilities, log_probabilities
from farelane.llm.succinct import Ascending, packed, unpacked
from farelane.llm.tables import held_out


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def learned(i):
    return zlib.crc32(str(i).encode()) % 10 != 0


def plain_scores(texts, order, strength=200.0):
    grams, contexts = Counter(), Counter()

    def places(text):
        padded = [None] * (order - 1) + tokens(text)
        for at in range(order - 1, len(padded)):
            yield [(tuple(padded[at - n : at]), padded[at]) for n in range(order)]

    for i, t in texts:
        if learned(i):
            for place in places(t):
                grams.update(place)
                contexts.update(context for context, _ in place)
    total, different = contexts[()], sum(context == () for context, _ in grams)
    out = {}
    for i, t in texts:
        base = score = known = 0
        for place in places(t):
            p = (grams[place[0]] + 0.1) / (total + 0.1 * (different + 1))
            known += grams[place[0]] > 0
            base += log10(p)
            for context, word in place[1:]:
                p = (grams[context, word] + strength * p) / (contexts[context] + strength)
            score += log10(p)
        out[i] = len(tokens(t)), known, total, base, score
    return out


@pytest.mark.parametrize("order", [2, 3, 4, None])
def test_scores_match_plain_counts(spark, tmp_path, order):
    texts = list(enumerate(odd_texts() + [prose(i, 3 * i) for i in range(80)] + ["Fresh WORDS", "fresh words"] + ["one two three four five"] * 300))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    if order:
        got = {r["doc_id"]: r for r in log_probabilities(docs, ~held_out("doc_id", 10), order=order).collect()}
    else:
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        got = {r["doc_id"]: r for r in document_probabilities(spark, str(tmp_path)).collect()}
        assert all(r["held_out"] == (not learned(i)) for i, r in got.items())
    want = plain_scores(texts, order or 3)
    assert got.keys() == want.keys()
    for i, (n, known, total, base, score) in want.items():
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (n, known, total)
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)
        # Counts are kept in steps of an eighth of a doubling, rounded so that scores never rise.
        assert score - 0.04 * n <= got[i]["score"] <= score + 1e-6


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert document_probabilities(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("top", [1, 300, 1 << 20, 1 << 60])
def test_ascending_numbers(top):
    picker = np.random.default_rng(top)
    for n in (1, 2, 65, 3000):
        values = np.sort(picker.integers(0, top, n, dtype=np.uint64))
        coded = Ascending.of(values)
        assert (coded.at(np.arange(n)) == values).all()
        asked = np.concatenate([values, picker.integers(0, top, 200, dtype=np.uint64)])
        place, found = coded.successor(asked, 0, n)
        assert (place == np.searchsorted(values, asked)).all()
        assert (found == np.isin(asked, values)).all()


@pytest.mark.parametrize("top", [1, 255, 1 << 16, 1 << 63])
def test_packed_numbers(top):
    for n in (0, 1, 500):
        values = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
        assert (unpacked(packed(values)) == values).all()
