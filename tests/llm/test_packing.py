"""Packed sequences: nothing lost, nothing over its capacity, texts whole again."""

from __future__ import annotations

import random

from texts import odd_texts, prose

from farelane.llm.packing import best_fit, packed, sequence_packing


def test_best_fit_places_every_piece_once_and_fills_well():
    picker = random.Random(1)
    for most in (1, 40, 512):
        lengths = [picker.randrange(most + 1) for _ in range(3000)]
        bins = list(best_fit(lengths, (64, 128, 256, 512)))
        assert sorted(i for _, inside in bins for i in inside) == list(range(3000))
        assert all(sum(lengths[i] for i in inside) <= capacity for capacity, inside in bins)
    assert sum(lengths) / sum(capacity for capacity, _ in bins) > 0.97


def test_last_sequence_shrinks_to_its_contents():
    assert [c for c, _ in best_fit([3], (4, 8, 16))] == [4]
    assert list(best_fit([], (4, 8))) == []


def test_texts_are_whole_again_and_places_do_not_overlap(spark, odd_docs, no_docs):
    capacities = (256, 512, 1024)
    rows = packed(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), capacities=capacities).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: r["first_word"]):
        texts.setdefault(r["doc_id"], []).append(r["text"])
    whole = {i: None if parts == [None] else "".join(parts) for i, parts in texts.items()}
    assert whole == dict(enumerate(odd_texts()))
    places = {}
    for r in rows:
        assert r["capacity"] in capacities and r["position"] + r["n_words"] <= r["capacity"]
        places.setdefault(r["sequence_id"], []).extend(range(r["position"], r["position"] + r["n_words"]))
    assert all(len(p) == len(set(p)) for p in places.values())
    assert packed(no_docs).count() == 0


def test_documents(spark, folder):
    rows = sequence_packing(spark, folder).collect()
    words = sum(len((t or "").encode().split()) for t in odd_texts()) + len(odd_texts()[4].split()) + len(prose(6, 40).split())
    assert sum(r["n_words"] for r in rows) == words
