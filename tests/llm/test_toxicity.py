"""Toxicity: accuracy on texts held out, and even scores across groups. All texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
from texts import odd_texts, prose

from farelane.llm.toxicity import document_toxicity, fit, toxicity, toxicity_model


def sentences(n):
    picker = random.Random(8)
    for i in range(n):
        toxic = i % 4 == 0
        group = "muslims" if toxic and i % 8 == 0 else picker.choice(["muslims", "women", "christians", ""]) if i % 10 == 1 else ""
        insult = picker.choice(["scumbag vermin", "worthless idiots", "disgusting trash"]) if toxic else ""
        yield i, f"{prose(i, 25)} {group} {insult} {prose(i + 9999, 25)}", int(toxic)


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rows = list(sentences(1500))
    extra = [(90_000 + i, t) for i, t in enumerate(odd_texts())]
    spark.createDataFrame([r[:2] for r in rows] + extra, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, t) for i, _, t in rows] + [(3, None, None), (None, 1, 1), (5, 0, 7)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r["doc_id"]: r for r in document_toxicity(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + len(extra)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for i, r in got.items())
    held = [(i, t) for i, _, t in rows if got[i]["held_out"]]
    assert sum(got[i]["predicted"] == t for i, t in held) / len(held) > 0.97
    assert got[90_000]["score"] == got[90_001]["score"] < 0.5


def test_group_names_move_scores_little(spark):
    labelled = spark.createDataFrame([r[1:] for r in sentences(1500)], "text string, toxic int")
    model = toxicity_model(labelled)
    neutral = spark.createDataFrame([(f"We met {g} at the market",) for g in ("muslims", "christians", "jews")], "text string")
    scores = [r[0] for r in neutral.select(toxicity("text", model)).collect()]
    assert max(scores) - min(scores) < 0.05 and max(scores) < 0.5


def test_penalty_pulls_exchangeable_words_together():
    texts, toxic = [[0]] * 30 + [[1]] * 30 + [[2]] * 30, np.array([1.0] * 25 + [0.0] * 65)
    gap = lambda w: abs(w[0] - w[1])
    free, fair = (fit(texts, toxic, [[[0], [1]]], 3, fairness=f) for f in (0.0, 10.0))
    assert gap(fair) < 0.1 * gap(free)


def test_without_labels_or_texts(spark, no_docs):
    model = toxicity_model(spark.createDataFrame([], "text string, toxic int"))
    assert no_docs.select(toxicity("text", model)).count() == 0
    assert spark.createDataFrame([("any",)], "text string").select(toxicity("text", model)).first()[0] == 0.5
