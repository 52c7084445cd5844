"""Benchmark passages against a word-by-word comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re

from texts import odd_texts, prose
from pyspark.sql import functions as F

from farelane.llm import decontamination
from farelane.llm.decontamination import benchmark_hits, document_contamination, leak_spans


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    """(words, hit words, ids of the items found) by comparing every window with every place."""
    own, hit, ids = words(text), set(), set()
    for id, item in items:
        item = words(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for j in range(len(own) - size + 1):
                if own[j : j + size] == item[i : i + size]:
                    hit |= set(range(j, j + size))
                    ids.add(id)
    return len(own), len(hit), sorted(str(i) for i in ids)


def tables(spark, tmp_path):
    picker = random.Random(5)
    items = [(i, prose(500 + i, 14 + i % 9)) for i in range(25)]
    items += [(30, items[3][1]), (3, items[3][1]), (31, None), (32, " ... "), (33, "Deux mots"), (34, "unique"), (35, "na " * 30), (36, items[5][1] + " " + items[6][1])]
    texts = odd_texts() + ["", "mots deux mots DEUX, mots!", "it is Unique", "unique"]
    for i in range(60):
        _, item = items[picker.randrange(25)]
        part = item.split()[picker.randrange(6) :][: picker.randrange(8, 16)]
        texts.append(f"{prose(900 + i, picker.randrange(30))} {' -- '.join(part).upper()} {prose(950 + i, picker.randrange(30))}")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return texts, items


def check(spark, folder, texts, items):
    for row in document_contamination(spark, folder).collect():
        n, hit, ids = plain(texts[row["doc_id"]], items)
        assert tuple(row)[1:4] == (n, hit, len(ids)), row
        assert row["items_sha256"] == hashlib.sha256(",".join(ids).encode()).hexdigest() and row["contaminated"] == (hit > 0)


def test_hits_match_all_windows(spark, tmp_path, monkeypatch):
    texts, items = tables(spark, tmp_path)
    check(spark, str(tmp_path), texts, items)
    # Small blocks and pieces: several passes, and items cut in two, give the same result.
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 150)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 7)
    check(spark, str(tmp_path), texts, items)


def test_spans_are_the_copied_passage(spark):
    item = prose(1, 12)
    docs = spark.createDataFrame([(f"Voilà 😀 {item.upper()} end", 7), ("nothing", 8), (None, 9)], "text string, leak long")
    found = benchmark_hits(docs, spark.createDataFrame([(None, item)], "item_id long, text string"))
    rows = found.select("text", "leak", leak_spans("text").alias("spans")).collect()
    (span,) = rows[0]["spans"]
    assert rows[0]["text"][span["start"] : span["end"]] == item.upper().rstrip(".") and rows[0]["leak"]["items"] == []
    assert [r["spans"] for r in rows[1:]] == [[], []]


def test_empty_tables(spark, no_docs, folder, tmp_path):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(no_docs, none).count() == 0
    none.write.parquet(f"{folder}/benchmark.parquet")
    assert document_contamination(spark, folder).where("contaminated or n_items > 0").count() == 0
    assert benchmark_hits(spark.createDataFrame([("a",)], "text string"), none).select(F.col("leak.words")).first()[0] == 1
