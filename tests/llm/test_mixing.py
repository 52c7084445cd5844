"""The source mix against targets reshared in a loop."""

from __future__ import annotations

import pytest
from texts import odd_texts, prose

from farelane.llm.mixing import mixed_texts, source_mix


def plain_targets(sizes):
    """Shares by weight; what is above three times a source's size goes round again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        weights = sum(weight[s] for s in order if s not in full)
        share = {s: 3 * sizes[s] if s in full else rest * weight[s] / weights for s in order}
        above = {s for s in order if s not in full and share[s] > 3 * sizes[s]}
        if not above:
            return share
        full |= above


def mixed(spark, rows, tmp_path, name="t"):
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
    return source_mix(spark, f"{tmp_path}/{name}").collect()


@pytest.mark.parametrize("counts", [{"a": 900, "b": 20, "c": 4, None: 300}, {"a": 5}, {"a": 1, "b": 1, "c": 400, "d": 2, "e": 50}])
def test_every_source_meets_its_target(spark, tmp_path, counts):
    rows = [(1000 * k + i, prose(i, 5 + i % 90), s) for k, (s, n) in enumerate(counts.items()) for i in range(n)]
    got = mixed(spark, rows, tmp_path)
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in counts}
    targets, source = plain_targets(sizes), {i: s for i, _, s in rows}
    assert len(got) == len(rows)
    for s in counts:
        own = [r for r in got if source[r["doc_id"]] == s]
        assert {r["source_size"] for r in own} == {sizes[s]}
        assert own[0]["target"] == pytest.approx(targets[s])
        assert sum(r["taken"] for r in own) == round(own[0]["target"])
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    assert sorted(got) == sorted(mixed(spark, rows[::-1], tmp_path, "again"))


def test_odd_rows(spark, folder, no_docs, tmp_path):
    rows = source_mix(spark, folder).collect()
    assert len(rows) == len(odd_texts()) + 2
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert mixed_texts(no_docs).count() == 0
    assert mixed(spark, [(1, None, "a"), (2, " ", None)], tmp_path)[0]["taken"] == 0


def test_mixed_texts_hold_the_words_taken(spark, odd_docs, folder):
    taken = sum(r["taken"] for r in source_mix(spark, folder).collect())
    texts = mixed_texts(odd_docs)
    assert texts.columns == odd_docs.columns
    assert abs(sum(len(r["text"].encode().split()) for r in texts.collect()) - taken) <= 2


def test_columns_with_clashing_names_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", 7, "x")], "doc_id long, text string, source string, target long, part string")
    assert [tuple(r) for r in mixed_texts(docs).collect()] == [(1, "a b c", "s", 7, "x")]
