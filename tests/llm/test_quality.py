"""Quality rules against a plain count in Python, and the estimated verdicts on known texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

from texts import odd_texts, prose

from farelane.llm.quality import estimate, judge, measure, posterior, quality_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    inside = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_match_a_plain_count(spark):
    picker = random.Random(7)
    texts = odd_texts() + ["".join(picker.choice(["a ", "b ", "c\n", "# ", "\x0b", "\n", "é|"]) for _ in range(picker.randrange(200))) for _ in range(60)]
    rows = measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows.collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_defective_texts_go_and_clean_ones_stay(spark):
    good = [(i, prose(i, 60 + i)) for i in range(300)]
    symbols = [(1000 + i, " ".join(f"#{w}*|" for w in prose(i, 60).split())) for i in range(30)]
    echoes = [(2000 + i, " ".join(f"{w} {w}".upper() for w in prose(i, 60).split())) for i in range(30)]
    short = [(3000 + i, prose(i, 5)) for i in range(30)]
    judged = judge(spark.createDataFrame(good + symbols + echoes + short, "doc_id long, text string")).collect()
    kept = {r["doc_id"] for r in judged if r["kept"]}
    assert kept == {i for i, _ in good}
    assert all(0 <= r["quality"] <= 1 for r in judged)


def test_a_rule_that_misfires_on_a_fifth_of_the_good_texts_has_no_veto(spark):
    vote = lambda *bad: [-1 if rule in bad else 1 for rule in range(8)]
    good = [(True, vote(2) if i % 5 == 0 else vote()) for i in range(850)]
    bad = [(False, vote(*pair)) for pair in list(combinations(range(8), 2)) * 5]
    voted = spark.createDataFrame(good + bad, "good boolean, votes array<int>").coalesce(1)
    rows = voted.select("good", posterior(*estimate(voted, 8)).alias("quality")).collect()
    assert all((r["quality"] >= 0.5) == r["good"] for r in rows)


def test_odd_rows_all_come_back(spark, folder, no_docs):
    rows = quality_rules(spark, folder).collect()
    assert len(rows) == len(odd_texts()) + 2
    assert not any(r["kept"] for r in rows if r["n_words"] < 20)
    assert judge(no_docs).count() == 0


def test_columns_with_the_names_of_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, prose(1, 60), "x", True, 5)], "doc_id long, text string, quality string, kept boolean, n_words long")
    row = judge(docs).first()
    assert row["n_words"] == 60 and row["text"] == prose(1, 60) and isinstance(row["quality"], float)
