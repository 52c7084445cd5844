"""Personal data against plain regular expressions, and words that give a value away."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
from texts import odd_texts, prose

from farelane.llm.privacy import _scan, document_personal_data, find, mask, masked, personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_find(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (CARD, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, good) in tests.items() for m in re.finditer(pattern, text) if good(m)]


def test_patterns_match_plain_regular_expressions():
    picker = random.Random(5)
    for _ in range(4000):
        text = "".join(picker.choice(["a", "B.", "@", "@", ".", "-", " ", "+", "1", "22", "255", "300", "(", "é", "4539 5787 6362 1486", "+49 "]) for _ in range(picker.randrange(40)))
        assert find(text) == plain_find(text), text


def test_word_beside_one_value_only_is_masked(spark):
    # Addresses and names are made up for the test.
    texts = [f"{prose(i, 12)} Quillbert writes from quill@example.org {prose(90 + i, 12)}" for i in range(6)]
    texts += [prose(200 + i, 200) + " writes from" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data(docs).withColumn("masked", masked("text", "spans")).orderBy("doc_id").collect()
    assert all("[WORD]" in r["masked"] and "[EMAIL]" in r["masked"] and "Quillbert" not in r["masked"] for r in rows[:6])
    assert all("writes from" in r["masked"] for r in rows)
    assert all(r["masked"] == r["text"] and r["spans"] == "" for r in rows[6:])


def test_name_is_masked_throughout_the_two_texts_that_hold_its_address(spark):
    # Addresses and names are made up for the test.
    texts = [f"Quillbert {prose(i, 40)} Quillbert, {prose(50 + i, 40)} quill@example.org {prose(90 + i, 40)} Quillbert" for i in range(2)]
    copied = f"Ottoline {prose(7, 60)} otto@example.org"
    texts += [copied, copied + " again"] + [prose(200 + i, 60) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data(docs).withColumn("masked", masked("text", "spans")).orderBy("doc_id").collect()
    assert [r["masked"] for r in rows[:2]] == [t.replace("Quillbert", "[WORD]").replace("quill@example.org", "[EMAIL]") for t in texts[:2]]
    assert all("Ottoline" in r["masked"] and "[WORD]" not in r["masked"] for r in rows[2:4])  # a copy proves nothing


def test_odd_rows(spark, folder, no_docs):
    rows = document_personal_data(spark, folder).collect()
    assert len(rows) == len(odd_texts()) + 2
    assert all(r["spans"] == "" and r["n_email"] == 0 for r in rows)
    assert personal_data(no_docs).count() == 0
    assert mask(None, "") is None


def test_columns_with_the_names_of_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "mail a@b.cd", "x", 9, 3)], "doc_id long, text string, spans string, n_email long, word long")
    row = personal_data(docs).first()
    assert (row["spans"], row["n_email"], row["word"]) == ("email:5:11", 1, 3)


def test_words_of_a_batch_take_little_memory():
    texts = pa.array([prose(i, 1000) + " a@b.cd" for i in range(100)])  # the address is made up for the test
    _scan(texts)
    tracemalloc.start()
    found = _scan(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    n_words = sum(len(row["words"]) for row in found.to_pylist())
    assert n_words == 100_000
    assert peak < 100 * n_words
