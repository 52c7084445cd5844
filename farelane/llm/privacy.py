"""Personal data, and the words around it that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Masking them is not always enough: a name that stands in the texts that hold one
address, and in few others, still reveals it. How much a word reveals is measured
over the whole table as pointwise mutual information:

    PMI(word; value) = log2(share of the word's texts that hold the value
                            / share of all texts that hold the value)

A word that occurs nowhere else reveals all of the value's information content,
``-log2(share of all texts that hold the value)``. Words that reach ``disclosure``
of it are masked wherever they stand in the texts that hold the value.

Rare words meet rare values by chance, too. So a word counts only if chance alone
would bring any word of the table together with the value so often with a
probability of at most ``doubt``. Texts that share most of their words are copies
and count once. In a large table, two independent texts are enough. Values and
words are compared as hashes, so no intermediate table holds them in clear.

Null and empty texts hold no personal data. Repeated rows are treated one by one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelane.llm.tables import SPACE_CLASS, WORD_CLASS, read_table, stored

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(f"{WORD_CLASS}+")
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BANDS, BAND_ROWS = 6, 3
"""Texts are copies if they agree in one of ``BANDS`` sketches, each made of ``BAND_ROWS`` smallest hashes."""
_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, which stays linear where a long text has few of them."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def _luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def find(text: str) -> list[Span]:
    """Personal data as (kind, start, end) in code points, by kind, then start."""
    spans = [("email", *s) for s in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _hash(text: str) -> int:
    value = xxh64_intdigest(text.encode("utf-8", "replace"), 42)
    return value - (1 << 64) if value >> 63 else value


def words_outside(text: str, spans: list[Span]) -> Iterator[tuple[int, int, int]]:
    """The words of a text that touch none of the spans, as hashes with their start and end."""
    taken, end = sorted((s[1:] for s in spans), reverse=True), 0
    for m in WORD.finditer(text):
        a, b = m.span()
        while taken and taken[-1][0] < b:
            end = max(end, taken.pop()[1])
        word = m[0].strip(MARKS)
        if word and end <= a:
            a += m[0].index(word)
            yield _hash(word), a, a + len(word)


def sketches(words: Sequence[int]) -> list[int]:
    """Numbers of which texts with nearly the same words share at least one."""
    if not words:
        return [0] * BANDS
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    hashes = np.unique(np.array(words, np.int64)).view(np.uint64)
    for i, factor in enumerate(_FACTORS):
        least[i] = (hashes * factor).min()
    return (least * _FACTORS[::-1]).reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64).view(np.int64).tolist()


_WORD = pa.struct([("word", pa.int64()), ("from", pa.int32()), ("upto", pa.int32())])
_LONGS = pa.list_(pa.int64())
_FOUND = pa.struct([*[(f"n_{k}", pa.int64()) for k in KINDS], ("spans", pa.string()), ("held", _LONGS), ("sketches", _LONGS), ("words", pa.list_(_WORD))])
_FOUND_TYPE = (
    "n_email long, n_ip long, n_card long, n_phone long, spans string, "
    "held array<long>, sketches array<long>, words array<struct<word: long, from: int, upto: int>>"
)


def _scan(texts: pa.Array) -> pa.Array:
    """A batch can hold millions of words, so they are gathered as plain numbers: hash, start and end in turn."""
    rows, places, ends = [], array("q"), [0]
    for text in (t.as_py() or "" for t in texts):
        spans = find(text)
        row = {f"n_{k}": sum(s[0] == k for s in spans) for k in KINDS}
        row |= {"spans": ",".join(f"{k}:{a}:{b}" for k, a, b in spans), "held": [], "sketches": []}
        if spans:
            for word in words_outside(text, spans):
                places.extend(word)
            held = {_hash(f"{k}:{text[a:b].lower()}") for k, a, b in spans}
            row |= {"held": sorted(held), "sketches": sketches(places[3 * ends[-1] :: 3])}
        ends.append(len(places) // 3)
        rows.append(row)
    found, columns = pa.array(rows, pa.struct(list(_FOUND)[:-1])), np.array(places, np.int64).reshape(-1, 3).T
    words = pa.StructArray.from_arrays([pa.array(c, f.type, safe=False) for c, f in zip(columns, _WORD)], fields=list(_WORD))
    words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)
    return pa.StructArray.from_arrays([*found.flatten(), words], fields=list(_FOUND))


def _originals(holders: DataFrame) -> DataFrame:
    """``__row`` and ``original``, the first of the texts that it is a copy of, or itself."""
    sketched = holders.select("__row", F.posexplode("__found.sketches").alias("band", "sketch"))
    first = stored(sketched.groupBy("band", "sketch").agg(F.min("__row").alias("first")), "first-texts")
    return sketched.join(first, ["band", "sketch"]).groupBy("__row").agg(F.min("first").alias("original"))


def revealing(found: DataFrame, texts: DataFrame, disclosure: float, doubt: float) -> DataFrame:
    """Pairs of ``value`` and ``word`` where the word gives the value away. ``texts`` has one column."""
    words = F.transform(F.split(texts[0], f"{SPACE_CLASS}+"), lambda w: F.xxhash64(F.btrim(w, F.lit(MARKS))))
    # Counted once, before the shuffle as far as possible, so frequent words stay single rows.
    counts = stored(texts.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word")), "word-counts")
    different = max(counts.count(), 1)
    n_texts = float(max(found.count(), 1))

    holders = found.where(F.size("__found.held") > 0)
    held = holders.select("__row", F.explode("__found.held").alias("value")).join(_originals(holders), "__row")
    values = held.groupBy("value", "original").agg(F.count(F.lit(1)).alias("n"))
    values = values.groupBy("value").agg(F.sum("n").alias("n_value"), F.count(F.lit(1)).alias("originals"))
    by_chance = F.col("originals") / n_texts
    # No word can be surer than one that occurs in the value's texts alone, so most values need no pairs.
    possible = lambda places: F.col(places) * F.log(by_chance) + log(different) <= log(doubt)
    values = stored(values.where(possible("originals")), "repeated-values")

    own = holders.select("__row", F.explode(F.array_distinct("__found.words.word")).alias("word"))
    pairs = own.join(held.join(values.select("value"), "value"), "__row")
    pairs = pairs.groupBy("value", "word", "original").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.groupBy("value", "word").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("places"))
    likely = stored(pairs.join(values, "value").where(possible("places")), "likely-pairs")

    share = F.col("together") / F.greatest("n_word", "together")
    content = -F.log2(F.col("n_value") / n_texts)
    # Chernoff's bound on the chance that so many of the word's texts hold the value.
    elsewhere = F.when(share < 1, (1 / share - 1) * F.log((1 - share) / F.greatest(1 - by_chance, F.lit(1e-12)))).otherwise(0.0)
    surprise = F.col("places") * (F.log(share / by_chance) + elsewhere)
    sure = (share > by_chance) & (log(different) - surprise <= log(doubt))
    return likely.join(counts, "word").where(sure & (content + F.log2(share) >= disclosure * content)).select("value", "word")


def personal_data(docs: DataFrame, text: str = "text", drop_text: bool = False, disclosure: float = 0.95, doubt: float = 0.05) -> DataFrame:
    """Add counts by kind, ``base_spans`` (found by pattern) and ``spans`` (with revealing words, kind ``word``).

    Spans are ``kind:start:end``, joined by commas, in code points, the end exclusive.
    """
    new = [*(f"n_{k}" for k in KINDS), "base_spans", "spans"]
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in new and not (drop_text and c == text)]
    found = docs.select(*rest, F.monotonically_increasing_id().alias("__row"), F.arrow_udf(_scan, _FOUND_TYPE)(text).alias("__found"))
    found = stored(found, "personal-data")
    held = found.select("__row", F.explode("__found.held").alias("value"))
    telling = held.join(revealing(found, docs.select(text), disclosure, doubt), "value")
    # Stored, they have a known size: Spark sends them to the texts while they are few, and the texts stay where they are.
    telling = stored(telling.groupBy("__row").agg(F.collect_set("word").alias("__telling")), "telling-words")
    words = F.filter("__found.words", lambda w: F.array_contains("__telling", w["word"]))
    added = F.array_join(F.transform(words, lambda w: F.concat_ws(":", F.lit("word"), w["from"], w["upto"])), ",")
    base = F.col("__found.spans")
    return found.join(telling, "__row", "left").select(
        *rest,
        *[F.col(f"__found.n_{k}").alias(f"n_{k}") for k in KINDS],
        base.alias("base_spans"),
        F.concat_ws(",", F.when(base != "", base), F.when(added != "", added)).alias("spans"),
    )


def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([mask(t, s) for t, s in zip(texts, spans)], dtype=object)


def mask(text: str | None, spans: str) -> str | None:
    """``text`` with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    if not spans:
        return text
    out, done = [], 0
    for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(","))):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def masked(text: str | Column, spans: str | Column) -> Column:
    return F.when(F.col(spans) == "", F.col(text)).otherwise(F.pandas_udf(_masked, "string")(text, spans))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data and revealing words in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data(docs, drop_text=True)
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
