"""Benchmark passages in training texts, found with Wu-Manber multi-pattern search over words.

Every ``window`` consecutive words of a benchmark item are a pattern; a shorter
item is one pattern. The search looks at the last two words of its place in the
text. A shift table says how far ahead the next pattern can end: for word pairs
that no item has, that is almost a whole window, so most words of a clean text are
never looked at. Where a pattern can end, patterns are selected by a hash of their
last and first two words, and compared with the text word by word.

A-Z are lower-cased. Words consist of digits, letters and characters beyond ASCII.
Texts are searched where they lie, without a shuffle. Only the benchmark is sent
to the tasks, in blocks of about ``BLOCK_WORDS`` words, so a benchmark of any size
fits; each further block takes one more pass over the texts.

Null and empty texts have no words and no hits. Repeated texts are searched one by
one. Items with one id count as one item; items without an id mark words, but are
not listed. An empty benchmark finds nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.tables import read_table, stored

BLOCK_WORDS, PIECE_WORDS = 1 << 20, 1 << 16
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of a UTF-8 text with A-Z in lower case and a space for all that is no part of a word.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class Patterns:
    """All windows of one length over some items, ready for the search."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], length: int):
        self.length, self.pair = length, min(2, length)
        self.words: list[bytes] = []
        self.shift: dict[int, int] = {}
        self.last: dict[int, int] = {}
        """By hash, where the last pattern with it ends in ``words``; ``earlier`` leads to the ones before."""
        self.earlier: dict[int, int] = {}
        self.owners: dict[int, set[str]] = {}
        for id, words in items:
            start = len(self.words)
            self.words += words
            for end in range(start + self.pair, len(self.words) + 1):
                block = hash(tuple(self.words[end - self.pair : end]))
                ahead = max(0, start + length - end)
                self.shift[block] = min(ahead, self.shift.get(block, length))
            for end in range(start + length, len(self.words) + 1):
                found = self.match(self.words, end)
                if found is None:
                    key, found = self._key(self.words, end), end
                    if key in self.last:
                        self.earlier[end] = self.last[key]
                    self.last[key] = end
                    self.owners[end] = set()
                if id is not None:
                    self.owners[found].add(id)

    def _key(self, words: list[bytes], end: int) -> int:
        start = end - self.length
        return hash((*words[end - self.pair : end], *words[start : start + self.pair]))

    def match(self, words: list[bytes], end: int) -> int | None:
        """The pattern that equals the words before ``end``."""
        at = self.last.get(self._key(words, end))
        while at is not None:
            if self.words[at - self.length : at] == words[end - self.length : end]:
                return at
            at = self.earlier.get(at)
        return None

    def search(self, words: list[bytes], found: Callable[[int, int, set[str]], None]) -> None:
        """Report the start, end and items of every pattern in ``words``."""
        length, pair, shift = self.length, self.pair, self.shift.get
        beyond = length - pair + 1
        end, last = length, len(words)
        while end <= last:
            ahead = shift(hash((words[end - 2], words[end - 1]) if pair == 2 else (words[end - 1],)), beyond)
            if ahead:
                end += ahead
                continue
            at = self.match(words, end)
            if at is not None:
                found(end - length, end, self.owners[at])
            end += 1


@lru_cache(maxsize=1)
def _patterns(block: bytes, window: int) -> list[Patterns]:
    """The patterns of a block by length, kept for the next task of this worker process."""
    items = []
    for row in block.split(b"\n") if block else []:
        id, _, text = row.partition(b"\t")
        items.append((id[1:].decode() if id else None, text.split()))
    size = lambda item: min(len(item[1]), window)
    return [Patterns(list(same), length) for length, same in groupby(sorted(items, key=size), size) if length]


def spans_of(text: str, hit: bytes) -> list[dict[str, int]]:
    """Runs of marked words as code points, the end exclusive."""
    runs: list[dict[str, int]] = []
    before = 0
    for mark, word in zip(hit, WORD.finditer(text)):
        if mark and before:
            runs[-1]["end"] = word.end()
        elif mark:
            runs.append({"start": word.start(), "end": word.end()})
        before = mark
    return runs


_FOUND = pa.struct([("words", pa.int64()), ("hit", pa.binary()), ("items", pa.list_(pa.string()))])
_FOUND_TYPE = "struct<words: long, hit: binary, items: array<string>>"


def _search(block: bytes, window: int) -> Callable:
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        """``before`` holds what earlier blocks found."""
        patterns, out = _patterns(block, window), []
        for text, old in zip(texts.cast(pa.binary()), before):
            words = words_of(text.as_py() or b"")
            marks, items = bytearray(), set()

            def found(start: int, end: int, owners: set[str]) -> None:
                marks.extend(bytes(0 if marks else len(words)))
                marks[start:end] = b"\1" * (end - start)
                items.update(owners)

            for p in patterns:
                p.search(words, found)
            if old.is_valid and (earlier := old.as_py())["hit"]:
                marks = bytearray(a | b for a, b in zip(marks or bytes(len(words)), earlier["hit"]))
                items.update(earlier["items"])
            out.append({"words": len(words), "hit": bytes(marks), "items": sorted(items)})
        return pa.array(out, _FOUND)

    return run


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
    return pa.array([spans_of(t.as_py(), h.as_py()) if h.as_py() else [] for t, h in zip(texts, hits)], _SPANS)


def item_blocks(items: DataFrame, id: str, text: str, window: int) -> DataFrame:
    """Items as lines ``id<tab>words``, dealt to blocks. Very long items are cut into pieces that overlap by a window."""
    lower = F.translate(F.col(text), ascii_uppercase, ascii_lowercase)
    words = items.select(F.col(id).cast("string").alias("id"), F.regexp_extract_all(lower, F.lit(WORD.pattern), F.lit(0)).alias("words"))
    words = words.where(F.size("words") > 0).distinct()
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE_WORDS))
    pieces = words.select("id", F.explode(F.transform(starts, lambda s: F.slice("words", s + 1, PIECE_WORDS + window - 1))).alias("words"))
    line = F.concat(F.coalesce(F.concat(F.lit("="), "id"), F.lit("")), F.lit("\t"), F.array_join("words", " "))
    pieces = stored(pieces.select(line.alias("line"), F.size("words").alias("size")), "benchmark-pieces")
    blocks = ceil((pieces.agg(F.sum("size")).first()[0] or 0) / BLOCK_WORDS)
    return pieces.select("line", F.pmod(F.xxhash64("line"), F.lit(max(blocks, 1))).alias("block"))


def benchmark_hits(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Add ``leak`` to ``docs``: its number of ``words``, which of them are ``hit`` (a byte each; empty if none are), and the ``items`` found.

    A column of that name is replaced.
    """
    blocks = item_blocks(items, item, item_text, window)
    numbers = [r["block"] for r in blocks.select("block").distinct().orderBy("block").collect()]
    found = docs.withColumn("leak", F.lit(None).cast(_FOUND_TYPE))
    for i, number in enumerate(numbers or [None]):
        block = "\n".join(r["line"] for r in blocks.where(F.col("block") == number).select("line").orderBy("line").collect()) if numbers else ""
        if i:
            found = stored(found, "searched-texts")  # so that a task holds one block at a time
        found = found.withColumn("leak", F.arrow_udf(_search(block.encode(), window), _FOUND_TYPE)(text, "leak"))
    return found


def leak_spans(text: str | Column, leak: str = "leak") -> Column:
    """Where the leaked passages lie in the text, as code points, the end exclusive."""
    return F.arrow_udf(_spans, "array<struct<start: int, end: int>>")(text, F.col(leak)["hit"])


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    hit = F.length(F.translate(F.hex("leak.hit"), "0", "")).cast("long")
    return found.select(
        "doc_id",
        F.col("leak.words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
