"""Packing documents into training sequences of several permitted lengths.

Texts longer than the longest sequence are cut into pieces between words; joined
again, the pieces of a text are the text. Pieces are packed where they lie: each
Spark partition packs its own rows, a window of ``WINDOW_WORDS`` words at a time,
so nothing is shuffled and a task's memory does not grow with its partition.

Empty and null texts take no room and ride along in some sequence. Repeated rows
are packed one by one. An empty table gives no sequence.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.tables import WORD_CLASS, read_table

CAPACITIES = (512, 1024, 2048, 4096, 8192)
WINDOW_WORDS = 2_000_000
WORD = re.compile(f"{WORD_CLASS}+")


def pieces(text: str | None, most: int) -> Iterator[tuple[int, int, str | None]]:
    """(first word, words, text) of each piece of at most ``most`` words."""
    words = len((text or "").encode("utf-8", "replace").split())
    if words <= most:
        yield 0, words, text
        return
    starts = [m.start() for i, m in enumerate(WORD.finditer(text)) if i % most == 0]
    starts[0] = 0
    for i, start in enumerate(starts):
        end = starts[i + 1] if i + 1 < len(starts) else len(text)
        yield i * most, min(most, words - i * most), text[start:end]


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES, overhead: int = 16) -> Iterator[tuple[int, list[int]]]:
    """Sequences as (capacity, indices into ``lengths``); no length may exceed the largest capacity.

    The longest unpacked piece opens the next sequence. For every permitted
    length it is tried what would go in by best fit, always the piece that
    leaves the least room, and the length that costs least per word is opened.
    A sequence costs its length and ``overhead``. Once filled, it shrinks to
    the smallest permitted length that holds its contents.
    """
    capacities = sorted(capacities)
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        waiting.setdefault(n, []).append(i)
    sizes = sorted(waiting)

    def fill(room: int) -> list[tuple[int, int]]:
        """What best fit puts into this much room: (length, pieces)."""
        chosen, at = [], len(sizes)
        while (at := bisect_right(sizes, room, hi=at) - 1) >= 0:
            n = sizes[at]
            count = min(len(waiting[n]), room // n if n else len(waiting[n]))
            chosen.append((n, count))
            room -= n * count
        return chosen

    while sizes:
        trials = []
        for capacity in capacities[bisect_right(capacities, sizes[-1] - 1) :]:
            chosen = fill(capacity)
            used = sum(n * count for n, count in chosen)
            trials.append(((capacity + overhead) / max(used, 1), capacity, used, chosen))
        _, _, used, chosen = min(trials)
        inside = []
        for n, count in chosen:
            inside += waiting[n][-count:]
            del waiting[n][-count:]
            if not waiting[n]:
                del waiting[n], sizes[bisect_right(sizes, n) - 1]
        yield next(c for c in capacities if c >= used), inside


def packed(docs: DataFrame, id: str = "doc_id", text: str = "text", capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """One row per piece: its sequence, the sequence's capacity, and the piece's place in it.

    Columns: ``sequence_id``, ``capacity``, ``position`` (words before the piece
    in its sequence), the id, ``first_word``, ``n_words`` and the piece's text.
    """
    most, capacities = max(capacities), tuple(capacities)
    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id).alias("id"), F.col(text).alias("text"))
    names = ["sequence_id", "capacity", "position", id, "first_word", "n_words", text]
    id_type = docs.schema[id].dataType.simpleString()
    kinds = ["bigint", "int", "int", id_type, "bigint", "int", "string"]
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window: list[tuple] = []
        words = next_id = 0
        id_kind = None

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            out = []
            for capacity, inside in best_fit([p[3] for p in window], capacities):
                position = 0
                for i in inside:
                    part, key, first, n, piece = window[i]
                    out.append(((part << 36) + next_id, capacity, position, key, first, n, piece))
                    position += n
                next_id += 1
            types = [pa.int64(), pa.int32(), pa.int32(), id_kind, pa.int64(), pa.int32(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        for batch in batches:
            id_kind = batch.schema.field(1).type
            for part, key, body in zip(*(c.to_pylist() for c in batch.columns)):
                for first, n, piece in pieces(body, most):
                    window.append((part, key, first, n, piece))
                    words += n + 1
                    if words >= WINDOW_WORDS:
                        yield flush()
                        window, words = [], 0
        if window:
            yield flush()

    return rows.mapInArrow(run, schema)


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return packed(docs).drop("text")
