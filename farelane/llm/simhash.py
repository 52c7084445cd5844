"""Near-duplicate documents by SimHash with bit-sliced comparison.

1. Every text gets a 64-bit fingerprint: the bitwise majority of the hashes of
   its word shingles.
2. Texts with one fingerprint are one class from the start, so a text copied
   into a third of the table is a single row from here on.
3. The 64 bits are cut into ``PARTS`` blocks. Two fingerprints within ``radius``
   bits agree in all but ``radius`` blocks, so they meet in the bucket of the
   blocks they agree in. With 8 blocks and 2 bits, a bucket fixes 48 bits: it
   holds 65,536 different fingerprints at most, however large the table.
4. A bucket is compared bit-sliced: the fingerprints stand vertically, one word
   per bit and 64 fingerprints; one XOR compares a bit with 64 others, and
   carry-save counters add up the distances of all 64 at once.
5. Links become connected components.

A null text or one without words has fingerprint 0 and links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelane.llm.components import components
from farelane.llm.tables import read_table, stored

PARTS = 8
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    starts = np.arange(0, len(hashes), 255)  # a byte holds the sum of 255 bits
    value = 0
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & _LOW_BITS, starts)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            value |= 1 << (8 * int(byte) + k)
    return value


def fingerprints(text: str | Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def near_lanes(queries: np.ndarray, planes: np.ndarray, word: np.ndarray, skip: np.ndarray, radius: int) -> np.ndarray:
    """For each query, the lanes of its word that lie within ``radius`` bits, as set bits.

    ``planes[b, w]`` holds bit b of the 64 fingerprints of word w. The counters
    start so that their overflow means "beyond the radius". Every 8 bits, words
    whose lanes have all overflowed are abandoned.
    """
    out = np.zeros(len(queries), np.uint64)
    width = radius.bit_length()
    bias = (1 << width) - radius - 1
    live, over = np.arange(len(queries)), skip.copy()
    count = [np.full(len(queries), ALL if bias >> i & 1 else 0, np.uint64) for i in range(width)]
    for b in range(64):
        if b % 8 == 0:
            on = over != ALL
            if not on.any():
                return out
            live, over, queries, word = live[on], over[on], queries[on], word[on]
            count = [c[on] for c in count]
        carry = planes[b, word] ^ (np.uint64(0) - ((queries >> np.uint64(b)) & np.uint64(1)))
        for i in range(width):
            count[i], carry = count[i] ^ carry, count[i] & carry
        over |= carry
    out[live] = ~over
    return out


def bucket_links(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets: each linked fingerprint with the first one of its group.

    ``bucket`` numbers the rows' buckets in ascending order. Every bucket starts
    a word of its own; step k compares each row with the k-th word after its own.
    """
    _, index, size = np.unique(bucket, return_inverse=True, return_counts=True)
    keep = size[index] > 1
    if not keep.any():
        return prints[:0], prints[:0]
    prints = prints[keep]
    _, start, index, size = np.unique(bucket[keep], return_index=True, return_inverse=True, return_counts=True)
    words = (size + 63) // 64
    first = np.cumsum(words) - words
    place = np.arange(len(prints)) - start[index]
    word, lane = first[index] + place // 64, place % 64
    last = (first + words)[index]
    row_at = np.full(words.sum() * 64, -1)
    row_at[word * 64 + lane] = np.arange(len(prints))
    planes = np.zeros((64, words.sum()), np.uint64)
    for b in range(64):
        np.bitwise_or.at(planes[b], word, ((prints >> np.uint64(b)) & np.uint64(1)) << lane.astype(np.uint64))
    empty = np.packbits((row_at < 0).reshape(-1, 64), axis=1, bitorder="little").view(np.uint64).ravel()
    ends = []
    for k in range(words.max()):
        rows = np.flatnonzero(word + k < last)
        skip = empty[word[rows] + k]
        if k == 0:
            skip = skip | ((np.uint64(2) << lane[rows].astype(np.uint64)) - np.uint64(1))
        near = near_lanes(prints[rows], planes, word[rows] + k, skip, radius)
        hit = np.flatnonzero(near)
        item, at = np.nonzero(np.unpackbits(near[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        ends.append((rows[hit[item]], row_at[(word[rows[hit[item]]] + k) * 64 + at]))
    a, b = (np.concatenate(x) for x in zip(*ends))
    group = np.arange(len(prints))
    while True:  # links become groups; each round halves the longest way to the first row
        low = np.minimum(group[a], group[b])
        if (low == np.maximum(group[a], group[b])).all():
            break
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        group = group[group]
    while (group[group] != group).any():
        group = group[group]
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return prints[linked], prints[group[linked]]


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(key, prints):
            new = np.empty(len(key), bool)
            new[:1], new[1:] = True, (key[1:] != key[:-1]).any(axis=1)
            a, b = bucket_links(np.cumsum(new), prints.view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        key, prints = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        for batch in batches:  # sorted by bucket; the last one of a batch may go on in the next
            columns = [np.asarray(c) for c in batch.columns]
            key = np.concatenate([key, np.stack(columns[:2], axis=1).astype(np.int64)])
            prints = np.concatenate([prints, columns[2]])
            if not len(key):
                continue
            whole = len(key) - int(np.argmax((key[::-1] != key[-1]).any(axis=1))) if (key != key[-1]).any() else 0
            if whole:
                yield links(key[:whole], prints[:whole])
                key, prints = key[whole:], prints[whole:]
        if len(key):
            yield links(key, prints)

    return run


def near_links(prints: DataFrame, radius: int = 2, parts: int = PARTS) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints within ``radius`` bits.

    ``prints`` has one column ``fingerprint``, each value once and not null.
    Not every near pair is listed, but each is connected by listed links.
    """
    edge = [64 * i // parts for i in range(parts + 1)]
    masks = []
    for free in combinations(range(parts), radius):
        fixed = sum(1 << b for i in range(parts) if i not in free for b in range(edge[i], edge[i + 1]))
        masks.append(fixed - (1 << 64) if fixed >> 63 else fixed)
    keys = F.array(*[F.struct(F.lit(i).alias("cut"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    keyed = prints.select(F.inline(keys), "fingerprint").repartition("cut", "key").sortWithinPartitions("cut", "key")
    return keyed.mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(prints: DataFrame, id: str, radius: int = 2) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` among the rows a row is linked to, directly or not.

    ``prints`` must be a stored table, as it is read several times, with a
    column ``fingerprint``. Null ids count only where a group has no other.
    """
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(id).alias("first")), "fingerprints")
    roots = components(near_links(firsts.select("fingerprint"), radius)).withColumnRenamed("a", "fingerprint")
    grouped = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return prints.drop("component_id").join(classes, "fingerprint")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    docs = read_table(spark, sf_dir, "documents")
    prints = stored(docs.select("doc_id", fingerprints("text").alias("fingerprint")), "simhash")
    found = near_duplicates(prints, "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
