"""SimHash groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

from texts import odd_texts, prose
from xxhash import xxh64_intdigest

from farelane.llm.simhash import near_duplicates, simhash_near_duplicates
from farelane.llm.tables import stored


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    bits = Counter(b for s in shingles for h in [xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))


def lowest_reachable(prints, radius=2):
    """{id: smallest id reachable} by comparing all pairs."""
    lowest = {i: i for i in prints}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= radius]
    while any(lowest[i] != lowest[j] for i, j in links):
        for i, j in links:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    return lowest


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_groups_match_all_pairs(spark):
    picker = random.Random(3)
    prints = {}
    for i in range(900):  # chains and clusters of fingerprints few bits apart, and loners
        value = picker.getrandbits(64) if i % 5 == 0 else prints[picker.randrange(i)]
        for _ in range(picker.randrange(4)):
            value ^= 1 << picker.randrange(64)
        prints[i] = value
    crowd = picker.getrandbits(64)  # many in one bucket
    prints |= {1000 + i: crowd ^ i for i in range(256)}
    rows = stored(spark.createDataFrame([(i, signed(p)) for i, p in prints.items()], "doc_id long, fingerprint long"), "prints")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(rows, "doc_id").collect()}
    assert got == lowest_reachable(prints)


def test_documents_with_odd_texts(spark, tmp_path):
    near = prose(11, 400)
    texts = odd_texts() + [near, near.replace(near.split()[200], "changed", 1), near + " "]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = simhash_near_duplicates(spark, str(tmp_path)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == lowest_reachable(prints)


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert simhash_near_duplicates(spark, str(tmp_path)).count() == 0
