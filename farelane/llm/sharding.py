"""Shards under a byte limit, by extendible hashing.

A shard is a prefix of the rows' hash bits. All rows start in one shard; a shard
over the limit splits on its next bit, the others stay as they are. The bytes of
all prefixes up to ``STEP_BITS`` more bits come from one aggregate, so even a
very large table needs two or three rounds, and only rows of shards that are
still too large are counted again.

The upper half of the hash comes from a row's contents, the lower half from its
place in the input, so a row copied into a third of the table still splits. A
single row over the limit gets a shard of its own. Null values count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.tables import read_table, row_hash, stored

STEP_BITS = 12
SHARD_BYTES = 1 << 27


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of the hash."""
    return F.substring("__bits", F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def hashed(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows``, stored, with the hash of the ``keys`` as a string of 64 bits."""
    low = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 32)
    whole = F.shiftleft(F.shiftright(row_hash(*keys), 32), 32).bitwiseOR(low)
    return stored(rows.withColumn("__bits", F.lpad(F.bin(whole), 64, "0")), "hashed-rows")


def directory(rows: DataFrame, size: str, limit: int, depth: int) -> DataFrame:
    """By prefix of ``depth + STEP_BITS`` bits (``__cell``): its shard, or null where that is too large still."""
    deep = min(depth + STEP_BITS, 64)
    cells = rows.groupBy(_prefix(deep).alias("__cell")).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n"))
    cells = stored(cells, "shard-cells")
    above = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(deep))).alias("length"))
    above = above.withColumn("shard", F.substring("__cell", F.lit(1), F.col("length")))
    sums = above.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.length("shard") == 64)
    first = above.join(sums.where(fits), "shard").groupBy("__cell")
    found = first.agg(F.min_by(F.struct("shard", "shard_bytes", "shard_rows"), "length").alias("found"))
    return cells.select("__cell").join(found, "__cell", "left").select("__cell", "found.*")


def sharded(rows: DataFrame, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (its hash prefix), ``shard_bytes`` and ``shard_rows`` to ``hashed`` rows."""
    rows, out, depth = rows.drop("shard", "shard_bytes", "shard_rows"), None, 0
    while True:
        cells = stored(directory(rows, size, limit, depth), "shard-directory")
        depth = min(depth + STEP_BITS, 64)
        placed = rows.withColumn("__cell", _prefix(depth)).join(cells, "__cell").drop("__cell")
        done = placed.where(F.col("shard").isNotNull())
        out = done if out is None else out.unionByName(done)
        if cells.where(F.col("shard").isNull()).isEmpty():
            return out.drop("__bits")
        rows = placed.where(F.col("shard").isNull()).drop("shard", "shard_bytes", "shard_rows")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, none over 128 MiB of text."""
    docs = read_table(spark, sf_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    key = row_hash("doc_id", "text")
    rows = hashed(docs.select("doc_id", size.alias("n_bytes"), key.alias("key")), "key").drop("key")
    return sharded(rows, "n_bytes")
