"""Reading text tables, and written tables that cut the lineage of a long job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.session import read_table, scratch_path

#: The characters that separate words: space, and tab to carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"

__all__ = ["SPACES", "SPACE_CLASS", "WORD_CLASS", "read_table", "stored", "step", "word_count", "row_hash", "held_out"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df``, written once to the shared checkpoint folder and read back.

    Later steps start from these files, so a lost executor costs a re-read and
    not the whole job. The folder is deleted when the Spark session ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    system, target = _located(spark, path)
    system.deleteOnExit(target)
    for made in _MADE:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


_MADE: list[list[str]] = []
"""Folders written by ``stored`` within each open :func:`step`."""


def _located(spark: SparkSession, path: str) -> tuple:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def step(spark: SparkSession, label: str, run: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``run``; the tables that it stored on the way are deleted."""
    made: list[str] = []
    _MADE.append(made)
    try:
        result = stored(run(), label)
    finally:
        _MADE.remove(made)
    for path in made[:-1]:
        system, target = _located(spark, path)
        system.delete(target, True)
    return result


def word_count(text: str | Column) -> Column:
    """Words of a text as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD_CLASS}+")), F.lit(0)).cast("long")


def row_hash(*columns: str | Column) -> Column:
    """A 64-bit hash of a row's contents that does not depend on partitioning.

    The text of a null differs from every other text, so nulls do not shift the hash of their neighbours.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(*[x for c in parts for x in (c.isNull(), c)])


def held_out(id: str, folds: int) -> Column:
    """True for one in ``folds`` ids, on which nothing is learned; false for a null id."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % folds == 0, F.lit(False))
