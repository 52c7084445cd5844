"""Mixing sources to target weights, to the word.

The rows of each source stand in the order of a hash of their contents. A source
whose budget is 2.4 times its size is taken twice whole, and a third time up to
the point where the running word count reaches the rest. That point is found by
prefix sums in two levels: first over 4096 ranges of the hash order, then inside
the one range where the budget ends, so no task sorts a whole source.

Null and empty texts have no words and take no part. Repeated rows share a hash;
where the budget ends among copies of one row, each gives the same share.
A null source is a source of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.tables import SPACE_CLASS, SPACES, read_table, row_hash, stored, word_count

PLACE_BITS, RANGE_BITS = 63, 12
NARROW = ["__source", "__size", "__place"]


def placed(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Add the row's source, size in words and place in the mixing order."""
    place = F.shiftrightunsigned(row_hash(id, text), 64 - PLACE_BITS)
    return docs.withColumns({"__source": F.col(source), "__size": word_count(text), "__place": place})


def targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add the ``target`` of each source to a table of ``__source`` and ``source_size``.

    Sources in order, null last, weigh ``weights`` in turn and share the sum of
    all sizes. None gets over ``most`` times its size; what it can't use goes to
    the others by weight. Sorted by the share at which they are full, the level
    for the rest rises while full sources are set aside and falls after, so the
    final level is its maximum.
    """
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("__source"))) - 1) % len(weights)
    weighed = sizes.withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    full = F.col("source_size") * most
    everywhere, fill = Window.partitionBy(), Window.orderBy(full / F.col("__weight"), F.asc_nulls_last("__source"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    gone = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    level = (F.sum("source_size").over(everywhere) - gone(full)) / (F.sum("__weight").over(everywhere) - gone("__weight"))
    levelled = weighed.withColumn("__level", level).withColumn("__level", F.max("__level").over(everywhere))
    return levelled.withColumn("target", F.least(full.cast("double"), F.col("__level") * F.col("__weight"))).drop("__weight", "__level")


def budgets(rows: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """One row per source: its target, whole passes, and where the last pass ends.

    ``rows`` has the columns of ``placed`` and is read twice, so it should be stored.
    """
    ranges = rows.withColumn("__range", F.shiftright("__place", PLACE_BITS - RANGE_BITS))
    counts = stored(ranges.groupBy("__source", "__range").agg(F.sum("__size").alias("words")), "mix-ranges")
    sizes = counts.groupBy("__source").agg(F.sum("words").alias("source_size"))
    plan = targets(sizes, weights, most).withColumn("__budget", F.round("target").cast("long"))
    some = F.col("source_size") > 0
    plan = plan.withColumn("passes", F.when(some, F.floor(F.col("__budget") / F.col("source_size"))).otherwise(0).cast("long"))
    plan = plan.withColumn("__rest", F.col("__budget") - F.col("passes") * F.col("source_size")).drop("__budget")
    plan = stored(plan, "mix-targets")

    def ending(parts: DataFrame, order: str, *by: str) -> DataFrame:
        """The part in which the running sum reaches what is left of the budget."""
        upto = F.sum("words").over(Window.partitionBy(*by).orderBy(order)) - F.col("words")
        parts = parts.withColumn("__before", upto)
        return parts.where((F.col("__before") < F.col("__rest")) & (F.col("__rest") <= F.col("__before") + F.col("words")))

    rests = plan.where(F.col("__rest") > 0).select(F.col("__source").alias("__of"), "__rest")
    same = F.col("__source").eqNullSafe(F.col("__of"))
    last = ending(counts.join(rests, same), "__range", "__source")
    last = last.select("__of", F.col("__range").alias("__in"), (F.col("__rest") - F.col("__before")).alias("__rest"))
    inside = ranges.join(last, same & (F.col("__range") == F.col("__in"))).where(F.col("__size") > 0)
    inside = inside.groupBy("__source", "__place", "__rest").agg(F.sum("__size").alias("words"), F.count(F.lit(1)).alias("copies"))
    ends = ending(inside, "__place", "__source").select(
        F.col("__source").alias("__of"),
        F.col("__place").alias("end_place"),
        F.floor((F.col("__rest") - F.col("__before")) / F.col("copies")).cast("long").alias("end_words"),
    )
    # Stored, the plan has a known size: Spark sends it to the rows while it is small.
    return stored(plan.drop("__rest").join(ends, same, "left").drop("__of"), "mix-plan")


def mix(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to the ``placed`` rows ``source_size``, ``target``, ``passes`` (whole copies), ``part`` (words of one more) and ``taken``."""
    plan = plan.withColumnRenamed("__source", "__of")
    joined = rows.drop("source_size", "target", "passes", "part", "taken").join(plan, F.col("__source").eqNullSafe(F.col("__of")))
    part = F.when(F.col("__place") < F.col("end_place"), F.col("__size")).when(F.col("__place") == F.col("end_place"), F.col("end_words"))
    joined = joined.withColumn("part", F.coalesce(part, F.lit(0)).cast("long")).drop("__of", "end_place", "end_words")
    return joined.withColumn("taken", F.col("passes") * F.col("__size") + F.col("part"))


def mixed_texts(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source") -> DataFrame:
    """The mix itself: each row as often as it is taken, with the columns of ``docs``.

    Of the one row where a source's budget ends, the last copy keeps the words within the budget.
    """
    rows = placed(docs.select(id, text, source, F.struct("*").alias("__row")), id, text, source)
    taken = mix(rows.select(text, "__row", *NARROW), budgets(stored(rows.select(*NARROW), "mix-sizes"))).where(F.col("taken") > 0)
    whole = F.when(F.col("part") == F.col("__size"), F.col("passes") + 1).otherwise(F.col("passes"))
    cut = (F.col("part") > 0) & (F.col("part") < F.col("__size"))
    copies = F.concat(F.array_repeat(F.lit(False), whole.cast("int")), F.when(cut, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    words = F.split(F.btrim(F.col(text), F.lit(SPACES)), f"{SPACE_CLASS}+")
    body = F.when(F.col("__cut"), F.array_join(F.slice(words, F.lit(1), F.greatest(F.col("part"), F.lit(1)).cast("int")), " ")).otherwise(F.col(text))
    rows = taken.withColumn("__cut", F.explode(copies))
    return rows.select(*[body.alias(c) if c == text else F.col("__row")[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    rows = stored(placed(docs).select("doc_id", *NARROW), "mix-sizes")
    return mix(rows, budgets(rows)).select("doc_id", F.col("__size").alias("size"), "source_size", "target", "taken")
