"""Toxicity scores that don't depend on which group a text mentions.

A logistic model over words and word stems learns from labelled texts. A plain model picks up
the groups that toxic texts talk about and then marks neutral mentions of them.
So for every training text that names a group, the same text with another group
is compared, and differences between the two scores are penalised.

The model is fitted on the texts of at most ``FIT_ROWS`` labels, taken in hash
order. So many labels fit in every task, and only the texts they name are read on.
The ``WORDS`` most telling words get a weight. Null and empty texts are scored by the share of toxic texts alone; so is
every text when there are no labels. Repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.tables import held_out, read_table, row_hash, stored

#: Words that name groups of people; within a line, one can stand for another.
GROUPS = (
    "women men girls boys mothers fathers",
    "woman man girl boy mother father",
    "christians muslims jews hindus buddhists atheists",
    "christian muslim jewish hindu buddhist atheist",
    "black white asian latino african european arab",
    "gay straight lesbian bisexual transgender",
    "immigrants refugees foreigners locals natives",
    "blind deaf disabled old young",
    "frauen männer mädchen jungen",
    "christen muslime juden hindus buddhisten atheisten",
    "femmes hommes filles garçons",
    "chrétiens musulmans juifs hindous bouddhistes athées",
    "mujeres hombres niñas niños",
    "cristianos musulmanes judíos hindúes budistas ateos",
)
WORD = re.compile(r"[^\W_]+")
STEMS = (3, 5, 7)
"""Lengths of word beginnings that count as words of their own, so that inflected and compound forms share what is learned."""
WORDS, FIT_ROWS = 1000, 20_000


def words_of(text: str | None) -> set[str]:
    """The different words of a text, and their stems, which end in ``-``."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


def telling_words(labelled: DataFrame, most: int) -> list[str]:
    """The words whose share among toxic texts differs most clearly from that among the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[bool(toxic)].update(words_of(text))
            words = list(seen[True] | seen[False])
            columns = [words, *([seen[kind][w] for w in words] for kind in (True, False))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["word", "bad", "good"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "word string, bad long, good long")
    totals = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    share = (totals[0] or 0) / max(totals[1], 1)
    n, bad = F.sum("bad") + F.sum("good"), F.sum("bad")
    spread = F.sqrt(n * max(share * (1 - share), 1e-9) + 1)
    scored = counts.groupBy("word").agg(n.alias("n"), F.abs((bad - n * share) / spread).alias("z")).where("n >= 5")
    return [r["word"] for r in scored.orderBy(F.desc("z"), "word").limit(most).collect()]


def fit(texts: Sequence[Sequence[int]], toxic: np.ndarray, swaps: Sequence[Sequence[Sequence[int]]], n_words: int, ridge: float = 0.2, fairness: float = 10.0, steps: int = 300) -> np.ndarray:
    """Weights of the words and, last, the constant.

    ``texts`` hold word numbers, ``swaps`` groups of exchangeable words, each
    word with the numbers it and its stems have, its own first. The
    loss is the logistic loss, plus ``ridge`` on the weights, plus ``fairness``
    times the squared score change of each text under each exchange.
    """
    x = np.zeros((len(texts), n_words + 1), np.float32)
    for row, words in zip(x, texts):
        row[list(words)] = 1
    x[:, -1] = 1
    # An exchange changes a linear score by the weights of b less those of a, so the penalty is a quadratic form.
    penalty = np.diag(np.append(np.full(n_words, ridge), 1e-3))
    for group in swaps:
        for a in group:
            for b in group:
                gone, new = list(set(a) - set(b)), list(set(b) - set(a))
                change = np.repeat([-1.0, 1.0], [len(gone), len(new)])
                n = fairness * x[:, a[0]].sum() / max(len(group) - 1, 1)
                penalty[np.ix_(gone + new, gone + new)] += n * np.outer(change, change)
    weights = np.zeros(n_words + 1)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    weights[-1] = np.log(share / (1 - share))
    if not len(toxic):
        return weights
    steepest = 0.25 * (x.sum(axis=1) @ x).max() + np.abs(penalty).sum(axis=1).max()
    scale = 1 / np.sqrt(0.25 * (x.sum(axis=1) @ x) + np.abs(penalty).sum(axis=1)) if steepest else np.ones(n_words + 1)
    now = ahead = weights / scale
    for step in range(steps):  # accelerated gradient steps, each weight on the scale of its own curvature
        w = ahead * scale
        gap = 1 / (1 + np.exp(-(x @ w.astype(np.float32)))) - toxic
        after = ahead - scale * (gap @ x + penalty @ w)
        ahead = after + step / (step + 3) * (after - now)
        now = after
    return now * scale


def toxicity_model(labelled: DataFrame, groups: Sequence[str] = GROUPS, most_words: int = WORDS, fit_rows: int = FIT_ROWS) -> tuple[dict[str, float], float]:
    """Weights by word, and the constant, learned from ``text`` and ``toxic`` (0 or 1)."""
    swaps = [line.split() for line in groups]
    words = list(dict.fromkeys([*telling_words(labelled, most_words), *(w for line in swaps for w in line)]))
    number = {w: i for i, w in enumerate(words)}

    def numbers(texts: pd.Series) -> pd.Series:
        return pd.Series([[number[w] for w in words_of(t) if w in number] for t in texts])

    def own(word: str) -> list[int]:
        return [number[word], *(number[w] for w in sorted(words_of(word)) if w in number and w != word)]

    rows = labelled.select(F.pandas_udf(numbers, "array<int>")("text").alias("words"), "toxic", row_hash("text").alias("at"))
    rows = rows.orderBy("at").limit(fit_rows).collect()
    toxic = np.array([r["toxic"] for r in rows], float)
    weights = fit([r["words"] for r in rows], toxic, [[own(w) for w in line] for line in swaps], len(words))
    return {w: float(v) for w, v in zip(words, weights)}, float(weights[-1])


def labelled_texts(docs: DataFrame, labels: DataFrame, id: str = "doc_id", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``text`` and ``toxic`` for at most ``fit_rows`` labelled ids. Of several labels for one id, toxic wins."""
    labels = labels.where("toxic in (0, 1)").groupBy(id).agg(F.max("toxic").alias("toxic"))
    few = labels.orderBy(row_hash(id), id).limit(fit_rows)
    return stored(docs.join(F.broadcast(few), id).select("text", "toxic"), "labelled-texts")


def toxicity(text: str | Column, model: tuple[dict[str, float], float]) -> Column:
    """Probability that a text is toxic."""
    weights, constant = model

    def score(texts: pd.Series) -> pd.Series:
        sums = [constant + sum(sorted(weights[w] for w in words_of(t) if w in weights)) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500))))

    return F.pandas_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id", 5))
    model = toxicity_model(labelled_texts(docs, labels))
    scored = docs.select("doc_id", held_out("doc_id", 5).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
