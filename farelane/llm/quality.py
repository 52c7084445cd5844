"""Quality rules by weak supervision.

Each rule looks at one measure of a text and votes for "good", for "bad", or
abstains. No rule decides alone: expectation-maximisation estimates from the
agreement between rules how often each is right, and a text is kept when the
posterior probability that it is good, given all its votes, is high enough.

Everything runs as DataFrame expressions. The texts are measured once; the
estimation works on the counts of vote patterns, of which there are at most
``3 ** len(RULES)`` however large the table is.

Null and empty texts have no words: every measure is 0 and they fail the base
check. Repeated rows are measured and returned one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.tables import SPACE_CLASS, SPACES, read_table, stored

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_echoes"]
WINDOW = 8


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of ``text`` as long columns; other columns stay, unless they bear a measure's name.

    ``n_repeat_words`` counts the words that lie in an 8-word window found
    twice or more in the same text. Window hashes are built by doubling (1, 2,
    4, 8 words), so the work is linear in the text; only texts with a repeated
    hash sort their windows.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES or c == text]
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    has_word = lambda line: F.btrim(line, F.lit(SPACES)) != ""
    step = docs.select(
        *rest,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE_CLASS}+")).alias("__words"),
        F.filter(F.split(body, "\n"), has_word).alias("__lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(body, F.lit(r"[^\p{L}\p{M}\p{N}\s]")).cast("long").alias("n_marks"),
    )
    done = ["n_symbols", "n_upper", "n_marks"]
    step = step.select(
        *rest,
        *done,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.transform("__words", lambda w: F.xxhash64(w)).alias("__h"),
    )
    done += ["n_words", "word_chars", "n_lines", "n_dup_lines"]
    echo = F.filter("__h", lambda h, i: F.coalesce(F.get("__h", i - 1) == h, F.lit(False)))
    step = step.select(*rest, *done, "__h", F.size(echo).cast("long").alias("n_echoes"))
    done += ["n_echoes"]
    width = 1
    while width < WINDOW:
        left = F.slice("__h", F.lit(1), F.greatest(F.size("__h") - width, F.lit(0)))
        right = F.slice("__h", F.lit(1 + width), F.greatest(F.size("__h") - width, F.lit(0)))
        step = step.select(*rest, *done, F.zip_with(left, right, lambda a, b: F.xxhash64(a, b)).alias("__h"))
        width *= 2
    repeats = F.size(F.array_distinct("__h")) < F.size("__h")
    placed = F.transform("__h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    step = step.select(*rest, *done, F.when(repeats, F.sort_array(placed)).alias("__h"))
    same = lambda x, i: F.coalesce(F.get("__h", i)["h"] == x["h"], F.lit(False))
    again = F.filter("__h", lambda x, i: same(x, i - 1) | same(x, i + 1))
    step = step.select(*rest, *done, F.sort_array(F.transform(again, lambda x: x["i"])).alias("__h"))
    covered = F.transform("__h", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("__h", k + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return step.select(*rest, *done, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than 30% of the words lie in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _vote(value: Column, good_below: float, bad_above: float) -> Column:
    return F.when(value > bad_above, -1).when(value < good_below, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes by rule name: 1 for good, -1 for bad, 0 to abstain."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    mean = chars / words
    return {
        "symbols": _vote(F.col("n_symbols") / chars, 0.02, 0.06),
        "capitals": _vote(F.col("n_upper") / chars, 0.15, 0.4),
        "punctuation": _vote(F.col("n_marks") / chars, 0.06, 0.12),
        "repeated_words": _vote(F.col("n_repeat_words") / words, 0.1, 0.3),
        "echoes": _vote(F.col("n_echoes") / words, 0.1, 0.3),
        "repeated_lines": _vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.5),
        "word_length": F.when((mean < 2) | (mean > 14), -1).when((mean > 3) & (mean < 10), 1).otherwise(0),
        "length": F.when(F.col("n_words") < 20, -1).when(F.col("n_words") >= 50, 1).otherwise(0),
    }


def _weights(on_good: float, on_bad: float) -> list[float]:
    return [math.log((1 - on_good) / (1 - on_bad)), 0.0, math.log(on_good / on_bad)]


def estimate(voted: DataFrame, n_rules: int, rounds: int = 10) -> tuple[float, list[float]]:
    """Log-odds of "good", and what each vote of each rule adds to them (bad, abstain and good vote by rule).

    Each rule has two rates: how often it votes "good" on good texts and how
    often on bad ones. A bad text has one or two defects and passes the other
    rules, so a good vote says little and a bad vote much. A round is one
    aggregate over the vote patterns: posteriors of the patterns (E) and the
    rates (M). A rule that misfires on many good texts loses weight. Its rate on
    good texts stays at a half or more and its rate on bad ones no higher than
    that, so a rule never turns into its opposite.
    """
    patterns = stored(voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")), "vote-patterns").coalesce(1)
    prior, weights = math.log(0.8 / 0.2), _weights(0.98, 0.7) * n_rules
    for _ in range(rounds):
        split = patterns.select("n", posterior(prior, weights).alias("good"), F.posexplode("votes").alias("rule", "vote"))
        sums = split.groupBy("rule", "vote").agg(F.sum(F.col("n") * F.col("good")).alias("good"), F.sum("n").alias("n")).collect()
        good = {(r["rule"], r["vote"]): r["good"] for r in sums}
        bad = {(r["rule"], r["vote"]): r["n"] - r["good"] for r in sums}
        first = [sum(part.get((0, v), 0) for v in (-1, 0, 1)) for part in (good, bad)]
        if not sum(first):
            break
        share = min(max(first[0] / sum(first), 0.5), 0.98)
        prior, weights = math.log(share / (1 - share)), []
        for rule in range(n_rules):
            up, down = good.get((rule, 1), 0), good.get((rule, -1), 0)
            on_good = min(max((up + 98) / (up + down + 100), 0.5), 0.999)
            up, down = bad.get((rule, 1), 0), bad.get((rule, -1), 0)
            on_bad = min(max((up + 7) / (up + down + 10), 0.05), 0.95, on_good)
            weights += _weights(on_good, on_bad)
    return prior, weights


def posterior(prior: float, weights: list[float]) -> Column:
    """Probability that a row with these ``votes`` is good."""
    added = F.transform("votes", lambda v, i: F.get(F.lit(weights), 3 * i + v + 1))
    return 1 / (1 + F.exp(-F.aggregate(added, F.lit(prior), lambda a, x: a + x)))


def judge(docs: DataFrame, text: str = "text", drop_text: bool = False, threshold: float = 0.5) -> DataFrame:
    """Add the measures, ``base_failed``, ``quality`` (posterior probability) and ``kept``.

    With ``drop_text`` the texts are left out as soon as they are measured.
    """
    measured = measure(docs, text)
    measured = stored(measured.drop(text) if drop_text else measured, "text-measures")
    votes = list(rules().values())
    voted = measured.drop("base_failed", "quality", "kept").withColumn("votes", F.array(*votes))
    quality = posterior(*estimate(voted, len(votes)))
    judged = voted.withColumns({"base_failed": base_failed(), "quality": quality}).drop("votes")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures, posterior quality and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return judge(docs, drop_text=True).select(*columns)
