"""Made-up texts with the oddities of real ones."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [f"{a}{b}{c}" for a in "bdfglmnprst" for b in ("a", "e", "io", "u") for c in ("n", "rk", "st", "ve", "ll")]


def prose(seed: int, words: int) -> str:
    """Invented words, different for each seed."""
    picker = random.Random(seed)
    return " ".join(picker.choice(VOCABULARY) for _ in range(words)) + "."


def odd_texts() -> list[str | None]:
    """Nulls, blanks, repeats, one very long text, and characters outside the basic plane."""
    same = prose(1, 60)
    return [
        None,
        "",
        " \t\n ",
        "one",
        same,
        same,
        same.upper(),
        prose(2, 30_000),
        "\n".join([prose(3, 9)] * 5),
        "na " * 400,
        "😀 naïve café bar baz " * 12,
        prose(4, 80),
        prose(5, 120),
    ]
