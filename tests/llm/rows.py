"""Small document tables for the tests.  All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, key string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(2, 8))) for _ in range(n)]


def prose(seed: int, n: int = 120) -> str:
    """``n`` made-up words in lines of 20."""
    all_ = words(seed, n)
    return "\n".join(" ".join(all_[i:i + 20]) + "." for i in range(0, n, 20))


def table(spark, texts, **columns):
    """Documents numbered from 0; ``rank`` and ``key`` are columns of the caller's own."""
    n = len(texts)
    rows = [(i, t, columns.get("lang", ["en"] * n)[i], columns.get("source", ["a"] * n)[i], len(t or ""), 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "one two three", "é ß 日本 😀 words here", "a\n\n\nb", "x" * 5000, "same same same same same same"]
