"""Built rows for the corpus tests."""

from __future__ import annotations

import random


def words(n: int, seed: int) -> list[str]:
    """``n`` invented words, so that nothing repeats by chance."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghiklmnoprstuvwz", k=rng.randint(3, 9))) for _ in range(n)]


def documents(spark, rows):
    """(doc_id, text) with columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "x", 1, None) for i, t in rows], "doc_id long, text string, digest string, key int, label int")


def by_id(df, column: str = "doc_id") -> dict:
    return {r[column]: r for r in df.collect()}


ODD_TEXTS = [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (6, "é🙂 漢字▁ x"), (7, "long " * 30_000)]
