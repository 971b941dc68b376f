"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def documents(spark, texts: dict, **more):
    """A documents table; ``more`` adds constant columns."""
    rows = [(i, t, "en", f"site{i % 7}" if i is not None else None, len(t or "")) for i, t in texts.items()]
    df = spark.createDataFrame(rows, DOCS)
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit(value) for name, value in more.items()}) if more else df
