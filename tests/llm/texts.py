"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ("river stone apple market winter signal copper garden window letter mirror planet "
         "castle forest bridge candle rocket silver thunder velvet").split()


def prose(seed: int, length: int) -> str:
    """Words in random order; the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) * (draw.random() < 0.5) for _ in range(length))


def documents(spark, texts, partitions: int = 3):
    """A documents table from texts, or from (doc_id, text) pairs."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


ODD = [None, "", " \n\t ", "one", "Été über niño \U0001F600", "same text here", "same text here",
       "word " * 5000, "\n".join(["line"] * 30), prose(1, 3000)]
