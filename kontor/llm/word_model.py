"""Word probabilities from counts with one added to each: a baseline for language models.

A text is its words in lower case (A-Z) and one end mark. Null texts are the end
mark alone. Words that were never learned count as seen zero times. With nothing
learned every word has probability one.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.language_model import canonical
from kontor.llm.storage import stored
from kontor.llm.workers import send_package

END = ""  # no word is empty
FREQUENT = 50_000  # words looked up in a broadcast table; all others are joined
LONGEST = 64  # characters of a word in that table, which bounds its size


def tokens(text: str | None) -> list[str]:
    """The words of a text and the end mark."""
    shown = canonical(text)[:-1].decode()
    return [*shown.split(" "), END] if shown else [END]


def word_counts(texts: DataFrame) -> DataFrame:
    """token and c, its number in all rows of ``texts`` (column text)."""

    def count(batches):
        import pandas as pd

        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(tokens(text))
            yield pd.DataFrame({"token": found.keys(), "c": found.values()})

    return texts.mapInPandas(count, "token string, c long").groupBy("token").agg(F.sum("c").alias("c"))


def word_scores(learned: DataFrame, df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_tokens, n_known, train_tokens and base_score of each row of ``df``; ``key`` must be unique.

    Frequent words make up most of the text and are looked up in place; only the
    rare ones are shuffled to the table of all counts.
    """
    send_package(df.sparkSession)
    counts = stored(word_counts(learned.select(F.col(text).alias("text"))), "word-counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    top = counts.filter(F.length("token") <= LONGEST).orderBy(F.desc("c"), "token").limit(FREQUENT).collect()
    frequent = df.sparkSession.sparkContext.broadcast({row["token"]: row["c"] for row in top})

    def look_up(batches):
        import math

        import pandas as pd

        logs = {token: math.log10(c + 1) for token, c in frequent.value.items()}
        for batch in batches:
            rows = []
            for row_key, text in zip(batch["key"], batch["text"]):
                words = tokens(text)
                found = [logs.get(word) for word in words]
                rare = [word for word, log in zip(words, found) if log is None]
                rows.append((row_key, len(words), len(words) - len(rare), math.fsum(filter(None, found)), rare))
            yield pd.DataFrame(rows, columns=["key", "n_tokens", "n_known", "logs", "rare"])

    shown = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    looked_up = stored(shown.mapInPandas(look_up, "key long, n_tokens long, n_known long, logs double, rare array<string>"), "words")
    rare = looked_up.select("key", F.explode("rare").alias("token")).join(counts, "token")
    extra = rare.groupBy("key").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("more_logs"))
    unseen = F.log10(F.lit(float(total["n"] + total["v"] + 1)))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return looked_up.drop("rare").join(extra, "key", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * unseen).alias("base_score"),
    )
