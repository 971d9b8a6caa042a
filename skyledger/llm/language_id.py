"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """True at the code of every letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of letters, words being padded by one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[0], np.where(letters[codes], codes, 0), [0]]).astype(np.int64)
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    pairs = codes[:-1] << 21 | codes[1:]
    grams = np.concatenate([codes[codes > 0], pairs[pairs > 0],
                            (pairs[:-1] << 21 | codes[2:])[codes[1:-1] > 0]])
    return np.unique(grams, return_counts=True)


def profile(text: str | None, letters: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by code."""
    grams, counts = ngram_counts(text, letters)
    return grams[np.lexsort((grams, -counts))[:size]]


def fit_profiles(labelled: DataFrame, size: int = 400, docs_per_language: int = 1000,
                 seed: int = 7) -> dict[str, np.ndarray]:
    """Profile of each language in `lang`, from whole texts of a random sample.

    The sample holds about `docs_per_language` rows of each language (all, if
    it has fewer).  Rows with a NULL text or language teach nothing.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    total = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, docs_per_language / n)
                                    for k, n in total.items()}, seed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams, counts = ngram_counts(text, letters)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (sample.mapInPandas(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= size)
           .orderBy("lang", "rank").collect())
    return {k: np.array([r["gram"] for r in top if r["lang"] == k], np.int64)
            for k in sorted({r["lang"] for r in top})}


def out_of_place(grams: np.ndarray, order: np.ndarray, ranks: np.ndarray, size: int) -> float:
    """Mean distance, as a share of `size`, between ranks in a text and in a language.

    `order` holds the language's n-grams sorted by code, `ranks` their ranks.  An
    n-gram that the language lacks counts as `size` places out.
    """
    at = np.minimum(np.searchsorted(order, grams), len(order) - 1)
    away = np.abs(ranks[at] - np.arange(len(grams)))
    return float(np.where(order[at] == grams, away, size).mean() / size)


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text",
                       size: int = 400) -> DataFrame:
    """Add `lang_pred` and `score` (1 minus the distance to that language) to every row.

    A text that is NULL or has no letters gets `und` and score 0, as does every
    text when there are no profiles; equal distances go to the first language
    by name.  Columns of those two names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    languages = [(k, np.sort(v), np.argsort(v, kind="stable"))
                 for k, v in sorted(profiles.items()) if len(v)]

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for texts in batches:
            found = []
            for text in texts:
                grams = profile(text, letters, size)
                found.append(min(((out_of_place(grams, order, ranks, size), k)
                                  for k, order, ranks in languages), default=(1.0, UNDETERMINED))
                             if len(grams) else (1.0, UNDETERMINED))
            yield pd.DataFrame({"lang_pred": [k for _, k in found],
                                "score": [1 - d for d, _ in found]})

    judged = F.pandas_udf(predict, "lang_pred string, score double")
    return kept.withColumn("_guess", judged(F.col(text_col))).select(
        *[kept[c] for c in kept.columns], "_guess.*")
