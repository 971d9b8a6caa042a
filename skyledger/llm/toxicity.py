"""Toxicity classifier: averaged subword embeddings under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS  # rows of the embedding table
ORDERS = (3, 4, 5, 6)  # characters of a subword, word edges included
HARMLESS = -7.0  # bias, and so the logit of every text, where nothing could be learned
SPAN_WORDS = 8  # words whose subwords are averaged together


def alphanumeric_table() -> np.ndarray:
    """True at the code of every letter and digit."""
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)


def subwords(text: str | None, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all subwords of a text, and the span of words each lies in."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[0], np.where(known[codes], codes, 0), [0]]).astype(np.uint64)
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    edge = codes == 0
    at = np.arange(len(codes))
    last_edge = np.maximum.accumulate(np.where(edge, at, -1))
    span = (np.cumsum(edge) - 1) // SPAN_WORDS
    rows, spans, h = [], [], codes
    for n in range(2, max(ORDERS) + 1):
        h = h[:-1] * np.uint64(0x100000001B3) + codes[n - 1:] * np.uint64(0x9E3779B97F4A7C15)
        if n in ORDERS and len(h):
            inside = last_edge[n - 2:len(codes) - 1] <= at[:len(h)]  # an edge only at either end
            x = h[inside]
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
            rows.append((x >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            spans.append(span[:len(h)][inside].astype(np.int32))
    if not rows:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate(rows), np.concatenate(spans)


def span_means(rows: np.ndarray, spans: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean subword weight of every span that has subwords."""
    n = np.bincount(spans)
    return np.bincount(spans, weights=weights[rows])[n > 0] / n[n > 0]


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Two-class softmax of the logit difference."""
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def train(texts: list[str], labels: np.ndarray, dimensions: int = 8, epochs: int = 40,
          seed: int = 0) -> tuple[np.ndarray, float]:
    """Subword weights and bias from texts labelled 0 or 1.

    Embeddings and softmax are learned together by stochastic gradient descent.
    A text is judged by its most toxic span, so in every epoch that span alone
    stands for it.  Returned are the embeddings already multiplied by the
    softmax weights: one number for each subword.

    Without texts of both labels there is nothing to tell them apart by, and no
    text is called toxic.
    """
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, dimensions))
    softmax, bias, seen = rng.normal(0, 0.3, dimensions), -1.0, np.full(BUCKETS, 1e-8)
    if len(set(labels.tolist())) < 2:
        return np.zeros(BUCKETS), HARMLESS
    known, rows, size, owner = alphanumeric_table(), [], [], []
    for i, text in enumerate(texts):
        r, s = subwords(text, known)
        if len(r):
            rows.append(r[np.argsort(s, kind="stable")])
            size.append(np.unique(s, return_counts=True)[1])
            owner.append(np.full(len(size[-1]), i))
    if len({labels[of[0]] for of in owner}) < 2:
        return np.zeros(BUCKETS), HARMLESS
    rows, size, owner = map(np.concatenate, (rows, size, owner))
    start = np.concatenate([[0], np.cumsum(size)])
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    for epoch in range(epochs):
        weights = (table @ softmax).astype(np.float32)
        logits = np.concatenate([  # in blocks, which bounds the memory
            np.add.reduceat(weights[rows[start[i]:start[min(i + 8192, len(size))]]],
                            start[i:min(i + 8192, len(size))] - start[i])
            for i in range(0, len(size), 8192)]) / size
        worst = np.lexsort((-logits, owner))[first] if epoch else np.arange(0, len(size), 7)
        for batch in np.array_split(rng.permutation(worst), 12):
            if not len(batch):
                continue
            used = np.concatenate([rows[start[i]:start[i + 1]] for i in batch])
            of = np.repeat(np.arange(len(batch)), size[batch])
            mean = np.stack([np.bincount(of, weights=table[used, d], minlength=len(batch))
                             for d in range(dimensions)], 1) / size[batch][:, None]
            error = sigmoid(mean @ softmax + bias) - labels[owner[batch]]
            rare, where = np.unique(used, return_inverse=True)
            slope = np.bincount(where, weights=(error / size[batch])[of])
            seen[rare] += slope ** 2
            table[rare] -= 0.3 * (slope / np.sqrt(seen[rare]))[:, None] * softmax
            softmax = softmax - 0.1 * error @ mean / len(batch)
            bias -= 0.1 * error.mean()
    return table @ softmax, float(bias)


def fit(docs: DataFrame, labels: DataFrame, texts_per_class: int = 1000, seed: int = 3,
        id_col: str = "doc_id") -> tuple[np.ndarray, float]:
    """Train on a random sample of about `texts_per_class` documents of each label.

    `labels` has the documents' ids and toxic; rows with a NULL label teach
    nothing.  The sample is drawn from the labels, by a hash of the id, so that
    only its own texts are fetched.
    """
    known = labels.where("toxic IS NOT NULL").select(id_col, F.col("toxic").cast("int").alias("toxic")).distinct()
    count = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(count) < 2:
        return train([], np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in count.items() for x in (k, min(1.0, texts_per_class / n))])
    drawn = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 30)) < share[F.col("toxic")] * (1 << 30)
    rows = docs.select(id_col, "text").join(F.broadcast(known.where(drawn)), id_col).collect()
    rows.sort(key=lambda r: (r[id_col], r["text"] or ""))
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows]))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float],
                   text_col: str = "text") -> DataFrame:
    """Add `score`, the probability of label 1 for the most toxic span of the whole text.

    A NULL or empty text, or one without letters and digits, gets the score of
    an average-free span: the bias alone.  A column named score is replaced.
    """
    weights, bias = docs.sparkSession.sparkContext.broadcast(model[0].astype(np.float32)), model[1]

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = alphanumeric_table()
        for texts in batches:
            yield pd.Series([sigmoid(span_means(*subwords(t, known), weights.value).max(initial=-np.inf)
                                     + bias) if t and t.strip() else sigmoid(bias) for t in texts], dtype=float)

    return docs.withColumn("score", F.pandas_udf(score, "double")(F.col(text_col)))
