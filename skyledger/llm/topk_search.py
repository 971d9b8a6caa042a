"""Exact top-k search by inner product, pruned with statistics of vector segments."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (1, 4, 16)  # segments per vector, coarse to fine
PAIRS_AT_ONCE = 1 << 21  # query-row pairs whose bounds a task holds in memory


def quantise(vector: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x); NULL if the vector or a component is NULL or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(vector) > 0), F.transform(
        vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that a plain inner product of two
    such rows is at least the inner product of the vectors (Cauchy-Schwarz per segment)."""
    stats = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        width = np.sqrt(part.shape[1])
        stats += [part.mean(axis=1) * width, part.std(axis=1) * width]
    return np.stack(stats, axis=1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray,
                  row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, row id and score of each query's k best rows, ties to the smaller id.

    The k rows with the best coarse bounds are scored first.  A row whose bound
    lies below the worst of those scores cannot enter, so each finer level
    judges fewer pairs, and only the survivors are scored.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    own = query_ids[:, None] == row_ids[None, :]
    bound = segment_statistics(queries, LEVELS[0]) @ segment_statistics(rows, LEVELS[0]).T
    bound[own] = -np.inf
    first = np.argsort(-bound, axis=1, kind="stable")[:, :k]
    seed = np.einsum("qd,qkd->qk", queries, rows[first])
    seed[np.take_along_axis(own, first, axis=1)] = -np.inf
    least = seed.min(axis=1) if first.shape[1] == k else np.full(len(queries), -np.inf)
    slack = 1e-6 * (1 + np.abs(bound[~own]).max(initial=0))  # rounding in the bounds
    q, r = np.nonzero((bound >= least[:, None] - slack) & ~own)
    for level in LEVELS[1:]:
        a, b = segment_statistics(queries, level), segment_statistics(rows, level)
        keep = np.concatenate([np.einsum("pd,pd->p", a[q[i:i + 65536]], b[r[i:i + 65536]])
                               for i in range(0, len(q), 65536)] or [np.zeros(0)]
                              ) >= least[q] - slack
        q, r = q[keep], r[keep]
    score = np.concatenate([np.einsum("pd,pd->p", queries[q[i:i + 65536]], rows[r[i:i + 65536]])
                            for i in range(0, len(q), 65536)] or [np.zeros(0)])
    best = np.lexsort((r, -score, q))
    q, r, score = q[best], r[best], score[best]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], row_ids[r[place < k]], score[place < k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", rows_per_block: int = 16384,
          queries_per_block: int = 4096, least_blocks: int = 64) -> DataFrame:
    """The k rows with the highest integer inner product for each query row.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id.  A row is never its own query's answer, nor is another row with the
    same id.  Vectors that are NULL, empty or hold a NULL or non-finite
    component take no part, and vectors of different length never meet.

    Rows and queries are dealt into blocks of bounded size and every pair of
    blocks is one task-sized piece of work, so neither side has to fit in one
    task; each block returns k rows a query at most.
    """
    clean = (vectors.select(F.col(id_col).alias("id"), quantise(F.col(vector_col)).alias("v"),
                            is_query.alias("asks"))
             .where("v IS NOT NULL AND id IS NOT NULL").withColumn("dim", F.size("v")))
    total, asked = clean.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks = max(least_blocks, -(-total // rows_per_block))
    query_blocks = max(1, -(-asked // queries_per_block))

    def spread(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = clean.select("dim", "id", "v", spread(row_blocks).alias("rb"),
                        every(query_blocks).alias("qb"))
    queries = clean.where("asks").distinct().select(
        "dim", "id", "v", spread(query_blocks).alias("qb"), every(row_blocks).alias("rb"))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows, row_ids = np.stack(held["v"]), held["id"].to_numpy()
        step, parts = max(1, PAIRS_AT_ONCE // len(rows)), []
        for start in range(0, len(asking), step):
            part = asking.iloc[start:start + step]
            ids = part["id"].to_numpy()
            q, found, score = best_in_block(np.stack(part["v"]), ids, rows, row_ids, k)
            parts.append(pd.DataFrame({"query_id": ids[q], "vec_id": found, "score": score.astype("int64")}))
        return pd.concat(parts)

    keys = ["dim", "qb", "rb"]
    found = queries.groupBy(keys).cogroup(rows.groupBy(keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
