"""Near-duplicate texts by BagMinHash bands and exact multiset similarity."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bag_minhash import bag_similarity, band_keys, shingle_bag, signatures
from skyledger.llm.components import connected_components
from skyledger.llm.rolling import mix
from skyledger.llm.work import discard, stored

# Texts are signed, or compared, together until they hold about so many shingles.
BLOCK_SHINGLES = 200_000
# Small buckets are compared together until they hold about so many.
SMALL_BLOCK = 25_000
# A text takes room in a block like so many shingles, besides its own.
TEXT_COST = 100
# Shared shingles are counted so many at a time.
COLUMNS = 4096


def _bands(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [shingle_bag(text) for text in batch["text"]]
            block = np.cumsum([len(bag[0]) for bag in bags]) // BLOCK_SHINGLES
            keys = [band_keys(signatures(bags[start:end], bands * rows), rows)
                    for start, end in pairwise([*np.unique(block, return_index=True)[1], len(bags)])]
            keys = [key if len(bag[0]) else key[:0] for bag, key in zip(bags, chain.from_iterable(keys))]
            yield pd.DataFrame({"id": batch["id"], "node": batch["node"], "bands": keys})

    return texts.mapInPandas(sign, "id long, node binary, bands array<long>")


def _star_pairs(entries: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's centre: the text that shares most buckets."""
    size = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = entries.join(size, "band")
    fame = shared.groupBy("node").agg(F.sum("n").alias("fame"))
    centre = shared.join(fame, "node").groupBy("band").agg(
        F.max(F.struct("fame", "node"))["node"].alias("a"))
    return (shared.join(centre, "band").where(F.col("node") != F.col("a"))
            .select("a", F.col("node").alias("b"), "band"))


def _numbered_shingles(text: str) -> np.ndarray:
    """A text's shingles with repeats told apart, so that shared shingles can be counted as a set."""
    hashes, counts = shingle_bag(text)
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(hashes, counts) + repeat.astype(np.uint64)).view(np.int64)


def _alike(shingles: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """For every text in `left` and `right`: is their similarity at least `threshold`?"""
    sizes = np.array([len(s) for s in shingles])
    _, column, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = np.repeat(np.arange(len(sizes)), sizes)[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column)
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sizes), COLUMNS), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has[left] @ has[right].T
    return common / (sizes[left][:, None] + sizes[right] - common.astype(float)) >= threshold


def _links_between_classes(entries: DataFrame, roots: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """Links of all texts of different classes that share a bucket.

    A bucket's texts are dealt into blocks, and every two blocks are compared in
    a task of their own, except two of one class.  Small buckets share a block.
    """
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "shingles": [_numbered_shingles(t) for t in batch["text"]]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right = np.flatnonzero(group["block"] == group["x"]), np.flatnonzero(group["block"] == group["y"])
        a, b = np.nonzero(_alike(list(group["shingles"]), left, right, threshold))
        node, root = group["node"].to_numpy(), group["root"].to_numpy()
        a, b = left[a], right[b]
        other = root[a] != root[b]
        return pd.DataFrame({"a": node[a[other]], "b": node[b[other]]})

    classed = entries.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    mixed = classed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rest = stored(classed.join(mixed.select("band"), "band"), "rest")
    shingles = stored(bodies.join(rest.select("node").distinct(), "node").mapInPandas(
        number, "node binary, shingles array<long>"), "shingles")
    sized = rest.join(shingles.select("node", (F.size("shingles") + TEXT_COST).alias("size")), "node")
    total = stored(sized.groupBy("band").agg(F.sum("size").alias("total")), "sizes")
    small = total.where(F.col("total") < SMALL_BLOCK).agg(F.sum("total")).first()[0] or 0
    place = F.when(F.col("total") < SMALL_BLOCK, F.pmod("band", F.lit(small // SMALL_BLOCK + 1))).otherwise(F.col("band"))
    placed = stored(sized.join(total, "band").select(place.alias("place"), "node", "root", "size").distinct(), "placed")
    # A class that fills a block has blocks of its own; the others of a bucket share theirs.
    weight = placed.groupBy("place", "root").agg(F.sum("size").alias("size")).select(
        "place", "root", "size", F.when(F.col("size") >= BLOCK_SHINGLES, F.col("root")).alias("own"))
    blocks = weight.groupBy("place", "own").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    dealt = stored(
        placed.drop("size").join(weight.drop("size"), ["place", "root"]).alias("t")
        .join(blocks.alias("s"), (F.col("t.place") == F.col("s.place")) & F.col("t.own").eqNullSafe(F.col("s.own")))
        .select("t.place", "node", "root", "t.own",
                F.xxhash64("t.own", F.pmod(F.xxhash64("node"), "blocks")).alias("block")), "dealt")
    block = dealt.select("place", "own", "block").distinct()
    two = (block.select("place", F.col("own").alias("own_x"), F.col("block").alias("x"))
           .join(block.select("place", F.col("own").alias("own_y"), F.col("block").alias("y")), "place")
           .where("x <= y AND (own_x IS NULL OR own_y IS NULL OR own_x != own_y)")
           .select("place", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block")))
    found = stored(dealt.drop("own").join(two, ["place", "block"]).join(shingles, "node")
                   .groupBy("place", "x", "y").applyInPandas(compare, "a binary, b binary").distinct(), "links")
    discard(rest, shingles, total, placed, dealt)
    return found


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 4,
                           turns: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of near-duplicates for every row of `docs`: its id and class_id.

    Texts are linked if their bags of five-word shingles have a weighted Jaccard
    similarity of at least `threshold`; a class is a connected component, named
    by its smallest id.  Equal texts, empty ones included, are always in one
    class and enter the search once.  A NULL text is a class of its own.

    Texts that agree in one of `bands` bands of a BagMinHash signature meet in a
    bucket.  With 20 bands of 4, a pair at 0.8 misses all of them once in
    37,000 times.  A bucket's members are compared with its centre, the text
    with the most company in all buckets; those unlike the centre are compared
    anew with a centre of their own in the next turn.  These turns only join most
    texts cheaply.  Where a bucket then still holds several classes, every two of
    its texts that are in different classes are compared, whatever its size, so no
    link between texts that share a bucket is lost.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text_col)).alias("node"),
                        F.col(text_col).alias("text"))
    signed = stored(_bands(keyed.where("text IS NOT NULL"), bands, rows), "signatures")
    texts = signed.groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    every = stored(texts.select("node", "id", F.explode("bands").alias("band")), "entries")
    crowded = every.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    entries = stored(every.join(crowded, "band"), "entries")
    discard(every)
    bodies = stored(keyed.join(entries.select("node", "id").distinct(), ["node", "id"])
                    .select("node", "text"), "texts")

    def similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([bag_similarity(shingle_bag(a), shingle_bag(b))
                             for a, b in zip(left, right)], dtype=float)

    alike = F.pandas_udf(similarity, "double")

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(
            pairs.join(bodies.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(bodies.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .where(alike("text_a", "text_b") >= threshold).select("a", "b"), "links")

    waiting, links, used = entries.select("node", "band"), None, []
    for turn in range(turns):
        pairs = stored(_star_pairs(waiting), "pairs")
        found = linked(pairs.select("a", "b").distinct())
        used += [pairs, found]
        links = found if links is None else links.union(found)
        if turn < turns - 1:
            waiting = (pairs.join(found, ["a", "b"], "left_anti")
                       .select(F.col("b").alias("node"), "band"))
    roots = connected_components(links)
    found = _links_between_classes(entries.select("node", "band"), roots, bodies, threshold)
    roots = connected_components(links.union(found))
    discard(entries, bodies, found, *used)
    member = signed.select("id", "node").join(roots, "node", "left").select(
        "id", F.coalesce("root", "node").alias("root"))
    named = member.groupBy("root").agg(F.min("id").alias("class_id"))
    return (member.join(named, "root").select("id", "class_id")
            .union(keyed.where("text IS NULL").select("id", F.col("id").alias("class_id")))
            .withColumnRenamed("id", id_col))
