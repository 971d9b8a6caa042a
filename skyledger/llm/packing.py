"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.work import stored

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def load_encoding(ranks_file: str):
    """Byte-level BPE encoding from a file of base64 tokens and their ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut_into_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every document: id, piece, start, length and ids_crc32.

    A document is its token ids and `end_id`; a NULL text has only that.  Pieces
    hold `capacity` ids, but for the first, which holds what is left over.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            rows = []
            for key, text in batch.itertuples(index=False):
                ids = np.array([*encoding.encode_ordinary(text or ""), end_id], "<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(key, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids_crc32"])

    # Ids travel as text: beside a NULL, pandas would round long ones to floats.
    return docs.select(F.col(id_col).cast("string"), text_col).mapInPandas(
        cut, f"`{id_col}` string, piece int, start long, length long, ids_crc32 long").withColumn(
            id_col, F.col(id_col).cast(docs.schema[id_col].dataType))


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs, by two families of dual feasible functions.

    The first rounds lengths over capacity - t up to a whole bin and drops those
    under t; the second rounds to multiples of capacity / k.  Either maps every
    feasible bin to one of size at most `capacity`.
    """
    return bound_of_counts(np.bincount(lengths, minlength=capacity + 1), capacity)


def bound_of_counts(counts: np.ndarray, capacity: int) -> int:
    """The lower bound for `counts[n]` items of each length n."""
    sizes = np.arange(capacity + 1)
    best = 0.0
    for t in range(capacity // 2 + 1):
        best = max(best, (counts[t:capacity - t + 1] @ sizes[t:capacity - t + 1]) / capacity
                   + counts[capacity - t + 1:].sum())
    for k in range(1, 21):
        whole = (k + 1) * sizes % capacity == 0
        best = max(best, counts @ np.where(whole, sizes / capacity, (k + 1) * sizes // capacity / k))
    return int(np.ceil(best - 1e-9))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each length: longest first, into the fullest bin with room."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms, used, bins = 0, 0, np.empty(len(lengths), np.int64)  # rooms: bit r is set if r occurs
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number, used = capacity, used, used + 1
        bins[i] = number
        if room > length:
            open_bins[room - length].append(number)
            rooms |= 1 << (room - length)
    return bins


def repack(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Best-fit packing of one group of items, or its old bins if they are as few.

    A group whose old bins meet its lower bound is certified and keeps them.  Adds
    each bin's free room.
    """
    lengths, old = group["length"].to_numpy(), group["bin"].nunique()
    if old > lower_bound(lengths, capacity):
        bins = best_fit_decreasing(lengths, capacity)
        if bins.max() + 1 < old:
            first = pd.Series(group["item"].to_numpy()).groupby(bins).transform("min")
            group = group.assign(bin=first.to_numpy())
    return group[["item", "length", "bin"]].assign(
        room=capacity - group.groupby("bin")["length"].transform("sum"))


def pack(pieces: DataFrame, capacity: int = 1024, items_per_group: int = 50_000, least_groups: int = 24,
         least_gain: float = 0.001) -> DataFrame:
    """Add sequence_id and offset to pieces of at most `capacity` ids, in as few sequences as it can.

    Full pieces are sequences of their own.  The rest are packed best-fit
    decreasing in random groups.  Full bins then stay; the others exchange their
    items, whole bins at a time, in new and fewer groups, and are packed again; no
    round can need more sequences than the one before.  Rounds end when the
    lower bound of the whole table certifies the number of bins, when one group
    held all open bins, or when an exchange saved under `least_gain` of the bins.
    """
    numbered = stored(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    items = numbered.where(F.col("length") < capacity).select(
        "item", "length", F.col("item").alias("bin"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in items.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    bound, n = bound_of_counts(counts, capacity), int(counts.sum())
    final, full, last, turn = [], 0, n, 0
    groups = max(least_groups, -(-n // items_per_group))
    while n:
        packed = stored(items.groupBy(F.pmod(F.xxhash64("bin", F.lit(turn)), F.lit(groups)).alias("g"))
                        .applyInPandas(lambda group: repack(group, capacity),
                                       "item long, length long, bin long, room long"), "bins")
        is_open, names_bin = F.col("room") > 0, F.col("item") == F.col("bin")  # one item names its bin
        n, bins, closed = packed.agg(F.count_if(is_open), F.count_if(names_bin),
                                     F.count_if(names_bin & ~is_open)).first()
        total = full + bins
        if total <= bound or groups == 1 or turn and last - total < least_gain * total:
            final.append(packed.select("item", "bin"))
            break
        final.append(packed.where(~is_open).select("item", "bin"))
        items = packed.where(is_open).select("item", "length", "bin")
        full, last, turn = full + closed, total, turn + 1
        groups = -(-n // items_per_group)
    placed = numbered.where(F.col("length") >= capacity).select("item", F.col("item").alias("bin"))
    for part in final:
        placed = placed.unionByName(part)
    together = numbered.join(placed, "item").groupBy("bin").agg(
        F.sort_array(F.collect_list(F.struct("item", "length"))).alias("held"))
    before = F.aggregate(F.slice("held", 1, F.col("i")), F.lit(0).cast("long"),
                         lambda total, x: total + x["length"])
    offsets = together.select("bin", "held", F.posexplode("held").alias("i", "x")).select(
        F.col("x.item").alias("item"), F.col("bin").alias("sequence_id"), before.alias("offset"))
    return numbered.join(offsets, "item").drop("item")
