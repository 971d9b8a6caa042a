"""Removal of word passages that already occurred earlier in a corpus, by partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rolling import (byte_values, mix, prefix_hashes, sliding_minimum, substring_hashes,
                                   window_hashes)
from skyledger.llm.work import stored, with_fixed

GRAM = 6  # words of the string whose smallest hash anchors a window
PLACE = np.uint64((1 << 30) - 1)  # bits of a packed hash that hold a word's position
PIECE_BYTES = 1 << 22  # text hashed at once
TREE_SUFFIXES = 500_000  # suffixes of one group of subtrees

_VALUES = byte_values(31)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_WHITE = r"[\x20\x09-\x0D]+"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts without NULLs, and where each text starts and ends."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or edges[-1] == edges[0]:
        return np.zeros(0, np.uint8), edges - edges[0]
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]


class Words:
    """The words of some texts: where they are, hashes of them, and the text each lies in."""

    def __init__(self, texts: pa.Array):
        self.data, edges = text_bytes(texts)
        solid = ~_SPACE[self.data]
        inner = edges[(edges > 0) & (edges < len(solid))]
        head, tail = solid.copy(), solid.copy()
        head[1:] &= ~solid[:-1]
        tail[:-1] &= ~solid[1:]
        head[inner] = solid[inner]
        tail[inner - 1] = solid[inner - 1]
        self.begin, self.end = np.flatnonzero(head), np.flatnonzero(tail) + 1
        self.owner = np.searchsorted(edges, self.begin, "right") - 1
        self.first = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.hashes = np.zeros(len(self.begin), np.uint64)
        cuts = np.unique(np.searchsorted(self.begin, [*range(0, len(solid), PIECE_BYTES), len(solid)]))
        for i, j in pairwise(cuts):
            low = self.begin[i]
            prefix = prefix_hashes(self.data[low:self.end[j - 1]], _VALUES)
            self.hashes[i:j] = substring_hashes(prefix, self.begin[i:j] - low, self.end[i:j] - low)
        self.prefix = prefix_hashes(np.arange(len(self.hashes)), self.hashes)

    def anchored_runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring windows of `length` words with one anchor: start, windows, anchor.

        A window's anchor is the smallest hash among its strings of GRAM words,
        the leftmost of equal ones, so equal windows have equal anchors.
        """
        grams = window_hashes(self.prefix, GRAM)
        packed = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        place = sliding_minimum(packed, length - GRAM + 1) & PLACE
        inside = np.flatnonzero(self.owner[:len(place)] == self.owner[len(self.owner) - len(place):])
        place = place[inside]
        new = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        return inside[new], np.diff(np.append(new, len(place))), grams[place[new].astype(np.int64)]


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about PIECE_BYTES of text, or one longer text."""
    for batch in batches:
        if batch.num_rows:
            part = text_bytes(batch["text"])[1][:-1] // PIECE_BYTES
            for i, j in pairwise([*np.unique(part, return_index=True)[1].tolist(), batch.num_rows]):
                yield batch.slice(i, j - i)


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values.astype(np.int64, copy=False).view(np.int64))
                                       for name, values in columns.items()})


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(batch["text"])
            if len(words.hashes) < length:
                continue
            start, windows, anchor = words.anchored_runs(length)
            owner = words.owner[start]
            local = start - words.first[owner]
            key = _numbers(batch, "text_key")[owner]
            spot = mix(key.view(np.uint64) + local.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield _rows(anchor=anchor.view(np.int64), spot=spot.view(np.int64), id=_numbers(batch, "id")[owner],
                        text_key=key, run=local << 32 | windows)

    return docs.select("id", "text_key", "text").mapInArrow(
        find, "anchor long, spot long, id long, text_key long, run long")


def _suffixes(marked: DataFrame, length: int) -> DataFrame:
    """Suffixes at the marked windows: their paths down the tree, and where they start.

    `top` has 32 bits each for the first 5 and 10 words of a suffix and `deep` 64
    bits for the first `length`, so sorting by both lays out the tree's nodes of
    these depths.  Of suffixes that agree in all three, a piece of text keeps
    the earliest and reports the others at once: a run of neighbouring `windows`
    is then one row with a NULL path.
    """
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, runs = Words(batch["text"]), batch["runs"]
            held = np.diff(runs.offsets.to_numpy())
            run = runs.flatten().to_numpy(zero_copy_only=False)
            size = run & 0xFFFFFFFF
            owner = np.repeat(np.repeat(np.arange(batch.num_rows), held), size)
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            local = np.repeat(run >> 32, size) + within
            at = local + words.first[owner]
            deep = window_hashes(words.prefix, length)[at]
            top = (window_hashes(words.prefix, 5)[at] >> np.uint64(32) << np.uint64(32)
                   | window_hashes(words.prefix, 10)[at] >> np.uint64(32))
            key, doc = _numbers(batch, "id")[owner], _numbers(batch, "text_key")[owner]
            spot = doc >> 32 << 32 | local
            order = np.lexsort((spot, key, deep, top))
            later, sooner = order[1:], order[:-1]
            again = np.zeros(len(order), bool)
            again[later] = (top[later] == top[sooner]) & (deep[later] == deep[sooner])
            opens = again & ~np.append(False, again[:-1] & (spot[1:] == spot[:-1] + 1) & (owner[1:] == owner[:-1]))
            size = np.diff(np.append(np.cumsum(again)[opens] - 1, np.count_nonzero(again)))
            rows = np.flatnonzero(~again | opens)
            windows = np.ones(len(order), np.int64)
            windows[opens] = size
            yield pa.RecordBatch.from_pydict({
                "top": pa.array(top[rows].view(np.int64), mask=again[rows]),
                "deep": pa.array(deep[rows].view(np.int64), mask=again[rows]),
                "id": pa.array(key[rows]), "spot": pa.array(spot[rows]), "windows": pa.array(windows[rows])})

    return marked.select("id", "text_key", "text", "runs").mapInArrow(
        grow, "top long, deep long, id long, spot long, windows long")


def _later_ones(suffixes: DataFrame) -> DataFrame:
    """Suffixes below a node of full depth, all but the earliest there.

    Range partitioning cuts the sorted suffixes into groups of subtrees of
    equal size: a common prefix is split at a deeper node, a rare one stays
    whole.  Only suffixes that agree over the full depth cannot part.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            top, deep = _numbers(batch, "top"), _numbers(batch, "deep")
            same = np.append((top[0], deep[0]) == last, (top[1:] == top[:-1]) & (deep[1:] == deep[:-1]))
            last = (top[-1], deep[-1])
            yield batch.select(["id", "spot"]).filter(pa.array(same))

    path = ["top", "deep"]
    groups = suffixes.count() // TREE_SUFFIXES + suffixes.sparkSession.sparkContext.defaultParallelism
    return (suffixes.repartitionByRange(groups, *path).sortWithinPartitions(*path, "id", "spot")
            .mapInArrow(walk, "id long, spot long"))


def _cut(marked: DataFrame, length: int) -> DataFrame:
    """Texts without the words of the windows in the runs `gone`, one space between the others."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, edges = Words(batch["text"]), text_bytes(batch["text"])[1]
            removed, kept = [], []
            for i, runs in enumerate(batch["gone"]):
                low, high = words.first[i:i + 2]
                run, depth = runs.values.to_numpy(), np.zeros(high - low + 1, np.int64)
                np.add.at(depth, run >> 32, 1)
                np.add.at(depth, (run >> 32) + (run & 0xFFFFFFFF) - 1 + length, -1)
                left = low + np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                text = np.append(words.data[edges[i]:edges[i + 1]], np.uint8(32))
                begin, end = words.begin[left] - edges[i], words.end[left] - edges[i]
                text[end] = 32
                inside = np.zeros(len(text) + 1, np.int8)
                inside[begin] += 1
                inside[end + 1] -= 1
                removed.append(int(high - low - len(left)))
                kept.append(text[np.cumsum(inside[:-1], dtype=np.int8) > 0][:-1].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "text_key", "n_removed", "kept"])

    return marked.select("id", "text_key", "text", "gone").mapInArrow(
        remove, "id long, text_key long, n_removed long, kept string")


def remove_repeated_words(docs: DataFrame, length: int = 20, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of `length` words that also starts earlier.

    Words are separated by ASCII white space and compared exactly; windows never
    cross rows.  Earlier means in a row with a smaller id, or before it in the
    same text.  Returns one row per row of `docs`: its id, n_words, n_removed,
    kept_sha256 (of the remaining words, joined by one space) and `kept`, those
    words (NULL where nothing was removed).

    A NULL text has no words; a NULL id comes before all others; rows that share
    id and text count as one, and of different texts with one id either may be
    the earlier.  Ids are whole numbers.

    Only suffixes that can have a partner enter the trees: those at windows
    whose anchor string occurs in another place too.  Exact copies of a text
    lose all words without a search.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("own_id"), F.coalesce(F.col(id_col), F.lit(-1 << 63)).alias("id"),
                        text.alias("text"), F.xxhash64(text).alias("text_key"))
    row = ["id", "text_key"]

    same = keyed.select(*row, F.unhex(F.md5("text")).alias("same"))
    first = stored(same.groupBy("same").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .where("first < last"), "copied-texts")
    copies = stored(same.join(first, "same").where("id > first").select(*row).distinct(), "copies")

    runs = _find_runs(keyed, length)
    # Stored, so that the join can split the rows of an anchor that is everywhere.
    shared = stored(runs.groupBy("anchor").agg(F.min("spot").alias("a"), F.max("spot").alias("b"))
                    .where("a < b").select("anchor"), "anchors")
    per_doc = (runs.join(shared, "anchor").select(*row, "run").groupBy(*row)
               .agg(F.collect_set("run").alias("runs")).join(copies, row, "left_anti"))
    marked = stored(keyed.select(*row, "text").join(per_doc, row).dropDuplicates(row), "marked-texts")

    suffixes = stored(_suffixes(marked, length), "suffixes")
    later = _later_ones(suffixes.where("top IS NOT NULL").drop("windows"))
    again = (suffixes.where("top IS NULL").select("id", "spot", "windows")
             .unionByName(later.withColumn("windows", F.lit(1).cast("long"))))
    run = F.shiftleft(F.col("spot"), 32).bitwiseOR(F.col("windows"))
    gone = again.groupBy("id", F.shiftright("spot", 32).alias("half")).agg(F.collect_list(run).alias("gone"))
    cut = _cut(marked.withColumn("half", F.shiftright("text_key", 32)).join(gone, ["id", "half"]), length)

    found = cut.unionByName(copies.select(*row, F.lit(None).cast("long").alias("n_removed"), F.lit("").alias("kept")))
    tidy = with_fixed(keyed, "tidy", F.trim(F.regexp_replace("text", _WHITE, " ")))
    spaces = F.char_length("tidy") - F.char_length(F.replace("tidy", F.lit(" "), F.lit("")))
    sizes = tidy.select("own_id", *row, F.sha2("tidy", 256).alias("whole"),
                        F.when(F.col("tidy") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"))
    copied = F.when(F.col("n_words") >= length, F.col("n_words")).otherwise(0)
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.coalesce("n_removed", copied))
    kept = F.when(F.col("n_removed") > 0, F.col("kept"))
    return sizes.join(found, row, "left").select(
        F.col("own_id").alias(id_col), "n_words", removed.alias("n_removed"), "kept", "whole").select(
        id_col, "n_words", "n_removed",
        F.when(F.col("n_removed") > 0, F.sha2("kept", 256)).otherwise(F.col("whole")).alias("kept_sha256"),
        kept.alias("kept"))
