"""Removal of byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rolling import (byte_values, prefix_hashes, sliding_minimum, substring_hashes,
                                   window_hashes)
from skyledger.llm.work import stored

GRAM = 64  # bytes of the substring whose smallest hash names a window
CHUNK = 1 << 20  # window starts handled at once, so that long texts need little memory
VERIFIED_AT_ONCE = 1 << 14  # pairs of equal strings compared byte by byte at once

_VALUES, _CHECK_VALUES = byte_values(21), byte_values(22)

RUN = "start long, windows long, anchor long, content long, inner boolean"


def anchored_runs(data: np.ndarray, length: int) -> list[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows of `length` bytes that share their anchor.

    Each tuple holds the columns of RUN for one chunk of the text.

    A window's anchor is the smallest hash among its substrings of GRAM bytes, so
    equal windows have equal anchors wherever they stand.  `content` is the hash
    of all bytes the run covers; `inner` says that a window may repeat inside it.
    """
    found = []
    for low in range(0, len(data) - length + 1, CHUNK):
        part = data[low:low + CHUNK + length - 1]
        prefix = prefix_hashes(part, _VALUES)
        grams = window_hashes(prefix, GRAM)
        least = sliding_minimum(grams, length - GRAM + 1)
        start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        end = np.append(start[1:], len(least))
        again = np.append((least[:-1] == grams[:len(least) - 1]) & (least[1:] == least[:-1]), False)
        content = substring_hashes(prefix_hashes(part, _CHECK_VALUES), start, end - 1 + length)
        found.append((start + low, end - start, least[start].view(np.int64),
                      content.view(np.int64), np.logical_or.reduceat(again, start)))
    return found


class SuffixOrder:
    """Suffixes of some texts in the order of their first `length` bytes.

    A suffix is the place of its first byte in all texts joined.  Two suffixes
    are compared by the length of their common extension, found by binary search
    on hashes of substrings: about log2(length) steps, however much they share.
    The byte after it decides.  Most pairs differ within eight bytes already.
    """

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        prefix = prefix_hashes(self.data, _VALUES)
        self.steps = [1 << k for k in reversed(range(length.bit_length()))]
        self.hashes = [window_hashes(prefix, step) for step in self.steps]
        self.heads = np.zeros(len(self.data), np.uint64)  # the first bytes of each suffix as one number
        for k in range(min(length, 8)):
            self.heads <<= np.uint64(8)
            self.heads[:len(self.data) - k] |= self.data[k:]
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        self.starts = np.concatenate([np.arange(end - size, end - length + 1) for size, end in zip(sizes, ends)])

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes of each pair share, `length` at most."""
        shared = np.zeros(len(a), np.int64)
        for step, hashes in zip(self.steps, self.hashes):
            fits = shared + step <= self.length
            at = np.where(fits, shared, 0)
            shared += step * (fits & (hashes[a + at] == hashes[b + at]))
        return shared

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which suffixes `a` come before their `b`; equal ones do not."""
        first, second = self.heads[a], self.heads[b]
        less = first < second
        tied = np.flatnonzero(first == second)
        a, b = a[tied], b[tied]
        shared = self.common_extension(a, b)
        more = shared < self.length
        at = np.where(more, shared, 0)
        less[tied] = more & (self.data[a + at] < self.data[b + at])
        return less

    def sort(self, groups: np.ndarray) -> np.ndarray:
        """Mergesort of the suffixes within each group; `groups` numbers those of `starts`, ascending.

        Runs double in width.  A suffix of the right one of two runs moves behind
        those of the left run that are not greater, which a binary search counts,
        for all pairs of runs at once.  The others fill the gaps in their order.
        """
        order = self.starts
        index = np.arange(len(order)) - np.searchsorted(groups, groups)
        width = 1
        while (right := np.flatnonzero(index // width % 2)).size:
            mine, offset = order[right], index[right] % width
            left_run = right - offset - width
            count, step = np.zeros(len(right), np.int64), width
            while step:
                theirs = order[left_run + np.minimum(count + step, width) - 1]
                count = np.minimum(count + step * ~self.before(mine, theirs), width)
                step //= 2
            merged, free = np.empty_like(order), np.ones(len(order), bool)
            to = left_run + count + offset
            merged[to], free[to] = mine, False
            merged[free] = np.delete(order, right)
            order = merged
            width *= 2
        return order


def repeated_starts(texts: list[bytes], length: int, groups: list[int] | None = None) -> list[np.ndarray]:
    """For each text, which windows of `length` bytes start at another place too.

    Sorts the suffixes at which windows start; equal windows are then neighbours.
    Texts of different `groups` (ascending numbers) are known to share no window
    and are not compared.  Neighbours that agree by hash are verified byte by byte.
    """
    suffixes = SuffixOrder(texts, length)
    counts = [len(t) - length + 1 for t in texts]
    order = suffixes.sort(np.repeat(groups if groups is not None else np.zeros(len(texts), int), counts))
    a, b = order[:-1], order[1:]
    same = np.flatnonzero(suffixes.common_extension(a, b) == length)
    repeated = np.zeros(len(suffixes.data), bool)
    windows = np.lib.stride_tricks.sliding_window_view(suffixes.data, length)
    for low in range(0, len(same), VERIFIED_AT_ONCE):
        one, other = a[same[low:low + VERIFIED_AT_ONCE]], b[same[low:low + VERIFIED_AT_ONCE]]
        equal = (windows[one] == windows[other]).all(axis=1)
        repeated[one[equal]] = repeated[other[equal]] = True
    return np.split(repeated[suffixes.starts], np.cumsum(counts)[:-1])


def _ranges(flags: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.reshape(-1, 2)


def _doc_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.xxhash64(text).alias("text_hash"))


def _find_runs(keyed: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text, text_hash in batch.itertuples(index=False):
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                found += [(*run, np.full(len(run[0]), key), np.full(len(run[0]), text_hash))
                          for run in anchored_runs(data, length)]
            if found:
                names = ("start", "windows", "anchor", "content", "inner", "id", "text_hash")
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    return keyed.mapInPandas(find, f"{RUN}, id long, text_hash long")


def _resolve(contexts: DataFrame, length: int, most_contexts: int) -> DataFrame:
    """Repeated windows, as ranges of starts, in contexts (anchor, content, copies, body).

    Contexts that share an anchor meet in one task and have their suffixes
    sorted there.  An anchor with more than `most_contexts` contexts has its
    windows spread over the cluster by their own hashes instead.
    """
    size = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"))
    sized = contexts.join(size, "anchor")
    buckets = "anchor long, content long, ranges array<struct<low: long, high: long>>"

    def sort_suffixes(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("anchor")
        flags = repeated_starts(list(group["body"]), length, group["anchor"].factorize()[0])
        return pd.DataFrame({"anchor": group["anchor"], "content": group["content"], "ranges": [
            [{"low": a, "high": b} for a, b in _ranges(f).tolist()] for f in flags]})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, content, body in batch.itertuples(index=False):
                keys = window_hashes(prefix_hashes(np.frombuffer(body, np.uint8), _CHECK_VALUES), length)
                yield pd.DataFrame({"anchor": anchor, "content": content,
                                    "low": np.arange(len(keys)), "key": keys.view(np.int64)})

    groups = max(64, contexts.count() // 500)
    few = (sized.where(F.col("contexts") <= most_contexts)
           .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("bucket"))
           .applyInPandas(sort_suffixes, buckets))
    spread = (sized.where(F.col("contexts") > most_contexts).select("anchor", "content", "body")
              .mapInPandas(windows, "anchor long, content long, low long, key long"))
    twice = spread.groupBy("anchor", "key").agg(F.count("*").alias("n")).where("n > 1")
    many = (spread.join(twice, ["anchor", "key"]).groupBy("anchor", "content").agg(
        F.collect_list(F.struct("low", (F.col("low") + 1).alias("high"))).alias("ranges")))
    return few.unionByName(many)


def remove_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                             text_col: str = "text", most_contexts: int = 1000) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts elsewhere.

    Texts are judged as UTF-8 bytes and never across rows; all occurrences go,
    the first included, and overlapping ones count.  Returns one row per row of
    `docs`: its id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and `kept` (the remaining bytes; NULL where nothing was
    removed).  A NULL text counts as empty.

    Only anchors that occur twice lead to more work: where all their
    surroundings agree the whole run is repeated; where they differ, the
    distinct surroundings are compared window by window.
    """
    keyed = _doc_key(docs, id_col, text_col)
    runs = _find_runs(keyed, length)
    shared = (runs.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"),
        F.max("inner").alias("inner")).where("n > 1 OR inner")
        .select("anchor", ((F.col("a") != F.col("b")) | F.col("inner")).alias("varied")))
    marks = stored(runs.drop("inner").join(shared, "anchor"), "marks")
    spot = F.struct("start", "windows", "anchor", "content", "varied")
    per_doc = marks.distinct().groupBy("id", "text_hash").agg(F.collect_list(spot).alias("marks"))
    marked = stored(keyed.join(per_doc, ["id", "text_hash"]), "marked")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, spots in zip(batch["text"], batch["marks"]):
                data = text.encode("utf-8", "replace")
                rows = [(s["anchor"], s["content"], data[s["start"]:s["start"] + s["windows"] - 1 + length])
                        for s in spots if s["varied"]]
                yield pd.DataFrame(rows, columns=["anchor", "content", "body"])

    contexts = stored(marked.select("text", "marks")
                      .mapInPandas(cut, "anchor long, content long, body binary")
                      .groupBy("anchor", "content")
                      .agg(F.count("*").alias("copies"), F.first("body").alias("body")), "contexts")
    once = _resolve(contexts, length, most_contexts).join(
        contexts.where("copies = 1").select("anchor", "content"), ["anchor", "content"])
    partly = (marks.where("varied").distinct().join(once, ["anchor", "content"])
              .select("id", "text_hash", F.explode("ranges").alias("r"), "start")
              .select("id", "text_hash", (F.col("start") + F.col("r.low")).alias("low"),
                      (F.col("start") + F.col("r.high") - 1 + length).alias("high")))
    wholly = (marks.distinct().join(
        contexts.where("copies = 1").select("anchor", "content"), ["anchor", "content"], "left_anti")
        .select("id", "text_hash", F.col("start").alias("low"),
                (F.col("start") + F.col("windows") - 1 + length).alias("high")))
    spans = (partly.unionByName(wholly).groupBy("id", "text_hash")
             .agg(F.collect_list(F.struct("low", "high")).alias("spans")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text_hash, text, spots in batch.itertuples(index=False):
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, [s["low"] for s in spots], 1)
                np.add.at(depth, [s["high"] for s in spots], -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept = data[~gone].tobytes()
                rows.append((key, text_hash, int(gone.sum()), len(_ranges(gone)),
                             hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["id", "text_hash", "n_removed", "n_spans", "sha", "kept"])

    cleaned = (marked.dropDuplicates(["id", "text_hash"]).join(spans, ["id", "text_hash"])
               .select("id", "text_hash", "text", "spans").mapInPandas(
                   remove, "id long, text_hash long, n_removed long, n_spans long, sha string, kept binary"))
    sizes = keyed.select("id", "text_hash", F.octet_length("text").cast("long").alias("n_bytes"),
                         F.sha2("text", 256).alias("whole_sha"))
    return sizes.join(cleaned, ["id", "text_hash"], "left").select(
        F.col("id").alias(id_col), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("sha", "whole_sha").alias("kept_sha256"), "kept")
