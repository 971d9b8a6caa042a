"""Scan for licence notices: MinHash bands over text windows, then exact shingle containment."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.license_texts import PASSAGES
from skyledger.llm.work import with_fixed

SHINGLE_WORDS = 3  # the shortest notices have five words
WINDOW, STRIDE = 4, 2  # shingles

NOTICES = [  # identifier and the usual one-line notice
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
]

TAG = "SPDX-License-Identifier:"


def _words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_shingles(rows: DataFrame, text_col: str) -> DataFrame:
    """Replace the text by `s`: hashes of all runs of three words, lower-cased, in order.

    A word is a run of letters and digits; the array is empty for fewer words.
    """
    rows = with_fixed(rows, "h", F.coalesce(F.transform(_words(F.col(text_col)), lambda w: F.xxhash64(w)), F.array()))
    n = F.greatest(F.lit(0), F.size("h") - SHINGLE_WORDS + 1)
    pairs = F.zip_with(F.slice("h", 1, n), F.slice("h", 2, n), lambda a, b: F.xxhash64(a, b))
    return with_fixed(rows, "s", F.zip_with(pairs, F.slice("h", 3, n), lambda ab, c: F.xxhash64(ab, c))
                      ).drop("h", text_col)


def bands_for(shortest: int, miss: float = 0.001) -> int:
    """Bands of one row that find a notice of `shortest` shingles in a window but for `miss`."""
    similarity = min(shortest, WINDOW) / WINDOW
    return 1 if similarity == 1 else math.ceil(math.log(miss) / math.log(1 - similarity))


def _minima(window: Column, bands: int) -> Column:
    """MinHash of a window under `bands` orders, each the hashes XOR a constant."""
    seeds = [(0x9E3779B97F4A7C15 * (i + 1)) % 2 ** 64 - 2 ** 63 for i in range(bands)]

    def reordered(seed: int) -> Column:
        return F.transform(window, lambda h: h.bitwiseXOR(F.lit(seed)))

    return F.array(*[F.array_min(reordered(seed)) for seed in seeds])


def tagged_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every licence in an SPDX tag: id, license, first_word of the tag, and containment 1.

    "Only", "or later" and exceptions are left off: GPL-2.0-or-later is GPL-2.0.
    """
    name = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
    parts = with_fixed(docs.select(id_col, text_col).where(F.contains(text_col, F.lit(TAG))),
                       "parts", F.split(text_col, TAG)).drop(text_col)
    sizes = with_fixed(parts, "sizes", F.transform("parts", lambda p: F.size(_words(p))))
    tags = sizes.select(id_col, "sizes", F.posexplode("parts").alias("i", "part")).where("i > 0")
    before = F.aggregate(F.slice("sizes", 1, F.col("i")), (F.col("i") - 1) * 3, lambda total, n: total + n)
    listed = F.regexp_extract("part", rf"^[ \t]*({name}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{name})*)", 1)
    names = F.regexp_extract_all(F.regexp_replace(listed, rf"[ \t]WITH[ \t]+{name}|[ \t](?:AND|OR)[ \t]", " "),
                                 F.lit(r"[A-Za-z0-9][A-Za-z0-9.+-]*"), F.lit(0))
    return tags.select(id_col, F.explode(names).alias("name"), before.alias("first_word")).select(
        id_col, F.regexp_replace("name", r"(?:-only|-or-later|\+|[.-]+)$", "").alias("license"), "first_word",
        F.lit(1.0).alias("containment"))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES + PASSAGES,
                  containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in each text: id, license, first_word, containment.

    Windows of four shingles, two apart, are looked up by MinHash among the
    windows of all notices; around each hit, at least `containment` of the
    notice's shingles must stand together; of several notices that fit a place,
    the best counts.  Of long licence texts, each passage is a notice.  SPDX tags
    count whatever licence they name.  One row per text and licence, with
    the best containment and the first word of the earliest hit (from 0).  Texts
    that are NULL or name no licence give no row; repeated rows give one.
    The list of notices is an argument, so it is small enough to go to every task.
    """
    spark = docs.sparkSession
    notes = with_shingles(spark.createDataFrame(notices, "license string, notice string"), "notice")
    notes = notes.where(F.size("s") > 0).withColumn("wanted", F.array_distinct("s"))
    bands = bands_for(notes.agg(F.min(F.size("s"))).first()[0] or WINDOW)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("s") - WINDOW + 1))
    known = (notes.select("license", "wanted", "s", F.explode(starts).alias("at"))
             .select("license", "wanted", F.posexplode(
                 _minima(F.slice("s", F.col("at"), WINDOW), bands)).alias("band", "key")).distinct())
    listed: list[list[int]] = [[] for _ in range(bands)]
    for row in known.select("band", "key").distinct().collect():
        listed[row["band"]].append(row["key"])

    def familiar(at: Column) -> Column:
        minima = _minima(F.slice("s", at, WINDOW), bands)
        return reduce(Column.__or__, [F.get(minima, i).isin(keys) for i, keys in enumerate(listed)])

    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("s")), F.lit(STRIDE))
    # Only familiar windows leave their row, so the array of shingles is seldom copied.
    windows = (with_shingles(docs.select(id_col, text_col), text_col).where(F.size("s") > 0)
               .select(id_col, "s", F.explode(F.filter(starts, familiar)).alias("at"))
               .select(id_col, "s", "at", F.posexplode(
                   _minima(F.slice("s", F.col("at"), WINDOW), bands)).alias("band", "key")))
    reach = F.size("wanted")
    low = F.greatest(F.lit(1), F.col("at") - reach)
    near = F.slice("s", low, F.col("at") + WINDOW + reach - low)
    share = F.size(F.array_intersect("wanted", near)) / reach
    return (windows.join(F.broadcast(known), ["band", "key"])
            .select(id_col, "license", (F.col("at") - 1).alias("first_word"), share.alias("containment"))
            .where(F.col("containment") >= containment)
            .groupBy(id_col, "first_word").agg(F.max(F.struct("containment", "license")).alias("best"))
            .select(id_col, "best.license", "first_word", "best.containment")
            .unionByName(tagged_licenses(docs, id_col, text_col))
            .groupBy(id_col, "license").agg(F.min("first_word").alias("first_word"),
                                            F.max("containment").alias("containment")))
