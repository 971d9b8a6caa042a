"""Benchmark decontamination by templates whose numbers, names and units are slots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.work import with_fixed

WINDOW_WORDS = 5
UNITS = ("mm|cm|m|km|inch|inches|foot|feet|mile|miles|mg|g|kg|pound|pounds|ml|l|litre|litres|liter|liters|"
         "second|seconds|minute|minutes|hour|hours|day|days|week|weeks|month|months|year|years|"
         "dollar|dollars|euro|euros|cent|cents|percent")

# A slot keeps its value behind a mark of its type: the last private characters, which
# sort after every word.  A capitalised word that opens a sentence may be a name or not.
OPENING, NUMBER, NAME, UNIT = "\U0010FFFA", "\U0010FFFB", "\U0010FFFC", "\U0010FFFD"


def slotted_words(text: Column) -> Column:
    """Words of a text; numbers, names, units and opening words start with the mark of their type.

    A name is a capitalised word that does not open a line or sentence, an opening
    word one that does; a unit follows a number.
    """
    marked = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;:] )", NAME)
    marked = F.regexp_replace(marked, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{NAME}])", OPENING)
    marked = F.regexp_replace(marked, r"\p{N}+(?:[.,]\p{N}+)*", f" {NUMBER}$0 ")
    marked = F.regexp_replace(marked, rf"({NUMBER}\S+ +)(?=(?:{UNITS})\b)", f"$1{UNIT}")
    words = F.split(F.lower(marked),
                    rf"(?:[^\p{{L}}\p{{N}}{OPENING}{NUMBER}{NAME}{UNIT}.,]|[.,](?!\p{{N}}))+")
    return F.filter(words, lambda w: w != "")


def _value(word: Column) -> Column:
    """A word without the mark of its type."""
    return F.when(word >= OPENING, F.substring(word, 2, 1 << 30)).otherwise(word)


def _template(words: Column) -> Column:
    """The same words with every slot reduced to its type; opening words stay words."""
    return F.transform(words, lambda w: F.when(w >= NUMBER, F.substring(w, 1, 1)).otherwise(_value(w)))


def _windows(rows: DataFrame, text_col: str, place: str) -> DataFrame:
    """One row per window of five words: its place (from 1) and its template's hash.

    A window with opening words has a second row, in which they are names.
    """
    rows = with_fixed(rows, "words", F.coalesce(slotted_words(F.col(text_col)), F.array())).drop(text_col)
    rows = with_fixed(rows, "h", F.transform(_template(F.col("words")), lambda w: F.xxhash64(w)))
    rows = with_fixed(rows, "n", F.zip_with("words", "h", lambda w, h: F.when(
        (w >= OPENING) & (w < NUMBER), F.xxhash64(F.lit(NAME))).otherwise(h)))
    for h in ("h", "n"):
        rows = with_fixed(rows, f"{h}2", _joined(h, h, 1))
        rows = with_fixed(rows, f"{h}4", _joined(f"{h}2", f"{h}2", 2))
        rows = with_fixed(rows, f"{h}5", _joined(f"{h}4", h, 4))

    def placed(keys: str) -> Column:
        return F.transform(keys, lambda key, i: F.struct((i + 1).alias(place), key.alias("key")))

    named = F.filter(placed("n5"), lambda w: w["key"] != F.get("h5", w[place] - 1))
    return (rows.select("*", F.inline(F.concat(placed("h5"), named)))
            .drop(*[f"{h}{n}" for h in "hn" for n in ("", 2, 4, 5)]))


def _joined(left: str, right: str, apart: int) -> Column:
    """Hash of each left element with the right element `apart` places on."""
    n = F.greatest(F.lit(0), F.size(right) - apart)
    return F.zip_with(F.slice(left, 1, n), F.slice(right, 1 + apart, n), lambda a, b: F.xxhash64(a, b))


def find_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.8,
                      items_per_pass: int = 20_000, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Benchmark items found in each text: id, item_id, share, reworded.

    A text holds an item if at least `share` of the item's five-word template
    windows occur in it with consistent slots: along one alignment of text and
    item, equal values of the item stand for equal values of the text.  A word that
    opens a sentence may differ like a name, unless its value stands for another
    one elsewhere.  `reworded` says that some slot
    has another value than in the benchmark.  Items under five words and NULL
    texts never match; repeated rows give one row.

    The benchmark's windows are broadcast, at most `items_per_pass` items at a
    time, so its memory is bounded; a larger benchmark takes more passes.
    """
    listed = (_windows(benchmark.select("item_id", "text"), "text", "item_at").withColumn("wanted", F.size("words") - WINDOW_WORDS + 1)
              .select("item_id", "item_at", "key", "wanted",
                      F.slice("words", F.col("item_at"), WINDOW_WORDS).alias("item_words")))
    asked = _windows(docs.select(id_col, text_col), text_col, "at")
    passes = -(-benchmark.count() // items_per_pass) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    hits = reduce(DataFrame.union, [
        asked.join(F.broadcast(listed.where(part == i)), "key").select(
            id_col, "item_id", "item_at", "wanted", (F.col("at") - F.col("item_at")).alias("shift"),
            F.arrays_zip("item_words", F.slice("words", F.col("at"), WINDOW_WORDS).alias("doc_words"))
            .alias("pairs")) for i in range(passes)])
    slots = F.transform(F.filter("pairs", lambda p: p["item_words"] >= OPENING), lambda p: F.struct(
        p["item_words"].alias("slot"), _value(p["item_words"]).alias("old"), _value(p["doc_words"]).alias("new")))
    aligned = (hits.groupBy(id_col, "item_id", "wanted", "shift")
               .agg(F.collect_set(F.struct("item_at", slots.alias("slots"))).alias("windows"))
               .withColumn("values", F.array_distinct(F.flatten("windows.slots"))))
    certain = F.filter("values", lambda v: v["slot"] >= NUMBER)
    aligned = aligned.where(F.size(F.array_distinct(F.transform(certain, lambda v: v["slot"]))) == F.size(certain))

    def contradicted(slot: Column) -> Column:
        return (slot["slot"] < NUMBER) & (slot["old"] != slot["new"]) & F.exists(
            "values", lambda v: (v["old"] == slot["old"]) & (v["new"] != slot["new"]))

    aligned = aligned.withColumn("windows", F.filter("windows", lambda w: ~F.exists(w["slots"], contradicted)))
    changed = F.exists(F.flatten("windows.slots"), lambda s: s["old"] != s["new"])
    return (aligned.groupBy(id_col, "item_id", "wanted").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("windows.item_at")))).alias("found"),
        F.max(changed).alias("reworded"))
        .select(id_col, "item_id", (F.col("found") / F.col("wanted")).alias("share"), "reworded")
        .where(F.col("share") >= share))
