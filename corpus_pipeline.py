"""Corpus pipeline: raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import find_contaminated
from skyledger.llm.jobs import ranks_file, table
from skyledger.llm.near_duplicates import near_duplicate_classes
from skyledger.llm.packing import cut_into_pieces, pack
from skyledger.llm.repeated_passages import remove_repeated_passages
from skyledger.llm.toxicity import fit, score_toxicity
from skyledger.llm.work import discard, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, learned from the labelled ones, scores below 0.5.

    Without labelled documents of both kinds all are kept.
    """
    model = fit(docs, table(spark, sf_dir, "labels").select("doc_id", "toxic"))
    whole = F.struct(*docs.columns).alias("_whole")
    return score_toxicity(docs.select("text", whole), model).where("score < 0.5").select("_whole.*")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `_row`, a number for each (doc_id, text), as doc_id may be repeated or NULL."""
    return docs.withColumn("_row", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull()))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class: one of those with the smallest doc_id."""
    keyed = with_row_key(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = (near_duplicate_classes(keyed, id_col="_row").distinct().join(keyed.select("_row", "doc_id"), "_row")
            .groupBy("class_id").agg(first.alias("_row")))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once.

    Characters that a cut splits are dropped; a document of which nothing is left goes.
    """
    keyed = with_row_key(docs)
    cleaned = (remove_repeated_passages(keyed, id_col="_row").where("n_removed > 0")
               .select("_row", F.col("kept").alias("_kept")).dropDuplicates(["_row"]))
    left = F.replace(F.make_valid_utf8(F.col("_kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(left)
    return (keyed.join(cleaned, "_row", "left").where("_kept IS NULL OR length(_kept) > 0")
            .withColumns({"text": text, "n_chars": F.char_length(text).cast("long")}).select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = with_row_key(docs)
    found = find_contaminated(keyed, table(spark, sf_dir, "benchmark"), id_col="_row")
    return keyed.join(found.select("_row").distinct(), "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return pack(cut_into_pieces(docs, ranks_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing and rereading the table between them."""
    docs, last = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if last:
            discard(last)
        last = docs
    return docs
