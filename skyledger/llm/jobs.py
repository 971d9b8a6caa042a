"""One job per operator over a folder of corpus tables: job(spark, folder) returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import find_contaminated
from skyledger.llm.fill_in_middle import fill_in_middle, restored_text
from skyledger.llm.html_text import extract_main_text
from skyledger.llm.language_id import fit_profiles, identify_languages
from skyledger.llm.license_scan import find_licenses
from skyledger.llm.near_duplicates import near_duplicate_classes
from skyledger.llm.packing import cut_into_pieces, pack
from skyledger.llm.repeated_passages import remove_repeated_passages
from skyledger.llm.topk_search import top_k
from skyledger.llm.toxicity import fit, score_toxicity
from skyledger.llm.url_filter import judge_urls
from skyledger.llm.word_passages import remove_repeated_words

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_file() -> str:
    """Token ranks in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(id_col: str, folds: int):
    """Fixed fold of a row: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024."""
    return pack(cut_into_pieces(table(spark, folder, "documents"), ranks_file()))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name."""
    return find_licenses(table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, and what is left."""
    return remove_repeated_passages(table(spark, folder, "documents")).drop("kept")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, reworded ones included."""
    return find_contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = _fold("doc_id", 5) == 0
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    profiles = fit_profiles(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")),
                              profiles).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with checksums of the output and of
    the text rebuilt from it."""
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier passage of 20 words, and what is left."""
    return remove_repeated_words(table(spark, folder, "documents")).drop("kept")
