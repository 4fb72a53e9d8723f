"""The document operators over a folder of tables, with production settings.

Each function takes (spark, folder), where the folder holds the tables as
``<name>.parquet``: documents, benchmark, labels, pages and embeddings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ready, work_path
from ..sources.tables import read_table, table_path
from . import decontamination, exact_duplicates, licenses, mixing, near_duplicates, packing, quality, token_files, top_k, toxicity, url_filter
from .shared import literal_table

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(ready(spark), table_path(folder, name))


def _fold(folds: int, held_out: int) -> Column:
    """True for the documents of the fold that classifiers never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), *scores.columns[2:])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path with the URL rule that decides it and the verdict."""
    rules = literal_table(spark, ("verdict", "host", "path"), URL_RULES)
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5, 0)
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels"), ~held_out)
    return _judged(toxicity.score_toxicity(docs, model), held_out)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_notices(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1 to 150% of all words."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exact_duplicates.duplicate_groups(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3, 1)
    machine = quality.train_quality(docs, _table(spark, folder, "labels"), ~held_out)
    return _judged(quality.score_quality(docs, machine), held_out)


def token_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in token files written from the table.

    ``tokenizers`` is the folder with the tokenizer file word_bpe_49k.json,
    TOKENIZER_DIR by default.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        definition = source.read()
    docs = _table(spark, folder, "documents")
    files = work_path(spark, "token-files")
    token_files.write_token_files(docs, files, definition)
    return token_files.read_token_files(spark, files)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector against all others."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(token_files.token_counts(_table(spark, folder, "documents")), length_col="n_tokens")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that repeat ten or more words of a benchmark item, and the items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    ids = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
