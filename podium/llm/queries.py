"""Runnable jobs over a folder that holds ``documents``, ``labels``,
``embeddings`` and ``pages`` as Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    language_id, mixing, near_copies, near_vectors, packing, phrases, token_counts, token_store, toxicity, url_filter, vector_search, warc,
)
from podium.llm.text import word_count
from podium.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(id_col: str = "doc_id"):
    """A fifth of all documents, chosen by a checksum of the id, on which
    classifiers are judged and never trained."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier trained on the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), train_rows=~held_out("id"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"), shingle_words=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document by a mix that weighs sources 5, 2, 1 in turn."""
    return mixing.words_taken(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences that all documents fill, measured in words."""
    docs = _table(spark, folder, "documents")
    return packing.pack_documents(docs.select("doc_id", word_count(F.col("text")).alias("n_words")), "n_words")


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2048."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary())


def token_store_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, read it back and digest its ids."""
    path = run_folder(spark, "tokens")
    token_store.write_token_store(_table(spark, folder, "documents"), path, _vocabulary())
    return token_store.read_token_store(spark, path).drop("token_ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return vector_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vectors.near_vector_groups(_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, normalise these and read them back."""
    out = run_folder(spark, "warc")
    archives = warc.write_archives(_table(spark, folder, "pages"), f"{out}/streams")
    return warc.read_archives(warc.normalise_archives(archives, f"{out}/records"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules, and a classifier where none fits, let through."""
    return url_filter.filter_urls(_table(spark, folder, "pages"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language over all documents."""
    return phrases.collocations(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, judged on a quarter that is never trained on."""
    docs = _table(spark, folder, "documents")
    apart = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_languages(docs, train_rows=~apart)
    return language_id.identify_languages(docs.select("doc_id", "text"), model) \
        .select("doc_id", apart.alias("held_out"), "lang_pred", "score", "trusted")
