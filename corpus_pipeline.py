"""From raw documents to packed training sequences.

Four stages, each run over everything that the one before kept: drop toxic
documents, keep one document of every group of near copies, mix the sources to
their target weights, and pack the mix into sequences of permitted lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.mixing import mix_documents
from podium.llm.near_copies import drop_near_copies
from podium.llm.packing import pack_documents
from podium.llm.queries import held_out
from podium.llm.text import word_count
from podium.llm.toxicity import fit_toxicity, score_toxicity
from podium.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on ``labels``, accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels, train_rows=~held_out("id"))
    rows = docs.select(F.struct(*docs.columns).alias("own"), "text")  # their own columns may be named as the score is
    return score_toxicity(rows, model).where("predicted = 0").select("own.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group that shares most five-word shingles."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents mixed by source weight, repeated or cut as the mix asks."""
    return mix_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sequence and position of every document, measured in words."""
    return pack_documents(docs.select("doc_id", word_count(F.col("text")).alias("n_words")), "n_words")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored as Parquet in the
    shared checkpoint folder and read again, so a failed stage restarts alone."""
    out = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
