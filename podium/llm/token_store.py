"""A store of token ids for training, with quick access to short documents.

Rows of the store are segments of up to a thousand documents in id order. Each
document's ids (little-endian unsigned 32-bit integers) are compressed on their
own, with a zstandard dictionary that all share, so that one document is read
without its neighbours: a segment names its dictionary by hash and lists where
every document's frame ends. Spark writes and commits the files, so the store
lies wherever Spark can write and survives lost executors.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm.pretokens import PlainWords
from podium.llm.text import Memo

#: Text that one task writes, where that needs more tasks than the session has shuffle partitions.
PART_BYTES = 64 << 20
SEGMENT_DOCS, SEGMENT_BYTES = 1000, 4 << 20
DICTIONARY_BYTES = 64 << 10
#: Documents that the dictionary is trained on, and ids taken of each.
SAMPLE_DOCS, SAMPLE_IDS = 2000, 4096
_SEGMENT = """part int, number int, dictionary string, first_id long, last_id long,
    ids array<long>, ends array<long>, n_tokens long, frames binary"""


class WordEncoder:
    """Ids of a text with an end id appended, as bytes. Words between ASCII
    spaces are encoded once and remembered: white space only separates tokens
    in the vocabularies this serves, which the first call makes sure of. So are
    their pieces, as most new words are known ones with other capitals or marks."""

    def __init__(self, vocabulary: str, end_id: int):
        self.library, self.end = Tokenizer.from_file(vocabulary), np.uint32(end_id).tobytes()
        if self._ids("a b,\n c") != self._ids("a") + self._ids("b,") + self._ids("c"):
            raise ValueError("white space is part of this vocabulary's tokens")
        self.plain, self.model = PlainWords(self.library), self.library.model
        self.words, self.pieces = Memo(self._word, limit=500_000), Memo(self._piece)

    def _word(self, word: bytes) -> bytes:
        pieces = self.plain.split(word.decode())
        if pieces is None:
            return self._ids(word.decode())
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _piece(self, piece: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.words.__getitem__, (text or "").encode().split())) + self.end


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str, end_id: int) -> WordEncoder:
    """The worker's encoder; later tasks go on with the words it remembers."""
    return WordEncoder(vocabulary, end_id)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary; where there are too few samples to train one, the
    samples themselves, which compress as well for a small table."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_store(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them under ``path`` in ascending id order.

    A null text counts as an empty one, which is just the end id. Rows without
    an id come first; rows that share one follow each other, in an order that their
    texts decide. The more bytes the texts have, the more tasks write them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    n_docs, n_bytes = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    every = 1 + n_docs // SAMPLE_DOCS

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary, end_id)
        for pdf in batches:
            yield pd.DataFrame({"id": pdf["id"], "data": [encoder.encode(t)[:4 * SAMPLE_IDS] for t in pdf["text"]]})

    chosen = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(every)) == 0).mapInPandas(sample, "id long, data binary").distinct()
    dictionary = train_dictionary([bytes(r["data"]) for r in sorted(chosen.collect(), key=lambda r: (r["id"] or 0, r["data"]))])
    name = xxhash.xxh3_128_hexdigest(dictionary)
    spark = docs.sparkSession
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, data binary") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary, end_id)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value))
        part, number = TaskContext.get().partitionId(), 0
        ids, ends, frames, n_tokens = [], [], bytearray(), 0

        def segment() -> pd.DataFrame:
            known = [i for i in ids if i is not None]
            return pd.DataFrame([{
                "part": part, "number": number, "dictionary": name, "first_id": min(known, default=None),
                "last_id": max(known, default=None), "ids": ids, "ends": ends, "n_tokens": n_tokens, "frames": bytes(frames),
            }]).astype({"first_id": "Int64", "last_id": "Int64"})

        for pdf in batches:
            for i, text in zip(pdf["id"], pdf["text"], strict=True):
                data = encoder.encode(text)
                frames += packer.compress(data)
                ids.append(None if pd.isna(i) else int(i))
                ends.append(len(frames))
                n_tokens += len(data) // 4
                if len(ids) == SEGMENT_DOCS or len(frames) >= SEGMENT_BYTES:
                    yield segment()
                    number += 1
                    ids, ends, frames, n_tokens = [], [], bytearray(), 0
        if ids:
            yield segment()

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // PART_BYTES)
    order = F.col("id").asc_nulls_first(), F.xxhash64("text").asc()
    texts.repartitionByRange(parts, *order).sortWithinPartitions(*order) \
        .mapInPandas(segments, _SEGMENT).write.mode("overwrite").option("compression", "none").parquet(f"{path}/segments")


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    """The store's one dictionary, checked against the hash that names it."""
    row = spark.read.parquet(f"{path}/dictionary").first()
    if xxhash.xxh3_128_hexdigest(bytes(row["data"])) != row["dictionary"]:
        raise ValueError(f"the dictionary under {path} is damaged")
    return {row["dictionary"]: bytes(row["data"])}


def _frames(row, dictionaries: dict[str, bytes], only: int | None = None) -> Iterator[tuple[int | None, bytes]]:
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionaries[row.dictionary]))
    begin = 0
    for i, end in zip(row.ids, row.ends, strict=True):
        i = None if i is None or i != i else int(i)
        if only is None or i == only:
            yield i, unpacker.decompress(row.frames[begin:end])
        begin = end


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """Ids of one document (several arrays, if rows share its id). The segments'
    id ranges are pushed to the scan, and only its own frames are unpacked."""
    dictionaries = _dictionaries(spark, path)
    rows = spark.read.parquet(f"{path}/segments").where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    return [np.frombuffer(data, "<u4") for row in rows.orderBy("part", "number").collect()
            for _, data in _frames(row, dictionaries, doc_id)]


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: ``doc_id, start`` (ids of all documents before
    it), ``n_tokens, ids_crc32`` and the ids themselves as ``token_ids``."""
    shared = spark.sparkContext.broadcast(_dictionaries(spark, path))
    stored = spark.read.parquet(f"{path}/segments")
    # Sums run within each part; only one row per part is summed in one place.
    before = stored.groupBy("part").agg(F.sum("n_tokens").alias("all")) \
        .select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    so_far = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    starts = stored.select("part", "number", so_far.alias("so_far")).join(before, "part") \
        .select("part", "number", (F.col("before") + F.col("so_far")).alias("start"))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                found = list(_frames(row, shared.value))
                n = np.array([len(data) // 4 for _, data in found])
                yield pd.DataFrame({
                    "doc_id": pd.array([i for i, _ in found], "Int64"), "start": row.start + np.cumsum(n) - n, "n_tokens": n,
                    "ids_crc32": [zlib.crc32(data) for _, data in found], "token_ids": [data for _, data in found],
                })

    return stored.drop("n_tokens").join(starts, ["part", "number"]).mapInPandas(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long, token_ids binary")
