"""Exact top-k search over vector-approximation blocks.

Vectors lie in blocks. Beside its exact vectors, a block keeps for each component
one of 64 cells between the block's least and greatest value. The cells bound
every score from both sides. A search first scans the cells of all blocks, which
shows what the kth best score is at least. Then it reads exact vectors, only in
blocks where one can still reach that, in the order of their upper bounds, and
stops once no bound left can reach the kth best score. Every query meets the cells
of every block, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import run_folder

BLOCK_VECTORS, BLOCK_QUERIES, CELLS = 4096, 512, 64


def scaled_integers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component as longs; null where the vector is
    null or empty, or a component is null, NaN or infinite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return F.when(~bad & (F.size(vector) > 0), whole)


def _blocks(rows: int, with_cells: bool):
    """Gather a task's rows into blocks of one vector length."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}

        def block(n: int) -> pd.DataFrame:
            ids, vectors = zip(*waiting.pop(n), strict=True)
            exact = np.stack(vectors).astype(np.int64)
            out = {"n": n, "ids": np.array(ids, np.int64).tobytes(), "exact": exact.tobytes()}
            if with_cells:
                low = exact.min(axis=0).astype(float)
                width = np.maximum((exact.max(axis=0) - low) / CELLS, 1e-9)
                cells = np.minimum((exact - low) / width, CELLS - 1).astype(np.uint8)
                out |= {"low": low.tobytes(), "width": width.tobytes(), "cells": cells.tobytes()}
            return pd.DataFrame([out])

        for pdf in batches:
            for i, v in zip(pdf["id"], pdf["v"], strict=True):
                waiting.setdefault(len(v), []).append((i, v))
                if len(waiting[len(v)]) == rows:
                    yield block(len(v))
        for n in list(waiting):
            yield block(n)
    return run


def score_bounds(query_ids, queries, ids, low, width, cells) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the scores of a block for each query; both are
    minus infinity for the query's own id."""
    center = queries @ (low + (cells + 0.5) * width).T
    slack = (np.abs(queries) @ (width / 2))[:, None] * (1 + 1e-9) + 1e-6
    own = query_ids[:, None] == ids[None, :]
    return np.where(own, -np.inf, center - slack), np.where(own, -np.inf, center + slack)


def search_block(query, upper, ids, exact, k: int, least: float) -> list[tuple[int, int]]:
    """The k best (score, id) of one block among those that can reach ``least``,
    read in the order of their upper bounds."""
    open_ = np.flatnonzero((upper >= least) & (upper > -np.inf))
    open_ = open_[np.argsort(-upper[open_], kind="stable")]
    best: list[tuple[int, int]] = []
    for at in range(0, len(open_), 16):
        if len(best) == k and -best[-1][0] > upper[open_[at]]:
            break
        some = open_[at:at + 16]
        best = sorted(best + [(-int(s), int(i)) for s, i in zip(exact[some] @ query, ids[some], strict=True)])[:k]
    return [(-s, i) for s, i in best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query with all others.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller
    id, and a query with fewer candidates has fewer rows. Vectors that are null,
    empty or hold a null or non-finite component take no part, nor do rows without
    an id. Only vectors of equal length are compared. Rows with the query's own id
    are not its candidates. Equal rows count once. Scores must fit a long.
    """
    spark, out = vectors.sparkSession, run_folder(vectors.sparkSession, "vectors")
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), scaled_integers(F.col(vector_col), scale).alias("v"),
                            is_query.alias("is_query")).where("id is not null and v is not null")
    # Of equal vectors only the first k + 1 ids can ever be among a query's best.
    first = Window.partitionBy("v").orderBy("id")
    candidates = usable.distinct().withColumn("at", F.row_number().over(first)).where(F.col("at") <= k + 1)
    shape = "n int, ids binary, exact binary"
    # Stored by column, so that the scan reads the cells without the exact vectors.
    candidates.select("id", "v").mapInPandas(_blocks(BLOCK_VECTORS, True), f"{shape}, low binary, width binary, cells binary") \
        .withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{out}/blocks")
    usable.where("is_query").select("id", "v").distinct().mapInPandas(_blocks(BLOCK_QUERIES, False), shape) \
        .select("n", F.col("ids").alias("query_ids"), F.col("exact").alias("queries"), F.monotonically_increasing_id().alias("query_block")) \
        .write.parquet(f"{out}/queries")
    blocks, queries = spark.read.parquet(f"{out}/blocks"), spark.read.parquet(f"{out}/queries")

    def bounds(r) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        query_ids, ids = np.frombuffer(r.query_ids, np.int64), np.frombuffer(r.ids, np.int64)
        vectors = np.frombuffer(r.queries, np.int64).reshape(-1, r.n)
        cells = np.frombuffer(r.cells, np.uint8).reshape(-1, r.n)
        return query_ids, vectors, ids, *score_bounds(query_ids, vectors, ids, np.frombuffer(r.low), np.frombuffer(r.width), cells)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                query_ids, _, _, lower, upper = bounds(r)
                sure = -np.sort(-lower, axis=1)[:, :k]
                yield pd.DataFrame({"query_block": r.query_block, "block": r.block, "query_id": query_ids,
                                    "most": upper.max(axis=1), "sure": list(sure)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                query_ids, vectors, ids, _, upper = bounds(r)
                exact, least = np.frombuffer(r.exact, np.int64).reshape(-1, r.n), {w["query_id"]: w["least"] for w in r.wanted}
                found = [(int(q), i, s) for q, v, u in zip(query_ids, vectors, upper, strict=True) if q in least
                         for s, i in search_block(v, u, ids, exact, k, least[q])]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    # Every query block meets the cells of every block.
    meetings = queries.join(blocks.select("n", "block"), "n").repartition("block").join(blocks.drop("n", "exact"), "block")
    scanned = meetings.mapInPandas(scan, "query_block long, block long, query_id long, most double, sure array<double>").checkpoint()
    by_bound = Window.partitionBy("query_block", "query_id").orderBy(F.desc("least"))
    reached = scanned.select("query_block", "query_id", F.explode("sure").alias("least")) \
        .withColumn("at", F.row_number().over(by_bound)).where(F.col("at") == k).drop("at")
    # At most BLOCK_QUERIES entries per pair of blocks.
    wanted = scanned.join(reached, ["query_block", "query_id"], "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")))) \
        .where("most >= least").groupBy("query_block", "block").agg(F.collect_list(F.struct("query_id", "least")).alias("wanted"))
    found = wanted.join(queries.drop("n"), "query_block").join(blocks, "block").mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
