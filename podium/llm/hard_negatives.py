"""Hard negatives: for each anchor and one of its matches, the closest vectors of
other labels that score somewhat below the match.

Each vector is cut into segments, and the mean and deviation of every segment are
stored. The product of two segments lies within the product of their deviations
of the product of their means, which bounds a score from both sides. A search
first scans these summaries alone, and takes each anchor's kth best lower bound
over all vectors as the mark to reach. Then it refines the bounds from few long
segments to many short ones, and reads only the exact vectors still in reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.vector_search import scaled_integers
from podium.session import run_folder

BLOCK_VECTORS, BLOCK_ANCHORS = 4096, 1024
#: Segments per vector, from the first look to the last.
SEGMENTS = (1, 4, 16)
_FAR = 2**62


def summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Means (times the root of the length) and deviations of each vector's segments."""
    edges = np.unique(np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int))
    means = np.add.reduceat(x, edges[:-1], axis=1) / np.sqrt(np.diff(edges))
    return np.stack([means, np.sqrt(np.maximum(np.add.reduceat(x**2, edges[:-1], axis=1) - means**2, 0))])


def bounds(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that summaries ``x`` and ``y`` allow."""
    middle, reach = x[0] @ y[0].T, x[1] @ y[1].T
    size = np.sqrt((x**2).sum(axis=(0, 2)))[:, None] * np.sqrt((y**2).sum(axis=(0, 2)))[None, :]
    reach = reach + 1e-10 * size + 1e-6  # for what rounding may take away
    return middle - reach, middle + reach


def _blocks(rows: int, columns: list[str]):
    """Gather a task's rows into blocks of vectors of one length."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}

        def block(n: int) -> pd.DataFrame:
            part = pd.concat(waiting.pop(n))
            exact = np.stack(part["v"]).astype(np.int64)
            levels = {f"s{k}": summary(exact.astype(float), k).tobytes() for k in SEGMENTS}
            return pd.DataFrame([{"n": n, "exact": exact.tobytes()} | levels | {c: part[c].to_numpy(np.int64).tobytes() for c in columns}])

        for pdf in batches:
            for n, part in pdf.groupby(pdf["v"].map(len)):
                for at in range(0, len(part), rows):
                    waiting.setdefault(n, []).append(part.iloc[at:at + rows])
                    if sum(map(len, waiting[n])) >= rows:
                        yield block(n)
        for n in list(waiting):
            yield block(n)
    return run


def _shape(columns: list[str]) -> str:
    return ", ".join(["n int", "exact binary", *[f"s{k} binary" for k in SEGMENTS], *[f"{c} binary" for c in columns]])


def _longs(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def _marks(k: int, same: bool):
    """The k best lower bounds of a block among vectors that surely qualify."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                anchors, slots, ids = _longs(r.anchor), _longs(r.slot), _longs(r.id)
                x, y = (np.frombuffer(b).reshape(2, n, -1) for b, n in ((r.anchor_summary, len(anchors)), (r.summary, len(ids))))
                low, high = bounds(x, y)
                fits = ((_longs(r.anchor_label)[:, None] == _longs(r.label)[None, :]) == same) & (anchors[:, None] != ids[None, :])
                fits &= (low >= _longs(r.least)[:, None]) & (high <= _longs(r.most)[:, None])
                low = np.where(fits, low, -np.inf)
                best = np.partition(low, -k, axis=1)[:, -k:] if len(ids) > k else low
                at, _ = np.nonzero(best > -np.inf)
                yield pd.DataFrame({"anchor": anchors[at], "slot": slots[at], "bound": np.floor(best[best > -np.inf]).astype(np.int64)})
    return run


def _search(k: int, same: bool):
    """The k best scores of a block for every anchor and slot."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                anchors, slots, ids, least, most = (_longs(b) for b in (r.anchor, r.slot, r.id, r.least, r.most))
                _, first, number = np.unique(anchors, return_index=True, return_inverse=True)
                fits = ((_longs(r.anchor_label)[first][:, None] == _longs(r.label)[None, :]) == same) & (anchors[first][:, None] != ids[None, :])
                queries, exact = _longs(r.anchor_exact).reshape(len(anchors), -1)[first], _longs(r.exact).reshape(len(ids), -1)
                levels = [(np.frombuffer(getattr(r, f"anchor_s{s}")).reshape(2, len(anchors), -1)[:, first],
                           np.frombuffer(getattr(r, f"s{s}")).reshape(2, len(ids), -1)) for s in SEGMENTS]
                low, high = bounds(*levels[0])
                found = []
                for q in range(len(first)):
                    own = np.flatnonzero(number == q)
                    floor, roof = least[own].min(), most[own].max()
                    near = np.flatnonzero(fits[q] & (high[q] >= floor) & (low[q] <= roof))
                    for x, y in levels[1:]:
                        lower, upper = bounds(x[:, q:q + 1], y[:, near])
                        near = near[(upper[0] >= floor) & (lower[0] <= roof)]
                    scores = exact[near] @ queries[q]
                    order = np.lexsort([ids[near], -scores])
                    near, scores = near[order], scores[order]
                    for s in own:
                        # Scores fall, so those within the limits lie side by side.
                        at = np.searchsorted(-scores, -most[s])
                        some = slice(at, min(at + k, np.searchsorted(-scores, -least[s], side="right")))
                        found += [(anchors[s], slots[s], i, x) for i, x in zip(ids[near[some]].tolist(), scores[some].tolist(), strict=True)]
                yield pd.DataFrame(found, columns=["anchor", "slot", "id", "score"])
    return run


_SLOT = ["anchor", "slot", "anchor_label", "least", "most"]


def _best(slots: DataFrame, vectors: DataFrame, k: int, same: bool) -> DataFrame:
    """For each slot of an anchor the ``k`` best vectors of the same (or another)
    label that score from ``least`` to ``most``: ``anchor, slot, id, score, rank``.
    Every block of anchors meets every block of vectors."""
    spark = slots.sparkSession

    def met(rows: DataFrame, with_exact: bool) -> DataFrame:
        stored = run_folder(spark, "anchors")
        rows.mapInPandas(_blocks(BLOCK_ANCHORS, _SLOT), _shape(_SLOT)).write.parquet(stored)
        anchors, finest = spark.read.parquet(stored), f"s{SEGMENTS[-1]}"
        if with_exact:
            anchors = anchors.withColumnsRenamed({c: f"anchor_{c}" for c in ["exact", *[f"s{s}" for s in SEGMENTS]]})
            own = vectors
        else:
            anchors = anchors.select("n", *_SLOT, F.col(finest).alias("anchor_summary"))
            own = vectors.select("n", "block", "id", "label", F.col(finest).alias("summary"))
        return anchors.join(vectors.select("n", "block"), "n").repartition("block").join(own.drop("n"), "block")

    bound = met(slots, False).mapInPandas(_marks(k, same), "anchor long, slot long, bound long")
    by_bound = Window.partitionBy("anchor", "slot").orderBy(F.desc("bound"))
    marks = bound.withColumn("at", F.row_number().over(by_bound)).where(F.col("at") <= k).where(F.col("at") == k).drop("at")
    marked = slots.join(marks, ["anchor", "slot"], "left").withColumn("least", F.greatest("least", "bound")).drop("bound")
    found = met(marked, True).mapInPandas(_search(k, same), "anchor long, slot long, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Hard negatives for the best matches of every anchor.

    A score is the inner product of two vectors whose components became
    floor(``scale`` * x). An anchor's positives are its ``positives`` best vectors
    of the same label. For each of them, the negatives are the ``negatives`` best
    vectors of other labels that score at most as much as the positive, and at
    least ``least_percent`` of it. Returns ``anchor_id, positive_id, rank`` (from 1),
    ``negative_id, positive_score, negative_score``; ties go to the smaller id.

    Rows without id or label take no part, nor do vectors that are null, empty or
    hold a null or non-finite component. Of rows that share an id, the first by
    label and vector counts. Only vectors of one length are compared. Scores must
    fit 62 bits. Without anchors, positives or negatives the result is empty. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),  # one to one for whole numbers
        scaled_integers(F.col(vector_col), scale).alias("v"), is_anchor.alias("is_anchor"), F.col(label_col).isNotNull().alias("has_label"),
    ).where("id is not null and v is not null and has_label")
    stored = run_folder(spark, "vectors")
    usable.groupBy("id").agg(F.min(F.struct("label", "v", "is_anchor")).alias("own")).select("id", "own.*").write.parquet(f"{stored}/rows")
    rows = spark.read.parquet(f"{stored}/rows")
    # Of equal vectors of one label only the first few ids can be among the best.
    first = Window.partitionBy("label", "v").orderBy("id")
    some = rows.withColumn("at", F.row_number().over(first)).where(F.col("at") <= max(positives, negatives) + 1)
    some.select("id", "label", "v").mapInPandas(_blocks(BLOCK_VECTORS, ["id", "label"]), _shape(["id", "label"])) \
        .withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{stored}/blocks")
    blocks = spark.read.parquet(f"{stored}/blocks")

    anchors = rows.where("is_anchor").select(F.col("id").alias("anchor"), F.col("label").alias("anchor_label"), "v")
    every = anchors.select("*", F.lit(0).cast("long").alias("slot"), F.lit(-_FAR).alias("least"), F.lit(_FAR).alias("most"))
    matches = _best(every, blocks, positives, same=True).select("anchor", F.col("id").alias("slot"), F.col("score").alias("most"))
    matches.write.parquet(f"{stored}/positives")
    matches = spark.read.parquet(f"{stored}/positives")
    least = F.ceil(F.col("most").cast("decimal(20,0)") * least_percent / 100).cast("long")
    found = _best(anchors.join(matches.withColumn("least", least), "anchor"), blocks, negatives, same=False)
    return found.join(matches, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), F.col("slot").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), F.col("most").alias("positive_score"), F.col("score").alias("negative_score"))
