"""Near-duplicate embeddings through an inverted multi-index.

Each half of a unit vector has its own codebook, and the pairs of codewords form
a grid of cells. Every vector is stored in its nearest cell. To find its near
duplicates, cells are visited in the order of their distance from it, as many as
it takes to meet a neighbour right at the similarity limit with the wanted
recall. A heap walks the two sorted lists of codewords, so the grid is never built; cosines in double precision then decide. Vectors of a cell meet in blocks
of bounded size that return link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.components import spanning_links
from podium.operators.graph import connected_components
from podium.session import checkpoint_dir

#: Vectors that the codebooks are fitted on at most; all vectors are indexed.
SAMPLE_VECTORS = 20_000
#: Vectors of the largest label that a cell holds on average, and that a block holds.
CELL_VECTORS, BLOCK_VECTORS = 500, 1000
RECALL = 0.9999


def _unit(vectors) -> np.ndarray:
    x = np.stack(vectors).astype(float)
    return x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True)


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] + (words**2).sum(axis=1) - 2 * x @ words.T


@dataclass
class MultiIndex:
    """Codebooks of the two halves, and the number of cells to visit."""

    halves: list[np.ndarray]
    visits: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, words: int, cosine: float, recall: float) -> MultiIndex:
        rng = np.random.default_rng(5)
        middle, halves = max(1, sample.shape[1] // 2), []
        for x in (sample[:, :middle], sample[:, middle:]):
            book = x[rng.permutation(len(x))[:words]]
            for _ in range(10):
                near = np.concatenate([_distances(part, book).argmin(axis=1) for part in _parts(x)])
                book = np.stack([x[near == k].mean(axis=0) if (near == k).any() else book[k] for k in range(len(book))])
            halves.append(book)
        index = cls(halves)
        # A neighbour at the limit, in a random direction: how many cells does a
        # walk from the vector pass before it reaches the neighbour's own?
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        near = cosine * sample + np.sqrt(1 - cosine**2) * aside
        passed = np.concatenate([index._passed(x, y) for x, y in zip(_parts(sample), _parts(near), strict=True)])
        index.visits = 1 + int(np.quantile(passed, recall, method="higher"))
        return index

    def _to_words(self, x: np.ndarray) -> list[np.ndarray]:
        middle = self.halves[0].shape[1]
        return [_distances(x[:, :middle], self.halves[0]), _distances(x[:, middle:], self.halves[1])]

    def _passed(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many cells lie nearer to each ``x`` than the home cell of its ``y``."""
        first, second = self._to_words(x)
        home = [d.argmin(axis=1) for d in self._to_words(y)]
        rows = np.arange(len(x))
        reach = first[rows, home[0]] + second[rows, home[1]]
        return np.array([np.searchsorted(np.sort(b), r - a).sum() for a, b, r in zip(first, second, reach, strict=True)])

    def cells(self, x: np.ndarray) -> list[list[int]]:
        """The cells that each vector visits, nearest first."""
        return [self._walk(a, b) for a, b in zip(*self._to_words(x), strict=True)]

    def _walk(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Multi-sequence traversal: from the nearest pair of codewords on, a pair is
        open once the pairs before it in both lists were taken; the nearest open one
        comes next."""
        by_first, by_second = first.argsort(kind="stable"), second.argsort(kind="stable")
        a, b = first[by_first].tolist(), second[by_second].tolist()
        taken = [0] * len(a)  # pairs taken with each codeword of the first list
        open_, found = [(a[0] + b[0], 0, 0)], []
        while open_ and len(found) < self.visits:
            _, i, j = heappop(open_)
            found.append(int(by_first[i]) * len(b) + int(by_second[j]))
            taken[i] = j + 1
            if j + 1 < len(b) and (i == 0 or taken[i - 1] > j + 1):
                heappush(open_, (a[i] + b[j + 1], i, j + 1))
            if i + 1 < len(a) and taken[i + 1] == j:
                heappush(open_, (a[i + 1] + b[j], i + 1, j))
        return found


def _parts(x: np.ndarray, rows: int = 1000) -> list[np.ndarray]:
    return [x[at:at + rows] for at in range(0, len(x), rows)]


def _links(cosine: float):
    """Links between the vectors stored in a cell and those that visit it. Each
    pair counts where its smaller id visits, so it counts once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                guests, hosts = (np.frombuffer(b, np.int64) for b in (r.guest_ids, r.ids))
                x, y = (np.frombuffer(b).reshape(len(i), -1) for b, i in ((r.guest_vectors, guests), (r.vectors, hosts)))
                linked = (x @ y.T >= cosine) & (guests[:, None] < hosts[None, :])
                if not linked.any():
                    continue
                a, b = spanning_links(linked, guests, hosts)
                counts = np.concatenate([linked @ np.frombuffer(r.copies, np.int64), np.frombuffer(r.guest_copies, np.int64) @ linked])
                ids = np.concatenate([guests, hosts])
                yield pd.DataFrame({
                    "id": np.concatenate([ids[counts > 0], a]), "links": np.concatenate([counts[counts > 0], np.zeros(len(a), np.int64)]),
                    "to": pd.array([None] * int((counts > 0).sum()) + b.tolist(), "Int64"),
                })
    return run


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([{
        **{k: group[k].iloc[0] for k in ("label", "n", "cell")}, "ids": group["id"].to_numpy(np.int64).tobytes(),
        "copies": group["copies"].to_numpy(np.int64).tobytes(), "vectors": _unit(group["v"]).tobytes(),
    }])


def near_vector_groups(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", recall: float = RECALL,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: ``id_col, n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable, its own included) and
    ``kept`` (it is that one). Vectors that are null, empty, zero, or hold null or
    non-finite components link with nothing, nor do rows without id or label, and
    vectors of different length. Equal vectors of one label are always linked.
    """
    checkpoint_dir(vectors.sparkSession)
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists("v", lambda x: x != 0)
    usable = F.coalesce(~bad & F.col("id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    distinct = own.where(usable).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")) \
        .withColumn("n", F.size("v")).checkpoint()
    links = None
    sizes = distinct.groupBy("n", "label").count().groupBy("n").agg(F.sum("count").alias("all"), F.max("count").alias("largest"))
    for n, count, largest in sorted(map(tuple, sizes.collect())):
        words = int(np.ceil(np.sqrt(largest / CELL_VECTORS)))
        found = _links_of_length(distinct.where(F.col("n") == n), count, words, cosine, recall)
        links = found if links is None else links.unionByName(found)
    if links is None:
        links = vectors.sparkSession.createDataFrame([], "id long, links long, to long")
    links = links.checkpoint()
    components = connected_components(links.where("to is not null").select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
        .where("copies > 1 or links is not null")
        .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
        .checkpoint()
    )
    alone = own.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = own.where(usable).join(known, ["label", "v"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return found.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _links_of_length(distinct: DataFrame, count: int, words: int, cosine: float, recall: float) -> DataFrame:
    """Link counts and spanning links among ``count`` distinct vectors of one
    length, through codebooks of ``words`` words."""
    share = 1 + count // SAMPLE_VECTORS
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("v").toArrow()["v"].to_pylist() \
        or distinct.select("v").limit(1).toArrow()["v"].to_pylist()
    index = distinct.sparkSession.sparkContext.broadcast(MultiIndex.fit(_unit(sample), words, cosine, recall))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), 500):
                part = pdf.iloc[at:at + 500]
                yield part.assign(cells=index.value.cells(_unit(part["v"])))

    shape = "label {}, v array<double>, id long, copies long, n int".format(dict(distinct.dtypes)["label"])
    placed = distinct.withColumn("v", F.col("v").cast("array<double>")).select("label", "v", "id", "copies", "n") \
        .mapInPandas(visit, f"{shape}, cells array<int>").checkpoint()

    def blocks(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("label", "cell").agg((1 + F.floor(F.count("*") / BLOCK_VECTORS)).alias("parts"))
        spread = rows.join(sizes, ["label", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        # Without this, the join's partitioning by cell would serve the groups too, and keep a hot cell in one task.
        return spread.repartition("label", "cell", "part").groupBy("label", "cell", "part").applyInPandas(
            _pack, "label {}, n int, cell int, ids binary, copies binary, vectors binary".format(dict(rows.dtypes)["label"]))

    hosts = blocks(placed.withColumn("cell", F.col("cells")[0]).drop("cells"))
    guests = blocks(placed.withColumn("cell", F.explode("cells")).drop("cells")) \
        .withColumnsRenamed({c: f"guest_{c}" for c in ("ids", "copies", "vectors")}).drop("n")
    return hosts.join(guests, ["label", "cell"]).mapInPandas(_links(cosine), "id long, links long, to long")
