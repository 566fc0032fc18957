"""Near-duplicate documents by min-max hashing of word shingles.

Every document becomes its set of distinct word shingles. Each random
permutation of the shingle hashes gives two signature values, the smallest and
the largest, so a signature of a given length needs half the permutations of
plain min-hashing. Bands of the signature propose candidates; full shingle sets
decide. Work is spread like this:

* documents with equal shingle sets collapse to one representative first;
* representatives that share a band, directly or through others, form a
  candidate group, found by linking each to its bucket's smallest member;
* a group's texts meet in blocks of bounded size, each joined by the group's most
  typical members, so that true copies link up in one pass over the group;
* members that this leaves apart from the group's main cluster then meet all
  others, block by block. Members of that cluster never meet again.

A block returns a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.components import spanning_links
from podium.llm.text import word_hashes
from podium.operators.graph import connected_components
from podium.session import checkpoint_dir, run_folder

#: A pair at similarity 0.8 shares none of 32 bands of 6 values with a chance of 6 in 100,000.
BANDS, BAND_VALUES = 32, 6
#: What a block holds of one group: so many documents, or fewer of long ones.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 2_000_000
#: Typical members of a large group that join each of its blocks.
HUBS = 8

_HASHES = np.random.default_rng(7)
_PERMUTE = _HASHES.integers(0, 2**31, BANDS * BAND_VALUES // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND = _HASHES.integers(0, 2**63, (BANDS, BAND_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _HASHES.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words. A text
    with fewer words has one shingle, all its words; one without words has none."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    shingles = np.sort(_mix(sum(words[i:i + n] * _PLACE[i] for i in range(size)) + np.uint64(size)))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from the smallest and largest value of each permutation."""
    low, high = np.full(len(_PERMUTE), 2**32 - 1, np.uint32), np.zeros(len(_PERMUTE), np.uint32)
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(codes), 2048):
        values = codes[at:at + 2048] * _PERMUTE[:, None]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    signature = np.concatenate([low, high]).astype(np.uint64).reshape(BANDS, BAND_VALUES)
    return _mix((_mix(signature) * _BAND).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sets = [shingle_set(t, size) for t in pdf["text"]]
            yield pd.DataFrame({
                "id": pdf["id"],
                "n_shingles": [len(s) for s in sets],
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_keys(s) if len(s) else None for s in sets],
            })
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many shingles each pair of sets has in common."""
    n = len(sets)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    common = seen[column] > 1  # a shingle of one set alone joins no pair
    row, column = row[common], (np.cumsum(seen > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared, width = np.zeros((n, n), np.float32), 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        part = np.zeros((n, width), np.float32)
        part[row[lo:hi], column[lo:hi] - at] = 1
        shared += part @ part.T
    return shared


def _confirm(size: int, percent: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in pdf.groupby("group", sort=False):
            if len(group) < 2:
                continue
            sets = [shingle_set(t, size) for t in group["text"]]
            shared, n = shared_counts(sets), np.array([len(s) for s in sets])
            linked = 100 * shared.astype(np.int64) >= percent * (n[:, None] + n[None, :] - shared.astype(np.int64))
            linked &= (n > 0)[:, None] & (n > 0)[None, :]
            ids = group["id"].to_numpy(np.int64)
            found.append(np.stack(spanning_links(linked, ids, ids), axis=1))
        pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
        return pd.DataFrame(pairs, columns=["a", "b"])
    return run


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Sets that share a band, directly or through others: ``id, group, weight``
    and ``crowd``, how many sets its bands are shared with. The text that others
    were copied from has the largest crowd."""
    banded = sets.select("id", "weight", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").checkpoint()
    shared = banded.join(buckets, "band").drop("band").checkpoint()
    groups = connected_components(shared.select(F.col("id").alias("a"), F.col("first_id").alias("b")))
    crowds = shared.groupBy("id").agg(F.max("weight").alias("weight"), F.sum("n").alias("crowd"))
    return groups.withColumnsRenamed({"node": "id", "component": "group"}).join(crowds, "id").checkpoint()


def _first_meetings(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Every member in one block of its group, and the group's hubs in all."""
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    placed = members.join(groups.drop("hubs"), "group").select("id", "group", own.alias("low"))
    hubs = groups.where("parts > 1").select("group", "parts", F.explode("hubs.id").alias("id")).where("id is not null") \
        .withColumn("low", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where(F.col("low") != own)
    return placed.unionByName(hubs.drop("parts")).withColumn("high", F.col("low"))


def _second_meetings(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of blocks for members outside their group's largest component: they
    meet each other and, block by block, that component."""
    linked = members.join(components, F.col("id") == F.col("node"), "left") \
        .select("id", "group", "weight", F.coalesce("component", "id").alias("component")).checkpoint()
    main = linked.groupBy("group", "component").agg(F.sum("weight").alias("weight")) \
        .groupBy("group").agg(F.max(F.struct("weight", "component"))["component"].alias("main")).checkpoint()
    sided = linked.join(main, "group").withColumn("apart", F.col("component") != F.col("main"))
    parts = sided.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("apart"), F.col("weight")))).alias("few"),
        F.ceil(F.sum(F.when(~F.col("apart"), F.col("weight")))).alias("most"),
    ).where("few > 0").checkpoint()
    own = F.when(F.col("apart"), F.pmod(F.xxhash64("id"), F.col("few"))).otherwise(F.col("few") + F.pmod(F.xxhash64("id"), F.col("most")))
    others = F.when(F.col("apart"), F.col("few") + F.col("most")).otherwise(F.col("few"))
    return sided.join(parts, "group") \
        .select("id", "group", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other")) \
        .select("id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent``.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id reachable over links, its own included)
    and ``kept`` (it is that smallest one). A null, empty or blank text has an
    empty set and links with nothing. Rows that share an id count as one
    document. A row without an id takes its group's ``component_id`` when equal
    text exists under an id, else null, and is kept only in the latter case.
    Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInPandas(
        _signatures(shingle_words), "id long, n_shingles long, set_key binary, bands array<long>"
    ).checkpoint()

    sets = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
        F.greatest(F.lit(1 / BLOCK_DOCS), F.first("n_shingles") / BLOCK_SHINGLES).alias("weight"),
    ).where("id is not null").checkpoint()
    members = _candidate_groups(sets)
    packs = 1 + 4 * int(members.agg(F.sum("weight")).first()[0] or 0)

    def confirmed(placed: DataFrame) -> DataFrame:
        pack = F.pmod(F.xxhash64("group"), F.lit(packs)).alias("pack")
        return texts.join(placed.select("id", "group", pack, "low", "high"), "id").groupBy("pack", "low", "high") \
            .applyInPandas(_confirm(shingle_words, percent), "a long, b long")

    groups = members.groupBy("group").agg(
        F.ceil(F.sum("weight")).alias("parts"),
        F.array(*[F.max(F.when(F.pmod(F.xxhash64("id"), F.lit(HUBS)) == i, F.struct("crowd", "id"))) for i in range(HUBS)]).alias("hubs"),
    ).checkpoint()
    components = connected_components(confirmed(_first_meetings(members, groups))).checkpoint()
    apart = _second_meetings(members.join(groups.where("parts > 1").select("group"), "group"), components).checkpoint()
    if not apart.isEmpty():
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(confirmed(apart))).checkpoint()

    # Only sets with copies or links need a lookup; all other rows stand alone.
    moved = (
        sets.join(components, sets["id"] == components["node"], "left")
        .where("copies > 1 or node is not null")
        .select("set_key", F.coalesce("component", "id").alias("component")).checkpoint()
    )
    component = F.coalesce("component", "id")
    return signed.join(moved, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep one row of every group of near copies, the first in the table, with all
    its columns. Rows are told apart by their place, not by an id, so rows that
    share an id or have none stand for themselves."""
    stored = run_folder(docs.sparkSession, "near_copies")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("own")).write.parquet(stored)
    rows = docs.sparkSession.read.parquet(stored)
    dropped = near_copy_groups(rows.select("row", F.col("own")[text_col].alias("text")), "row").where(~F.col("kept"))
    return rows.join(dropped.select("row"), "row", "left_anti").select("own.*")
