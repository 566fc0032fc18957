"""Packing documents into training sequences of several permitted lengths.

Documents go in from longest to shortest, each into the open sequence that it
fills best. Where none has room, a new one opens at the length that costs least
per token it can still hope to hold. At the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Pieces that are packed together; the space lost at a lane's end is small next to it.
LANE_PIECES = 50_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: its tokens, attention that
    grows with the square of the length, and a fixed part per sequence."""
    return capacity + capacity**2 / 32_768 + 256


def best_fit(lengths: Sequence[int], capacities: Sequence[int], cost: Callable[[int], float]) -> tuple[list, list, list]:
    """Pack ``lengths`` (sorted, longest first, none above the largest capacity).
    Returns each piece's sequence number and offset, and each sequence's length."""
    capacities = sorted(capacities)
    room: list[tuple[int, int]] = []  # (free space, sequence), sorted
    used: list[int] = []
    sequence, offset, left = [], [], sum(lengths)
    for length in lengths:
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free = min((c for c in capacities if c >= length), key=lambda c: cost(c) / min(c, left))
            number = len(used)
            used.append(0)
        sequence.append(number)
        offset.append(used[number])
        used[number] += length
        left -= length
        if free > length:
            insort(room, (free - length, number))
    return sequence, offset, [capacities[bisect_left(capacities, u)] for u in used]


def pack_documents(
    docs: DataFrame, length_col: str, id_col: str = "doc_id", capacities: Sequence[int] = CAPACITIES,
    cost: Callable[[int], float] = sequence_cost, lane_pieces: int = LANE_PIECES,
) -> DataFrame:
    """Assign every document to training sequences.

    Returns ``id_col, piece, start, length, sequence_id, capacity, position``: a
    document longer than the largest capacity is cut into pieces of that length
    and a rest; ``start`` is the piece's place in the document, ``position`` its
    place in the sequence. A document of length 0 or null has one row without a
    sequence. Rows that share an id are packed separately. Other columns are
    ignored. Ids and lengths alone are shuffled, in lanes of about
    ``lane_pieces``, by a hash that spreads equal documents too.
    """
    longest = max(capacities)
    n_pieces = F.greatest(F.lit(1), F.ceil(F.coalesce(F.col(length_col), F.lit(0)) / longest))
    lanes = 1 + (docs.agg(F.sum(n_pieces)).first()[0] or 0) // lane_pieces
    pieces = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(length_col), F.lit(0)).cast("long").alias("size")) \
        .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.ceil(F.col("size") / longest) - 1)))) \
        .withColumn("start", F.col("piece") * longest).withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(longest))) \
        .drop("size")

    def pack(lane: pd.DataFrame) -> pd.DataFrame:
        lane = lane.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        filled = lane[lane["length"] > 0]
        sequence, offset, sizes = best_fit(filled["length"].tolist(), capacities, cost)
        placed = pd.DataFrame({
            "sequence_id": [(int(lane["lane"].iloc[0]) << 32) + s for s in sequence],
            "capacity": [sizes[s] for s in sequence], "position": offset,
        }, index=filled.index, dtype="Int64")
        return lane.drop(columns="lane").join(placed)

    kind = dict(docs.select(id_col).dtypes)[id_col]
    return pieces.withColumn("lane", F.pmod(F.xxhash64("id", "piece"), F.lit(lanes))).groupBy("lane").applyInPandas(
        pack, f"id {kind}, piece long, start long, length long, sequence_id long, capacity long, position long",
    ).withColumnRenamed("id", id_col)
