"""Global numbering and ranking.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
That is the right plan only for tables whose size has a domain bound, such
as one row per country: pass ``bounded=True`` for those. For any other
table ``number_rows`` range-partitions the rows on the sort keys, sorts each
partition, tags rows with their position inside the partition and adds the
sizes of all earlier partitions. Only one row per partition reaches the
offset step, so the work stays spread over the cluster at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, bounded: bool = False, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..n in the given global order, with no gaps or ties.

    Rows equal on every sort key get consecutive numbers in either order.
    With ``bounded`` the numbering is one lazy window over the whole table.
    Otherwise the sorted rows are checkpointed to the shared checkpoint
    folder, so range boundaries and row positions stay fixed even if a task
    reruns. Range partitions cannot split one sort key, so end ``order``
    with a column that is unique (or nearly so) when keys repeat heavily.
    """
    keys = _order(order)
    if bounded:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*keys)))
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg((F.max(pos) + 1).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the number of partitions bounds this table.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, (F.col("_offset") + pos + 1).cast("long")).drop("_mid", "_part", "_offset")


def rank_with_ties(
    df: DataFrame, value: Column, name: str, descending: bool = True, nulls_last: bool = True, bounded: bool = False
) -> DataFrame:
    """Add ``name`` = 1 + the number of rows ordered strictly before.

    Equal values share a rank and leave a gap after them (1, 2, 2, 4); NULL
    values are equal to each other and sort last unless ``nulls_last`` is off.
    ``bounded`` has the meaning it has in ``number_rows``.
    """
    if descending:
        key = value.desc_nulls_last() if nulls_last else value.desc_nulls_first()
    else:
        key = value.asc_nulls_last() if nulls_last else value.asc_nulls_first()
    if bounded:
        return df.withColumn(name, F.rank().over(Window.orderBy(key)))
    numbered = number_rows(df.withColumn("_rank_value", value), [key], "_position")
    first = numbered.groupBy("_rank_value").agg(F.min("_position").alias(name))
    joined = numbered.join(first, numbered["_rank_value"].eqNullSafe(first["_rank_value"]))
    return joined.drop(first["_rank_value"]).drop("_rank_value", "_position")


def rank_lexicographic(
    df: DataFrame, descending: Sequence[str], tiebreak: Sequence[str], name: str, bounded: bool = False
) -> DataFrame:
    """Number rows 1..n by the ``descending`` columns (NULLs last), then the
    ``tiebreak`` columns ascending."""
    order = [F.col(c).desc_nulls_last() for c in descending] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return number_rows(df, order, name, bounded=bounded)
