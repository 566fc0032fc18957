"""Connected components of linked nodes, and of nodes linked by shared key values.

Two nodes are linked when they hold the same non-NULL value in one of the key
columns. Links are never listed pairwise: all nodes that share the first key are
replaced by the smallest of them, and each value of another key links what is left
to one node only. Groups are formed by aggregations that combine map-side, so a hot
key is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.aggregate import union_all
from podium.session import checkpoint_dir, run_folder
from podium.sources.tables import read_table, write_table


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Return ``node, component`` (smallest node id reachable) for every node
    of ``links`` (columns ``a``, ``b``, longs). Self-links and rows with a null
    end are ignored; an empty table gives an empty result.

    Alternates two steps that rewire links towards the smallest neighbour:
    larger neighbours move to it, then smaller ones do. Neither adds links, and
    the table ends as one star per component after few rounds (none, when it
    starts as stars). The smallest neighbours are checkpointed before they are
    joined back, so adaptive execution can split a hub's links over tasks.
    """
    checkpoint_dir(links.sparkSession)
    stars = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    for _ in range(max_rounds):
        # Stars are settled: every larger end has one link, and is nobody's smaller end.
        parents = stars.select(F.col("b").alias("a"), F.lit(2).alias("n"))
        ends = stars.select("a", F.lit(1).alias("n")).unionByName(parents.distinct())
        if ends.groupBy("a").agg(F.count("*").alias("times"), F.min("n").alias("n")).where("times > 1 and n = 1").isEmpty():
            break
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).checkpoint()
        moved = (
            both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        )
        least = moved.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
        stars = (
            moved.join(least, "a").where(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint()
        )
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    hubs = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)


def _join_known(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Left join to one row per key. The keys' side is stored first, so that
    adaptive execution can split a common key, and rows without a key stay out
    of the join, where they would all meet in one task."""
    joined = rows.where(F.col(key).isNotNull()).join(per_key.checkpoint(), key, "left")
    return joined.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """The table as written to ``path``, in columns, which take less room than checkpoints."""
    write_table(df, path)
    return read_table(df.sparkSession, path, schema=df.schema)


def components_by_shared_keys(nodes: DataFrame, node: str, keys: Sequence[tuple[str, Column]]) -> DataFrame:
    """Return ``node, component`` where component is the smallest node id of
    the node's connected component. ``node`` must be unique and not NULL.

    ``keys`` are (name, expression) pairs; a NULL expression links nothing, and a
    struct must have no NULL inside. Put the key first that links most nodes. Values
    are compared by 128 bits of hashes. Only nodes of different first keys that share
    another one take part in the search for components.
    """
    work = run_folder(nodes.sparkSession, "components")
    first, *others = [k for k, _ in keys]
    hashed = [F.when(v.isNotNull(), F.struct(F.xxhash64(v).alias("a"), F.xxhash64(F.lit(1), v).alias("b"))).alias(k) for k, v in keys]
    keyed = _stored(nodes.select(F.col(node).alias("_node"), *hashed), f"{work}/keyed")
    owners = keyed.where(F.col(first).isNotNull()).groupBy(first).agg(F.min("_node").alias("_owner"), F.count(F.lit(1)).alias("_n"))
    owned = _join_known(keyed, owners.where("_n > 1").drop("_n"), first)
    owned = _stored(owned.select("_node", F.coalesce("_owner", "_node").alias("_owner"), *others), f"{work}/owned")
    links = []
    for k in others:
        ends = owned.where(F.col(k).isNotNull()).groupBy(k).agg(F.min("_owner").alias("b"), F.max("_owner").alias("_last"))
        met = _join_known(owned.where(F.col(k).isNotNull()).select(k, "_owner"), ends.where("b < _last").drop("_last"), k)
        links.append(met.where("b is not null").select(F.col("_owner").alias("a"), "b"))
    if not links:
        return owned.select(F.col("_node").alias(node), F.col("_owner").alias("component"))
    found = connected_components(union_all(links)).where("node != component").withColumnRenamed("node", "_owner")
    labelled = _join_known(owned.select("_node", "_owner"), found, "_owner")
    return _stored(labelled.select(F.col("_node").alias(node), F.coalesce("component", "_owner").alias("component")), f"{work}/labelled")
