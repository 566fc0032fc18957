"""Mixing documents of many sources to target weights.

All words of a source lie end to end in blocks of fixed length. The mix is a
list of slots: each source fills as many as its target asks for, every slot
falls in one of the output shards at random (so a shard's counts per source are
multinomial), and a pseudorandom permutation of the source's block numbers says
which block a slot takes. Slots and blocks then meet in a join on the block
number. Everything follows from hashes of the data, so reruns agree, whatever
the partitioning. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.text import WORD_PATTERN, word_count
from podium.operators.joins import sized_lookup
from podium.session import run_folder

BLOCK_WORDS = 1024
#: Output words per shard.
SHARD_WORDS = 50_000_000
#: A source is repeated this often at most.
MAX_REPEATS = 3
_ROUNDS = 24  # of the permutation; enough to mix tables of any practical size
_STRETCH = 65_536  # slots that one task lists at a time
_ROW = ["_source_no", "_part", "_row"]


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from ``source, size`` rows.

    Sources in code-point order, null last, take the ``weights`` in turn. They
    share the total by weight, none above ``max_repeats`` times its own size:
    the level all weights are raised to is the highest that any set of full
    sources leaves for the rest. Returns ``source, _source_no, source_size,
    target``, one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn("_source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    turn = F.pmod(F.col("_source_no"), F.lit(len(weights))) + 1
    weighted = numbered.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)) \
        .withColumn("_most", max_repeats * F.col("source_size"))
    by_fill = Window.orderBy(F.col("_most") / F.col("_weight"), "_source_no")
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("_most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full_before) / weight_left
    return weighted.withColumn("_level", level).select(
        "source", F.col("_source_no").cast("long").alias("_source_no"), "source_size",
        F.least(F.col("_most").cast("double"), F.max("_level").over(everything) * F.col("_weight")).alias("target"),
    )


def permuted(x: Column, n: Column, key: Column) -> Column:
    """``x`` (0 to n-1) under a pseudorandom permutation of its range chosen by
    ``key``. Each round pairs up the numbers and swaps a random half of the
    pairs, which permutes a range of any length."""
    def swap(now: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(key, turn) - now, n)
        heads = F.xxhash64(key, turn, F.greatest(now, other)).bitwiseAND(F.lit(1)) == 1
        return F.when(heads, other).otherwise(now)
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), x, swap)


def block_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Slots of the mix: ``_source_no, _block, _pass, _shard, _words``.

    A source runs through all its blocks once per pass, in a new order each
    time and its short last block at the end, until its target is met; the last
    slot takes just the words still missing.
    """
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    plan = targets.where("source_size > 0").select(
        "_source_no", wanted.alias("_wanted"), "source_size",
        F.floor(size / block_words).alias("_full"), F.ceil(size / block_words).alias("_blocks"),
        F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy()) / shard_words)).alias("_shards"),
    ).withColumn(
        "_slots", F.expr("_wanted div source_size") * F.col("_blocks")
        + F.ceil((F.col("_wanted") % F.col("source_size")) / block_words)
    ).where("_slots > 0")
    stretches = plan.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slots") - 1, F.lit(_STRETCH).cast("long"))))
    last = F.least(F.col("_slots"), F.col("_from") + _STRETCH) - 1
    slots = stretches.repartition("_source_no", "_from").withColumn("_slot", F.explode(F.sequence("_from", last)))
    slots = slots.withColumn("_pass", F.expr("_slot div _blocks")).withColumn("_step", F.col("_slot") % F.col("_blocks"))
    order = permuted(F.col("_step"), F.greatest("_full", F.lit(1)), F.xxhash64("_source_no", "_pass"))
    missing = F.col("_wanted") - F.col("_pass") * F.col("source_size") - F.col("_step") * block_words
    return slots.select(
        "_source_no", F.when(F.col("_step") < F.col("_full"), order).otherwise(F.col("_step")).alias("_block"), "_pass",
        F.pmod(F.xxhash64("_source_no", "_slot", F.lit(5)), F.col("_shards")).alias("_shard"),
        F.least(F.lit(block_words), missing).alias("_words"),
    )


def _sized(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents with their number of words and the hash that orders them."""
    return docs.withColumn("_size", word_count(F.col(text_col))).withColumn("_key", F.xxhash64(id_col, text_col))


def _placed(sized: DataFrame, id_col: str, source_col: str, weights: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    """Sized documents with their place in their source, and the targets.

    Within a source, documents lie in the order of a hash. A source's rows are
    summed in 4096 parts by the hash's first bits, so none is walked in one task.
    """
    targets = sized_lookup(source_targets(sized.select(F.col(source_col).alias("source"), F.col("_size").alias("size")), weights))
    numbers = targets.select(F.col("source").alias("_source"), "_source_no", "source_size", "target")
    rows = sized.join(numbers, F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source") \
        .withColumn("_part", F.shiftrightunsigned("_key", 52))
    parts = rows.groupBy("_source_no", "_part").agg(F.sum("_size").alias("_words")).select(
        "_source_no", "_part",
        (F.sum("_words").over(Window.partitionBy("_source_no").orderBy("_part")) - F.col("_words")).alias("_before"),
    )
    inside = Window.partitionBy("_source_no", "_part").orderBy("_key", id_col)
    so_far = F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    return rows.withColumn("_row", F.row_number().over(inside)).withColumn("_so_far", so_far) \
        .join(parts, ["_source_no", "_part"]).withColumn("_start", F.col("_before") + F.col("_so_far")), targets


def _taken(placed: DataFrame, targets: DataFrame, block_words: int, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Word ranges that the mix takes of each document, joined by block number."""
    end = F.col("_start") + F.col("_size")
    blocks = placed.where("_size > 0").select(*_ROW, "_start", "_size", F.explode(
        F.sequence(F.floor(F.col("_start") / block_words), F.floor((end - 1) / block_words))).alias("_block"))
    first = F.greatest(F.col("_start"), F.col("_block") * block_words) - F.col("_start")
    after = F.least(end, F.col("_block") * block_words + F.col("_words")) - F.col("_start")
    return blocks.join(block_slots(targets, block_words, shard_words), ["_source_no", "_block"]) \
        .select(*_ROW, "_pass", "_shard", first.alias("_first"), (after - first).alias("_length")).where("_length > 0")


def words_taken(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, and where they go.

    Returns one row per input row: ``id_col, size, source_size, target, taken,
    shards``. ``shards`` lists the output shards that hold words of the document,
    as ``(shard, words)``; it is empty where nothing is taken. A null or blank
    text has size 0 and gives nothing. A null source is a source of its own. An
    empty table gives an empty result.

    Texts are read once: ids, sources, sizes and hashes are stored in the shared
    checkpoint folder, and all later steps work on those.
    """
    stored = run_folder(docs.sparkSession, "mix_sizes")
    _sized(docs.select(id_col, text_col, source_col), id_col, text_col).drop(text_col).write.parquet(stored)
    placed, targets = _placed(docs.sparkSession.read.parquet(stored), id_col, source_col, weights)
    by_shard = _taken(placed, targets, block_words, shard_words).groupBy(*_ROW, F.col("_shard").alias("shard")).agg(F.sum("_length").alias("words"))
    taken = by_shard.groupBy(*_ROW).agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards"))
    return placed.join(taken, _ROW, "left").select(
        id_col, F.col("_size").alias("size"), "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array().cast("array<struct<shard:bigint,words:bigint>>")).alias("shards"))


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document appears once for every pass that takes words of it. Where a pass
    takes only some of its blocks, the text holds just those words, in order and
    with the space after them. Documents without words are not part of a mix.
    """
    used = (id_col, text_col, source_col)
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used])  # whatever their names are
    placed, targets = _placed(_sized(docs.select(*used, others.alias("_others")), id_col, text_col), id_col, source_col, weights)
    ranges = _taken(placed, targets, block_words).groupBy(*_ROW, "_pass").agg(
        F.sort_array(F.collect_list(F.struct("_first", "_length"))).alias("_ranges"), F.sum("_length").alias("_words"))
    space = WORD_PATTERN.replace("[^", "[").removesuffix("+")
    words = F.split(F.regexp_replace(F.col(text_col), f"^{space}+", ""), f"(?<={space})(?={WORD_PATTERN.removesuffix('+')})")
    cut = F.array_join(F.flatten(F.transform(
        "_ranges", lambda r: F.slice(F.col("_split"), (r["_first"] + 1).cast("int"), r["_length"].cast("int")))), "")
    mixed = placed.join(ranges, _ROW).withColumn("_split", F.when(F.col("_words") < F.col("_size"), words))
    text = F.when(F.col("_words") < F.col("_size"), cut).otherwise(F.col(text_col))
    return mixed.withColumn(text_col, text).select(*[c if c in used else F.col("_others")[c].alias(c) for c in docs.columns])
