"""Collocations: phrases whose words keep company more than their parts suggest.

Frequent phrases are mined as Toivonen proposed. A sample of the documents
proposes phrases at a lowered threshold. A full pass then counts these exactly,
together with their negative border: every phrase whose two longest parts are
proposed. No unproposed phrase can be frequent unless part of the border is, so
the result is complete when the border holds none. Otherwise the frequent border
phrases are proposed too, and a further pass counts the border that they add and all
longer phrases around it, which closes the search.

The border is counted by hash, which is small to shuffle and can only count too
much. A last pass spells out the phrases that reached the threshold and counts them
exactly. Sets of phrases travel to the tasks as bits at their hashes, in a filter of
fixed size. A phrase that shares another's bit is counted without need, never missed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import checkpoint_dir

UNKNOWN_LANGUAGE = "und"
#: The share of documents that proposes phrases.
SAMPLE_SHARE = 0.25
#: The filter has 2**27 bits, 16 MB.
FILTER_BITS = 27
#: Words that a task counts at a time.
WINDOW_WORDS = 1_500_000
_BITMAP = 32_768  # bits per row of Spark's bitmap functions
_SEPARATORS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_SPACE = re.compile(rb"[ \n]")
_SLICE = 1 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers a language's words from 1 on, in one list with other languages."""

    def __init__(self, lang: str, names: list):
        super().__init__({b"": -1, b"\n": 0})  # nothing between two spaces; the end of a piece
        self.lang, self.names = lang, names

    def __missing__(self, word: bytes) -> int:
        self.names.append((self.lang, word))
        self[word] = number = len(self.names)
        return number


def word_lists(text: str | None) -> Iterator[list[bytes]]:
    """A text's words in order, about a megabyte at a time, with a line end after
    every piece. Some entries are empty."""
    data, at = (text or "").encode().lower().translate(_SEPARATORS) + b"\n", 0
    while at < len(data):
        space = _SPACE.search(data, at + _SLICE)
        end = space.start() if space else len(data)
        yield data[at:end].replace(b"\n", b" \n ").split(b" ")
        at = end


def _bit(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    if bits is None:
        return np.ones(len(hashes), bool)
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrases_of(
    words: np.ndarray, names: list, longest: int, now: np.ndarray | None, before: np.ndarray | None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases that start in ``words``, apart from its last ``longest - 1``.

    Only phrases count whose two longest parts have their bits in ``now``, and so
    have all their own parts. With ``before``, phrases that did not count with it are
    taken for frequent, so that phrases around them count too. Yields per length: the
    length, and for each phrase where it starts, its hash, whether its own bit is in
    ``now``, and whether it also counts with ``before``.
    """
    size = len(words) - longest + 1
    seeds = {lang: xxhash.xxh32_intdigest(lang) for lang in {lang for lang, _ in names}}
    hashes = np.array([0] + [xxhash.xxh3_64_intdigest(word, seeds[lang]) for lang, word in names], np.uint64)
    open_, old = _bit(now, hashes), _bit(before, hashes) & (before is not None)
    open_[0] = old[0] = False
    single = np.flatnonzero(words[:size])
    of_word, live, was_live = hashes[words], open_[words], old[words]
    yield 1, single, of_word[single], live[single], np.full(len(single), before is not None)
    phrase = of_word
    for length in range(2, longest + 1):
        at = np.flatnonzero(live[:-1] & live[1:])
        last = of_word[at + length - 1]
        own = (phrase[at] ^ (last >> np.uint64(7))) * _SPREAD + last
        known = was_live[at] & was_live[at + 1]
        open_ = _bit(now, own)
        n = np.searchsorted(at, size)
        yield length, at[:n], own[:n], open_[:n], known[:n]
        if length < longest:
            phrase, live, was_live = np.zeros(len(live) - 1, np.uint64), np.zeros(len(live) - 1, bool), np.zeros(len(live) - 1, bool)
            phrase[at], was_live[at] = own, _bit(before, own) & known
            live[at] = open_ if before is None else open_ | ~known


def _windows(longest: int, count: Callable[[np.ndarray, list], Iterator[pa.RecordBatch]]):
    """Hand a task's texts to ``count`` as windows of word numbers, which share the
    ``longest - 1`` words between them, with the ``(lang, word)`` of each number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list = []
        numbers: dict = {}
        waiting, n = [], 0
        for rows in batches:
            for lang, text in zip(rows.column("lang"), rows.column("text"), strict=True):
                lang = lang.as_py()
                for words in word_lists(text.as_py()):
                    if lang not in numbers:
                        numbers[lang] = _Numbers(lang, names)
                    found = np.fromiter(map(numbers[lang].__getitem__, words), np.int64, len(words))
                    waiting.append(found[found >= 0])
                    n += len(waiting[-1])
                    if n >= WINDOW_WORDS:
                        stream = np.concatenate(waiting)
                        yield from count(stream, names)
                        # The last words start phrases of the next window, which numbers its words anew.
                        rest = [names[i - 1] if i else None for i in stream[1 - longest:].tolist()]
                        names = []
                        numbers = {x: _Numbers(x, names) for x in {r[0] for r in rest if r}}
                        waiting = [np.array([numbers[r[0]][r[1]] if r else 0 for r in rest], np.int64)]
                        n = len(rest)
        if n:
            yield from count(np.concatenate([*waiting, np.zeros(longest - 1, np.int64)]), names)
    return run


def _border_counts(texts: DataFrame, longest: int, now=None, before=None) -> DataFrame:
    """``hash, n`` of all phrases that count with ``now`` and didn't with ``before``.
    The last three bits of a hash hold the number of words less one."""
    def count(words: np.ndarray, names: list) -> Iterator[pa.RecordBatch]:
        for size, _, hashes, _, known in phrases_of(words, names, longest, now and now.value, before and before.value):
            found, n = np.unique(hashes[~known] & ~np.uint64(7) | np.uint64(size - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])
    return texts.mapInArrow(_windows(longest, count), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _spelt_counts(texts: DataFrame, longest: int, wanted) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases with a bit in ``wanted``, and the
    number of all words as the phrase of size 0."""
    def batch(langs: list, texts: list, size: int, n) -> pa.RecordBatch:
        columns = [pa.array(langs, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array([size] * len(langs), pa.int32()), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    def count(words: np.ndarray, names: list) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for (lang, _), n in zip(names, np.bincount(words[:len(words) - longest + 1], minlength=len(names) + 1)[1:].tolist(), strict=True):
            totals[lang] = totals.get(lang, 0) + n
        yield batch(list(totals), [b""] * len(totals), 0, list(totals.values()))
        for size, places, hashes, open_, _ in phrases_of(words, names, longest, wanted.value, None):
            _, first, n = np.unique(hashes[open_], return_index=True, return_counts=True)
            starts = places[open_][first]
            for at in range(0, len(starts), 100_000):
                parts = [[names[i - 1] for i in words[starts[at:at + 100_000] + k].tolist()] for k in range(size)]
                spelt = [b" ".join([word for _, word in p]) for p in zip(*parts, strict=True)]
                yield batch([lang for lang, _ in parts[0]], spelt, size, n[at:at + 100_000])

    return texts.mapInArrow(_windows(longest, count), "lang string, phrase string, size int, n long") \
        .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """The filter with the bits of all ``hash`` values: at most 16 MB, in rows of 4 KB."""
    at = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    # Dealt out by row first, so that no task holds more than its share of the filter.
    rows = hashes.select(F.bitmap_bucket_number(at).alias("row"), F.bitmap_bit_position(at).alias("bit")) \
        .repartition("row").groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros(max(1, 2**FILTER_BITS // _BITMAP) * _BITMAP // 8, np.uint8)
    for row in rows.toArrow().to_pylist():
        bits[(row["row"] - 1) * _BITMAP // 8:row["row"] * _BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def frequent_phrases(
    docs: DataFrame, least: int = 30, longest: int = 4, text_col: str = "text", lang_col: str = "lang", share: float = SAMPLE_SHARE,
) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language.

    Returns ``lang, phrase, size`` (words) and ``n`` (all occurrences). The phrase
    without words, of size 0, has each language's number of words. Which documents
    are sampled affects the number of passes and nothing else.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    if not 1 < longest <= 8:
        raise ValueError("phrases have 2 to 8 words at most")
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    likely = max(1, int(share * least / 3))
    proposed = _filter_of(_border_counts(texts.sample(share, seed=3), longest - 1).where(F.col("n") >= likely))
    now = spark.sparkContext.broadcast(proposed)
    found = _border_counts(texts, longest, now).where(F.col("n") >= least).select("hash").checkpoint()
    frequent = _filter_of(found)
    parts = _filter_of(found.where(F.col("hash").bitwiseAND(F.lit(7)) < longest - 1))  # the longest are part of none
    if (parts & ~proposed).any():
        wider = spark.sparkContext.broadcast(proposed | parts)
        frequent |= _filter_of(_border_counts(texts, longest, wider, now).where(F.col("n") >= least))
    counted = _spelt_counts(texts, longest, spark.sparkContext.broadcast(frequent))
    return counted.where((F.col("n") >= least) | (F.col("size") == 0)).checkpoint()


def _words(first: int | Column, n: Column | int) -> Column:
    return F.array_join(F.slice("words", first, n), " ")


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, inside_percent: int = 80,
    text_col: str = "text", lang_col: str = "lang", share: float = SAMPLE_SHARE,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Letters A-Z are lower-cased. Texts break into pieces at punctuation and line
    ends, pieces into words at spaces and tabs. A phrase of two or more words is a
    candidate from ``least`` occurrences on. It is as strong as its weakest cut:
    2,000,000 * its occurrences / (those of the first part + those of the rest),
    rounded down. A phrase that lies inside a longer candidate which has at least
    ``inside_percent`` of its occurrences is dropped.

    Returns ``lang, rank, phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of
    the two parts), ``n`` (the language's words) and ``score``; ties go to the more
    frequent, then to the first phrase in byte order. A null language is ``und``, a
    null text is empty. Every row counts, repeated ones too. Without candidates the
    result is empty. Other columns are ignored.
    """
    known = frequent_phrases(docs, least, longest, text_col, lang_col, share)
    sizes = known.where("size = 0").select("lang", F.col("n").alias("n_words"))
    parts = known.where("size > 0").select("lang", "phrase", "n")
    candidates = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def occurrences(name: str) -> DataFrame:
        return parts.withColumnsRenamed({"phrase": f"{name}_phrase", "n": name})

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", _words(1, F.col("cut")).alias("l_phrase"), _words(F.col("cut") + 1, F.col("size")).alias("r_phrase"))
    exact = F.expr("cast((2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r) as long)")
    weakest = cuts.join(occurrences("l"), ["lang", "l_phrase"]).join(occurrences("r"), ["lang", "r_phrase"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("at"))

    inner = candidates.where("size > 2").withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("size") - 1))) \
        .withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1))) \
        .groupBy("lang", _words(F.col("from"), F.col("inner")).alias("phrase")).agg(F.max("a").alias("outer_a"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(
        F.expr("outer_a is null or cast(outer_a as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {}".format(inside_percent))
    ).select("lang", "phrase", "a", "at.l", "at.r", "at.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that the last step sees few of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(16))
    for keys in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
