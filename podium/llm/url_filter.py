"""URL filtering by rules, and by the words in a URL where no rule fits.

Host names run words together. A unigram model of the words on the pages splits
them: of all ways to cut a name, the one whose words are likeliest wins. A
multinomial naive Bayes classifier, trained on the pages that the rules decide,
then judges the rest by the words of host and path. Both models keep their counts
in tables of fixed size, indexed by a checksum of the word, so they cover all
pages and stay small enough to send to every task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.text import Memo

WORD_BUCKETS, TOKEN_BUCKETS = 1 << 20, 1 << 16
#: Letters of the longest word looked up inside a name; no part of a host name is longer.
LONGEST_WORD = 63
#: (verdict, host, path)
RULES = (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
)
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = [F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], upper, upper.lower()), parts[1]


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, own, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass
class Segmenter:
    """Splits run-together words by the word counts of a corpus."""

    counts: np.ndarray

    def __post_init__(self):
        self.total = float(self.counts.sum()) + 1
        self.split = Memo(self._split, limit=100_000)

    def _split(self, name: str) -> list[str]:
        """The likeliest words. Letters that make no known word may form one of any
        length, which costs more with every letter."""
        letters, unknown = [c.encode() for c in name], log(self.total)
        best = [(0.0, 0)] + [(float("inf"), 0)] * len(name)
        strange = (float("inf"), 0)  # the best way to end within an unknown word, and where that word starts
        for start in range(len(name)):
            strange = min((strange[0] + 2.5, strange[1]), (best[start][0] + unknown + 2.5, start))
            best[start + 1] = min(best[start + 1], strange)
            checksum = 0
            for end in range(start + 1, min(len(name), start + LONGEST_WORD) + 1):
                checksum = zlib.crc32(letters[end - 1], checksum)
                if seen := self.counts[checksum % WORD_BUCKETS]:
                    best[end] = min(best[end], (best[start][0] + log(self.total / seen), start))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return words[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host and of the path, told apart; a number in the path
        counts by its length and first digit."""
        found = [f"h:{w}" for name in re.findall(r"[^\W\d_]+", host) for w in self.split[name]]
        for part in re.findall(r"\d+|[^\W\d_]+", path.lower()):
            found += [f"p:{part[0]}#{len(part)}"] if part[0].isdigit() else [f"p:{w}" for w in self.split[part]]
        return found


def _bucket_counts(rows: DataFrame, size: int) -> np.ndarray:
    """Sum ``n`` by ``bucket``; at most ``size`` rows reach the driver."""
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def page_word_counts(pages: DataFrame, html_col: str = "html") -> np.ndarray:
    """Counts of all words in the visible text of all pages, by checksum. A word is
    a run of letters of any script. A ``<`` that is never closed is text."""
    text = F.lower(F.regexp_replace(F.col(html_col), r"<[^<>]*+>", " "))
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}++"), F.lit(0))).alias("word"))
    return _bucket_counts(words.select((F.crc32("word") % WORD_BUCKETS).alias("bucket"), F.lit(1).alias("n")), WORD_BUCKETS)


def filter_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Return ``id_col, host, path, rule, verdict`` for every page.

    The verdict is the longest fitting rule's, else the classifier's. A URL
    without any words gets the verdict that the rules give most often. Where
    they decide no page, everything else is allowed. Pages and URLs count whole,
    however long they are.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select("id", "host", "path", "found.*")
    segmenter = spark.sparkContext.broadcast(page_word_counts(pages, html_col))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Segmenter(segmenter.value)
        for pdf in batches:
            counts = np.zeros(2 * (TOKEN_BUCKETS + 1), np.int64)  # the last place of each half counts the pages
            for h, p, verdict in pdf.itertuples(index=False):
                half = (TOKEN_BUCKETS + 1) * (verdict == "block")
                counts[half + TOKEN_BUCKETS] += 1
                for token in own.tokens(h, p):
                    counts[half + zlib.crc32(token.encode()) % TOKEN_BUCKETS] += 1
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"bucket": used, "n": counts[used]})

    trained = ruled.where("rule is not null").select("host", "path", "verdict").mapInPandas(count, "bucket long, n long")
    counts = _bucket_counts(trained, 2 * (TOKEN_BUCKETS + 1)).reshape(2, -1).astype(float)
    seen, allowed_blocked = counts[:, :-1], counts[:, -1]
    smooth = (seen + 0.1) / (seen + 0.1).sum(axis=1, keepdims=True)
    evidence = spark.sparkContext.broadcast(np.log(smooth[1] / smooth[0]))
    prior = log((allowed_blocked[1] + 1e-3) / (allowed_blocked[0] + 2e-3))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Segmenter(segmenter.value)
        for pdf in batches:
            scores = [
                None if rule is not None else prior + sum(evidence.value[zlib.crc32(t.encode()) % TOKEN_BUCKETS] for t in own.tokens(h, p))
                for h, p, rule in zip(pdf["host"], pdf["path"], pdf["rule"], strict=True)
            ]
            verdict = [v if s is None else "block" if s > 0 else "allow" for v, s in zip(pdf["verdict"], scores, strict=True)]
            yield pdf.assign(verdict=verdict)

    kind = dict(pages.select(id_col).dtypes)[id_col]
    return ruled.mapInPandas(judge, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
