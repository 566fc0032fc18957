"""Token counts of whole texts by a finite-state transducer.

Byte-pair encoding is deterministic from left to right in this sense: for every
prefix of a word, the last token of its encoding follows from the encodings of
shorter prefixes, and two tokens may stand side by side exactly when encoding
their joined text gives them back. A transducer built on that reads a word
symbol by symbol; each transition carries the change in the number of tokens so
far. States and transitions are compiled when a text first needs them.

White space returns the transducer to its start, so a chunk of text maps any
state before it to the state after it in a simple form: an unfinished head, a
count, an unfinished tail. These maps compose associatively, so a long text is
counted chunk by chunk and combined in pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm.pretokens import PlainWords
from podium.llm.text import Memo

CHUNK_BYTES = 1 << 16
#: Compiled states that a task keeps; beyond it, it starts a new table.
MAX_STATES = 200_000


class TokenTransducer:
    """Counts the tokens that a byte-pair vocabulary file (JSON) gives a text."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            parts = json.load(f)
        model = parts["model"]
        self.plain = PlainWords(Tokenizer.from_file(vocabulary))
        self.end = model.get("end_of_word_suffix") or ""
        self.tokens = model["vocab"].keys()
        self.rank = {(m if isinstance(m, str) else " ".join(m)): i for i, m in enumerate(model["merges"])}
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t) + 1)}
        special = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.fits = Memo(self._fits)
        self.words = Memo(self._count_word, limit=500_000)
        self._restart()

    def _restart(self) -> None:
        # A state lists, for each open stretch at the end of the prefix that may
        # become a token: the stretch, the token before it, its count minus now's.
        start = (("", None, 0),)
        self.states, self.numbers, self.steps = [start], {start: 0}, [{}]

    def encode(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair encoding: merge the best-ranked pair until none is left."""
        while len(symbols) > 1:
            best = min(range(len(symbols) - 1), key=lambda i: self.rank.get(f"{symbols[i]} {symbols[i + 1]}", 1 << 60))
            if f"{symbols[best]} {symbols[best + 1]}" not in self.rank:
                break
            symbols[best:best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end) and len(token) > len(self.end):
            inner = token.removesuffix(self.end)
            return [*inner[:-1], inner[-1] + self.end]
        return list(token)

    def _fits(self, pair: tuple[str | None, str]) -> bool:
        before, token = pair
        whole = self._symbols(token) if before is None else [*before, *self._symbols(token)]
        return self.encode(whole) == ([token] if before is None else [before, token])

    def _step(self, state: int, symbol: str, last: bool) -> tuple[int, int]:
        ending = symbol + self.end if last else symbol
        for stretch, before, behind in self.states[state]:
            token = stretch + ending
            if token in self.tokens and self.fits[before, token]:
                gain = behind + 1
                break
        else:
            raise ValueError(f"the vocabulary has no token for {symbol!r}")
        if last:
            return 0, gain
        open_now = [(s + symbol, b, n - gain) for s, b, n in self.states[state] if s + symbol in self.prefixes]
        key = (*open_now, ("", token, 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        return self.numbers[key], gain

    def count_piece(self, piece: str) -> int:
        """Tokens of one pre-token, walked through the transducer."""
        if len(self.states) > MAX_STATES:
            self._restart()
        state, total = 0, 0
        for i, symbol in enumerate(piece):
            last = i == len(piece) - 1
            found = self.steps[state].get((symbol, last))
            if found is None:
                found = self.steps[state][symbol, last] = self._step(state, symbol, last)
            state, total = found[0], total + found[1]
        return total

    def _count_word(self, word: bytes) -> int:
        text = word.decode()
        plain = self.plain.split(text)
        if plain:
            return sum(map(self.count_piece, plain))
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1  # special strings are one token each
        for part in parts:
            total += sum(map(self.count_piece, self.plain.by_rules(part)))
        return total

    def chunk_map(self, chunk: bytes) -> tuple[bytes, int | None, bytes]:
        """Head up to the first space, tokens of the words between, tail after
        the last space. A chunk without a space is all head, with count None."""
        words = chunk.split()
        if len(words) < 2 and chunk.strip() == chunk:
            return chunk, None, b""
        head = b"" if chunk[:1].isspace() else words.pop(0)
        tail = b"" if chunk[-1:].isspace() or not words else words.pop()
        return head, sum(map(self.words.__getitem__, words)), tail

    def compose(self, left: tuple, right: tuple) -> tuple:
        """The map of two neighbouring chunks read as one."""
        if left[1] is None:
            return (left[0] + right[0], *right[1:])
        if right[1] is None:
            return left[0], left[1], left[2] + right[0]
        middle = left[2] + right[0]
        return left[0], left[1] + right[1] + (self.words[middle] if middle else 0), right[2]

    def count(self, data: bytes) -> int:
        """Tokens of a whole UTF-8 text."""
        if len(data) <= CHUNK_BYTES:
            return sum(map(self.words.__getitem__, data.split()))
        maps = [self.chunk_map(data[i:i + CHUNK_BYTES]) for i in range(0, len(data), CHUNK_BYTES)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, total, tail = maps[0]
        return (total or 0) + sum(self.words[w] for w in (head, tail) if w)


@lru_cache(maxsize=1)
def transducer(vocabulary: str) -> TokenTransducer:
    """The task's transducer; later batches go on with its compiled states."""
    return TokenTransducer(vocabulary)


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048
) -> DataFrame:
    """Return ``id_col, n_bytes, n_tokens, over_limit`` for every row.

    ``vocabulary`` is a path that every executor can read. A null text counts as
    an empty one: no bytes, no tokens. Special strings inside a text are one
    token each, as the tokenizer's own default has it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = transducer(vocabulary)
        for pdf in batches:
            data = [(t or "").encode() for t in pdf.pop("text")]
            n = [machine.count(d) for d in data]
            yield pdf.assign(n_bytes=[len(d) for d in data], n_tokens=n, over_limit=[x > limit for x in n])

    kind = dict(docs.select(id_col).dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)
