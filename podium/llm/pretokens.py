"""Quick splitting of plain words as a tokenizer's own rules split them."""

from __future__ import annotations

import string
import unicodedata

from tokenizers import Tokenizer

from podium.llm.text import Memo

_MARKS = string.punctuation.replace("'", "").replace("_", "")


class PlainWords:
    """Splits words of letters, with or without ASCII punctuation after them.

    Most words of a corpus are of this kind, and each of their letters is
    normalised alike wherever it stands; looking letters up is much quicker than
    running the rules. Other words, or all words of a tokenizer that splits
    differently, give None, and the caller runs the rules.
    """

    def __init__(self, library: Tokenizer):
        self.library = library
        self.letters = Memo(self._letter)
        probes = ("Ab", "no.", "Éa,!", "z;")
        self.usable = all(self._parts(p) == self.by_rules(p) for p in probes)

    def by_rules(self, text: str) -> list[str]:
        """The pieces that normalising and pre-tokenizing give."""
        normalizer = self.library.normalizer
        clean = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]

    def _letter(self, letter: str) -> str | None:
        pieces = self.by_rules(letter)
        return pieces[0] if len(pieces) == 1 else None

    def _parts(self, word: str) -> list[str] | None:
        stem = word.rstrip(_MARKS)
        if not stem.isalpha() or not unicodedata.is_normalized("NFC", word):
            return None
        letters = list(map(self.letters.__getitem__, stem))
        if None in letters:
            return None
        marks = word[len(stem):]
        return ["".join(letters), marks] if marks else ["".join(letters)]

    def split(self, word: str) -> list[str] | None:
        return self._parts(word) if self.usable else None
