"""Dense toxicity features of many texts at once, for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pandas as pd

from foldwise.functions.seeded import mix64
from foldwise.llm.words import ALPHANUMERIC, Words

# A lexicon puts each term into a tier from 1 (suspicious) to this one (next to certain).
TIERS = 3

# The surest tier comes first, because a tree takes the first of several equally good features.
FEATURES = (
    *(
        f"tier_{tier}_{kind}"
        for tier in range(TIERS, 0, -1)
        for kind in ("distinct", "density")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

# Besides whole words, their first bytes are terms, so that a stem covers unseen inflections.
_STEM_BYTES = (4, 5, 6, 7)

# Second-person words of English, German, French and Spanish.
_SECOND_PERSON_WORDS = b"""
    you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre
    usted ustedes tus"""

# Characters that stand in for letters in disguised words, and those letters.
_LOOKALIKES, _LETTERS = b"013457@$!", b"oieastasi"


def _build_byte_class(test: Callable[[str], bool]) -> bytes:
    return bytes(byte < 128 and test(chr(byte)) for byte in range(256))


_IS_LETTER = _build_byte_class(str.isalpha)
_IS_CAPITAL = _build_byte_class(str.isupper)
_IS_PUNCTUATION, _IS_EXCLAMATION, _IS_LOOKALIKE = (
    _build_byte_class(members.__contains__)
    for members in (string.punctuation, "!?", _LOOKALIKES.decode())
)
_LOOKALIKE_TO_LETTER = np.frombuffer(bytes.maketrans(_LOOKALIKES, _LETTERS), np.uint8)


def _find_byte_positions(data: bytes, byte_class: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(data.translate(byte_class), bool))


class TextBatch:
    """Several texts, read with look-alike characters between two letters taken for letters."""

    def __init__(self, texts: list[bytes]):
        self._raw = b" ".join([b"", *texts, b""])
        is_letter = np.frombuffer(self._raw.translate(_IS_LETTER), bool)
        lookalikes = _find_byte_positions(self._raw, _IS_LOOKALIKE)
        self._disguised = lookalikes[
            is_letter[lookalikes - 1] & is_letter[lookalikes + 1]
        ]
        plain = np.frombuffer(self._raw, np.uint8).copy()
        plain[self._disguised] = _LOOKALIKE_TO_LETTER[plain[self._disguised]]
        ends = np.cumsum([len(text) + 1 for text in texts]).tolist()
        respelled = [
            plain[end - len(text) : end].tobytes() for text, end in zip(texts, ends)
        ]
        self.words = Words.of(respelled, ALPHANUMERIC)
        # Each distinct word is looked at once: word i is number ``numbers[i]`` of ``vocabulary``.
        self.numbers, self.vocabulary = pd.factorize(self.words.hashes())

    def terms(self) -> np.ndarray:
        """Per distinct word, its hash and those of its stems, or again its own if short."""
        heads = np.zeros(len(self.vocabulary), np.uint64)
        heads[self.numbers] = self.words.heads()
        stems = [
            np.where(
                heads >> 8 * (size - 1),
                mix64(heads & 2 ** (8 * size) - 1),
                self.vocabulary,
            )
            for size in _STEM_BYTES
        ]
        return np.stack([self.vocabulary, *stems], axis=1).view(np.int64)

    def features(
        self, terms: pd.Index, tiers: np.ndarray, lexicon_of: np.ndarray
    ) -> np.ndarray:
        """The ``FEATURES`` of each text.

        ``tiers`` has a row for each of ``terms`` and a last one of zeros. Its columns are several
        lexicons, of which text i uses number ``lexicon_of[i]``.
        """
        owners = self.words.owners()
        n_words = np.maximum(self.words.counts(), 1)
        places = terms.get_indexer(self.terms().ravel()).reshape(
            -1, 1 + len(_STEM_BYTES)
        )
        word_tiers = tiers[places.T].max(axis=0)[self.numbers, lexicon_of[owners]]

        columns = []
        for tier in range(TIERS, 0, -1):
            hits = np.flatnonzero(word_tiers >= tier)
            distinct = np.unique(
                self.numbers[hits] * len(n_words) + owners[hits]
            ) % len(n_words)
            columns.append(np.bincount(distinct, minlength=len(n_words)))
            columns.append(np.bincount(owners[hits], minlength=len(n_words)) / n_words)

        is_pronoun = np.isin(self.vocabulary, Words.of([_SECOND_PERSON_WORDS]).hashes())
        pronouns = np.flatnonzero(is_pronoun[self.numbers])
        columns.append(np.bincount(owners[pronouns], minlength=len(n_words)) / n_words)
        columns.append(self._proximity(np.flatnonzero(word_tiers), pronouns, owners))

        bounds = self.words.text_starts
        marked = [
            _find_byte_positions(self._raw, kind)
            for kind in (_IS_CAPITAL, _IS_PUNCTUATION, _IS_EXCLAMATION)
        ]
        for positions in (*marked, self._disguised):
            columns.append(
                np.diff(np.searchsorted(positions, bounds)) / np.diff(bounds)
            )
        return np.stack([*columns, np.log(n_words)], axis=1)

    def _proximity(
        self, hits: np.ndarray, pronouns: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Per text, 1 over the fewest words from a hit to a pronoun; 0 without either."""
        closeness = np.zeros(len(self.words.offsets) - 1)
        following = np.searchsorted(pronouns, hits)
        for neighbour in (following - 1, following):
            exists = (neighbour >= 0) & (neighbour < len(pronouns))
            hit = hits[exists]
            pronoun = pronouns[neighbour[exists]]
            in_same_text = owners[hit] == owners[pronoun]
            np.maximum.at(
                closeness, owners[hit], in_same_text / np.maximum(abs(hit - pronoun), 1)
            )
        return closeness
