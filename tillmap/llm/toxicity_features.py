"""Vectorized extraction of dense features for detecting abusive language."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillmap.llm.arrays import (
    SpanHashes,
    distinct,
    distinct_pairs,
    parent_indices,
    runs,
    to_lists,
)
from tillmap.llm.texts import CodePointBuffer

# Common English insults and swear words. Those of other languages are learnt from the labels.
INSULTS = """
    asshole bastard bitch bullshit clown creep cretin crap disgusting dumb filth fool freak fuck
    fucking garbage idiot idiots imbecile jerk loser losers moron morons pathetic scum shit stupid
    trash ugly useless vermin worthless
""".split()

# Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur tu toi vous votre vos dich dir dein deine euch tú usted
    ustedes vosotros
""".split()

# Symbols and digits substituted for letters to evade word filters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Words are looked up in full (0) and by prefix, so that inflected forms also match.
STEM_LENGTHS = (0, 5, 7)

_WEIGHT_TIERS = (0.15, 0.35, 0.6)
_PROXIMITY_WINDOW = 5
_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class Lexicon:
    """Hashed `terms`, with a weight from 0 to 1 in each column of `weights`."""

    terms: pd.Index
    weights: np.ndarray


class TokenizedTexts:
    """A batch of texts split into lowercase words, with leetspeak normalized."""

    def __init__(self, texts: pa.StringArray):
        self._characters = characters = CodePointBuffer(texts)
        normalized = characters.map(_normalize_char)
        # Runs of three or more symbols are decoration, not leetspeak, so treat them as separators.
        is_symbol = characters.map(lambda character: character in "@$", bool)
        triple_starts = np.flatnonzero(is_symbol[:-2] & is_symbol[1:-1] & is_symbol[2:])
        normalized[triple_starts[:, None] + np.arange(3)] = _SEPARATOR

        starts, ends = runs(normalized != _SEPARATOR)
        hashes = SpanHashes(normalized)
        self._folded, self._starts = normalized, starts
        self._n_words = characters.count(starts)
        self._text = parent_indices(self._n_words)
        self._codes, unique_idx = distinct(hashes(starts, ends))
        starts, ends = starts[unique_idx], ends[unique_idx]
        self.forms = [
            hashes(starts, np.minimum(starts + length, ends) if length else ends)
            ^ length
            for length in STEM_LENGTHS
        ]

    def terms(self) -> pa.ListArray:
        """Return the distinct word and stem hashes of each text."""
        codes, terms = pd.factorize(np.concatenate(self.forms))
        text_idx, word_idx = distinct_pairs(self._text, self._codes)
        forms = codes.reshape(len(self.forms), -1)[:, word_idx]
        text_idx, term_idx = distinct_pairs(
            np.tile(text_idx, len(self.forms)), forms.ravel()
        )
        return to_lists(
            terms[term_idx], np.bincount(text_idx, minlength=len(self._n_words))
        )

    def features(self, lexicon: Lexicon, weight_columns: np.ndarray) -> np.ndarray:
        """Return one feature row per text, using lexicon column `weight_columns[i]` for text i."""
        weights = [
            np.isin(self.forms[0], _INSULT_HASHES)[self._codes].astype(np.float32)
        ]
        for form in self.forms:
            term_idx = lexicon.terms.get_indexer(form)[self._codes]
            matched = np.flatnonzero(term_idx >= 0)
            weights.append(np.zeros(len(term_idx), np.float32))
            weights[-1][matched] = lexicon.weights[
                term_idx[matched], weight_columns[self._text[matched]]
            ]
        weights.append(np.max(weights, axis=0))
        abusive = np.flatnonzero(weights[-1] >= _WEIGHT_TIERS[1])
        return np.column_stack(
            [
                np.log1p(self._n_words),
                *[feature for weight in weights for feature in self._densities(weight)],
                *self._second_person(abusive),
                *self._emphasis(),
                *self._obfuscation(abusive),
            ]
        )

    def _count(
        self, word_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self._text[word_idx], weights, len(self._n_words))

    def _rate(
        self, word_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return self._count(word_idx, weights) / np.maximum(self._n_words, 1)

    def _words_at(self, char_mask: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain a character selected by `char_mask`."""
        pos = np.flatnonzero(char_mask)
        return np.unique(
            np.searchsorted(self._starts, pos[self._folded[pos] != _SEPARATOR], "right")
            - 1
        )

    def _densities(self, weights: np.ndarray) -> list[np.ndarray]:
        matched = np.flatnonzero(weights)
        max_weight = np.zeros(len(self._n_words), np.float32)
        np.maximum.at(max_weight, self._text[matched], weights[matched])
        tiers = [matched[weights[matched] >= threshold] for threshold in _WEIGHT_TIERS]
        weighted_rate = self._rate(matched, weights[matched] ** 2)
        return [
            max_weight,
            weighted_rate,
            *map(self._rate, tiers),
            *map(self._count, tiers[1:]),
        ]

    def _second_person(self, abusive: np.ndarray) -> list[np.ndarray]:
        """Return the rate of second-person pronouns and their proximity to abusive words."""
        is_pronoun = np.isin(self.forms[0], _SECOND_PERSON_HASHES)[self._codes]
        offsets = np.delete(
            np.arange(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1), _PROXIMITY_WINDOW
        )
        neighbours = abusive[:, None] + offsets
        clipped = neighbours.clip(0, len(is_pronoun) - 1)
        valid = (neighbours == clipped) & (
            self._text[clipped] == self._text[abusive, None]
        )
        proximity = ((is_pronoun[clipped] & valid) / np.abs(offsets)).max(axis=1)
        return [self._rate(np.flatnonzero(is_pronoun)), self._count(abusive, proximity)]

    def _emphasis(self) -> list[np.ndarray]:
        """Return the rates of uppercase letters, of `!` or `?`, and of adjacent pairs of each."""
        characters = self._characters
        is_upper = characters.map(str.isupper, bool)
        is_punct = characters.map(lambda character: character in "!?", bool)
        masks = [
            is_upper,
            is_upper & np.roll(is_upper, 1),
            is_punct,
            is_punct & np.roll(is_punct, 1),
        ]
        lengths = np.maximum(characters.lengths, 1)
        return [characters.count(np.flatnonzero(mask)) / lengths for mask in masks]

    def _obfuscation(self, abusive: np.ndarray) -> list[np.ndarray]:
        """Return leetspeak, elongated and censored word rates, and the abusive leetspeak count."""
        characters = self._characters
        code_points = self._characters.points
        is_letter = characters.map(str.isalpha, bool)
        before = np.roll(is_letter, 1)
        after = np.roll(is_letter, -1)
        leet = self._words_at(
            characters.map(LEET_SUBSTITUTIONS.__contains__, bool) & (before | after)
        )
        is_repeated = np.append(code_points[1:] == code_points[:-1], False)
        elongated = self._words_at(is_letter & is_repeated & np.roll(is_repeated, 1))
        censor_starts, censor_ends = runs(
            characters.map(lambda character: character in "*#", bool)
        )
        censored = np.zeros_like(is_letter)
        censored[censor_ends] = is_letter[censor_starts - 1] & is_letter[censor_ends]
        rates = map(self._rate, (leet, elongated, self._words_at(censored)))
        return [*rates, self._count(np.intersect1d(leet, abusive))]


def _normalize_char(character: str) -> int:
    character = LEET_SUBSTITUTIONS.get(character, character)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else _SEPARATOR
    )


_INSULT_HASHES = TokenizedTexts(pa.array(INSULTS)).forms[0]
_SECOND_PERSON_HASHES = TokenizedTexts(pa.array(SECOND_PERSON)).forms[0]
