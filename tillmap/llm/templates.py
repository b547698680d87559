"""Tokenize texts into templates, replacing numbers, names and units with typed placeholders."""

import unicodedata
from enum import IntEnum

import numpy as np
import pandas as pd
import pyarrow as pa

from tillmap.llm.arrays import (
    SpanHashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillmap.llm.texts import CodePointBuffer


class TokenKind(IntEnum):
    LITERAL = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


# English number and quantity words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half quarter twice thrice
""".split()

# Units of length, mass, volume, time, currency and angle. Slashes separate a unit's aliases.
UNITS = """
    mm/millimeter/millimeters/millimetre/millimetres
    cm/centimeter/centimeters/centimetre/centimetres m/meter/meters/metre/metres
    km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet
    yd/yard/yards mile/miles acre/acres hectare/hectares mph kph
    mg/milligram/milligrams g/gram/grams kg/kilogram/kilograms/kilo/kilos oz/ounce/ounces
    lb/lbs/pound/pounds ton/tons/tonne/tonnes
    ml/milliliter/milliliters/millilitre/millilitres l/liter/liters/litre/litres cup/cups pint/pints
    quart/quarts gallon/gallons
    sec/second/seconds min/minute/minutes hr/hour/hours day/days week/weeks month/months year/years
    $ € £ ¥ dollar/dollars euro/euros cent/cents yen rupee/rupees %/percent °/degree/degrees
""".split()

# Common sentence-initial English words, which are not treated as names when capitalized.
SENTENCE_OPENERS = """
    a after all also an and answer are as assume at before but by calculate can compute determine
    did do does during each every explain find finally first for from given he her his how however i
    if in is it its last let my next no not now of on our question she since so solve some suppose
    that the their then there these they this those to today was we were what when where which while
    who why will with would write yesterday you
""".split()

_OTHER, _LETTER, _DIGIT, _SEPARATOR, _SOLITARY = range(5)


class Template:
    """The concatenated tokens of a batch of texts, each with a hash (`value`) and a `kind`.

    A token is a run of letters, a number, a unit symbol or an ideograph. Case, punctuation and
    whitespace are ignored, except that capitalized words not in the lexicon are treated as names.
    """

    def __init__(self, texts: pa.StringArray):
        self.value, self.kind, self.per_text = _tokenize(texts)
        lexicon_idx = _LEXICON.index.get_indexer(self.value)
        matched = np.flatnonzero(lexicon_idx >= 0)
        self.kind[matched] = _LEXICON["kind"].to_numpy()[lexicon_idx[matched]]
        self.value[matched] = _LEXICON["value"].to_numpy()[lexicon_idx[matched]]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, position in text, first token index) per `width`-token window."""
        counts = np.maximum(self.per_text - width + 1, 0)
        text_idx = parent_indices(counts)
        positions = concat_ranges(0, counts)
        return (
            text_idx,
            positions,
            lengths_to_offsets(self.per_text)[text_idx] + positions,
        )

    def readings(self) -> list[np.ndarray]:
        """Return two variants of the tokens: with all placeholders, and with names left unmasked.

        The second variant matches copies in which names are capitalized differently.
        """
        masked = np.where(self.kind == TokenKind.LITERAL, self.value, self.kind)
        return [masked, np.where(self.kind == TokenKind.NAME, self.value, masked)]


def _character_class(character: str) -> int:
    if character in "$€£¥%°":
        return _SOLITARY
    if unicodedata.category(character)[0] in "LM":
        return _SOLITARY if unicodedata.east_asian_width(character) == "W" else _LETTER
    return (
        _DIGIT if character.isdigit() else _SEPARATOR if character in ".," else _OTHER
    )


def _tokenize(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    characters = CodePointBuffer(texts)
    classes = characters.map(_character_class, np.uint8)
    sep_idx = np.flatnonzero(classes == _SEPARATOR)
    classes[sep_idx] = np.where(
        (classes[sep_idx - 1] == _DIGIT) & (classes[sep_idx + 1] == _DIGIT),
        _DIGIT,
        _OTHER,
    )
    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _SOLITARY)) + 1
    )
    token_idx = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_idx]
    ends = boundaries[token_idx + 1]

    is_upper = characters.map(str.isupper, bool)
    kinds = np.where(classes[starts] == _DIGIT, TokenKind.NUMBER, TokenKind.LITERAL)
    kinds[is_upper[starts] & ~is_upper[ends - 1]] = TokenKind.NAME
    lowercased = characters.map(lambda character: ord(character.lower()[0]))
    return SpanHashes(lowercased)(starts, ends), kinds, characters.count(starts)


def _build_lexicon() -> pd.DataFrame:
    """Build a lookup table from each known word's hash to its `kind` and canonical `value`."""
    rows = [(word, word, TokenKind.LITERAL) for word in SENTENCE_OPENERS]
    rows += [(word, word, TokenKind.NUMBER) for word in NUMBER_WORDS]
    rows += [
        (word, unit.split("/")[0], TokenKind.UNIT)
        for unit in UNITS
        for word in unit.split("/")
    ]
    words, canonical, kinds = zip(*rows)
    columns = {"value": _tokenize(pa.array(canonical))[0], "kind": np.array(kinds)}
    return pd.DataFrame(columns, index=_tokenize(pa.array(words))[0])


_LEXICON = _build_lexicon()
