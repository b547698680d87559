"""Text quality features that distinguish prose from noise in any space-delimited language."""

import unicodedata

import numpy as np
import pyarrow as pa

from tillmap.llm.arrays import (
    SpanHashes,
    distinct,
    matrix_to_lists,
    parent_indices,
    runs,
)
from tillmap.llm.texts import CodePointBuffer

_LOWER, _SPACE, _UPPER, _DIGIT, _STOP, _SHOUT, _SYMBOL = range(7)


def text_statistics(texts: pa.StringArray) -> pa.ListArray:
    """Compute 16 features per text, each transformed to be approximately normally distributed.

    Sizes are log-transformed, and ratios use the arcsine square root transform.
    """
    characters = CodePointBuffer(texts)
    classes = characters.map(_character_class, np.uint8)
    hashes = SpanHashes(characters.points)
    starts, ends = runs(classes != _SPACE)
    line_starts, line_ends = runs(characters.points != ord("\n"))
    n_words = characters.count(starts)
    n_lines = characters.count(line_starts)
    text_idx = parent_indices(n_words)
    words = hashes(starts, ends)
    word_lengths = ends - starts

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)) / np.maximum(n_words, 1)

    def mean_over_lines(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent_indices(n_lines), values, len(texts)) / np.maximum(
            n_lines, 1
        )

    def char_class_ratio(char_class: int) -> np.ndarray:
        return characters.count(np.flatnonzero(classes == char_class)) / np.maximum(
            characters.lengths, 1
        )

    has_prev = np.diff(text_idx, prepend=-1) == 0
    prev_words = np.roll(words, 1) * has_prev
    sizes = [n_words, mean_over_words(word_lengths), n_words / np.maximum(n_lines, 1)]
    ratios = [
        1 / (1 + n_words),
        *map(char_class_ratio, (_UPPER, _DIGIT, _STOP, _SHOUT, _SYMBOL)),
        mean_over_words(word_lengths == 1),
        mean_over_words(word_lengths <= 3),
        mean_over_words(words == prev_words),
        mean_over_words(_is_duplicate(words + text_idx)),
        mean_over_words(_is_duplicate(words + 3 * prev_words + text_idx)),
        mean_over_lines(
            _is_duplicate(hashes(line_starts, line_ends) + parent_indices(n_lines))
        ),
        mean_over_lines(classes[line_ends - 1] == _STOP),
    ]
    return matrix_to_lists(
        np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])
    )


def _character_class(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    return (
        _STOP if character in ".,;:'\"()-" else _SHOUT if character in "!?" else _SYMBOL
    )


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for all but one occurrence of each key."""
    mask = np.ones(len(keys), bool)
    mask[distinct(keys)[1]] = False
    return mask
