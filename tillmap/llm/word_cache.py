"""A word-level cache around the `tokenizers` library, to avoid re-encoding repeated words."""

import itertools
import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillmap.llm.arrays import lengths_to_offsets, to_lists

MOST_WORDS = 750_000

_WORDS_PER_CALL = 256
_OTHER, _SPACE, _STOP, _LETTER, _VISIBLE = range(5)


class CachingTokenizer:
    """A tokenizer with the same output ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer always ends a token before whitespace that follows a visible character,
    and before punctuation that follows a letter. Texts are split into words at those boundaries,
    and up to `MOST_WORDS` words are cached. Other tokenizer types encode whole texts uncached.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._by_words = _supports_word_caching(json.loads(definition))
        self._rows = {}
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if not self._by_words:
            encodings = self._library.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        indices = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        encoded = self._ids.take(indices[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def _make_room(self) -> None:
        """Evict the newer half of the cache, since the most frequent words tend to appear first."""
        n_retained = (
            int(np.searchsorted(self._ids.offsets, len(self._ids.values) // 2, "right"))
            - 1
        )
        self._rows = dict(itertools.islice(self._rows.items(), n_retained))
        self._ids = self._ids[:n_retained]

    def _look_up(self, words: list[str]) -> np.ndarray:
        """Return each word's index in `_ids`, caching any misses. `words` must be distinct."""
        if (
            len(self._rows) + len(words) > MOST_WORDS
            or len(self._ids.values) > 16 * MOST_WORDS
        ):
            self._make_room()
        cache = self._rows
        indices = np.array(
            [cache.setdefault(word, len(cache)) for word in words], np.int64
        )
        misses = [words[i] for i in np.flatnonzero(indices >= len(self._ids)).tolist()]
        chunks = [self._ids]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch = misses[start : start + _WORDS_PER_CALL]
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(encoding.word_ids, minlength=len(batch))
            chunks.append(to_lists(np.array(encoding.ids, np.int32), lengths))
        self._ids = pa.concat_arrays(chunks)
        return indices


def _supports_word_caching(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        definition["normalizer"] is None
        and not definition["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(_split_words(contents)[0]) == len(added_tokens)
    )


def _split_words(texts: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the offset of each text within it."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = b"".join(encoded)
    text_starts = lengths_to_offsets([len(text) for text in encoded])
    raw = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(bytearray(data.translate(_BYTE_CLASSES)), np.uint8)
    # UTF-8 lead byte C3 starts the accented Latin letters and the multiply and divide signs.
    accented = np.flatnonzero(raw == 0xC3) + 1
    byte_classes[accented] = np.where(raw[accented] & 0x1F == 0x17, _VISIBLE, _LETTER)

    before = byte_classes[:-1]
    after = byte_classes[1:]
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = (before >= _STOP) & (after == _SPACE) | (before == _LETTER) & (
        after == _STOP
    )
    boundaries[text_starts] = True
    boundaries = np.flatnonzero(boundaries)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, text_starts)


def _classify_byte(byte: bytes) -> int:
    if byte in b" \n":
        return _SPACE
    if byte in b".,;:!?":
        return _STOP
    return _LETTER if byte.isalpha() else _VISIBLE if b"!" <= byte <= b"~" else _OTHER


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))
