"""Decoders for encodings that can hide a secret. Each removes one layer and tracks source offsets.

Bytes are stored as Latin-1 text (one character per byte), so decoders can be chained in any order.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import zstandard

# Spans are arrays with two rows: the starts and the exclusive ends.
SpanMap = Callable[[np.ndarray], np.ndarray]

_PERCENT = re.compile(r"%[0-9A-Fa-f]{2}")
_BACKSLASH = re.compile(
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|[\"'/\\nr])"
)
_ENTITY = re.compile(
    r"&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|amp|quot|apos|colon|equals);"
)
# Zero-width and full-width characters, as code points or as UTF-8 byte sequences.
_CONFUSABLE = re.compile(
    "[\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
    "|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
)
# Standard or URL-safe alphabet. Long lines may wrap, as in MIME and PEM.
_BASE64 = re.compile(
    r"(?<![\w+/-])[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII
)
_PLAIN_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")
_PRINTABLE_RUN = re.compile(
    rb"[\t-\r -~]{12}|(?:[\t-\r -~]|[\xe2\xef][\x80-\xbf]{2}){12}"
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")

# Regexes for the header of each compression format.
_MAGIC_BYTES = {
    "gzip": "\x1f\x8b\x08",
    "zlib": "x[\x01^\x9c\xda]",
    "zstd": "\\(\xb5/\xfd",
    "bzip2": "BZh[1-9]1AY&SY",
    "xz": "\xfd7zXZ\x00",
}
_MAGIC_PATTERNS = {name: re.compile(magic) for name, magic in _MAGIC_BYTES.items()}
_BYTE_RUN = re.compile("[\x00-\xff]{1,256}")
_DECOMPRESSION_ERRORS = (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError)


@dataclass(frozen=True)
class DecodedText:
    """Decoded `text`, with a `source` function that maps its spans back to the encoded input.

    `offset` is the start of the encoded data, or None if escapes were replaced in place.
    """

    encoding: str
    text: str
    source: SpanMap
    offset: int | None = None


def decode_layer(text: str, max_bytes: int) -> Iterator[DecodedText]:
    """Yield every result of decoding one layer of `text`.

    Escapes are replaced in place, since a secret may be only partly escaped. Base64 and compressed
    payloads are yielded as separate texts. Decompression stops once its output exceeds `max_bytes`.
    """
    yield from _decode_escapes(
        text, "url", _PERCENT, lambda code: chr(int(code[1:], 16))
    )
    yield from _decode_escapes(text, "unicode", _BACKSLASH, _unescape)
    yield from _decode_escapes(text, "html", _ENTITY, html.unescape)
    if not text.isascii():
        yield from _decode_escapes(
            text, "lookalike", _CONFUSABLE, _normalize_confusable
        )
    yield from _decode_base64(text)
    yield from _decompress(text, max_bytes)


def _decode_escapes(
    text: str, encoding: str, pattern: re.Pattern, replace: Callable[[str], str]
) -> Iterator[DecodedText]:
    @cache
    def get_source_offsets() -> tuple[np.ndarray, np.ndarray]:
        # Each escape decodes to at most one character, which maps to the escape's start offset.
        widths = np.ones(len(text), np.int64)
        for escape in pattern.finditer(text):
            widths[escape.start() : escape.end()] = 0
            widths[escape.start()] = len(escape[0]) * len(replace(escape[0]))
        starts = np.flatnonzero(widths)
        return starts, starts + widths[starts]

    def map_to_source(spans: np.ndarray) -> np.ndarray:
        starts, ends = get_source_offsets()
        return np.array([starts[spans[0]], ends[spans[1] - 1]])

    decoded, n_escapes = pattern.subn(lambda escape: replace(escape[0]), text)
    if n_escapes:
        yield DecodedText(encoding, decoded, map_to_source)


def _unescape(escape: str) -> str:
    if len(escape) > 2:
        return chr(int(escape[2:], 16))
    return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])


def _normalize_confusable(found: str) -> str:
    character = found if len(found) == 1 else found.encode("latin-1").decode()
    is_invisible = unicodedata.category(character) == "Cf"
    return "" if is_invisible else unicodedata.normalize("NFKC", character)


def _decode_base64(text: str) -> Iterator[DecodedText]:
    for match in _BASE64.finditer(text):
        if _PLAIN_WORD.fullmatch(match[0]):
            continue
        digits = match[0].translate(_TO_STANDARD_BASE64)
        # The payload may directly follow a path or a word, so try all four alignments.
        for offset in range(4):
            aligned = digits[offset:]
            data = binascii.a2b_base64(
                aligned[: len(aligned) - (len(aligned) % 4 == 1)] + "=="
            )
            decoded = data.decode("latin-1")
            if _PRINTABLE_RUN.search(data) or any(
                magic.search(decoded) for magic in _MAGIC_PATTERNS.values()
            ):
                yield DecodedText(
                    "base64", decoded, _base64_span_map(match, offset), match.start()
                )


def _base64_span_map(match: re.Match, offset: int) -> SpanMap:
    def map_to_source(spans: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(
            np.frombuffer(match[0].encode(), np.uint8) > ord(" ")
        )[offset:]
        first, last = (
            positions[[spans[0] * 4 // 3, (spans[1] * 4 - 1) // 3]] + match.start()
        )
        return np.array([first, last + 1])

    return map_to_source


def _decompress(text: str, max_bytes: int) -> Iterator[DecodedText]:
    for encoding, magic in _MAGIC_PATTERNS.items():
        for match in magic.finditer(text):
            data, end = _decompress_stream(encoding, text, match.start(), max_bytes)
            if data:
                map_to_stream = partial(
                    np.full_like, fill_value=[[match.start()], [end]]
                )
                yield DecodedText(
                    encoding, data.decode("latin-1"), map_to_stream, match.start()
                )


def _decompress_stream(
    encoding: str, text: str, pos: int, max_bytes: int
) -> tuple[bytearray, int]:
    """Decompress the stream at `pos` up to any corruption, and return its data and end offset."""
    decompressor = {
        "gzip": lambda: zlib.decompressobj(wbits=31),
        "zlib": zlib.decompressobj,
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
        "bzip2": bz2.BZ2Decompressor,
        "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
    }[encoding]()
    data = bytearray()
    while (
        not decompressor.eof
        and len(data) <= max_bytes
        and (chunk := _BYTE_RUN.match(text, pos))
    ):
        # Zstandard accepts no output limit, but a chunk this small expands to at most 8 MB.
        limit_args = () if encoding == "zstd" else (max_bytes + 1 - len(data),)
        try:
            data += decompressor.decompress(chunk[0].encode("latin-1"), *limit_args)
        except _DECOMPRESSION_ERRORS:
            break
        pos = chunk.end() - len(decompressor.unused_data)
    return data, pos
