"""SentencePiece BPE encoding and decoding that matches the reference library's output exactly.

The library is only used to load the vocabulary. Texts are split into words at boundaries no piece
can span, and merges are applied to all distinct words of a chunk in one batch.
"""

import itertools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmap.llm.arrays import lengths_to_offsets, concat_ranges, to_lists
from tillmap.llm.pair_merging import MergeTable
from tillmap.llm.texts import map_texts

_SPACE_MARK = "\u2581"
_CHUNK_BYTES = 2 << 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Any normalization other than escaping spaces would change this string.
_NORMALIZATION_PROBE = " \tAa  \ufb01\uff21e\u0301\u200b\n "


class PieceModel:
    """A BPE model with byte fallback, a dummy prefix and no other text normalization."""

    def __init__(self, model_file: str):
        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(sp.get_piece_size())
        special_token_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        vocab = {
            sp.id_to_piece(id_).replace(_SPACE_MARK, " "): id_
            for id_ in ids
            if not any(check(id_) for check in special_token_checks)
        }
        self._byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (
            sp.normalize(_NORMALIZATION_PROBE)
            != f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
            or not sp.is_byte(int(self._byte_ids[0]))
            or any(" " in piece.lstrip(" ") for piece in vocab)
            or not set("".join(vocab)) <= vocab.keys()
        ):
            raise ValueError(
                f"{model_file} normalises text, spans words or lacks byte fallback"
            )

        ranks = np.unique([-sp.get_score(id_) for id_ in ids], return_inverse=True)[1]
        self._merges = MergeTable.of(
            [
                (vocab[piece[:split]], vocab[piece[split:]], ranks[id_], id_)
                for piece, id_ in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            ]
        )
        char_ids = {ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1}
        self._letter_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())
        bigrams = {pair for piece in vocab for pair in itertools.pairwise(piece)}
        self._neighbours = pd.Index([vocab[a] << 32 | vocab[b] for a, b in bigrams])

        id_to_bytes = {id_: piece.encode() for piece, id_ in vocab.items()}
        id_to_bytes |= {id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids)}
        id_to_bytes[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        self._surfaces = pa.array([id_to_bytes.get(id_, b"") for id_ in ids])
        self._opens_word = {id_ for piece, id_ in vocab.items() if piece[0] == " "}
        self._is_control = np.array([sp.is_control(id_) for id_ in ids])

        sample = "".join(list(vocab)[::20])
        if self.encode(pa.array([sample]))[0].as_py() != sp.encode(sample):
            raise ValueError(f"{model_file} is not a plain BPE model")

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        prefixed = [text.replace(_SPACE_MARK, " ").encode() for text in prefixed]
        data = b"".join(prefixed)
        text_starts = lengths_to_offsets([len(text) for text in prefixed])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        splits = np.zeros(len(data) + 1, bool)
        splits[1:-1] = is_space[1:] & ~is_space[:-1]
        splits[text_starts] = True
        splits = np.flatnonzero(splits)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(splits) - 1, buffers
        ).dictionary_encode()

        encoded = self._encode_words(words.dictionary).take(words.indices)
        offsets = encoded.offsets.take(np.searchsorted(splits, text_starts))
        return pa.ListArray.from_arrays(offsets, encoded.values)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        starts = lengths_to_offsets(ids.value_lengths().to_numpy())
        # Control tokens produce no output, but they do terminate a byte-fallback sequence.
        control_positions = np.flatnonzero(self._is_control[flat_ids])
        splits = np.unique(
            np.concatenate([starts, control_positions, control_positions + 1])
        )
        segments = to_lists(self._surfaces.take(flat_ids), np.diff(splits))
        segments = list(map(_decode_utf8, pc.binary_join(segments, b"").to_pylist()))
        texts = []
        for start, end in itertools.pairwise(np.searchsorted(splits, starts)):
            nonempty = [i for i in range(start, end) if segments[i]]
            text = "".join(segments[i] for i in nonempty)
            texts.append(
                text[1:]
                if nonempty and flat_ids[splits[nonempty[0]]] in self._opens_word
                else text
            )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        joined = pc.binary_join(to_lists(words.cast(pa.string()), [len(words)]), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        symbols = self._letter_ids.take(code_points, mode="clip").astype(np.int64)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy())

        if (is_oov := symbols < 0).any():
            n_bytes = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], code_points[is_oov], "right"
            )
            widths = np.ones(len(symbols), np.int64)
            widths[is_oov] = n_bytes
            offsets = lengths_to_offsets(widths)
            utf8 = np.frombuffer(
                code_points[is_oov].tobytes().decode("utf-32-le").encode(), np.uint8
            )
            symbols = np.repeat(symbols, widths)
            word_starts = offsets[word_starts]
            symbols[concat_ranges(offsets[:-1][is_oov], n_bytes)] = self._byte_ids[utf8]

        # Symbols that are not adjacent in any piece can never merge, so split words there too.
        splits = np.zeros(len(symbols) + 1, bool)
        splits[1:-1] = (
            self._neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        splits[word_starts] = True
        splits = np.flatnonzero(splits)
        ids, lengths = self._merges.apply(symbols, np.diff(splits))
        tokens_per_word = np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(splits, word_starts)]
        )
        return to_lists(ids.astype(np.int32), tokens_per_word)


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str | Column] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's full text and return the `keep` columns and token `ids`.

    With `round_trip`, also decode the ids into a `decoded` column. Null or empty texts have no
    ids. Duplicate rows produce duplicate results, and other columns are ignored.
    """

    def encode(texts: pa.StringArray) -> list[pa.Array]:
        ids = model.encode(texts)
        return [ids, model.decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(docs, encode, schema, keep, _CHUNK_BYTES)


def decode_documents(
    encoded_df: DataFrame, model: PieceModel, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `text` decoded from `ids`, treating nulls as no tokens."""
    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array())
    input_df = encoded_df.select(*keep, ids.alias("_ids"))
    output_schema = StructType(input_df.schema.fields[:-1]).add("text", "string")
    column_names = output_schema.names

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.columns[:-1], model.decode(batch["_ids"])], column_names
            )

    return input_df.mapInArrow(decode, output_schema)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
