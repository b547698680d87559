"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its longest in-vocabulary n-grams (Jauhiainen,
Linden and Jauhiainen, VarDial 2016). Words are lowercased runs of letters and combining marks.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.llm.arrays import (
    SpanHashes,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from tillmap.llm.sampling import uniform_hash
from tillmap.llm.texts import CodePointBuffer, iter_chunks, map_texts, normalized_text
from tillmap.sources.scratch import materialize, self_contained

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Backoff order: try the whole word first, then n-grams from longest to shortest.
_WORD_ORDER = 0
_BACKOFF_ORDERS = (_WORD_ORDER, 5, 4, 3, 2, 1)
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language table of gains: log-likelihood ratios against an unseen feature.

    Stored in CSR format: the entries for feature i run from `offsets[i]` to `offsets[i + 1]`.
    """

    languages: Sequence[str]
    features: pd.Index
    offsets: np.ndarray
    entry_language: np.ndarray
    entry_gain: np.ndarray

    def predict(
        self, docs: DataFrame, keep: Sequence[str | Column] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` columns, `lang_pred` and a `score` from 0 to 1 for every row.

        Prediction uses only the text, without truncation. The score is the top language's
        normalized likelihood times the fraction of words with any known feature, so an unknown
        script scores 0. A text that is null or has no letters gets "und" with score 0, as does
        every text if the model has no languages. Ties go to the first language in code point order.
        Duplicate rows produce duplicate results, and other columns are ignored.
        """
        return map_texts(docs, self._identify, "lang_pred string, score double", keep)

    def _identify(self, texts: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = _Words(texts)
        gains = self._word_gains(words)
        text_idx = parent_indices(words.per_text)
        total_gains = [
            np.bincount(text_idx, gain[words.codes], len(texts)) for gain in gains
        ]
        n_known = np.bincount(text_idx, gains.any(axis=0)[words.codes], len(texts))

        # Words in a text are highly correlated, so divide by the square root of the word count.
        n_words = np.maximum(words.per_text, 1)
        logits = np.array(total_gains) / np.sqrt(n_words)
        score = n_known / n_words / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        best_idx = np.where(
            words.has_letter, logits.argmax(axis=0), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score * words.has_letter,
        )

    def _word_gains(self, words: "_Words") -> np.ndarray:
        """Return a gain matrix with one row per language and one column per distinct word."""
        gains = np.zeros((len(self.languages), len(words.starts)))
        pending = np.arange(len(words.starts))
        for order in _BACKOFF_ORDERS:
            word_idx, feature_hashes = words.features(order, pending)
            feature_idx = self.features.get_indexer(feature_hashes)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            n_known = np.bincount(word_idx, minlength=len(words.starts))
            n_entries = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
            entry_idx = concat_ranges(self.offsets[feature_idx], n_entries)
            word_idx = np.repeat(word_idx, n_entries)
            flat_idx = self.entry_language[entry_idx] * len(words.starts) + word_idx
            np.add.at(
                gains.ravel(), flat_idx, self.entry_gain[entry_idx] / n_known[word_idx]
            )
            pending = pending[n_known[pending] == 0]
        return gains


@self_contained
def fit_language_model(
    docs: DataFrame, documents_per_language: int = 3_000, min_frequency: float = 1e-5
) -> LanguageModel:
    """Fit a model on the rows where both `text` and `lang` are non-null.

    A language with more than `documents_per_language` rows is downsampled to about that many by
    hashing `doc_id`. Features rarer than `min_frequency` are treated as unseen, which caps the
    model at 1 / `min_frequency` entries per language and n-gram order.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string"))
    labelled = labelled.dropna(subset=["text", "lang"])
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    sample_fractions = F.map_from_arrays(
        F.lit(languages).cast("array<string>"),
        F.lit([documents_per_language / doc_counts[lang] for lang in languages]).cast(
            "array<double>"
        ),
    )
    sample = labelled.where(uniform_hash("doc_id") < sample_fractions[F.col("lang")])

    feature_counts = materialize(
        sample.select("lang", normalized_text().alias("text"))
        .mapInArrow(_count_features, "lang string, order long, feature long, n double")
        .groupBy("feature", "order", "lang")
        .agg(F.sum("n").alias("n"))
    )
    totals = feature_counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    entries = (
        feature_counts.join(F.broadcast(totals), ["lang", "order"])
        .selectExpr("feature", "lang", "n / total AS frequency")
        .where(F.col("frequency") >= min_frequency)
        .toArrow()
        .sort_by("feature")
    )
    features, n_entries = np.unique(entries["feature"].to_numpy(), return_counts=True)
    language_idx = pc.index_in(entries["lang"], pa.array(languages, pa.string())).cast(
        pa.int64()
    )
    gain = np.log(entries["frequency"].to_numpy() / (min_frequency / 10))
    return LanguageModel(
        languages,
        pd.Index(features),
        lengths_to_offsets(n_entries),
        language_idx.to_numpy(),
        gain,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least `min_score`."""
    predictions = model.predict(docs, keep=[F.struct("*").alias("row")])
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.where(is_identified).select("row.*")


class _Words:
    """Dictionary-encoded words of a text batch: `codes` index distinct words' `starts` and `ends`."""

    def __init__(self, texts: pa.StringArray):
        characters = CodePointBuffer(texts)
        normalized = characters.map(_normalize_character)
        starts, ends = runs(normalized != _WORD_SEPARATOR)
        self._hashes = SpanHashes(normalized)
        self.codes, unique_idx = distinct(self._hashes(starts, ends))
        self.starts = starts[unique_idx]
        self.ends = ends[unique_idx]
        self.per_text = characters.count(starts)
        is_letter = characters.map(str.isalpha, bool)
        self.has_letter = np.logical_or.reduceat(is_letter, characters.starts)

    def features(
        self, order: int, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each feature of the given distinct words."""
        starts = self.starts[word_idx]
        ends = self.ends[word_idx]
        if order == _WORD_ORDER:
            return word_idx, self._hashes(starts, ends)
        if order > 1:
            starts, ends = starts - 1, ends + 1
        ngram_counts = np.maximum(ends - starts - order + 1, 0)
        ngram_starts = concat_ranges(starts, ngram_counts)
        return (
            np.repeat(word_idx, ngram_counts),
            self._hashes(ngram_starts, ngram_starts + order) ^ order,
        )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    language_batches = (
        batch.filter(pc.equal(batch["lang"], language))
        for batch in batches
        for language in batch["lang"].unique()
    )
    for chunk in iter_chunks(language_batches, "text"):
        words = _Words(chunk["text"])
        word_counts = np.bincount(words.codes)
        for order in _BACKOFF_ORDERS:
            word_idx, feature_hashes = words.features(
                order, np.arange(len(word_counts))
            )
            codes, unique_hashes = pd.factorize(feature_hashes)
            labels = [
                pa.repeat(label, len(unique_hashes))
                for label in (chunk["lang"][0], order)
            ]
            counts = np.bincount(codes, word_counts[word_idx]).astype(float)
            yield pa.record_batch(
                [*labels, unique_hashes, counts], ["lang", "order", "feature", "n"]
            )
