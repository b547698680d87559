"""Corpus preprocessing: language filtering, deduplication, decontamination and tokenization.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is a directory containing `documents.parquet` and `benchmark.parquet`. Each stage consumes
the previous stage's output and returns an empty DataFrame for empty input. Extra columns are
preserved by every stage except the last.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmap.llm.decontamination import drop_contaminated
from tillmap.llm.language_id import fit_language_model, filter_by_language_score
from tillmap.llm.line_dedup import drop_repeated_lines
from tillmap.llm.near_dedup import drop_near_duplicates
from tillmap.llm.queries import PIECE_MODEL
from tillmap.llm.sentence_pieces import PieceModel, encode_documents
from tillmap.llm.tables import read_table, use_small_batches, vocabulary_file
from tillmap.llm.texts import normalized_text
from tillmap.operators.partitioning import ensure_parallelism
from tillmap.session import get_session
from tillmap.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in `docs`.

    Prediction uses only the text, so `lang` may be null. If every label is null, the model is
    trained on the stored documents table instead. Texts that are null, empty, have no letters or
    use an unknown script are dropped. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    docs = ensure_parallelism(docs)
    model = fit_language_model(docs)
    if not model.languages:
        model = fit_language_model(read_table(spark, sf_dir, "documents"))
    return filter_by_language_score(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines with a maximum edit distance of three, keeping the first occurrence.

    Documents with no remaining lines are dropped. Null and blank texts and duplicate rows are kept.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Duplicate
    rows are reduced to one. Rows with null or blank text or a null id are never clustered.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item. Null texts and uncontaminated duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece `ids`; null text yields no tokens.

    `lossless` is true if the ids decode back to the original text.
    """
    passthrough_cols = ["doc_id", F.xxhash64(normalized_text()).alias("original")]
    model = PieceModel(vocabulary_file(PIECE_MODEL))
    return encode_documents(docs, model, passthrough_cols, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "xxhash64(decoded) = original AS lossless",
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(get_session(), tables).write.parquet(output)
