"""Queries that run each operator on a full table from a directory of Parquet tables.

The classifiers hold out one fold of the documents, so accuracy can be evaluated from the output.
The tokenisers return digests, so two runs can be compared without storing their token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmap.llm.decontamination import flag_contaminated
from tillmap.llm.embedding_dedup import embedding_classes
from tillmap.llm.language_id import fit_language_model
from tillmap.llm.line_dedup import dedup_lines
from tillmap.llm.near_dedup import SimilaritySettings, near_duplicate_classes
from tillmap.llm.quality import document_statistics, fit_quality_model
from tillmap.llm.sampling import in_fold
from tillmap.llm.secret_scan import RULES, scan_secrets
from tillmap.llm.sentence_pieces import PieceModel, encode_documents
from tillmap.llm.tables import read_documents, read_table, vocabulary_file
from tillmap.llm.token_files import read_token_files, write_token_files
from tillmap.llm.toxicity import fit_toxicity_model
from tillmap.sources.scratch import materialize, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# DuckDB reference queries for tests, covering the parts of two results that are simple in SQL.
VERBATIM_LEAKS_SQL = """
    SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
"""
SECRET_COUNTS_SQL = """
    SELECT doc_id,
        len([value FOR value IN regexp_extract_all(text,
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2
        ) IF length(value) >= 6]) AS n_assign,
        len(regexp_extract_all(text, 'AKIA[A-Z0-9]{16,}')) AS n_access,
        len(regexp_extract_all(text, '[0-9a-f]{24,}')) AS n_hex
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_language_model(docs.filter(~held_out))
    return model.predict(docs, keep=["doc_id", held_out.alias("held_out")])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and list the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, at a cosine similarity of 0.98."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    model = PieceModel(vocabulary_file(PIECE_MODEL, tokenizer_dir))
    return encode_documents(
        read_documents(spark, data_dir), model, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines (up to three edits), keeping the first occurrence."""
    return dedup_lines(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus spans of all findings."""

    def format_spans(findings_col: str) -> Column:
        spans = f"transform({findings_col}, it -> concat_ws(':', it.kind, it.start, it.end))"
        return F.array_join(F.expr(spans), ",")

    scanned = scan_secrets(read_documents(spark, data_dir))
    scanned = scanned.selectExpr(
        "*", "filter(findings, it -> size(it.layers) = 0) AS plain"
    )
    counts = [
        f"bigint(size(filter(plain, it -> it.kind = '{kind}'))) n_{kind}"
        for kind in RULES
    ]
    return scanned.select(
        "doc_id",
        *map(F.expr, counts),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        "complete",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on three quarters of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = model.score(docs, keep=["doc_id", held_out.alias("held_out")])
    return scored.selectExpr("*", "int(score >= 0.3D) AS predicted")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams, at a Jaccard similarity of 0.8."""
    return near_duplicate_classes(
        read_documents(spark, data_dir), SimilaritySettings(shingle_words=2)
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as token shards and read back their offsets, lengths and checksums."""
    output_dir = output or new_scratch_path(spark, "tokens")
    tokenizer_file = vocabulary_file(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_file, end_id
    )
    stored = read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on two thirds of the labels."""
    held_out = in_fold(1, 3)
    doc_stats = materialize(document_statistics(read_documents(spark, data_dir)))
    model = fit_quality_model(
        doc_stats, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = doc_stats.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5D) AS predicted")
