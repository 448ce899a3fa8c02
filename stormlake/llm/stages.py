"""Pipeline stages that turn raw documents into token IDs for language model training.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the labels and the benchmark. All
stages except the last return the ``documents`` schema and drop any extra columns. Every stage treats null
text as empty, processes long texts without truncation, and accepts empty input. Duplicate rows are treated
identically and preserved, except by near-deduplication, which keeps only one.
"""

from pyspark.sql import DataFrame, SparkSession

from stormlake.llm import decontamination, line_dedup, near_dedup, queries, tokenization
from stormlake.llm.columns import WORD
from stormlake.llm.quality_classifier import score_quality

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. If there are no labels, all documents are kept."""
    training_docs, labels = (
        queries.read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = score_quality(
        docs.select(*COLUMNS), queries.fit_quality_classifier(training_docs, labels)
    )
    return scored.filter(scored["score"] >= queries.MIN_QUALITY_SCORE).select(*COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop documents that contained only boilerplate.

    Exact and near duplicates count as one page. Otherwise a heavily duplicated text would be classified as
    boilerplate and removed before the deduplication stage could keep one copy.
    """
    cleaned = line_dedup.remove_boilerplate(
        docs.select(*COLUMNS), host="source", count_copies=False
    )
    return cleaned.filter(f"n_removed_lines = 0 OR clean_text RLIKE {WORD}").selectExpr(
        "doc_id",
        "clean_text AS text",
        "lang",
        "source",
        "if(n_removed_lines = 0, n_chars, length(clean_text)) AS n_chars",
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    minhash_config = near_dedup.MinHashConfig(shingle_words=5, min_percent=80)
    return near_dedup.drop_near_duplicates(docs.select(*COLUMNS), minhash_config)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or lightly edited copy of a benchmark item."""
    benchmark = queries.read_table(spark, data_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*COLUMNS), benchmark)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each text and flag whether its token IDs decode back to the original."""
    encoded = tokenization.encode(
        docs.select(*COLUMNS), queries.load_default_vocabulary(), also_decode=True
    )
    return encoded.selectExpr(
        *("doc_id", "lang", "source", "token_ids"),
        "bigint(size(token_ids)) AS n_tokens",
        "decoded_text = coalesce(text, '') AS round_trips",
    )
