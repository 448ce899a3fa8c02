"""Queries that apply each operator to the full corpus in a data directory, given ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession

from stormlake.functions import named_columns
from stormlake.llm import (
    decontamination,
    line_dedup,
    quality_rules,
    secret_scan,
    sharding,
    tokenization,
)
from stormlake.llm.columns import TEXT_BYTES
from stormlake.llm.language_id import identify_languages, train_language_model
from stormlake.llm.near_dedup import MinHashConfig, cluster_near_duplicates
from stormlake.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from stormlake.llm.secret_samples import build_labelled_samples
from stormlake.llm.substring_dedup import remove_duplicate_substrings
from stormlake.llm.token_counts import count_tokens
from stormlake.llm.vocabulary import Vocabulary
from stormlake.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
MIN_QUALITY_SCORE = 0.3
NUM_SHARDS = 40

# Holdout rows are excluded from training so that model accuracy can be measured. Null ids are not held out.
IS_LANGUAGE_HOLDOUT = "crc32(string(doc_id)) % 4 <=> 2"
IS_QUALITY_HOLDOUT = "crc32(string(doc_id)) % 5 <=> 0"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier for ``labels.quality``, excluding the 20% holdout set."""
    train_labels = (
        labels.filter(f"NOT ({IS_QUALITY_HOLDOUT})")
        .selectExpr("doc_id", "quality AS label")
        .distinct()
    )
    return train_quality_model(
        docs.select("doc_id", "text").join(train_labels, "doc_id")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, using a model trained without the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(f"NOT ({IS_LANGUAGE_HOLDOUT})"))
    return identify_languages(docs, model).select(
        "doc_id",
        *named_columns(held_out=IS_LANGUAGE_HOLDOUT),
        "lang_pred",
        "score",
        "lang_bytes",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a document as kept if it has at least 50 words, at most half repeated, and passes line cleaning."""
    docs = read_table(spark, data_dir, "documents")
    failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return quality_rules.clean_lines(quality_rules.with_text_statistics(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *named_columns(base_failed=failed, kept=f"NOT ({failed}) AND passed"),
        *(
            "n_boilerplate_lines",
            "n_navigation_lines",
            "n_punctuation_lines",
            "lost_share",
        ),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in over 5% of a source's documents, not counting duplicate documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    cleaned_df = line_dedup.remove_boilerplate(docs, host="source", count_copies=False)
    return cleaned_df.selectExpr(
        "doc_id", "source", "clean_text AS text", "n_lines", "n_removed_lines"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 200 bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = "bigint(coalesce(octet_length(text), 0))"
    return remove_duplicate_substrings(docs, min_bytes=200).selectExpr(
        "doc_id",
        f"{n_bytes} AS n_bytes",
        f"{n_bytes} - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed a 512-token context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``; the digest covers pattern matches only."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_secret_model(build_labelled_samples(docs))

    def format_spans_sql(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, hit -> concat_ws(':', hit.kind, hit.start, hit.end)), ',')"

    def count_kind_sql(kind: str) -> str:
        return f"bigint(size(filter(secrets, hit -> hit.kind = '{kind}'))) AS n_{kind}"

    pattern_matches = f"filter(secrets, hit -> hit.kind != '{secret_scan.MODEL_KIND}')"
    return secret_scan.scan_secrets(docs, model).selectExpr(
        "doc_id",
        *(count_kind_sql(pattern.kind) for pattern in secret_scan.SECRET_PATTERNS),
        f"sha2({format_spans_sql(pattern_matches)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        count_kind_sql(secret_scan.MODEL_KIND),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, within an edit distance of 10% of the item's length."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a similarity threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHashConfig(shingle_words=3, min_percent=85))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    return tokenization.encode(
        docs, load_default_vocabulary(), also_decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, using a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        *named_columns(held_out=IS_QUALITY_HOLDOUT),
        "score",
        *named_columns(predicted=f"int(score >= {MIN_QUALITY_SCORE}D)"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping identical texts in the same shard.

    ``law`` names the balanced metric. ``grown_shard`` is null because adding a shard can reassign any group.
    """
    digests = named_columns(
        text_crc32=f"crc32({TEXT_BYTES})", text_hash=f"xxhash64({TEXT_BYTES})"
    )
    projection = ("doc_id", *named_columns(size=sharding.TEXT_SIZE), *digests)
    docs = read_table(spark, data_dir, "documents").select(*projection)
    return sharding.assign_shards(
        docs, NUM_SHARDS, group="text_hash", size="size"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
