"""Detect benchmark contamination in training documents by exact or approximate substring matching.

By the pigeonhole principle, if an item is split into k + 1 pieces and occurs with at most k edits, at least
one piece matches exactly. An exact search for all pieces therefore has no false negatives, and only the text
around each hit needs verification.
"""

from functools import reduce

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.llm.columns import DOCUMENT_KEY, with_arrow_columns
from stormlake.llm.piece_index import PieceIndex, normalize_text
from stormlake.sources.storage import materialize


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_error_percent: int = 10,
    block_length: int = 16_000_000,
) -> DataFrame:
    """Return ``document, item_id, distance`` for each benchmark item (``item_id, text``) found in a document.

    Texts are lowercased and whitespace runs collapsed to one space before comparison. An item matches if its
    edit distance to some substring is at most ``max_error_percent`` of its length; ``distance`` is the minimum
    such distance. Every non-blank item is searched for, however short, so exclude items likely to match by
    chance. Long texts are searched in full. Duplicate rows produce a single result.

    Document text is never shuffled. It is scanned once against an index of about four bytes per benchmark
    character. To bound the index size, each additional ``block_length`` characters require another scan.
    """
    if not 0 <= max_error_percent < 50:
        raise ValueError("max_error_percent must be from 0 to 49")
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    num_blocks = (
        items.selectExpr("sum(length(text))").first()[0] or 0
    ) // block_length + 1
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_dfs = []
    for block in range(num_blocks):
        rows = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        ).collect()
        normalized_items = [(item_id, normalize_text(text)) for item_id, text in rows]
        index = PieceIndex(
            [(item_id, text) for item_id, text in normalized_items if text],
            max_error_percent,
        )
        annotated_docs = with_arrow_columns(
            keyed_docs,
            f"leaks array<struct<item_id: {id_type}, distance: int>>",
            index.search,
        )
        match_dfs.append(
            materialize(annotated_docs.selectExpr("document", "inline(leaks)"), "leaks")
        )
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("document", "item_id")
        .agg(*named_columns(distance="min(distance)"))
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, min_distance`` for each row, using ``find_benchmark_matches``.

    Null or empty texts are never flagged. ``min_distance`` is null for uncontaminated documents.
    """
    matches_by_document = find_benchmark_matches(docs, benchmark, **options).groupBy(
        "document"
    )
    return (
        docs.selectExpr("doc_id", f"{DOCUMENT_KEY} AS document")
        .join(
            matches_by_document.agg(
                *named_columns(n_items="count(*)", min_distance="min(distance)")
            ),
            "document",
            "left",
        )
        .select(
            "doc_id",
            *named_columns(
                contaminated="n_items IS NOT NULL", n_items="coalesce(n_items, 0)"
            ),
            "min_distance",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which ``find_benchmark_matches`` finds a benchmark item, preserving all columns."""
    contaminated_keys = find_benchmark_matches(docs, benchmark, **options).select(
        "document"
    )
    keyed_docs = docs.selectExpr("struct(*) AS row", f"{DOCUMENT_KEY} AS document")
    return keyed_docs.join(contaminated_keys, "document", "left_anti").select("row.*")
