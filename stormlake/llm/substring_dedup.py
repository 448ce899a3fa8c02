"""Exact substring deduplication: removes every long passage that occurs more than once in a corpus.

A global suffix sort would shuffle the whole corpus on every refinement pass. Identical windows have
identical anchors (see ``minimizers``), so suffixes only need sorting among segments that share an anchor:

1. Texts are split into segments, and only their hashes and positions are shuffled. A segment whose
   anchor is unique cannot contain a duplicate window.
2. The distinct segments of an anchor are sent to one task, which builds the Burrows-Wheeler transform of
   each corpus shard, merges them by interleave refinement, and extracts the duplicate intervals.
3. Segments that match on both 64-bit hashes send two representatives through the same merge, and the
   resulting intervals apply to all of them. A thousand copies therefore cost no more than two.
4. A skewed anchor with too many distinct segments for one task is split without approximation, by
   recursing on its segments as a separate corpus with longer anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.llm import burrows_wheeler
from stormlake.llm.columns import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    with_arrow_columns,
    with_sql_columns,
    bind_variables,
    lengths,
    sizes_to_offsets,
    run_starts,
)
from stormlake.llm.groups import map_groups, aggregate_for_skew_join
from stormlake.llm.minimizers import SEGMENT_SCHEMA, split_into_segments
from stormlake.llm.workspace import Workspace, open_workspace

_MERGE_BATCH_SIZE = 1 << 16
_PASSAGE_BYTES = 1 << 11
# Segments overlap, so adjacent ones whose two occurrences are in the same texts are merged as one passage.
_PASSAGE_KEY_SQL = f"xxhash64(example.key, twin.key, twin.start - example.start, example.start div {_PASSAGE_BYTES})"
_ABSOLUTE_SPAN_EXPRS = ("place.start + start AS start", "place.start + end AS end")


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    shards: int = 2,
    max_anchor_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the input.

    All occurrences are removed, including the first. Occurrences may overlap or be in the same document,
    but a match never crosses a document boundary. Duplicate rows count as separate documents. Null text is
    treated as empty, and long texts are not truncated.

    Adds ``removed_spans`` (maximal removed ranges as ``start, end`` UTF-8 byte offsets, end exclusive),
    ``kept_bytes`` and ``clean_text``. A span boundary may split a character, which appears as U+FFFD in
    ``clean_text``. ``shards`` and ``max_anchor_bytes`` tune the work per task and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed = docs.selectExpr(
        "struct(*) AS row", f"{DOCUMENT_KEY} AS key", f"{TEXT_BYTES} AS data"
    )
    with open_workspace(docs.sparkSession, "repeats") as workspace:
        finder = _DuplicateSpanFinder(workspace, min_bytes, shards, max_anchor_bytes)
        windows = finder.repeated_windows(
            keyed.select("key", "data"), slack=min_bytes // 2
        )
        byte_ranges_sql = (
            f"sort_array(collect_set(struct(start, end + {min_bytes - 1} AS end)))"
        )
        spans = workspace.result(
            windows.groupBy("key").agg(
                *named_columns(spans=_merge_spans_sql(byte_ranges_sql))
            )
        )
    return _remove_spans(
        keyed.drop("data").join(spans, "key", "left").select("row", "row.text", "spans")
    )


def _remove_spans(docs_with_spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from ``text`` and return the result alongside the fields of ``row``."""
    start = "coalesce(get(runs, n - 1).end, 0)"
    end = "coalesce(get(runs, n).start, length(data))"
    bindings = {
        "data": TEXT_BYTES,
        "runs": "coalesce(spans, array())",
        "gaps": f"transform(sequence(0, size(runs)), n -> named_struct('start', {start}, 'end', {end}))",
        "parts": "transform(gaps, gap -> string(substring(data, gap.start + 1, gap.end - gap.start)))",
    }
    cleaned = with_sql_columns(
        docs_with_spans,
        bindings,
        removed_spans="runs",
        kept_bytes="binary(array_join(parts, ''))",
    )
    input_fields = cleaned["row"].dropFields(
        "removed_spans", "kept_bytes", "clean_text"
    )
    return cleaned.withColumn("row", input_fields).selectExpr(
        "row.*",
        "removed_spans",
        "kept_bytes",
        "make_valid_utf8(string(kept_bytes)) AS clean_text",
    )


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    work: Workspace
    window: int
    shards: int
    max_anchor_bytes: int

    def repeated_windows(self, texts: DataFrame, slack: int) -> DataFrame:
        """Return disjoint ``key, start, end`` ranges of the windows that occur more than once in ``key, data``.

        Anchors are ``slack`` bytes shorter than a window. With zero slack, each window is its own anchor.
        """
        segments = self._pieces_with_company(texts, self.window - slack)
        occurrence = "struct(key, start, windows)"
        representatives = named_columns(
            example=f"min({occurrence})", twin=f"max({occurrence})"
        )
        flags = named_columns(copied="count(*) > 1", periodic="any(periodic)")
        variants = self.work.store(
            segments.groupBy("anchor", "digest").agg(*flags, *representatives)
        )
        copies = variants.filter("copied").selectExpr(
            "*", f"{_PASSAGE_KEY_SQL} AS passage"
        )
        candidates = self._differing(variants, slack).unionByName(
            _explode_occurrence_pairs(copies)
        )
        substrings = self.work.store(self._with_bytes(candidates, texts))

        matches = self._merged(substrings.filter("route = 'differing'"))
        if not (
            skewed_segments := substrings.filter("route = 'crowded'").selectExpr(
                "place AS key", "data"
            )
        ).isEmpty():
            matches = matches.union(self.repeated_windows(skewed_segments, slack // 8))
        singleton_ranges = matches.filter("NOT place.copied").selectExpr(
            "place.key", *_ABSOLUTE_SPAN_EXPRS
        )

        passage_matches = self._merged(substrings.filter("route = 'copied'")).filter(
            "place.shard = 0"
        )
        passage_ranges = passage_matches.selectExpr(
            "place.unit AS passage", *_ABSOLUTE_SPAN_EXPRS
        )
        relative_ranges = copies.join(passage_ranges, "passage").selectExpr(
            *("anchor", "digest", "greatest(start - example.start, 0) AS low"),
            "least(end - example.start, example.windows) AS high",
        )
        copy_ranges = segments.join(
            self.work.store(relative_ranges.filter("low < high")), ["anchor", "digest"]
        )
        return self.work.store(singleton_ranges).union(
            copy_ranges.selectExpr("key", "start + low", "start + high")
        )

    def _differing(self, variants: DataFrame, slack: int) -> DataFrame:
        """Return one occurrence of each variant that shares its anchor with another or contains it twice."""
        is_skewed = f"sum(example.windows + {self.window}) > {self.max_anchor_bytes} AND {slack} > 0"
        route_sql = f"if({is_skewed}, 'crowded', 'differing')"
        anchors = aggregate_for_skew_join(
            variants,
            "anchor",
            *named_columns(contested="count(*) > 1 OR any(periodic)", route=route_sql),
        )
        candidates = variants.join(anchors.filter("contested"), "anchor")
        shard_sql = f"pmod(hash(example.key), {self.shards}) AS shard"
        return candidates.selectExpr(
            "route", "anchor AS unit", shard_sql, "copied", "example.*"
        )

    def _merged(self, substrings: DataFrame) -> DataFrame:
        """Merge the shards of each unit and return ``place, start, end`` for its duplicate windows."""
        schema = f"place {substrings.schema['place'].dataType.simpleString()}, start int, end int"
        units = substrings.select("place.unit", "place.shard", "place", "data")
        return map_groups(units, "unit", partial(_merge_shards, self.window), schema)

    def _pieces_with_company(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return the segments whose anchor occurs more than once, across segments or within one."""
        window = self.window
        segmented = with_arrow_columns(
            texts,
            f"pieces array<struct<{SEGMENT_SCHEMA}>>",
            lambda data: {"pieces": split_into_segments(data, window, anchor_bytes)},
            "data",
        )
        with open_workspace(texts.sparkSession, "pieces") as scratch:
            segments = scratch.store(segmented.selectExpr("key", "inline(pieces)"))
            anchor_counts = segments.groupBy("anchor").agg(
                *named_columns(uses="sum(1 + int(periodic))")
            )
            return self.work.store(
                segments.join(
                    scratch.store(anchor_counts.filter("uses > 1")),
                    "anchor",
                    "left_semi",
                )
            )

    def _with_bytes(self, wanted: DataFrame, texts: DataFrame) -> DataFrame:
        """Look up the bytes of each range in ``wanted`` and return ``route, place, data``."""
        aggregations = named_columns(
            wanted="collect_list(struct(route, unit, shard, copied, start, windows))"
        )
        substring_sql = f"""named_struct(
            'route', part.route,
            'place', struct(key, part.start, part.unit, part.shard, part.copied),
            'data', substring(whole, part.start + 1, part.windows + {self.window - 1}))"""
        substrings_sql = bind_variables(
            f"transform(wanted, part -> {substring_sql})", whole="data"
        )
        ranges_by_key = wanted.groupBy("key").agg(*aggregations)
        return (
            texts.dropDuplicates(["key"])
            .join(ranges_by_key, "key")
            .selectExpr(f"inline({substrings_sql})")
        )


def _explode_occurrence_pairs(copies: DataFrame) -> DataFrame:
    """Emit the two occurrences of each passage of duplicated segments as shards 0 and 1 of one unit."""
    window_count_sql = "max(example.start + example.windows) - min(example.start)"
    starts = named_columns(first="min(example)", second="min(twin)")
    passages = copies.groupBy("passage").agg(
        *starts, *named_columns(windows=window_count_sql)
    )
    unpivot_sql = "stack(2, 0, first.key, first.start, 1, second.key, second.start) AS (shard, key, start)"
    return passages.selectExpr(
        "'copied' AS route", "passage AS unit", "true AS copied", "windows", unpivot_sql
    )


def _merge_shards(
    window: int, pieces: pa.RecordBatch, units: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate windows, processing whole units in batches sized to fit the CPU cache."""
    unit_byte_offsets = sizes_to_offsets(lengths(pieces["data"]))[units[:-1]]
    batch_bounds = [
        *units[run_starts(unit_byte_offsets // _MERGE_BATCH_SIZE)],
        len(pieces),
    ]
    for batch_start, batch_end in zip(batch_bounds, batch_bounds[1:]):
        batch = pieces[batch_start:batch_end].sort_by("shard")
        strings, shard_bounds = batch["data"].to_pylist(), [
            *run_starts(batch["shard"].to_numpy()),
            len(batch),
        ]
        shard_symbols = (
            burrows_wheeler.encode_symbols(strings[start:end])
            for start, end in zip(shard_bounds, shard_bounds[1:])
        )
        shard_bwts = [
            burrows_wheeler.compute_bwt(symbols, window) for symbols in shard_symbols
        ]
        merged = burrows_wheeler.merge(shard_bwts, window)
        starts, ends = burrows_wheeler.find_repeated_ranges(merged, window)
        offsets = sizes_to_offsets(lengths(batch["data"]) + 1)
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        starts, ends = (
            (bound - offsets[row_indices]).astype(np.int32) for bound in (starts, ends)
        )
        yield pa.record_batch(
            {"place": batch["place"].take(row_indices), "start": starts, "end": ends}
        )


def _merge_spans_sql(spans: str) -> str:
    """Build SQL that merges adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    return bind_variables(
        "zip_with(starts, ends, (start, end) -> named_struct('start', start, 'end', end))",
        spans=spans,
        starts="filter(spans, (span, n) -> coalesce(span.start > get(spans, n - 1).end, true)).start",
        ends="filter(spans, (span, n) -> coalesce(span.end < get(spans, n + 1).start, true)).end",
    )
