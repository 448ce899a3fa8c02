"""Per-file statistics for satellite scenes, and the features and aggregates derived from them.

Files are decoded in the task that reads them and reduced to a few statistics, so their content is
never shuffled. Operators take ``scene_files`` rows with a ``filename`` and either ``content`` or
a ``location``, as in ``file_rows``.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stormlake.functions import named_columns
from stormlake.functions.times import epoch_period_index, utc_date
from stormlake.operators.fixes import with_observed_at
from stormlake.operators.ordered import OrderedSeries, weighted_quantile
from stormlake.operators.scene_names import parse_scan_names
from stormlake.operators.tiles import INFRARED
from stormlake.operators.timeline import nearest_in_time
from stormlake.sources.file_rows import FileOpener, get_byte_columns
from stormlake.sources.rasters import Raster, SceneFormat
from stormlake.sources.storage import materialize

_STATS_SCHEMA = (
    "error string, masked boolean, valid_count bigint, cell_count bigint, "
    "total double, lowest double, highest double"
)
_STATS_ARROW_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "masked": pa.bool_(),
        "valid_count": pa.int64(),
        "cell_count": pa.int64(),
        "total": pa.float64(),
        "lowest": pa.float64(),
        "highest": pa.float64(),
    }
)
_MEAN_EXPR = "coalesce(float(try_divide(total, cell_count)), float('NaN'))"
_MAX_EXPR = "coalesce(float(highest), float('NaN'))"

_EXECUTOR_ERRORS = (ImportError, MemoryError)
_SKETCH_POINTS = 2000
_CELLS_PER_SKETCH = 1 << 22


def compute_file_stats(
    files: DataFrame,
    scene_format: SceneFormat,
    good_only: bool = False,
    keep_content: bool = False,
) -> DataFrame:
    """Add the count, sum, min and max of each file's valid cells, dropping ``content`` by default.

    With ``good_only``, cells with a non-zero quality flag are also excluded; ``masked`` indicates
    whether the file had flags, and ``valid_count`` is the cell count before masking. An unreadable
    file gets an ``error`` and null statistics without affecting other files. Supports streaming
    DataFrames.
    """
    kept_fields = [
        field
        for field in files.schema
        if keep_content or field.name not in get_byte_columns(files)
    ]
    schema = StructType(kept_fields + StructType.fromDDL(_STATS_SCHEMA).fields)
    compute_stats = functools.partial(
        _compute_batch_stats,
        scene_format,
        good_only,
        [field.name for field in kept_fields],
    )
    return files.mapInArrow(compute_stats, schema)


def extract_scene_features(
    scenes: DataFrame, scene_format: SceneFormat, *extra_columns: str
) -> DataFrame:
    """Return ``extra_columns`` and the mean and max radiance per readable scene, NaN if no cell is valid."""
    stats = compute_file_stats(
        _with_bytes(scenes, "filename", *extra_columns), scene_format
    )
    return stats.filter("error IS NULL").selectExpr(
        "filename",
        *extra_columns,
        f"{_MEAN_EXPR} AS mean_radiance",
        f"{_MAX_EXPR} AS max_radiance",
    )


def classify_read_outcomes(scenes: DataFrame, scene_format: SceneFormat) -> DataFrame:
    """Label each scene ``VALID``, with its mean and max radiance, or ``ERROR: <reason>``, with zeros."""
    return compute_file_stats(_with_bytes(scenes, "filename"), scene_format).selectExpr(
        "filename",
        f"if(error IS NULL, {_MEAN_EXPR}, float(0)) AS mean_radiance",
        f"if(error IS NULL, {_MAX_EXPR}, float(0)) AS max_radiance",
        "error IS NULL AS valid",
        "coalesce(concat('ERROR: ', error), 'VALID') AS status",
    )


def extract_quality_masked_features(
    scenes: DataFrame, scene_format: SceneFormat
) -> DataFrame:
    """Return the mean and max radiance per readable scene, over the cells that pass its quality mask."""
    stats = compute_file_stats(
        _with_bytes(scenes, "filename"), scene_format, good_only=True
    )
    return stats.filter("error IS NULL").selectExpr(
        "filename",
        "masked",
        "valid_count AS cell_count",
        "cell_count AS good_count",
        f"{_MEAN_EXPR} AS mean_radiance",
        f"{_MAX_EXPR} AS max_radiance",
    )


def aggregate_daily_band_radiance(
    scenes: DataFrame, scene_format: SceneFormat
) -> DataFrame:
    """Aggregate total and unreadable file counts and cell-level radiance statistics by band and scan date."""
    dated_scans = _with_bytes(
        parse_scan_names(scenes), "band", f"{utc_date('scan_start')} AS scan_date"
    )
    return (
        compute_file_stats(dated_scans, scene_format)
        .groupBy("band", "scan_date")
        .agg(
            *named_columns(
                file_count="count(*)",
                unreadable_count="count(error)",
                cell_count="coalesce(sum(cell_count), 0)",
                mean_radiance="try_divide(sum(total), sum(cell_count))",
                min_radiance="min(lowest)",
                max_radiance="max(highest)",
            )
        )
    )


def flag_radiance_outliers(
    scenes: DataFrame,
    scene_format: SceneFormat,
    window_size: int = 6,
    min_periods: int = 3,
    tolerance: float = 0.1,
) -> DataFrame:
    """Compare each scan's mean radiance with the rolling median of preceding scans in its sector and band.

    A scan is an outlier if its relative deviation from that baseline exceeds ``tolerance``. The
    baseline is null with fewer than ``min_periods`` preceding scans.
    """
    scans = _with_bytes(
        parse_scan_names(scenes), "filename", "sector", "band", "scan_start"
    )
    means = (
        compute_file_stats(scans, scene_format)
        .filter("cell_count > 0")
        .selectExpr(
            "filename",
            "sector",
            "band",
            "scan_start",
            "total / cell_count AS mean_radiance",
        )
    )
    scan_series = OrderedSeries(
        ("sector", "band"),
        ("scan_start", "filename"),
        epoch_period_index("scan_start", timedelta(days=1)),
    )
    trailing = scan_series.with_trailing(means, "mean_radiance", window_size, "earlier")
    median = "(get(ranked, int((size(ranked) - 1) / 2)) + get(ranked, int(size(ranked) / 2))) / 2"
    return (
        trailing.selectExpr(
            "filename", "mean_radiance", "sort_array(earlier) AS ranked"
        )
        .selectExpr(
            "filename",
            "mean_radiance",
            f"if(size(ranked) >= {min_periods}, {median}, NULL) AS baseline",
        )
        .selectExpr(
            "*",
            f"coalesce(abs(mean_radiance - baseline) > abs(baseline) * {tolerance}D, false) AS is_outlier",
        )
    )


def estimate_band_quantiles(scenes: DataFrame, scene_format: SceneFormat) -> DataFrame:
    """Return the valid cell count and the approximate 1st, 50th and 99th percentiles per band.

    Each task compresses its cells into a sketch of weighted points, with a rank error of at most
    0.05%. Exact weighted percentiles are then computed over the merged sketches.
    """
    scans = _with_bytes(parse_scan_names(scenes), "band")
    sketch_points = scans.mapInArrow(
        functools.partial(_sketch_batches, scene_format),
        "band int, value double, cells bigint",
    )
    merged_points = sketch_points.groupBy("band", "value").agg(
        *named_columns(cells="sum(cells)")
    )
    value_series = OrderedSeries(("band",), ("value",), "floor(value * 64)")
    return (
        value_series.with_cumulative_weight(merged_points, "cells")
        .groupBy("band")
        .agg(
            *named_columns(
                cell_count="sum(cells)",
                p01=weighted_quantile("value", 0.01),
                p50=weighted_quantile("value", 0.5),
                p99=weighted_quantile("value", 0.99),
            )
        )
    )


def match_tracks_to_scenes(
    tracks: DataFrame, imagery: DataFrame, tolerance: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Join each track observation to the infrared scene nearest in time, within ``tolerance``.

    Each distinct date and time is parsed and matched once, then joined back to the observations.
    """
    times = with_observed_at(tracks.select("date", "time").distinct()).filter(
        "observed_at IS NOT NULL"
    )
    non_empty_scenes = imagery.filter("NOT isnan(max_radiance)")
    scans = (
        parse_scan_names(non_empty_scenes)
        .filter(f"band = {INFRARED}")
        .select("scan_start", *imagery.columns)
    )
    nearest = nearest_in_time(times, "observed_at", scans, "scan_start", [], tolerance)
    matches = materialize(
        times.join(nearest.filter("nearest IS NOT NULL"), "observed_at"), "matches"
    )
    return tracks.join(matches, ["date", "time"]).selectExpr(
        "observed_at",
        "status",
        "latitude",
        "longitude",
        "max_wind_knots",
        "nearest.filename",
        "int(unix_seconds(nearest.scan_start) - unix_seconds(observed_at)) AS offset_seconds",
        "nearest.mean_radiance",
        "nearest.max_radiance",
    )


def _with_bytes(scenes: DataFrame, *expressions: str) -> DataFrame:
    return scenes.selectExpr(*expressions, *get_byte_columns(scenes))


def _compute_batch_stats(
    scene_format: SceneFormat,
    good_only: bool,
    kept_columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    open_raster = scene_format.opener()
    opener = FileOpener()

    def read_file_stats(open_file: Callable) -> dict:
        try:
            with open_file() as stream, open_raster(stream) as raster:
                return _compute_raster_stats(raster, good_only)
        except _EXECUTOR_ERRORS:
            raise
        except Exception as error:
            return {"error": ascii(error)}

    for batch in batches:
        stats = pa.RecordBatch.from_pylist(
            list(map(read_file_stats, opener.of_rows(batch))), _STATS_ARROW_SCHEMA
        )
        passthrough = batch.select(kept_columns)
        yield pa.record_batch(
            passthrough.columns + stats.columns,
            passthrough.schema.names + stats.schema.names,
        )


def _compute_raster_stats(raster: Raster, good_only: bool) -> dict:
    valid_count = 0
    cell_count = 0
    total = 0.0
    min_value = math.inf
    max_value = -math.inf
    for values, flags in raster.valid_cells(with_flags=good_only):
        valid_count += values.size
        if flags is not None:
            values = values[flags == 0]
        if values.size:
            cell_count += values.size
            total += values.sum()
            min_value = min(min_value, values.min())
            max_value = max(max_value, values.max())
    return {
        "masked": good_only and raster.has_flags,
        "valid_count": valid_count,
        "cell_count": cell_count,
        "total": total,
        "lowest": min_value if cell_count else None,
        "highest": max_value if cell_count else None,
    }


def _sketch_batches(
    scene_format: SceneFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer the cells of small files per band, and flush the buffers as quantile sketches when full."""
    open_raster = scene_format.opener()
    opener = FileOpener()
    buffers, buffered_cells = defaultdict(list), 0

    def flush_buffers() -> list[pa.RecordBatch]:
        sketches = [
            _build_quantile_sketch(band, np.concatenate(chunks))
            for band, chunks in buffers.items()
        ]
        buffers.clear()
        return sketches

    for batch in batches:
        for band, open_file in zip(batch["band"].to_pylist(), opener.of_rows(batch)):
            try:
                with open_file() as stream, open_raster(stream) as raster:
                    blocks = (values for values, _ in raster.valid_cells())
                    first_block, remaining_sketches = next(blocks), [
                        _build_quantile_sketch(band, values) for values in blocks
                    ]
            except _EXECUTOR_ERRORS:
                raise
            except Exception:
                continue
            yield from remaining_sketches
            buffers[band].append(first_block)
            buffered_cells += first_block.size
            if buffered_cells >= _CELLS_PER_SKETCH:
                yield from flush_buffers()
                buffered_cells = 0
    yield from flush_buffers()


def _build_quantile_sketch(band: int, values: np.ndarray) -> pa.RecordBatch:
    """Split the sorted values into equal-sized buckets, each represented by its maximum and its count."""
    bucket_size = max(values.size // _SKETCH_POINTS, 1)
    bucket_ends = np.minimum(
        np.arange(bucket_size, values.size + bucket_size, bucket_size), values.size
    )
    return pa.record_batch(
        {
            "band": np.full(bucket_ends.size, band, np.int32),
            "value": np.sort(values)[bucket_ends - 1],
            "cells": np.diff(bucket_ends, prepend=0),
        }
    )
