"""Identify satellite scene files and parse scan metadata from their paths.

A scan filename is ``IMG_R<sector>_C<band>_s<scan start>_c<created>.nc``, with both timestamps
formatted as year, day of year, hour, minute and second.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from stormlake.functions import with_pushdown_barrier, named_columns
from stormlake.functions.text import base_name, matches
from stormlake.functions.times import parse_ordinal_timestamp, epoch_period_index
from stormlake.operators.timeline import time_series

SCENE_FOLDER, SCENE_SUFFIX = "raw/", ".nc"
SCAN_KEY = ("sector", "band", "scan_start")

IS_SCENE_FILE = f"path = concat('{SCENE_FOLDER}', {base_name('path')}) AND endswith(path, '{SCENE_SUFFIX}')"

_SCAN_NAME_PATTERN = r"^IMG_R[0-9]{7}_C[0-9]{2}_s[0-9]{13}_c[0-9]{13}\.nc\z"


def scene_files(files: DataFrame) -> DataFrame:
    """Filter to ``.nc`` files directly under the raw folder and add ``filename``."""
    return files.filter(IS_SCENE_FILE).selectExpr(
        "*", f"{base_name('path')} AS filename"
    )


def with_filename(objects: DataFrame) -> DataFrame:
    """Add ``filename``, the base name of ``object_key``."""
    return objects.selectExpr("*", f"{base_name('object_key')} AS filename")


def parse_scan_names(df: DataFrame) -> DataFrame:
    """Parse ``filename`` into ``sector, band, scan_start, created_at``, dropping rows with invalid names."""
    scan_start, created_at = (
        parse_ordinal_timestamp(f"substr(filename, {pos}, 13)") for pos in (19, 34)
    )
    timestamps = with_pushdown_barrier(
        f"struct({scan_start} AS scan_start, {created_at} AS created_at)"
    )
    parsed = df.filter(matches("filename", _SCAN_NAME_PATTERN)).selectExpr(
        "*", f"{timestamps} AS times"
    )
    return parsed.selectExpr(
        *df.columns,
        "try_cast(substr(filename, 6, 7) AS INT) AS sector",
        "try_cast(substr(filename, 15, 2) AS INT) AS band",
        "times.*",
    ).filter("scan_start IS NOT NULL AND created_at IS NOT NULL")


def build_scan_catalog(listing: DataFrame) -> DataFrame:
    """Return one row per scan object, with the scan's version count and a flag for the latest version."""
    scans = parse_scan_names(with_filename(listing))
    latest_key_expr = "max_by(object_key, struct(created_at, modified_at, object_key))"
    # Aggregate and join back instead of using a window, so Spark can split skewed scans with many versions.
    versions = scans.groupBy(*SCAN_KEY).agg(
        *named_columns(versions="count(*)", latest_key=latest_key_expr)
    )
    return scans.join(versions, list(SCAN_KEY)).selectExpr(
        "object_key",
        *SCAN_KEY,
        "created_at",
        "versions",
        "object_key = latest_key AS is_latest",
    )


def find_scan_gaps(
    listing: DataFrame, cadence: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return each run of empty time slots between two scans, per sector and band."""
    slot_seconds = int(cadence.total_seconds())
    slot_start = f"timestamp_seconds({epoch_period_index('scan_start', cadence)} * {slot_seconds})"
    scan_slots = parse_scan_names(with_filename(listing)).selectExpr(
        "sector", "band", f"{slot_start} AS slot"
    )
    slot_pairs = time_series(["sector", "band"], "slot").with_previous(
        scan_slots.distinct(), before="slot"
    )
    return slot_pairs.selectExpr(
        "sector",
        "band",
        f"timestamp_seconds(unix_seconds(before) + {slot_seconds}) AS first_missing",
        f"timestamp_seconds(unix_seconds(slot) - {slot_seconds}) AS last_missing",
        f"(unix_seconds(slot) - unix_seconds(before)) div {slot_seconds} - 1 AS missing_scans",
    ).filter("missing_scans > 0")
