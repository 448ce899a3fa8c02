"""Schemas and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "filename string, line_no bigint, value string"
FILE_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"
OBJECT_SCHEMA = (
    "object_key string, modified_at timestamp, length bigint, content binary"
)
TILE_SCHEMA = "scene_id bigint, tile_row int, tile_col int, cmi array<float>"

SCHEMAS = {
    "track_lines": LINE_SCHEMA,
    "track_updates": LINE_SCHEMA,
    "storms": "storm_id bigint, catalog_id bigint, basin string, season int, storm_name string",
    "storm_reports": (
        "report_id bigint, storm_id bigint, received_at timestamp, date string, time string, "
        "record_flag string, status string, latitude string, longitude string, "
        "max_wind_knots int, min_pressure_mb int, "
        "gale_radii struct<ne: int, se: int, sw: int, nw: int>"
    ),
    "scene_files": FILE_SCHEMA,
    "bucket_objects": OBJECT_SCHEMA,
    "sector_scenes": (
        "scene_id bigint, storm_id bigint, band int, scanned_at timestamp, received_at timestamp"
    ),
    "scene_tiles": TILE_SCHEMA,
    "rapid_scenes": "scene_id bigint, storm_id bigint, scanned_at timestamp",
    "rapid_tiles": TILE_SCHEMA,
    "url_manifest": "request_id bigint, url string, filename string",
    "url_responses": "url string, attempt int, http_status int, wait_ms int, body binary",
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))
