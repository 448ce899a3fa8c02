"""Best-track text processing: cleaning, rejected lines, storm attribution and release comparison.

A track file is comma-separated text. Each storm has a header line followed by observation lines::

    AL092023,             IDALIA,     52,
    20230830, 1145, L, HU, 29.9N,  83.6W, 100,  950, ...

Operators expect the raw line in ``value``. Those that depend on a line's position also need
``filename`` and ``line_no``.
"""

from pyspark.sql import DataFrame

from stormlake.functions import with_pushdown_barrier, named_columns
from stormlake.functions.text import field, parse_integer, matches
from stormlake.functions.times import parse_timestamp
from stormlake.functions.wind import MISSING_VALUE_SENTINEL, known, wind_category
from stormlake.operators.fixes import with_position
from stormlake.operators.ordered import OrderedSeries
from stormlake.sources.storage import materialize

# Field indices in an observation line; the wind radii that follow are not used.
DATE, TIME, RECORD_FLAG, STATUS, LATITUDE, LONGITUDE, WIND, PRESSURE = range(8)
# Field indices in a header line.
STORM_CODE, STORM_NAME, DECLARED_LINES = range(3)

TRACK_COLUMNS = (
    "date",
    "time",
    "latitude",
    "longitude",
    "max_wind_knots",
    "status",
    "category",
)

_IS_OBSERVATION = matches("value", "^[0-9]{8}")
_IS_HEADER = matches("value", "^[A-Z]{2}[0-9]{6,},")
_IS_CLEAN = f"(max_wind_knots > {MISSING_VALUE_SENTINEL} AND status != '')"
_LINES_PER_BLOCK = 1 << 16


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array and the observation columns. Missing or unparseable fields are null."""
    fields = with_pushdown_barrier(f"split(value, ',', {PRESSURE + 2})")
    return lines.selectExpr("*", f"{fields} AS fields").selectExpr(
        "*",
        f"{field('fields', DATE)} AS date",
        f"{field('fields', TIME)} AS time",
        f"{field('fields', LATITUDE)} AS latitude",
        f"{field('fields', LONGITUDE)} AS longitude",
        f"{parse_integer(f'get(fields, {WIND})')} AS max_wind_knots",
        f"{field('fields', STATUS)} AS status",
    )


def clean_tracks(lines: DataFrame) -> DataFrame:
    """Parse and categorise the clean lines, passing input columns other than ``value`` through first.

    A line is clean if it starts with eight digits, has a status, and its wind is an integer above the
    missing-value sentinel. Dates and positions remain unvalidated strings, and duplicates are kept.
    """
    passthrough_cols = [column for column in lines.columns if column != "value"]
    observations = split_fields(lines.filter(_IS_OBSERVATION)).filter(_IS_CLEAN)
    category = f"{wind_category('max_wind_knots')} AS category"
    return observations.selectExpr(*passthrough_cols, *TRACK_COLUMNS[:-1], category)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return every line that ``clean_tracks`` drops, unchanged, with the first ``reason`` that applies."""
    reason = f"""CASE
        WHEN {_IS_HEADER} THEN 'header'
        WHEN NOT {_IS_OBSERVATION} THEN 'not_observation'
        WHEN size(fields) <= {WIND} THEN 'short_line'
        WHEN max_wind_knots IS NULL THEN 'bad_wind'
        WHEN max_wind_knots <= {MISSING_VALUE_SENTINEL} THEN 'missing_wind'
        WHEN status = '' THEN 'blank_status'
    END"""
    lines_with_reason = split_fields(lines).selectExpr(
        *lines.columns, f"{reason} AS reason"
    )
    return lines_with_reason.filter("reason IS NOT NULL")


def attribute_to_storms(lines: DataFrame) -> DataFrame:
    """Return one typed observation per clean line, with the storm code and name from its header."""
    header_expr = f"struct({field('fields', STORM_CODE)} AS code, {field('fields', STORM_NAME)} AS name)"
    extra_cols = named_columns(
        observed_at=parse_timestamp("date", "time"),
        record_flag=field("fields", RECORD_FLAG),
        pressure=parse_integer(f"get(fields, {PRESSURE})"),
    )
    parsed = with_position(_classify_lines(lines).select("*", *extra_cols))
    output_cols = (
        "observed_at",
        "record_flag",
        "status",
        "lat",
        "lon",
        "max_wind_knots",
    )
    return _attach_headers(
        parsed, ("filename",), header_expr, (*output_cols, "pressure")
    ).selectExpr(
        "filename",
        "line_no",
        "header.code AS storm_code",
        "header.name AS storm_name",
        *output_cols,
        f"{known('pressure')} AS min_pressure_mb",
    )


def audit_headers(lines: DataFrame) -> DataFrame:
    """Reconcile each header's declared line count with the observation and clean lines that follow it."""
    classified = _classify_lines(lines).selectExpr(
        "filename",
        "line_no",
        "is_header",
        "is_clean",
        f"if(is_header, {field('fields', STORM_CODE)}, NULL) AS storm_code",
        f"if(is_header, {parse_integer(f'get(fields, {DECLARED_LINES})')}, NULL) AS declared",
    )
    with_header_no = _line_series(("filename",)).with_previous(
        classified, header_no="if(is_header, line_no, NULL)"
    )
    storms = (
        with_header_no.selectExpr("*", "if(is_header, line_no, header_no) AS opened_at")
        .filter("opened_at IS NOT NULL")
        .groupBy("filename", "opened_at")
        .agg(
            *named_columns(
                storm_code="max(storm_code)",
                declared="max(declared)",
                found="count_if(NOT is_header)",
                clean="count_if(is_clean)",
            )
        )
    )
    return storms.withColumnRenamed("opened_at", "line_no").selectExpr(
        "*", "declared <=> found AS complete"
    )


def filenames(lines: DataFrame) -> DataFrame:
    """Return the distinct filenames, materialized so that the join planner has an accurate size estimate."""
    return materialize(lines.select("filename").distinct(), "filenames")


def compare_releases(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the observations that the files of a new release add, remove or revise.

    Observations are keyed by file, storm code, date and time, and deduplicated to the last line per
    key. Files absent from the new release are not compared.
    """
    superseded = old_lines.join(filenames(new_lines), "filename", "left_semi")
    combined = superseded.selectExpr("*", "false AS is_new").unionByName(
        new_lines.selectExpr("*", "true AS is_new")
    )
    observations = _attach_headers(
        _classify_lines(combined),
        ("filename", "is_new"),
        field("fields", STORM_CODE),
        TRACK_COLUMNS[:-1],
    )
    latest_version = (
        "max_by(struct(status, latitude, longitude, max_wind_knots), line_no)"
    )
    paired = (
        observations.selectExpr("*", "coalesce(header, '') AS storm_code")
        .groupBy("filename", "storm_code", "date", "time")
        .agg(
            *named_columns(
                old=f"{latest_version} FILTER (WHERE NOT is_new)",
                new=f"{latest_version} FILTER (WHERE is_new)",
            )
        )
    )
    return paired.filter("NOT old <=> new").selectExpr(
        "filename",
        "storm_code",
        "date",
        "time",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'revised' END"
        " AS change_type",
        "old.status AS old_status",
        "new.status AS new_status",
        "old.max_wind_knots AS old_wind",
        "new.max_wind_knots AS new_wind",
        "coalesce(old.latitude != new.latitude OR old.longitude != new.longitude, false) AS moved",
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Split header and observation lines into fields and flag them with ``is_header`` and ``is_clean``."""
    return split_fields(lines.filter(f"{_IS_OBSERVATION} OR {_IS_HEADER}")).selectExpr(
        "*",
        f"NOT {_IS_OBSERVATION} AS is_header",
        f"coalesce({_IS_OBSERVATION} AND {_IS_CLEAN}, false) AS is_clean",
    )


def _attach_headers(
    classified: DataFrame,
    file_key: tuple[str, ...],
    header_expr: str,
    output_cols: tuple[str, ...],
) -> DataFrame:
    """Return ``output_cols`` of the clean lines, with ``header_expr`` forward-filled per file as ``header``."""
    projected = classified.selectExpr(
        *file_key,
        "line_no",
        "is_clean",
        *output_cols,
        f"if(is_header, {header_expr}, NULL) AS opens",
    )
    return (
        _line_series(file_key)
        .with_previous(projected, header="opens")
        .filter("is_clean")
    )


def _line_series(file_key: tuple[str, ...]) -> OrderedSeries:
    return OrderedSeries(file_key, ("line_no",), f"line_no div {_LINES_PER_BLOCK}")
