"""Helpers for building small test inputs. All generated data is synthetic."""

import io
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stormlake.sources.inputs import SCHEMAS, input_path

START = datetime(2023, 8, 1)
HOUR = timedelta(hours=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "struct<ne: int, se: int, sw: int, nw: int>": pa.struct(
        dict.fromkeys(("ne", "se", "sw", "nw"), pa.int32())
    ),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given a DDL schema or an input table name. Timestamps are UTC."""
    flat_ddl, separator, struct_type = SCHEMAS.get(schema, schema).partition(
        ", gale_radii "
    )
    columns = [column.split(" ") for column in flat_ddl.split(", ")]
    columns += [("gale_radii", struct_type)] if separator else []
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from the same schema and row formats as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(output_dir: Path, **rows_by_table) -> str:
    """Write a data directory with the given rows. Unspecified input tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            input_path(str(output_dir), table),
        )
    return str(output_dir)


def combine_inputs(output_dir: Path, first_dir: str, second_dir: str) -> str:
    """Write the union of two data directories, offsetting the second's IDs and dropping paths already in the first."""
    for table in SCHEMAS:
        first, second = (
            pq.read_table(input_path(source_dir, table))
            for source_dir in (first_dir, second_dir)
        )
        for index, name in enumerate(second.column_names):
            if name.endswith("_id"):
                second = second.set_column(index, name, pc.add(second[name], 10**12))
            elif name in ("path", "object_key"):
                second = second.filter(pc.invert(pc.is_in(second[name], first[name])))
        combined = pa.concat_tables([first.cast(second.schema), second])
        pq.write_table(combined, input_path(str(output_dir), table))
    return str(output_dir)


def make_observation_line(
    status="HU", wind=70, date="20230801", time="0000", position="20.0N,  60.0W"
) -> str:
    """Build one observation line of a track file."""
    return f"{date}, {time},  , {status}, {position}, {wind}, 1000"


def make_line_rows(filename: str, lines) -> list[tuple]:
    """Convert the lines of a track file to ``(filename, line_no, line)`` rows."""
    return [(filename, line_no, line) for line_no, line in enumerate(lines, start=1)]


def make_report(
    report_id: int, storm_id, observed_at: datetime, lat=20.0, lon=-60.0, **overrides
) -> dict:
    """Build a storm report that, by default, is received one hour after its observation time."""
    return {
        "report_id": report_id,
        "storm_id": storm_id,
        "received_at": observed_at + HOUR,
        "date": f"{observed_at:%Y%m%d}".zfill(8),
        "time": f"{observed_at:%H%M}",
        "record_flag": "",
        "status": "HU",
        "latitude": f"{abs(lat):.1f}{'S' if lat < 0 else 'N'}",
        "longitude": f"{abs(lon):.1f}{'W' if lon < 0 else 'E'}",
        "max_wind_knots": 70,
        "min_pressure_mb": 980,
        **overrides,
    }


def archive(**members) -> bytes:
    """Serialize the given arrays and packing attributes as an NPZ scene file."""
    buffer = io.BytesIO()
    np.savez(buffer, **members)
    return buffer.getvalue()


def make_scan_name(
    sector: int, band: int, start: datetime, created: datetime | None = None
) -> str:
    """Build the filename of a scan."""
    return f"IMG_R{sector:07}_C{band:02}_s{start:%Y%j%H%M%S}_c{created or start:%Y%j%H%M%S}.nc"


def make_file_row(path: str, content: bytes, modified_at: datetime = START) -> tuple:
    """Build a row for the ``scene_files`` or ``bucket_objects`` table."""
    return path, modified_at, len(content), content


def make_tiles(
    scene_id: int, cells: np.ndarray, start_tile_row: int, start_tile_col: int
) -> list[tuple]:
    """Split cells into 16x16 tiles, starting at the given tile position and wrapping at the antimeridian."""
    return [
        (
            scene_id,
            start_tile_row + row // 16,
            (start_tile_col + col // 16) % 90,
            cells[row : row + 16, col : col + 16].flat[:],
        )
        for row in range(0, cells.shape[0], 16)
        for col in range(0, cells.shape[1], 16)
    ]
