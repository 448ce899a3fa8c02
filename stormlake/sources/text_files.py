"""Read, number and write the lines of track text files."""

import functools
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stormlake.functions import with_pushdown_barrier, named_columns
from stormlake.operators.ordered import OrderedSeries
from stormlake.sources.file_systems import connect, write_atomically
from stormlake.sources.storage import to_qualified_uri

# Spark URL-encodes file names but leaves plus signs unescaped, so escape them before decoding.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS filename"
_NORMALIZED_TEXT_EXPR = (
    r"replace(replace(make_valid_utf8(string(content)), '\r\n', '\n'), '\r', '\n')"
)


def read_lines(spark: SparkSession, path: str, name_pattern: str = "*") -> DataFrame:
    """Read a text file, or the matching files in a directory, as one ``filename, value`` row per line."""
    return spark.read.text(path, pathGlobFilter=name_pattern).selectExpr(
        FILE_NAME_EXPR, "value"
    )


def read_numbered_lines(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    """Read lines like ``read_lines``, adding a 1-based ``line_no`` within each file.

    The splits of a large file are still read and numbered in parallel.
    """
    lines_df = spark.read.text(path, pathGlobFilter=name_pattern).selectExpr(
        FILE_NAME_EXPR,
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value",
    )
    file_series = OrderedSeries(
        keys=("filename",), order=("read_order",), block="split_start"
    )
    return file_series.with_running_total(lines_df, line_no="1").select(
        "filename", "line_no", "value"
    )


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write the ``value`` column to text files in a new directory, in no particular order.

    Readers strip a byte-order mark (BOM) at the start of a file. Lines that start with a BOM are
    therefore preceded by an empty line, so they round-trip regardless of their position in the file.
    """
    lines_df.selectExpr(
        r"if(startswith(value, '\uFEFF'), concat('\n', value), value)"
    ).write.text(output_dir)


def write_text_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write ``filename, line_no, value`` rows to one text file per ``filename``, on the executors.

    Each task streams one file at a time and renames it into place once complete, so task retries
    are safe. File names must not contain a directory component.
    """
    sorted_df = (
        lines_df.select("filename", "line_no", "value")
        .repartition("filename")
        .sortWithinPartitions("filename", "line_no")
    )
    write_partition = functools.partial(
        _write_partition_files, to_qualified_uri(lines_df.sparkSession, output_dir)
    )
    sorted_df.mapInArrow(write_partition, "filename string").write.format("noop").mode(
        "append"
    ).save()


def split_lines_in_chunks(files_df: DataFrame, chunk_chars: int = 1 << 22) -> DataFrame:
    """Split ``filename, length, content`` rows into ``filename, value`` lines, using ``split_numbered_lines``.

    Files longer than ``chunk_chars`` are first split into chunks at line boundaries and repartitioned
    across tasks. Smaller files are processed without a shuffle.
    """
    chunks_expr = rf"regexp_extract_all({_NORMALIZED_TEXT_EXPR}, r'(?s).{{1,{chunk_chars}}}+(?:(?<=\n)|[^\n]*+\n?)', 0)"
    chunks_df = files_df.filter(f"length > {chunk_chars}").selectExpr(
        "filename", f"posexplode({chunks_expr}) AS (piece, content)"
    )
    repartitioned_df = chunks_df.repartition("filename", "piece").selectExpr(
        "filename", "binary(content) AS content"
    )
    small_files_df = files_df.filter(f"length <= {chunk_chars}").select(
        "filename", "content"
    )
    return split_numbered_lines(small_files_df.union(repartitioned_df)).drop("line_no")


def split_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Split ``filename, content`` rows into numbered lines.

    Content is decoded as UTF-8, with invalid bytes replaced by U+FFFD. Lines end at LF, CRLF or CR.
    """
    split_df = files_df.select(
        "filename",
        *named_columns(
            pieces=with_pushdown_barrier(rf"split({_NORMALIZED_TEXT_EXPR}, '\n')")
        ),
    )
    # Drop the empty element left by a trailing newline, since it is not a line.
    lines_expr = "slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = ''))"
    lines_df = split_df.selectExpr(
        "filename", f"posexplode({lines_expr}) AS (position, value)"
    )
    return lines_df.selectExpr("filename", "position + 1L AS line_no", "value")


def _write_partition_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, output_dir = connect(uri)
    file_system.create_dir(output_dir)
    lines = (
        line
        for batch in batches
        for line in zip(batch["filename"].to_pylist(), batch["value"].to_pylist())
    )
    for filename, file_lines in groupby(lines, itemgetter(0)):
        if "/" in filename:
            raise ValueError(f"{filename!r} is not a file name")
        write_atomically(
            file_system,
            output_dir,
            filename,
            (f"{value}\n".encode() for _, value in file_lines),
        )
        yield pa.record_batch({"filename": [filename]})
