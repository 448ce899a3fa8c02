"""Helpers for adding derived columns to documents with SQL expressions or Arrow UDFs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WORD = r"r'[^\x20\x09-\x0D]+'"
TEXT_BYTES = "CAST(coalesce(text, '') AS binary)"

# Struct fields compare null-safely, so this join key also matches documents with a null id. Both fields are
# nullable to match a materialized copy; otherwise joining with one would cast the key and add a shuffle.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'text_hash', if(text IS NULL, NULL, xxhash64(text)))"

CHUNK_BYTES = 1 << 20


def bind_variables(body: str, **bindings: str) -> str:
    """Return SQL that evaluates each binding once, in the given order, and exposes it by name in ``body``.

    Spark may inline a column into a lambda and re-evaluate it for every array element, which
    takes quadratic time on long texts. Lambda variables are never inlined.
    """
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def with_sql_columns(
    docs: DataFrame, bindings: dict[str, str], **output_columns: str
) -> DataFrame:
    """Add columns whose expressions share the named ``bindings``, evaluating each once per row."""
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in output_columns.items()
    )
    return docs.drop(*output_columns).selectExpr(
        "*", f"inline(array({bind_variables(f'named_struct({fields})', **bindings)}))"
    )


def with_arrow_columns(
    docs: DataFrame,
    schema_ddl: str,
    compute_fn: Callable[[pa.Array], dict],
    source: str = TEXT_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, which ``compute_fn`` returns by name for each chunk of ``source``.

    Only ``source`` is sent to the Python workers. Chunks are about 1 MB, or larger to fit an oversized value.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch):
                results = compute_fn(batch[chunk])
                arrays = [
                    _to_arrow_array(results[field.name], field.type)
                    for field in arrow_type
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    # The generator blocks predicate pushdown, so a downstream filter on a result cannot run the UDF twice.
    output_columns = F.inline(
        F.array(F.arrow_udf(process_batches, schema)(F.expr(source)))
    )
    return docs.drop(*schema.names).select("*", output_columns)


def lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list or the byte length of each string; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices whose total value length, excluding the last value, is under ``chunk_size``."""
    sizes = lengths(values) + 1
    starts = run_starts((np.cumsum(sizes) - sizes) // chunk_size).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and its offset within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null binary values."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(sizes: np.ndarray, values) -> pa.ListArray:
    """Split flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
