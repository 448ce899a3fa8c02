"""Chunked file downloads over unreliable connections, with retries that resume from the last received byte.

Shared by URL and object store sources. A ``Transport`` (the ``link`` argument) is a callable that takes
``(request, FetchAttempt)`` and opens a ``ResponseStream`` as a context manager. It raises ``TimeoutError``
when the connection is idle for too long, and another ``OSError`` on any other failure. There is no overall
deadline, so a slow transfer can take as long as it needs.
"""

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OK = "ok"
HTTP_ERROR = "http_error"
TIMEOUT = "timeout"
NO_CONNECTION = "no_connection"
BROKEN, TOO_LARGE = "broken", "too_large"

TRANSFER_RESULT_SCHEMA = "content binary, attempts int, outcome string, error string, bytes_received bigint, version string"

_BYTES_PER_BATCH = 32 << 20
_FILES_PER_BATCH = 500
_BYTES_IN_FLIGHT = 256 << 20
_MAX_PENDING_REQUESTS = 64


@dataclass(frozen=True)
class RetryPolicy:
    """Retry, timeout and concurrency settings for file transfers.

    ``timeout_seconds`` is both the connect timeout and the idle read timeout. A server may request a longer
    retry delay than ``pause_seconds``, capped at ``max_pause_seconds``. ``connections_per_host`` applies to
    all URLs in a job, regardless of cluster size. ``max_bytes`` ensures that a file fits in a table row and
    prevents an unbounded response from exhausting executor memory.
    """

    attempts: int = 3
    timeout_seconds: float = 10
    pause_seconds: float = 2
    connections_per_task: int = 8
    max_bytes: int = 2_000_000_000
    connections_per_host: int = 256
    max_pause_seconds: float = 60

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("a request needs at least one attempt")
        if not 1 <= self.connections_per_task <= self.connections_per_host:
            raise ValueError(
                "a task needs a connection, and cannot have more than a host allows"
            )


class FetchAttempt(NamedTuple):
    """Parameters for one transport call: read from ``offset``, provided the file still matches ``version``.

    ``end`` is an optional exclusive upper bound on the byte range needed.
    """

    number: int
    offset: int
    version: str | None
    timeout_seconds: float
    end: int | None = None


class ResponseStream(NamedTuple):
    """A transport's response: the chunks from byte ``start`` onward, plus the file's length and version if known."""

    pieces: Iterable[bytes]
    start: int = 0
    length: int | None = None
    version: str | None = None


class ServerStatusError(OSError):
    """The server returned an error status, optionally with a retry delay."""

    def __init__(self, reason: str, pause_seconds: float = 0):
        super().__init__(reason)
        self.pause_seconds = pause_seconds


class ResumeError(OSError):
    """The response is inconsistent with the bytes already received, so the next attempt restarts from byte 0."""


class FileTooLargeError(OSError):
    """The file exceeds the policy's ``max_bytes``. This error is not retryable."""


Transport = Callable[[dict, FetchAttempt], AbstractContextManager[ResponseStream]]


def fetch_files(
    requests_df: DataFrame, link: Transport, policy: RetryPolicy, kept: tuple[str, ...]
) -> DataFrame:
    """Run ``fetch_with_retries`` for each request within its task, returning the ``kept`` and result columns.

    Each task runs several transfers concurrently, or fewer if a ``length`` column shows that the files are large.
    """
    result_schema = StructType.fromDDL(TRANSFER_RESULT_SCHEMA)
    fetch_partition = partial(
        _transfer_batches, link, policy, list(kept), to_arrow_schema(result_schema)
    )
    return requests_df.mapInArrow(
        fetch_partition,
        StructType([*(requests_df.schema[name] for name in kept), *result_schema]),
    )


def fetch_with_retries(link: Transport, request: dict, policy: RetryPolicy) -> dict:
    """Download one file, retrying according to ``policy``, and return a ``TRANSFER_RESULT_SCHEMA`` record.

    Failures other than an oversized file are retried after a delay, resuming from the first missing byte.
    ``outcome`` reflects the last attempt, and ``content`` is set only if the download completed.
    """
    file = _PartialFile(policy.max_bytes)
    retry_delay = 0
    for attempt_number in range(1, policy.attempts + 1):
        if retry_delay:
            time.sleep(retry_delay)
        attempt = FetchAttempt(
            attempt_number, len(file.content), file.version, policy.timeout_seconds
        )
        stream = None
        try:
            with link(request, attempt) as stream:
                file.complete_from(stream)
            result = {"outcome": OK, "content": file.content, "version": file.version}
        except OSError as exc:
            retry_after = exc.pause_seconds if isinstance(exc, ServerStatusError) else 0
            retry_delay = max(
                policy.pause_seconds, min(retry_after, policy.max_pause_seconds)
            )
            if isinstance(exc, ResumeError):
                file.content.clear()
            result = {
                "outcome": _classify_failure(exc, connected=stream is not None),
                "error": ascii(exc),
            }
        if result["outcome"] in (OK, TOO_LARGE):
            break
    return {**result, "attempts": attempt_number, "bytes_received": file.bytes_received}


@contextmanager
def open_byte_range(
    link: Transport, request: dict, attempt: FetchAttempt
) -> Iterator[ResponseStream]:
    """Wrap a transport to expose the request's byte range (``start``, ``length``) as a standalone file.

    Raises ``ResumeError`` if the full file's size differs from the request's ``file_length``, or if the
    response starts at a different offset.
    """
    offset = request["start"] + attempt.offset
    end = request["start"] + request["length"]
    version = attempt.version if attempt.offset else None
    with link(
        request, attempt._replace(offset=offset, version=version, end=end)
    ) as stream:
        if stream.start != offset or stream.length not in (
            None,
            request["file_length"],
        ):
            raise ResumeError("the file has changed, or its source sends no parts")
        yield ResponseStream(
            _limit_bytes(end - offset, stream.pieces),
            attempt.offset,
            request["length"],
            stream.version,
        )


def simulate_chunk_stream(
    events: Iterable[bytes | float], timeout_seconds: float
) -> Iterator[bytes]:
    """Yield the byte chunks from scripted events. Numbers simulate seconds of idle time, without sleeping."""
    idle_seconds = 0
    for event in events:
        idle_seconds = 0 if isinstance(event, bytes) else idle_seconds + event
        if idle_seconds > timeout_seconds:
            raise TimeoutError(f"nothing arrived for {timeout_seconds} seconds")
        if isinstance(event, bytes):
            yield event


class _PartialFile:
    """A buffer for a partial download. It never mixes file versions, provided the transport reports them."""

    def __init__(self, max_bytes: int):
        self.max_bytes = max_bytes
        self.content = bytearray()
        self.bytes_received = 0
        self.length = self.version = None

    def complete_from(self, stream: ResponseStream) -> None:
        if stream.start == 0:
            self.content.clear()
            self.length, self.version = stream.length, stream.version
        metadata_pairs = ((self.length, stream.length), (self.version, stream.version))
        changed = any(
            previous != current
            for previous, current in metadata_pairs
            if None not in (previous, current)
        )
        if changed or stream.start != len(self.content):
            raise ResumeError("the file changed between two attempts")
        expected_length = self.length if stream.length is None else stream.length
        self._must_fit(expected_length or 0)
        for chunk in stream.pieces:
            self.content += chunk
            self.bytes_received += len(chunk)
            self._must_fit(len(self.content))
        if expected_length is not None and len(self.content) != expected_length:
            error_type = (
                ConnectionError if len(self.content) < expected_length else ResumeError
            )
            raise error_type(
                f"{len(self.content)} bytes arrived instead of {expected_length}"
            )

    def _must_fit(self, size: int) -> None:
        if size > self.max_bytes:
            raise FileTooLargeError(f"the file has more than {self.max_bytes} bytes")


def _limit_bytes(size: int, pieces: Iterable[bytes]) -> Iterator[bytes]:
    for chunk in pieces:
        yield chunk[:size]
        if (size := size - len(chunk)) <= 0:
            return


def _classify_failure(failure: OSError, connected: bool) -> str:
    outcomes = {
        TimeoutError: TIMEOUT,
        ServerStatusError: HTTP_ERROR,
        FileTooLargeError: TOO_LARGE,
        ResumeError: BROKEN,
    }
    for error_type, outcome in outcomes.items():
        if isinstance(failure, error_type):
            return outcome
    return BROKEN if connected else NO_CONNECTION


def _transfer_batches(
    link: Transport,
    policy: RetryPolicy,
    kept: list[str],
    added: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch each batch of requests, flushing results at a byte or file count threshold to bound task memory."""
    with ThreadPoolExecutor(policy.connections_per_task) as pool:
        for batch in batches:
            results, buffered_bytes = {}, 0
            for num_completed, (row_index, result) in enumerate(
                _fetch_as_completed(pool, link, policy, batch), start=1
            ):
                results[row_index] = result
                buffered_bytes += len(result.get("content", b""))
                if (
                    buffered_bytes >= _BYTES_PER_BATCH
                    or len(results) >= _FILES_PER_BATCH
                    or num_completed == batch.num_rows
                ):
                    passthrough_batch = batch.select(kept).take(list(results))
                    result_batch = pa.RecordBatch.from_pylist(
                        list(results.values()), added
                    )
                    results, buffered_bytes = {}, 0
                    yield pa.record_batch(
                        passthrough_batch.columns + result_batch.columns,
                        kept + added.names,
                    )


def _fetch_as_completed(
    pool: ThreadPoolExecutor,
    link: Transport,
    policy: RetryPolicy,
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, dict]]:
    """Yield ``(row_index, result)`` pairs in completion order.

    A new request starts as soon as capacity frees up, so a slow request does not block the others.
    """
    slices = (
        batch.slice(start, _MAX_PENDING_REQUESTS)
        for start in range(0, batch.num_rows, _MAX_PENDING_REQUESTS)
    )
    pending_rows, pending_sizes = {}, {}

    def is_at_capacity(size: int) -> bool:
        return (
            len(pending_rows) >= policy.connections_per_task
            or sum(pending_sizes.values()) + size > _BYTES_IN_FLIGHT
        )

    for row_index, request in enumerate(
        request for batch_slice in slices for request in batch_slice.to_pylist()
    ):
        size = request.get("length") or 0
        while pending_rows and is_at_capacity(size):
            for done_future in wait(pending_rows, return_when=FIRST_COMPLETED).done:
                del pending_sizes[done_future]
                yield pending_rows.pop(done_future), done_future.result()
        future = pool.submit(fetch_with_retries, link, request, policy)
        pending_rows[future], pending_sizes[future] = row_index, size
    for done_future in as_completed(pending_rows):
        yield pending_rows.pop(done_future), done_future.result()
